"""Redact secrets from connector options for display."""

import re
from collections.abc import Mapping

_SECRET_NAME_PATTERN = re.compile(
    r"password|passwd|pwd|secret|token|credential|jaas|[._]key$|(access|private|api)key",
    re.I,
)


def format_redacted_options(options: Mapping[str, object]) -> str:
    """Format the options as sorted, comma-separated ``name=value`` pairs, masking secrets with ``***``."""
    return ",".join(
        f"{name}={'***' if _SECRET_NAME_PATTERN.search(name) else options[name]}"
        for name in sorted(options)
    )


def contains_secret(url: str) -> bool:
    """Return whether a URL contains a secret, either as a parameter or as ``user:password@`` before the host."""
    return bool(
        re.search(
            r"(password|passwd|pwd|secret|token)\s*=|//[^/@:]+:[^/@]+@",
            url,
            re.IGNORECASE,
        )
    )
