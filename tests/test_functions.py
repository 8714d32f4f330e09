"""Edge-case tests for column functions. All malformed text is synthetic test data."""

from datetime import date

import pytest

from feedworks.feeds.posts import tags
from feedworks.functions import payloads, text


def test_fingerprint_distinguishes_null_from_empty_and_preserves_key_boundary(spark):
    pairs = [
        (None, None),
        (b"", None),
        (None, b""),
        (b"", b""),
        (b"a", b"bc"),
        (b"ab", b"c"),
        (b"1", b""),
        (b"", b"1"),
    ]
    messages_df = spark.createDataFrame(pairs * 2, "key binary, value binary")
    assert messages_df.select(
        payloads.fingerprint("key", "value")
    ).distinct().count() == len(pairs)
