"""Licence detection by sentence matching and rules (German, Manabe and Inoue, 2010), using built-in Spark functions.

Text is split into normalised sentences, and each is mapped to the identifiers of the licence patterns it matches, or to
a dash if there are none. Ordered rules then consume that sequence, so a notice that contains a shorter one is reported
only as the longer licence. For example, the three-clause BSD licence is not also reported as the two-clause one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.documents import sanitize_text

_LICENSE = "licen[sc]e"
_GRANTED = r"(?:licen[sc]ed|released|distributed|available|published|provided|shared|covered|modify it)"
_UNDER = rf"(?<!not )(?<!never )(?<!no longer ){_GRANTED}(?: to you)? under (?:the terms of )?(?:the |an? )?"
_NAMED = (
    rf"(?:{_UNDER}|subject to the terms of the |spdx license identifier |^{_LICENSE} )"
)
_VERSION = " ?(?:version |v ?)?"
_GNU_VERSION = f"(?: {_LICENSE})?(?: as published by the free software foundation)?(?: either)?{_VERSION}"
_OR_LATER = rf"(?:\.0)?(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later"

# Abbreviated and full names of the GNU licences and the Creative Commons conditions.
_GNU = {
    "AGPL": f"(?:gnu )?(?:agpl|affero general public {_LICENSE})",
    "LGPL": f"(?:gnu )?(?:lgpl|(?:lesser|library) general public {_LICENSE})",
    "GPL": f"(?:gnu )?(?:gpl|general public {_LICENSE})",
}
_CC_CONDITIONS = {
    "BY": "(?:cc by|creative commons (?:cc )?(?:by|attribution))",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives))",
    "SA": "(?:sa|share ?alike)",
}
_CC = {
    f"CC-{name}": " ".join(_CC_CONDITIONS[condition] for condition in name.split("-"))
    for name in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
}

# (identifier, regex) pairs for known licence sentences, most specific first. $1 is the captured version.
SENTENCE_PATTERNS = [
    *(
        (f"{name}-$1-later", rf"{_NAMED}{text}{_GNU_VERSION}(2\.1|[123]){_OR_LATER}")
        for name, text in _GNU.items()
    ),
    *(
        (f"{name}-$1", rf"{_NAMED}{text}{_GNU_VERSION}(2\.1|[123])")
        for name, text in _GNU.items()
    ),
    *((f"Names:{name}", f"{_NAMED}{text}") for name, text in _GNU.items()),
    *(
        (f"Names:{name}-$1", rf"{_NAMED}{text}(?: {_LICENSE})?{_VERSION}([1-4]\.[05])")
        for name, text in _CC.items()
    ),
    *((f"Names:{name}", f"{_NAMED}{text}") for name, text in _CC.items()),
    ("Names:CC0-1.0", f"{_NAMED}(?:cc0|creative commons (?:zero|cc0))"),
    (
        "Names:Apache-$1",
        rf"{_NAMED}apache(?: software)?(?: {_LICENSE})?{_VERSION}([12]\.[01])",
    ),
    ("Names:Apache-2.0", f"{_NAMED}apache (?:{_LICENSE} )?(?:version |v ?)?2"),
    ("Names:Apache", f"{_NAMED}apache (?:software )?{_LICENSE}"),
    (
        "Names:MPL-$1",
        rf"{_NAMED}(?:mpl|mozilla public {_LICENSE}){_VERSION}([12]\.[01])",
    ),
    ("Names:EPL-$1", rf"{_NAMED}(?:epl|eclipse public {_LICENSE}){_VERSION}([12]\.0)"),
    ("Names:BSD-$1-Clause", f"{_NAMED}bsd ([234]) clause"),
    ("Names:BSD-$1-Clause", f"{_NAMED}([234]) clause bsd"),
    ("Names:BSD", f"{_NAMED}bsd"),
    ("Names:MIT", f"{_NAMED}(?:mit|expat)(?: {_LICENSE}|$)"),
    ("Names:ISC", f"{_NAMED}isc(?: {_LICENSE}|$)"),
    (
        "Names:Unlicense",
        f"{_NAMED}unlicense|free and unencumbered software released into the public domain",
    ),
    (
        "PublicDomain",
        "(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "MitGrant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MitNotice",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "IscGrant",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "IscNotice",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BsdGrant",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BsdSource",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BsdBinary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BsdAdvertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BsdEndorsement",
        "be used to endorse or promote products derived from this software",
    ),
    ("AsIs", "software is provided (?:by .{1,80} )?as is"),
    ("AllRightsReserved", "all rights reserved"),
    (
        "AllRightsReserved",
        "alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    ),
]

# (licence, identifier sequence) pairs, applied in order.
RULES = [
    (
        "BSD-4-Clause",
        ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"],
    ),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT-0", ["MitGrant", "AsIs"]),
    ("ISC", ["IscGrant", "IscNotice"]),
    ("0BSD", ["IscGrant", "AsIs"]),
    ("$1.0-or-later", [r"([AL]?GPL-\d)-later"]),
    ("$1-or-later", [r"([AL]?GPL-2\.1)-later"]),
    ("$1.0-only", [r"([AL]?GPL-\d)"]),
    ("$1-only", [r"([AL]?GPL-2\.1)"]),
    ("$1", [r"Names:(\S+)"]),
    ("LicenseRef-Public-Domain", ["PublicDomain"]),
    ("LicenseRef-Unknown", ["(?:Mit|Isc|Bsd)Grant"]),
    ("LicenseRef-All-Rights-Reserved", ["AllRightsReserved"]),
]

# (category, licence regex) pairs, from most to least restrictive.
CATEGORIES = [
    ("reserved", "All-Rights-Reserved"),
    ("non_commercial", "-NC"),
    ("no_derivatives", "-ND"),
    ("unknown", "Unknown"),
    ("copyleft", "GPL|MPL|EPL|-SA"),
    ("permissive", "."),
]

# Every known sentence contains one of these keywords, so texts without any can skip sentence splitting.
_CUES = """
    under subject licen domain permi granted redistributions advertising endorse provided reserv réserv vorbehalten
""".split()

# Terminal punctuation before whitespace (except in "v. 2.0" or after a clause number), or a line with no words.
_SENTENCE_END = (
    r"""(?<!\bv)(?<!\n[ \t*#/]{0,8}\d)[.!?]["')]?(?=\s)|\n[^\p{L}\p{N}\n]*+\n"""
)

# A line such as "License: MIT" is treated as a separate sentence.
_TAG_LINE = r"(?m)^[^\w\n]{0,8}((?:spdx-)?licen[sc]e(?:-identifier)?:.*)"

# Allow up to three unmatched sentences between consecutive identifiers in a rule.
_GAP = "(?: -){0,3} "


def detect_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses``, their most restrictive ``category`` and the matched ``license_sentences`` to each row.

    Licences are deduplicated SPDX identifiers in order of appearance. A licence named without a version is reported
    without one. "All rights reserved" is ignored when a full licence text follows, as it is a customary header there.
    Null and empty texts have no licences and the category ``none``. No shuffle is required.
    """
    text = F.lower(sanitize_text())
    # Transforming a one-element array binds the value to a lambda variable, so Spark doesn't recompute it on each use.
    result = F.transform(
        F.transform(F.array(text), _extract_identifiers), _apply_license_rules
    )[0]
    return docs.withColumns(
        {name: result[name] for name in ("licenses", "category", "license_sentences")}
    )


def _extract_identifiers(text: Column) -> Column:
    """Convert lower-case text to a space-separated sequence of sentence identifiers."""
    combined_regex = "|".join(pattern for _, pattern in SENTENCE_PATTERNS)

    def match_sentence(sentence: Column) -> Column:
        words = F.regexp_replace(
            sentence, r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "
        )
        matches = F.regexp_extract_all(
            F.trim(words),
            F.lit(rf"(?<![^ ])(?:{combined_regex})(?![\p{{L}}\p{{N}}])"),
            0,
        )
        return F.array_join(F.transform(matches, _match_to_identifier), " ")

    identifiers = F.transform(
        F.split(F.regexp_replace(text, _TAG_LINE, ". $1 . "), _SENTENCE_END),
        match_sentence,
    )
    sequence = F.array_join(
        F.transform(identifiers, lambda ids: F.when(ids == "", "-").otherwise(ids)), " "
    )
    return F.when(reduce(or_, map(text.contains, _CUES)), sequence).otherwise("")


def _match_to_identifier(match: Column) -> Column:
    anchored = [(name, f"^(?:{pattern})$") for name, pattern in SENTENCE_PATTERNS]
    candidates = [
        F.when(match.rlike(pattern), F.regexp_replace(match, pattern, name))
        for name, pattern in anchored
    ]
    return F.coalesce(*candidates)


def _apply_license_rules(sequence: Column) -> Column:
    """Rewrite each run of identifiers that matches a rule as ``=<licence>``, then collect the results in a struct."""
    rewritten = F.regexp_replace(
        sequence, f"AllRightsReserved{_GAP}(?=(?:Mit|Isc|Bsd)Grant)", ""
    )
    for name, identifiers in RULES:
        rewritten = F.regexp_replace(
            rewritten, rf"(?<!\S){_GAP.join(identifiers)}(?!\S)", f"={name}"
        )

    def build_result(licenses: Column) -> Column:
        joined = F.array_join(licenses, " ")
        category = F.coalesce(
            *(F.when(joined.rlike(pattern), name) for name, pattern in CATEGORIES),
            F.lit("none"),
        )
        sentence_ids = F.regexp_extract_all(sequence, F.lit(r"[A-Z]\S*"), 0)
        return F.struct(
            licenses.alias("licenses"),
            category.alias("category"),
            sentence_ids.alias("license_sentences"),
        )

    return F.transform(
        F.array(F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"=(\S+)")))),
        build_result,
    )[0]
