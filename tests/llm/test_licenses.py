"""Tests for license detection. All copyright holders are fictional."""

import re

from feedworks.llm import licenses
from tests.llm.corpora import LONG_TEXT, documents, edge_case_rows
from tests.support import get_physical_plan

BSD = """/*
 * Copyright (c) 2001 Example Inc.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.
"""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "junk$$$ with no end\nLICENSED   UNDER the Apache License,\nVersion 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    (
        "Distributed under the GPLv3. Also available under the AGPL.",
        ["GPL-3.0-only", "AGPL"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. If not",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("This file is subject to the terms of the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + "A remark. " + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, ["LicenseRef-Unknown"], "unknown"),
    (MIT_GRANT + "A remark. " * 4 + MIT_NOTICE, ["LicenseRef-Unknown"], "unknown"),
    (
        "License: MIT\n\nAll rights reserved. License: MIT",
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    (
        "This is not licensed under the MIT License. They studied at MIT, under a driving licence.",
        [],
        "none",
    ),
    (
        f"{LONG_TEXT}. Dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "permissive",
    ),
]


def test_detects_licenses_and_category_from_notices(spark):
    result_df = licenses.detect_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    result_rows = sorted(result_df.select("doc_id", "licenses", "category").collect())
    assert [tuple(row[1:]) for row in result_rows] == [case[1:] for case in CASES]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    names = [
        f"{name}{version}"
        for name in ("agpl", "lgpl", "gpl")
        for version in ("", " 3", " 3 or later")
    ]
    names += [
        f"cc by{terms}{version}"
        for terms in ("", " nc", " nd", " sa", " nc nd", " nc sa")
        for version in ("", " 4.0")
    ]
    names += [
        "cc0",
        "apache 2.0",
        "apache 2",
        "apache license",
        "mpl 2.0",
        "epl 2.0",
        "bsd 3 clause",
        "3 clause bsd",
    ]
    names += ["bsd", "mit", "isc", "unlicense"]
    prefixes = [
        "shared under",
        "subject to the terms of the",
        "spdx license identifier",
        "licence",
    ]
    texts = [f"{prefix} {name}" for prefix in prefixes for name in names]
    texts += [
        text
        for _, pattern in licenses.SENTENCE_PATTERNS
        if "(" not in pattern
        for text in pattern.split("|")
    ]
    texts += [
        "free and unencumbered software released into the public domain",
        "placed in the public domain",
    ]
    texts += ["software is provided as is"]
    assert all(
        any(re.fullmatch(pattern, text) for text in texts)
        for _, pattern in licenses.SENTENCE_PATTERNS
    )
    docs = documents(spark, enumerate(texts))
    results_with_prefilter = sorted(licenses.detect_licenses(docs).collect())
    monkeypatch.setattr(licenses, "_CUES", [""])
    assert results_with_prefilter == sorted(licenses.detect_licenses(docs).collect())
    assert all(row.license_sentences for row in results_with_prefilter)


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udfs(spark):
    docs = documents(spark, edge_case_rows(), ["licenses", "category", "other"])
    result_df = licenses.detect_licenses(docs)
    expected = [([], "none", "extra")] * len(edge_case_rows())
    assert result_df.select("licenses", "category", "other").collect() == expected
    assert (
        "Python" not in get_physical_plan(result_df)
        and licenses.detect_licenses(docs.limit(0)).isEmpty()
    )
