"""Tests for license detection. Notices quote public license texts; copyright holders are fictional."""

from tablekit.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from tablekit.llm.licenses import scan_licenses
from tests.llm.support import (
    make_corpus,
    empty_corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset, listed

BSD_GRANT = """ * Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSE = """ * 3. The name of the holder may not be used to endorse
 *    or promote products derived from this software without permission.
"""
MIT_GRANT = "Permission is hereby\ngranted, free of charge, to any person obtaining a copy of it.\n"
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
MIT_AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation,
# either version 2 of the License, or (at your option) any later version."""
CASES = [
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE, ["BSD-3-Clause"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (MIT_GRANT + MIT_NOTICE + MIT_AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + MIT_AS_IS, ["MIT-0"], "permissive"),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"], "copyleft"),
    ("Distributed under the AGPLv3", ["AGPL-3.0-only"], "copyleft"),
    ("no full stop\nReleased under the MIT Licence. " * 2, ["MIT"], "permissive"),
    (
        "Licensed under CC BY-NC 4.0. License: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "A Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        f"{text(random_words(1, 40_000))} under the Apache License, v2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("All rights reserved.", ["LicenseRef-all-rights-reserved"], "proprietary"),
    (
        "This work is dedicated to the public domain.",
        ["LicenseRef-public-domain"],
        "public-domain",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Apache License, Version 2.5.", [], "unknown"),
    ("Er kam mit dem eggplant 0cc0f.", [], "none"),
]


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_df = scan_licenses(
        make_corpus(spark, [notice for notice, *_ in CASES])
    ).orderBy("doc_id")
    assert listed(scanned_df.select("licenses", "license_category")) == listed(
        case[1:] for case in CASES
    )


def test_rules_reference_only_known_sentence_patterns():
    assert {
        step.rstrip("?") for rule in RULES for step in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"house": "house license"}
    rules = [LicenseRule("House", "restricted", "house")]
    scanned_df = scan_licenses(
        make_corpus(spark, ["No warranty! Our house licence."]), patterns, rules
    )
    assert listed(scanned_df.drop("text")) == [
        (0, ("House",), "restricted", ("unknown", "house"))
    ]


def test_handles_edge_cases_and_empty_input(spark):
    scanned_df = scan_licenses(edge_case_corpus(spark))
    result_df = scanned_df.select("doc_id", "licenses", "license_category", "sequence")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [], "none", "theirs") for doc_id, _ in edge_case_rows()
    )
    assert listed(scan_licenses(empty_corpus(spark))) == []
