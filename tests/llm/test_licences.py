"""Positive and negative tests for licence detection. Copyright holders and projects are fictional."""

from reelrank.llm.licence_terms import RULES, SENTENCE_PATTERNS
from reelrank.llm.licences import scan_licences
from tests.llm.support import make_documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_physical_plan

BSD_OPENING = """
 * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
"""
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above notice.\n"
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor those of its contributors may be
 *    used to endorse or promote products derived from this software."""
MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)

NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either version 2.1 of the License,\n"
    "or (at your option) any later version.": (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    BSD_OPENING
    + BSD_BINARY: (["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"], "permissive"),
    BSD_OPENING
    + BSD_BINARY
    + BSD_ENDORSEMENT: (
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        "permissive",
    ),
    BSD_OPENING
    + "The software may not be sold.\n"
    + BSD_BINARY: (
        ["LicenseRef-All-Rights-Reserved"],
        "rights_reserved",
    ),
    MIT_PERMISSION
    + "The above copyright notice and this permission notice shall be included.": (
        ["MIT"],
        "permissive",
    ),
    MIT_PERMISSION + 'THE SOFTWARE IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    "This is not released under the MIT License.": ([], "unknown"),
    "An essay that compares the MIT License with others.": ([], "unknown"),
    "They studied under a professor at MIT.": ([], "none"),
    f"{generate_text(1, 200_000)} All rights reserved": (
        ["LicenseRef-All-Rights-Reserved"],
        "rights_reserved",
    ),
}


def test_classifies_licence_notices(spark):
    result = scan_licences(make_documents(spark, list(enumerate(NOTICES))))
    actual = [(sorted(row.licences), row.category) for row in sorted(result.collect())]
    assert actual == list(NOTICES.values())
    assert "Exchange" not in get_physical_plan(result)


def test_detects_no_licences_in_edge_case_rows(spark):
    rows = [*make_edge_case_rows(1), *[(None, "text")] * 2]
    result = scan_licences(make_documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "category", "n_unknown"),
        [(n, "none", 0) for n, _ in rows],
    )
    assert scan_licences(make_documents(spark, [])).count() == 0


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for _, pattern_names in RULES for name in pattern_names
    } <= SENTENCE_PATTERNS.keys()
