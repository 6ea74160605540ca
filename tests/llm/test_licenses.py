"""Test license detection from sentence sequences. The notices quote public licenses with fictional copyright holders."""

from re import _parser

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_physical_plan, collect_sorted_rows
from weirwatch.llm.license_rules import SENTENCE_PATTERNS
from weirwatch.llm.licenses import scan_licenses
from weirwatch.llm.queries import license_findings

RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_OPENING = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSE = """ * 3. Neither the name of Example nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation; either version 2.1 of the License, or
# (at your option) any later version."""

CASES = [
    (
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_OPENING + BSD_BINARY + BSD_SOURCE, ["BSD"], "permissive"),
    (
        BSD_OPENING + BSD_SOURCE + BSD_BINARY + "Now for some prose. " + BSD_ENDORSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    (GPL_HEADER, ["LGPL-2.1-or-later"], "weak-copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0. If not",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], "permissive"),
    ("Released under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    ("DISTRIBUTED UNDER THE\r\nMIT LICENCE", ["MIT"], "permissive"),
    ("Released under the MIT License\n3 apples", ["MIT"], "permissive"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Shared under CC BY-NC-ND 3.0. Code is available under the ISC license",
        ["CC-BY-NC-ND-3.0", "ISC"],
        "restricted",
    ),
    ("This work is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Use of this file is governed by the GNU GPL v3.", ["GPL-3.0-only"], "copyleft"),
    (
        "Released under GPLv2. Or, at your option, any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Released under GPLv3. It needs Python 3.8 or later.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Sooner or later it will rain.", [], "none"),
    ("© 2021 Example. All rights reserved.", [RESERVED], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("She lost her driving licence.", [], "unknown"),
    ("They studied at MIT under an Apache helicopter pilot.", [], "none"),
    (
        f"{generate_text(1, 200_000)}{'.' * 50_000}{chr(10) * 50_000}Released under CC0 1.0.",
        ["CC0-1.0"],
        "public-domain",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def findings(spark):
    findings_df = scan_licenses(documents(spark, [text for text, *_ in CASES]))
    return collect_sorted_rows(
        findings_df, "doc_id", "licenses", "category", "sentence_ids"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_and_category(findings, number):
    assert findings[number][1:3] == CASES[number][1:]


def test_sentence_ids_are_in_document_order(findings):
    expected = "COPYRIGHT RIGHTS_RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY OTHER BSD_NO_ENDORSEMENT"
    assert findings[3][3] == expected.split()


def generate_pattern_examples(parsed_pattern) -> list[str]:
    """Generate strings that together cover every alternative and optional element of a parsed regex."""
    parts = [[""]]
    for opcode, value in parsed_pattern:
        if opcode.name == "LITERAL":
            parts.append([chr(value)])
        elif opcode.name in ("IN", "ANY"):
            parts.append(["2"])
        elif opcode.name == "BRANCH":
            parts.append(
                [
                    text
                    for branch in value[1]
                    for text in generate_pattern_examples(branch)
                ]
            )
        elif opcode.name == "SUBPATTERN":
            parts.append(generate_pattern_examples(value[-1]))
        elif opcode.name == "MAX_REPEAT":
            parts.append(
                [
                    text * repeats
                    for repeats in (value[0], value[0] or 1)
                    for text in generate_pattern_examples(value[-1])
                ]
            )
        else:
            assert opcode.name in ("AT", "ASSERT_NOT")
    defaults = [choices[0] for choices in parts]
    variants = (
        [*defaults[:idx], choice, *defaults[idx + 1 :]]
        for idx, choices in enumerate(parts)
        for choice in choices
    )
    return list(dict.fromkeys(map("".join, variants)))


def test_cue_prefilter_keeps_all_sentence_pattern_variants(spark):
    examples = [
        (name, text)
        for name, pattern in SENTENCE_PATTERNS.items()
        for text in generate_pattern_examples(_parser.parse(pattern))
    ]
    docs = documents(spark, [text for _, text in examples])
    columns = "doc_id", "sentence_ids", "licenses", "category"
    unfiltered = collect_sorted_rows(scan_licenses(docs, cues=[""]), *columns)
    for (name, text), (_, sentence_ids, *_) in zip(examples, unfiltered, strict=True):
        assert any(sentence_id.startswith(name) for sentence_id in sentence_ids), text
    assert collect_sorted_rows(scan_licenses(docs), *columns) == unfiltered


def test_detects_all_sample_corpus_notices_without_python_udfs(
    spark, sample_dir, sample_texts
):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": RESERVED,
        "under the MIT License": "MIT",
    }
    expected = [
        (doc_id, [name for phrase, name in notices.items() if phrase in text])
        for doc_id, text in sample_texts.items()
    ]
    findings_df = license_findings(spark, sample_dir)
    assert collect_sorted_rows(findings_df, "doc_id", "licenses") == expected
    assert "Python" not in get_physical_plan(findings_df)
