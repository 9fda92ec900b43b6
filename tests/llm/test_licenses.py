from tests.helpers import to_dicts, generated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tillbook.llm.licenses import scan_licenses
from tillbook.sources.tables import read_table

# Synthetic test notices based on each license's standard wording.
BSD = """/* Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither name may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
NOTICE = "The above copyright notice and this permission notice shall be included in all copies."

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (f"{PERMISSION}\n\n{NOTICE}", ["MIT"], "permissive"),
    (f"{NOTICE} {PERMISSION}", [], "none"),
    (f"{PERMISSION} But you owe us a fee. {NOTICE}", [], "none"),
    (
        "# LICENCED  under the\n# Apache Licence, Version 2.0 (it);",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under the GNU Lesser General Public License v2.1",
        ["LGPL-2.1"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: GPL-2.0\nReleased under MIT",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Licensed under CC BY 4.0.", ["CC-BY"], "permissive"),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"], "restricted"),
    (
        f"{prose(30_000, 0)}\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "It is not licensed under the MIT License. I like the Apache License 2.0.",
        [],
        "none",
    ),
    ("Released under the mitigating circumstances of a driving license.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_identifies_licenses_by_sentences_and_their_order(spark):
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for text, *_ in CASES]))
    )
    assert [(row["licenses"], row["license_family"]) for row in actual] == [
        c[1:] for c in CASES
    ]
    assert actual[3]["license_sentences"] == ["mit-notice", "mit-permission"]


def test_detects_all_license_lines_in_generated_documents(spark):
    license_by_line = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    scanned = scan_licenses(read_table(spark, generated("sf0.01"), "documents"))
    assert not uses_python_udf(scanned)
    for row in to_dicts(scanned):
        assert row["licenses"] == [
            name for line, name in license_by_line.items() if line in row["text"]
        ]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, "Released under the MIT License.")] * 2
    docs = with_conflicting_columns(table(spark, rows), "licenses", "license_sentences")
    assert [row["licenses"] for row in to_dicts(scan_licenses(docs))] == [["MIT"]] * 2
    assert scan_licenses(docs.limit(0)).isEmpty()
