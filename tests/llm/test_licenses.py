"""Tests for license detection. All works and copyright holders are fictional."""

import random
import re

import pytest

from cuadre.llm.license_rules import RULES, SENTENCES, UNKNOWN_TERMS, LicenseRules
from cuadre.llm.licenses import ALL_RIGHTS_RESERVED, document_licenses, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import rows_of

MIT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, to deal in the Software without restriction:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# {0} Redistributions of source code must retain the above copyright notice.
# {0} Redistributions in binary form must reproduce the above copyright notice.
# {1}
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"."""
ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must say so."
)
ENDORSEMENT_CLAUSE = (
    "No name may be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)
GNU = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU {}General Public License as published by
// the Free Software Foundation, either version {} of the License, or
// (at your option) any later version."""
# Long licenses are abridged to the sentences relevant to these tests.
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Everyone is permitted to copy and distribute verbatim copies of this license document.
You have permission to link or combine any covered work with a work licensed under
version 3 of the GNU Affero General Public License.

{GNU.format("", 3)}"""
APACHE_CLAUSES = (
    '"License" shall mean the terms and conditions for use, reproduction, and distribution.',
    '"Licensor" shall mean the copyright owner.',
    "A Contributor grants a no-charge, royalty-free, irrevocable copyright license to reproduce.",
    "It grants an irrevocable (except as stated in this section) patent license to make the Work.",
)
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS"."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable. Permission is granted to anyone to use this software for any
purpose, including commercial applications."""

CASES = {
    GPL_TEXT: (["GPL-3.0"], "copyleft"),
    f"Licensed under GPLv3+.\n\n{GPL_TEXT}": (["GPL-3.0-or-later"], "copyleft"),
    f"{GPL_TEXT} The icons are released under the MIT License.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    " ".join(APACHE_CLAUSES): (["Apache-2.0"], "permissive"),
    " ".join(reversed(APACHE_CLAUSES)): ([], "unknown"),
    ISC.format(", provided that this notice appears in all copies"): (
        ["ISC"],
        "permissive",
    ),
    ISC.format(""): (["0BSD"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Released under version 2.1 of the GNU LGPL.": (["LGPL-2.1-only"], "weak_copyleft"),
    "Licensed under the Apache License. License: Apache 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "You may combine it with other software that is released under the GPL.": (
        [],
        "unknown",
    ),
    "All rights reserved.\n"
    + BSD.format("1.", "Redistribution is for schools."): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    BSD.format("1.", ""): (["BSD-2-Clause"], "permissive"),
    BSD.format("*", ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format("1.", f"{ADVERTISING_CLAUSE} {ENDORSEMENT_CLAUSE}"): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    BSD.format("1.", "Redistribution for money is forbidden."): ([], "unknown"),
    BSD.format("1.", f"{ENDORSEMENT_CLAUSE} Redistribution for money is forbidden."): (
        [],
        "unknown",
    ),
    BSD.format("1.", f"{ENDORSEMENT_CLAUSE} {ADVERTISING_CLAUSE}"): ([], "unknown"),
    GNU.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    GNU.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    "Licensed under the GNU General Public License, version 2.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "Distributed under GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT license.": (
        ["MIT"],
        "permissive",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "License: 3-clause BSD": (["BSD-3-Clause"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "noncommercial",
    ),
    "Code is available under CC0. Text is published under CC BY-SA 3.0.": (
        ["CC0-1.0", "CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This work is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "© 2021 Example Ltd. All rights\nreserved.": ([ALL_RIGHTS_RESERVED], "proprietary"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "They studied at MIT and lost their driving licence.": ([], "unknown"),
    MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good. It IS"): (
        [],
        "unknown",
    ),
    MIT.replace("without restriction", "except for gain"): (
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    f"{MIT}\nRedistribution for money is forbidden.": (
        ["MIT", UNKNOWN_TERMS],
        "unknown",
    ),
    BSD.format("1.", "Commercial use of this software is prohibited."): ([], "unknown"),
    BSD.format("1.", "Ask the authors first."): ([], "unknown"),
    "Licensed under the Apache License, Version 2.0 with the Commons Clause": (
        [UNKNOWN_TERMS, "Apache-2.0"],
        "unknown",
    ),
    "SPDX-License-Identifier: MIT AND SSPL-1.0\nimport os": (
        ["MIT", UNKNOWN_TERMS],
        "unknown",
    ),
    "SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception)": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Released under the MIT license and kept up by Kim.": (["MIT"], "permissive"),
    "Licensed under a proprietary agreement, not the MIT License": ([], "unknown"),
    "License: nur mit Genehmigung": ([], "unknown"),
    "License: mit Genehmigung": ([], "unknown"),
    (" A licensee agrees. And so on. " * 5000).join(APACHE_CLAUSES): (
        ["Apache-2.0"],
        "permissive",
    ),
    "Er kommt mit der Bahn. A reliable Apache helicopter.": ([], "none"),
}
SAMPLE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(documents(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def test_lists_matched_sentences_in_order(scanned):
    assert scanned[MIT].license_sentences == [
        "RESERVED",
        "MIT_PERMISSION",
        "MIT_NOTICE",
        "AS_IS",
    ]


def test_scan_matches_reference_on_mutated_licenses(spark):
    permission, source, binary, as_is = clauses = (
        "Redistribution and use in source and binary forms, with or without changes, are allowed.",
        "Redistributions of source code must retain the above copyright notice.",
        "Redistributions in binary form must reproduce the above copyright notice.",
        "It is provided as is.",
    )
    templates = {
        "BSD-2-Clause": clauses,
        "BSD-3-Clause": (permission, source, binary, ENDORSEMENT_CLAUSE, as_is),
        "BSD-4-Clause": (
            permission,
            source,
            binary,
            ADVERTISING_CLAUSE,
            ENDORSEMENT_CLAUSE,
            as_is,
        ),
    }
    extra_sentences = [
        *templates["BSD-4-Clause"],
        "Be kind.",
        "No warranty holds on Sundays.",
    ]
    rng, texts, expected = random.Random(0), [], []
    for _ in range(300):
        sentences = [
            clause
            for name in rng.choices([*templates], k=2)
            for clause in templates[name]
        ]
        for _ in range(rng.randint(0, 3)):
            removed = (
                sentences.pop(rng.randrange(len(sentences)))
                if rng.random() < 0.6
                else None
            )
            if rng.random() < 0.7:
                sentences.insert(
                    rng.randint(0, len(sentences)),
                    removed or rng.choice(extra_sentences),
                )
        suffixes = [tuple(sentences[start:]) for start in range(len(sentences))]
        matches = (
            name
            for suffix in suffixes
            for name, template in templates.items()
            if suffix[: len(template)] == template
        )
        texts.append(" ".join(sentences))
        expected.append(list(dict.fromkeys(matches)))
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert rows_of(result_df, "doc_id", "licenses") == list(enumerate(expected))


def test_supports_custom_license_rules(spark):
    rules = LicenseRules(
        sentences={"TEA": "permission is granted for a cup of tea", **SENTENCES},
        rules=(("LicenseRef-Tea", "COPYRIGHT TEA"), *RULES),
    )
    df = documents(
        spark, [(1, "Copyright 2020 Kim. Permission is granted for a cup of tea!")]
    )
    assert rows_of(scan_licenses(df, rules), "licenses") == [(["LicenseRef-Tea"],)]


def test_sample_licenses_match_substring_search_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    result_df = document_licenses(spark, sample_folder)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result_df))
    texts = rows_of(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    )
    assert rows_of(result_df, "doc_id", "licenses") == [
        (doc_id, [name for notice, name in SAMPLE_NOTICES.items() if notice in text])
        for doc_id, text in texts
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    trailing_notice_row = (
        30,
        EDGE_CASE_ROWS[8][1] + "\nReleased under the MIT License.",
    )
    rows = [
        *EDGE_CASE_ROWS,
        trailing_notice_row,
        (31, "\n" * 50_000 + "*" * 50_000 + " " * 50_000 + "." * 50_000),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "licenses")
    )
    actual = rows_of(result_df, "license_category", "licenses")
    assert actual == [("none", [])] * (len(rows) - 1) + [("permissive", ["MIT"])]
    assert scan_licenses(documents(spark, [])).isEmpty()
