"""Test licence detection on hand-labelled notices."""

from paysieve.llm import queries
from paysieve.llm.licence_catalogue import CATEGORIES, RULES, SENTENCE_PATTERNS
from paysieve.llm.licences import scan_licences
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    edge_case_documents,
    prose,
    read_sample_rows,
)
from tests.support import index_by_key

# The clauses of the BSD licences, shortened and wrapped as in a source file's header.
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Acme Inc. nor of others may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
COPYRIGHT_HEADER = "/* Copyright (c) 2020 Acme. All rights reserved.\n"

# Shortened versions of the grant shared by the ISC and 0BSD licences and of the zlib licence clauses.
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is"
WARRANTY_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
ZLIB_NOTICE = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, subject to the following restrictions:

1. The origin of this software must not be misrepresented. An acknowledgment would be appreciated.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as the original.
"""

NOTICE_CASES = {
    f"{ISC_GRANT} hereby granted, provided that this notice appears in all copies.\n{WARRANTY_DISCLAIMER}": (
        ["ISC"],
        "permissive",
    ),
    f"{ISC_GRANT} hereby granted.\n{WARRANTY_DISCLAIMER}": (["0BSD"], "permissive"),
    f"{ISC_GRANT} hereby granted to our customers only.\n{WARRANTY_DISCLAIMER}": (
        [],
        "unknown",
    ),
    ZLIB_NOTICE: (["Zlib"], "permissive"),
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software:\n\n"
    "The copyright notices in the Software and this entire statement must be included.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "You can modify it under the terms of the GNU General Public License as published by\nthe Free Software Foundation;"
    " either version 2 of the License, or\n(at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: LGPL-3.0-or-later": (["LGPL-3.0-or-later"], "copyleft"),
    "# SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0"], "copyleft"),
    "Text under the GNU Free Documentation License. Maps under the Open Database Licence.": (
        ["GFDL", "ODbL"],
        "copyleft",
    ),
    "Made available under the terms of the Eclipse Public License v2.0.": (
        ["EPL-2.0"],
        "copyleft",
    ),
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "One remark.\n"
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "One remark. And another.\n"
    + BSD_BINARY_CLAUSE: ([], "unknown"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "Redistribution for profit is forbidden.\n"
    + BSD_BINARY_CLAUSE: ([], "unknown"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ([], "unknown"),
    COPYRIGHT_HEADER: (["All-Rights-Reserved"], "proprietary"),
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software:\n#\n"
    "# The above copyright notice and this permission notice shall be included.": (
        ["MIT"],
        "permissive",
    ),
    "You can redistribute it under the terms of the GNU Lesser General Public\nLicense as published by the Free "
    "Software Foundation; either version 2.1 of the License.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE\nLicensed under GPLv3.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        ["CC-BY-NC-SA"],
        "noncommercial",
    ),
    f"{prose('long', 50_000)}\nLicensed under CC BY 4.0.": (["CC-BY"], "permissive"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Sie kam mit dem Apache.": ([], "none"),
}


def test_detects_licences_in_notices(spark):
    actual = (
        scan_licences(create_corpus_df(spark, make_documents(NOTICE_CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licences, row.category) for row in actual] == list(
        NOTICE_CASES.values()
    )
    bsd_2_clause_row = actual[
        list(NOTICE_CASES).index(
            COPYRIGHT_HEADER + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE
        )
    ]
    assert bsd_2_clause_row.sentences == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_detects_licences_in_sample_corpus(spark, sample_dir):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT L",
    }
    keywords["All-Rights-Reserved"] = "All rights"
    actual = index_by_key(queries.declared_licences(spark, sample_dir), "doc_id")
    for row in read_sample_rows(sample_dir):
        assert actual[row["doc_id"]]["licences"] == ",".join(
            name for name, keyword in keywords.items() if keyword in row["text"]
        )


def test_handles_edge_case_documents_and_empty_input(spark):
    actual = (
        scan_licences(create_corpus_df(spark, edge_case_documents()))
        .drop("doc_id")
        .collect()
    )
    assert actual == [([], [], "none")] * len(edge_case_documents())
    assert scan_licences(create_corpus_df(spark, [])).collect() == []


def test_rules_reference_only_known_sentences_and_categories():
    assert all(
        set(rule.sentences) <= SENTENCE_PATTERNS.keys() and rule.category in CATEGORIES
        for rule in RULES
    )
