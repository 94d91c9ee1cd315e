import hashlib
import textwrap

from pyspark.sql import functions as F

from tests.llm.texts import DOCS_SCHEMA, random_text
from tests.support import assert_rows_equal, connect_duckdb
from tidestar.llm import jobs
from tidestar.llm.licence_texts import ALL_RIGHTS_RESERVED, MIT
from tidestar.llm.licences import read_licence_texts, scan_licences

# The copyright holders in these test texts are fictitious.
REFORMATTED_MIT = "\r\n".join(
    f" * {line}"
    for line in [
        "THE MIT LICENCE (MIT)",
        "Copyright (c) 2031 Nobody In Particular",
        "© 2032 Somebody Else",
        *textwrap.wrap(
            MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), 37
        ),
    ]
)
GNU_HEADER = """# Copyright 2031 Nobody In Particular
#
# This program is free software; you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version.

print("hello")"""


def test_detects_reformatted_licences_but_not_altered_terms(frame):
    multi_licence_text = "All rights reserved\nReleased under the ISC licence!\nSPDX-License-Identifier: MIT"
    cases = [
        (REFORMATTED_MIT, "MIT", "text"),
        (MIT.replace("free of charge", "for a fee"), None, None),
        (GNU_HEADER, "GPL-2.0-or-later", "paragraph"),
        (
            f"{random_text(100_000, 1)}\nLicensed under CC BY-SA 4.0",
            "CC-BY-SA-4.0",
            "line",
        ),
        ("This work is not licensed under the MIT License.", None, None),
        (multi_licence_text, "ISC", "line"),
        *(
            (text, None, None)
            for text in ("Copyright 2031 Nobody In Particular", "...", "", None)
        ),
    ]
    actual = scan_licences(
        frame(DOCS_SCHEMA, *((doc_id, case[0]) for doc_id, case in enumerate(cases)))
    )
    actual = sorted(actual.collect())
    assert [(row.licence, row.scope) for row in actual] == [case[1:] for case in cases]
    assert (
        actual[5].licences == ["ISC", ALL_RIGHTS_RESERVED, "MIT"]
        and actual[-1].licences == []
    )


def test_loads_licences_from_files_and_reports_edge_case_rows_once(
    spark, frame, tmp_path
):
    (tmp_path / "Own-1.0.txt").write_text(
        "Copyright <year> <owner>\n\n1. Share.\n2. Be kind."
    )
    (tmp_path / "Blank.txt").write_text("---")
    known_licences = read_licence_texts(spark, str(tmp_path))
    docs_df = frame(
        DOCS_SCHEMA, *[(1, "* share\n* be kind")] * 2, (1, "Other"), (None, "")
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(0) for name in ("licence", "digest", "lines", "scope")}
    )

    def sha256_hex(normalised_text):
        return hashlib.sha256(normalised_text).hexdigest()

    expected = [
        (1, sha256_hex(b"sharebekind"), "Own-1.0", "text"),
        (1, sha256_hex(b"other"), None, None),
        (None, sha256_hex(b""), None, None),
    ]
    assert_rows_equal(scan_licences(docs_df, known_licences).drop("licences"), expected)
    assert_rows_equal(scan_licences(frame(DOCS_SCHEMA), known_licences), [])


def test_job_detects_all_notices_in_supplied_documents(spark, data_root):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    docs = (
        connect_duckdb(data_root / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = {
        doc_id: [
            licence for notice, licence in notices.items() if notice in text.split("\n")
        ]
        for doc_id, text in docs
    }
    actual = jobs.document_licences(spark, str(data_root / "sf0.01")).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.licences for row in actual} == expected
    )
