"""Tests for licence detection, covering text and notice variants that should and should not match."""

import hashlib
import textwrap

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from shelfwise.llm import queries
from shelfwise.llm.licence_texts import KNOWN_LICENCES, Licence
from shelfwise.llm.licences import scan_licences
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

LICENCE_TEXTS = {
    licence.spdx_id: licence.texts[0] for licence in KNOWN_LICENCES if licence.texts
}


def run_licence_scan(spark, texts, **options):
    return sorted(
        scan_licences(create_documents_df(spark, list(texts)), **options).collect()
    )


def collect_licences(spark, texts):
    return [row.licences for row in run_licence_scan(spark, texts)]


def test_each_known_text_matches_only_its_own_licence(spark):
    assert collect_licences(spark, LICENCE_TEXTS.values()) == [
        [spdx_id] for spdx_id in LICENCE_TEXTS
    ]


def test_matching_ignores_formatting_spelling_and_copyright_lines(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    mit_variants = [
        mit.upper(),
        " ".join(mit.split()),
        textwrap.indent(textwrap.fill(mit, 33), " * ").replace("\n", "\r\n"),
        f"MIT License\n\nCopyright (c) 2031 Made-Up Widgets\n© 2032 Someone Else\n{mit}",
        mit.replace('"AS IS"', "“as is”").replace("sublicense", "sub-licence"),
        mit.replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
        .replace("NONINF", "NON-INF"),
        mit.replace("conditions:\n", "conditions:\nCopyright 2031 Made-Up Widgets\n"),
    ]
    bulleted = bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "- ")
    bsd_variants = [f"Copyright <YEAR> <OWNER>\nAll rights reserved.\n{bulleted}"]
    expected = [["MIT"]] * len(mit_variants) + [["BSD-3-Clause"]]
    assert collect_licences(spark, mit_variants + bsd_variants) == expected


def test_custom_copyright_holder_preserves_licence_id_and_line_range(spark):
    bsd = LICENCE_TEXTS["BSD-3-Clause"].strip()
    variants = [
        bsd.replace("the copyright holder nor", "Made-Up Widgets, Inc. nor"),
        bsd.replace(
            "the copyright holder nor", "the University\n * of Nówhere\n * nor"
        ),
        bsd.replace("COPYRIGHT HOLDERS", "REGENTS").replace(
            "COPYRIGHT HOLDER", "REGENTS"
        ),
        bsd.replace("its contributors", "any contributors"),
        f"Copyright 2031 Made-Up Widgets\n\nAll rights reserved.\n{bsd}",
    ]
    altered_text = bsd.replace("BE LIABLE", "NOT EVER CLAIM TO BE UNLIABLE")
    *variant_rows, altered_row = run_licence_scan(spark, [*variants, altered_text])
    expected = [[(text.count("\n") + 1, "BSD-3-Clause")] for text in variants]
    assert [[match[1:3] for match in row.matches] for row in variant_rows] == expected
    assert altered_row.licences == []


def test_altered_or_partial_texts_do_not_match(spark):
    mit = LICENCE_TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "at some charge"),
        mit.replace("THE SOFTWARE IS", "It shall be used for good.\nTHE SOFTWARE IS"),
        mit[: mit.index("THE SOFTWARE IS")],
        mit[mit.index("THE SOFTWARE IS") :],
        "This work is not released under the MIT License.",
        "Released under the MIT License until last year.",
    ]
    assert collect_licences(spark, texts) == [[]] * len(texts)


def test_reports_line_ranges_and_most_restrictive_terms(spark):
    header = textwrap.indent(LICENCE_TEXTS["Apache-2.0"].strip(), "# ")
    text = f"# Copyright 2031 Nobody\n\n{header}\n{generate_prose(1, 30)}\nLicenced under CC BY-NC 4.0!"
    (row,) = run_licence_scan(spark, [text])
    assert (row.licences, row.terms) == (
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "non-commercial",
    )
    assert [match[:3] for match in row.matches] == [
        (3, 11, "Apache-2.0"),
        (13, 13, "CC-BY-NC-4.0"),
    ]
    assert (
        row.matches[1].digest
        == hashlib.sha256(b"licensed under cc by nc 4 0").hexdigest()
    )


def test_matches_every_valid_notice_in_long_list(spark):
    notices = [
        "Licensed under the MIT license",
        "Licensed under the MAT license",
        "x",
    ] * 5000
    (row,) = run_licence_scan(spark, ["\n".join(notices)])
    assert [match[:3] for match in row.matches] == [
        (n, n, "MIT") for n in range(1, 15_000, 3)
    ]


def test_supports_custom_licence_catalogue(spark):
    catalogue = [
        Licence("LicenseRef-Tea", "permissive", texts=("Use it, and buy me a tea.",))
    ]
    results = run_licence_scan(
        spark, ["USE IT & BUY\nME A TEA", LICENCE_TEXTS["MIT"]], known=catalogue
    )
    assert [row.licences for row in results] == [["LicenseRef-Tea"], []]


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_edge_case_rows(odd_documents):
    tagged_text = concat("text", lit("\n// SPDX-License-Identifier: GPL-3.0-or-later"))
    result_df = scan_licences(odd_documents.withColumn("text", tagged_text)).drop(
        "matches"
    )
    expected_by_is_null = {True: ([], None), False: (["GPL-3.0-or-later"], "copyleft")}
    assert_same_rows(
        result_df.collect(),
        [(i, *expected_by_is_null[text is None]) for i, text in make_edge_case_rows()],
    )


def test_handles_empty_input(no_documents):
    assert collect_tuples(scan_licences(no_documents)) == []


def test_query_detects_licences_in_sample_corpus(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            notices[n] for n in notices if n in row["text"].split("\n")
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    assert set(expected.values()) >= set(notices.values())
    result_df = queries.document_licences(spark, data_dir).select("doc_id", "licences")
    assert dict(collect_tuples(result_df)) == expected
