import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.license_notices import labelled_paragraphs
from starloom.llm.licenses import fit_license_model, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    read_parquet_rows,
)
from tests.support import get_executed_plan, create_dataframe

# License notices that appear in the sample tables.
SAMPLE_LINES = {
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Released under the MIT License.": "mit",
    "All rights reserved.": "proprietary",
}
# Synthetic paragraphs with wording that is not in the training data.
HELD_OUT_LINES = {
    "# You can copy this tool as the MIT license allows": "mit",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "Our photos are shared under CC BY-SA 3.0 unless noted": "cc-by-sa",
    "Figure 2 (CC BY 4.0)": "cc-by",
    "Comes with the GNU Lesser General Public License v2.1": "lgpl",
    "© 1999 Somebody & Sons. ALL RIGHTS RESERVED": "proprietary",
    "Copyright 2009 Us. All rights reserved. Provided under a BSD-style license.": "bsd",
    "The pub lost its license after the general public complained.": "unknown",
    "An Apache helicopter flew over MIT.": "unknown",
    "Licensed under the Imaginary Widget License.": "unknown",
}
# Synthetic headers with multiline notices or dual licensing.
HEADERS = {
    "/*\n * Permission is hereby granted, free of\n * charge, to any person obtaining a copy of\n"
    " * this software and associated documentation\n * files, to deal in it\n */": [
        "mit"
    ],
    "# This program is free software: you can redistribute it and/or modify\r\n# it under the"
    " terms of the GNU General\r\n# Public License as published by the Foundation": [
        "gpl"
    ],
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of"
    " the GNU Lesser General Public\nLicense as published by the Free Software"
    " Foundation": ["lgpl"],
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions\nare met:": ["bsd"],
    "Licensed under a Creative Commons\nAttribution-NonCommercial 4.0 License.": [
        "cc-by-nc"
    ],
    "Licensed under a Creative Commons Attribution\nShareAlike 4.0 License.": [
        "cc-by-sa"
    ],
    "Under the MIT License or the Apache License, Version 2.0, at your option.": [
        "apache",
        "mit",
    ],
    "Code is released under the BSD License, and text under CC BY-SA 4.0.": [
        "bsd",
        "cc-by-sa",
    ],
    "She studied at MIT\n\nLicense plates are sold here": [],
}


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_query_finds_all_notices_without_python_udfs(spark, corpus_tables):
    result = queries.license_scan(spark, corpus_tables)
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(corpus_tables)}
    families_by_id = {
        row.doc_id: [notice.family for notice in row.notices]
        for row in result.collect()
    }
    assert families_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert {family for line, family in SAMPLE_LINES.items() if line in text} <= set(
            families_by_id[doc_id]
        )
        assert (
            not families_by_id[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "RDD")
    )


def test_classifies_unseen_wording(spark, model):
    rows = collect_sorted(
        scan_licenses(make_documents(spark, list(HELD_OUT_LINES)), model)
    )
    assert dict(zip(HELD_OUT_LINES, (row.license for row in rows))) == HELD_OUT_LINES


def test_detects_multiline_notices_and_dual_licenses(spark, model):
    rows = collect_sorted(scan_licenses(make_documents(spark, list(HEADERS)), model))
    assert (
        dict(zip(HEADERS, ([notice.family for notice in row.notices] for row in rows)))
        == HEADERS
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    texts, families = zip(*labelled_paragraphs(40, seed=1))
    labelled_rows = list(
        zip(
            collect_sorted(scan_licenses(make_documents(spark, texts), model)), families
        )
    )
    assert sum(row.license == family for row, family in labelled_rows) >= 0.97 * len(
        labelled_rows
    )
    residuals = [
        row.probability - (row.license == family)
        for row, family in labelled_rows
        if row.probability
    ]
    assert abs(sum(residuals) / len(residuals)) < 0.03


def test_handles_edge_case_rows(spark, model):
    repeated_notice_text = (
        f"{'filler ' * 50_000}\nReleased under the MIT License.\n\nMIT License"
    )
    texts = [*EDGE_CASE_TEXTS, repeated_notice_text, repeated_notice_text]
    docs = make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    docs = docs.withColumn("words", F.lit(1))
    rows_by_id = {row.doc_id: row for row in scan_licenses(docs, model).collect()}
    assert [notice[:3] for notice in rows_by_id.pop(None).notices] == [("mit", 1, 2)]
    assert [row[1:] for row in rows_by_id.values()] == [("unknown", None, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licenses(docs.limit(0), model).count() == 0


def test_learns_custom_license_family_from_labelled_rows(spark):
    # A fictional license.
    examples = [
        (f"Item {n} is under the Teapot Charter.", "teapot") for n in range(200)
    ]
    labelled = create_dataframe(
        spark, "text string, family string", [*examples, (None, "teapot")]
    )
    model = fit_license_model(
        labelled, [("Teapot Charter", "teapot")], max_examples=100
    )
    result = scan_licenses(make_documents(spark, ["Under the Teapot Charter"]), model)
    assert result.first().license == "teapot"
