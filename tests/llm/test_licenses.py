import pyarrow as pa
import pytest

from almoner.llm.licenses import fit_licenses, scan_licenses
from almoner.llm.queries import document_licenses, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)
from tests.support import index_by_key

# Synthetic license notices, worded differently from the training examples.
LICENSE_NOTICES = {
    "Our widgets are provided under the MIT license; see the COPYING file.": "MIT",
    "// Copyright 2031 Example Ltd. All rights reserved. Use is governed by a BSD-style license.": "BSD",
    "Photos on this page are licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license": "CC-BY-NC",
    "The dataset is made available under CC BY 4.0.": "CC-BY",
    "The library is free software under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "Everything here is released under the GNU Affero General Public License.": "AGPL",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
}
NON_LICENSE_TEXTS = (
    "A fishing license costs ten dollars.",
    "The general public was not admitted.",
    "This software is licensed under the Frobnicator License.",
    "MIT students built an Apache helicopter model.",
)


@pytest.fixture(scope="module")
def model(spark, tiny):
    return fit_licenses(read_table(spark, tiny, "documents"))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]
    rows_by_id = index_by_key(
        scan_licenses(documents(spark, enumerate(texts)), model), "doc_id"
    )
    assert {text: rows_by_id[i].licenses for i, text in enumerate(texts)} == {
        text: [LICENSE_NOTICES[text]] if text in LICENSE_NOTICES else []
        for text in texts
    }


def test_classifies_prose_as_unknown_with_high_probability(spark, small, model):
    lines = [
        line
        for row in read_table(spark, small, "documents").take(300)
        for line in row.text.split("\n")
    ]
    prose_lines = [
        line
        for line in lines
        if "licens" not in line.lower() and "rights" not in line.lower()
    ]
    probabilities = model.probabilities(pa.array(prose_lines))
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities[:, 0].mean() > 0.97


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    fragment = "Permission is hereby granted, free of charge, to any person"
    (row,) = scan_licenses(documents(spark, [(1, fragment)]), model).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]
    assert row.licenses == []


def test_scans_every_paragraph_of_every_row(spark, model):
    long_text = "\n".join(
        [
            *(generate_text(i, 12) for i in range(9_000)),
            "All rights reserved.",
            "Released under the MIT License",
        ]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (7, long_text),
        (7, long_text),
    ]
    result_df = scan_licenses(documents(spark, rows), model).selectExpr(
        "doc_id", "n_paragraphs", "findings.paragraph"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (
            doc_id,
            (text or "").count("\n") + 1,
            [9_000, 9_001] if text == long_text else [],
        )
        for doc_id, text in rows
    )


def test_document_licenses_detects_notices_in_corpus(spark, small):
    family_by_phrase = {
        "Apache License": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU General Public License": "GPL",
    }
    family_by_phrase |= {"MIT License": "MIT", "All rights reserved": "proprietary"}
    rows_by_id = index_by_key(document_licenses(spark, small), "doc_id")
    for row in read_table(spark, small, "documents").collect():
        expected = ",".join(
            family for phrase, family in family_by_phrase.items() if phrase in row.text
        )
        assert rows_by_id[row.doc_id].licenses == (expected or "unknown")


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    assert scan_licenses(docs, fit_licenses(docs)).isEmpty()
