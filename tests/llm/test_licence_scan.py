"""Test the licence classifier on synthetic notices outside its templates, and check its scores against NumPy."""

import re
from itertools import pairwise

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.licence_scan import scan, train
from tests.comparison import sort_rows, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_sample_rows

NOTICES = {
    "Widget is available under the MIT licence.": "MIT",
    "# Copyright 2011 Acme. All rights reserved. Licensed under the Apache License,\n# Version 2.0": "Apache",
    "Our code is distributed under the BSD 3-clause license": "BSD",
    "This package is licensed under the ISC license; enjoy.": "ISC",
    "You may share it under the GNU General Public License, version 2.": "GPL",
    "The bindings are provided under the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "These files are subject to the terms of the Mozilla Public License, v. 2.0": "MPL",
    "Photo licensed under CC BY 4.0": "CC-BY",
    "User contributions licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "The dataset is shared under CC BY-NC 4.0": "CC-BY-NC",
    "Article licensed under CC BY-ND 4.0, thanks": "CC-BY-ND",
    "The font has been dedicated to the public domain.": "public-domain",
    "© 1999 Acme Corp. ALL RIGHTS RESERVED": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He studied at MIT and lost his license.",
    "An Apache helicopter flew over.",
    "We reserved all the rooms.",
]
CONFIRMED_FAMILIES_SQL = "filter(findings, finding -> finding.confirmed).family"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{prose(n)}\nAll rights reserved." if n % 20 == 0 else prose(n))
        for n in range(100, 600)
    ]
    return train(documents(spark, rows + EDGE_CASE_ROWS))


def test_detects_reworded_notices_without_false_positives(spark, model):
    cases = [(text, [family]) for text, family in NOTICES.items()] + [
        (text, []) for text in NON_LICENCE_TEXTS
    ]
    cases += [
        (f"{prose(1, 400, 400)} {text} {prose(2)}", families)
        for text, families in cases
    ]
    result_df = scan(documents(spark, enumerate(text for text, _ in cases)), model)
    assert dict(collect_rows(result_df, "doc_id", CONFIRMED_FAMILIES_SQL)) == dict(
        enumerate(families for _, families in cases)
    )


def test_classifies_every_paragraph_of_long_document_independently(spark, model):
    text = f"Licensed under the\r\nMIT License.\r\n{prose(1, 30_000)}\n \nSPDX-License-Identifier: MPL-2.0"
    result_df = scan(documents(spark, [(1, text)]), model)
    assert collect_rows(
        result_df, "n_paragraphs", "findings.paragraph", CONFIRMED_FAMILIES_SQL
    ) == [(2002, [0, 2001], ["MIT", "MPL"])]


def test_licence_fragment_is_predicted_by_softmax_but_not_confirmed(spark, model):
    words = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    ngrams = {*words, *map(" ".join, pairwise(words))}
    logits = np.sum(
        [
            model.intercepts,
            *(model.weights[model.grams.index(ngram)] for ngram in ngrams),
        ],
        axis=0,
    )
    exp_logits = np.exp(
        logits / model.temperature + model.unknown_shift * (np.arange(len(logits)) == 0)
    )
    [([finding],)] = collect_rows(
        scan(documents(spark, [(1, " ".join(words))]), model), "findings"
    )
    assert (finding["family"], finding["confirmed"]) == ("MIT", False)
    assert finding["probability"] == pytest.approx(exp_logits.max() / exp_logits.sum())


def test_edge_case_rows_have_no_findings(spark, model):
    result_df = scan(documents(spark, EDGE_CASE_ROWS), model)
    assert collect_rows(result_df, "doc_id", "findings") == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_scans_sample_without_udfs_or_shuffles(spark, sample):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                family
                for family, keyword in keywords.items()
                if re.search(rf"\b{keyword}\b", text)
            ),
        )
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    report_df = queries.licence_families(spark, sample)
    assert collect_rows(report_df, "doc_id", "families") == sort_rows(expected)
    assert not any(
        node in get_query_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange", "from_json")
    )
