"""Tests for the license scan on paragraphs outside its training set. All documents are synthetic."""

import textwrap

import pytest

from tallyvault.llm import licenses
from tests.build import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, documents, generate_text

LICENSE_NOTICES = [
    ("This project is released under the MIT license, see the file COPYING.", "MIT"),
    ("// LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the 'License');", "Apache"),
    (
        "Copyright 2020 Jo Example. All rights reserved. Licensed under the BSD 3-Clause License.",
        "BSD",
    ),
    (
        "The program is distributed under the terms of the GNU General Public License version 2",
        "GPL",
    ),
    (
        "Our library is licensed under the GNU Lesser General Public License, version 3.",
        "LGPL",
    ),
    ("# SPDX-License-Identifier: AGPL-3.0-only", "AGPL"),
    ("Photo licensed under CC BY 4.0", "CC-BY"),
    ("Photo licensed under CC BY-SA 4.0", "CC-BY-SA"),
    ("Photo licensed under CC BY-NC 4.0", "CC-BY-NC"),
    ("© 2021 Example Ltd. All Rights Reserved", "proprietary"),
]
NON_LICENSE_MENTIONS = [
    "They lost their driving license last year and studied at MIT.",
    "The Apache helicopter was released under heavy rain.",
    "All the seats on the right were reserved.",
    "The general public saw a gnu.",
]
STANDARD_TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
}


@pytest.fixture(scope="module")
def model(spark, small_source):
    docs_df = spark.read.parquet(f"{small_source}/documents.parquet").unionByName(
        documents(spark, EDGE_CASE_ROWS), True
    )
    return licenses.train_license_model(licenses.build_template_examples(docs_df))


def test_model_is_accurate_and_calibrated_on_held_out_data(model):
    assert model.held_out_accuracy >= 0.97
    assert 0.5 <= model.threshold < 1 and 0.25 < model.temperature < 4


def test_detects_notices_at_any_position_and_ignores_non_license_mentions(spark, model):
    cases = LICENSE_NOTICES + [(text, "unknown") for text in NON_LICENSE_MENTIONS]
    layouts = [
        "{}",
        generate_text(1, 3000) + "\n\n{}\nmore",
        generate_text(2, 50) + " {} " + generate_text(3, 50),
    ]
    labeled_texts = [
        (layout.format(text), family) for text, family in cases for layout in layouts
    ]
    docs_df = documents(
        spark,
        [make_document(doc_id, text) for doc_id, (text, _) in enumerate(labeled_texts)],
    )
    results = sorted(licenses.scan_licenses(docs_df, model).collect())
    assert [row.license for row in results] == [family for _, family in labeled_texts]
    assert all(
        row.similarity >= 0.7 and 0 < row.probability <= 1
        for row in results
        if row.families
    )


def test_lists_multiple_licenses_and_requires_template_match(spark, model):
    docs_df = documents(
        spark,
        [
            make_document(
                1, f"{LICENSE_NOTICES[0][0]}\n \nplain words\n{LICENSE_NOTICES[3][0]}"
            )
        ],
    )
    columns = ("families", "unconfirmed", "n_paragraphs")
    assert_same_rows(
        licenses.scan_licenses(docs_df, model).select(*columns), [("GPL,MIT", "", 3)]
    )
    mit_unconfirmed_df = licenses.scan_licenses(
        docs_df,
        model,
        templates={"MIT": ["quite other words"], "GPL": [LICENSE_NOTICES[3][0]]},
    )
    assert_same_rows(
        mit_unconfirmed_df.select("license", "position", *columns),
        [("GPL", 2, "GPL", "MIT", 3)],
    )


@pytest.mark.parametrize(
    ("width", "margin", "line_end"),
    [(80, "", "\n"), (30, "# ", "\r\n")],
    ids=["text", "comment"],
)
def test_confirms_line_wrapped_notices(spark, model, width, margin, line_end):
    mit, bsd = (
        line_end.join(margin + line for line in textwrap.wrap(text, width))
        for text in STANDARD_TEXTS.values()
    )
    separator = line_end + margin + line_end
    texts = [
        mit,
        f"{generate_text(1, 50)}\n\n{bsd}",
        f"{generate_text(2, 50)}\n{mit}\n{generate_text(3, 50)}",
        mit + separator + bsd,
    ]
    docs_df = documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    results = sorted(licenses.scan_licenses(docs_df, model).collect())
    assert [row.families for row in results] == ["MIT", "BSD", "MIT", "BSD,MIT"]
    assert [(row.license, row.position, row.similarity) for row in results[:2]] == [
        ("MIT", 0, 1),
        ("BSD", 1, 1),
    ]
    assert all(row.license not in row.unconfirmed for row in results)
    assert results[0].n_paragraphs == len(mit.splitlines())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_returns_one_row_per_distinct_document(spark, model, rows):
    result_df = licenses.scan_licenses(documents(spark, rows), model).select(
        "doc_id", "license", "probability"
    )
    assert_same_rows(
        result_df,
        [(doc_id, "unknown", None) for doc_id, _ in {row[:2] for row in rows}],
    )


def test_training_allows_empty_corpus_but_requires_enough_examples(spark):
    assert (
        licenses.build_template_examples(documents(spark, []))
        .select("family")
        .distinct()
        .count()
        == 14
    )
    with pytest.raises(ValueError, match="enough examples"):
        licenses.train_license_model(
            create_dataframe(
                spark,
                [(None, "MIT"), ("a", "unknown")],
                "paragraph string, family string",
            )
        )
