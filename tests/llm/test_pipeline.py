"""End-to-end tests for the corpus pipeline, from documents to token files."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyvault.llm import jobs
from tallyvault.llm.token_files import read_token_files
from tallyvault.llm.tokenizing import resolve_vocabulary_path
from tallyvault.sources.folders import materialize
from tests.build import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    documents,
    check_and_strip_extra_columns,
    generate_text,
    split,
)

BENCHMARK_TEXT = generate_text(5000, 30)
CLEAN_DOCS = [
    make_document(doc_id, generate_text(doc_id, 400), source=f"s{doc_id % 4}")
    for doc_id in range(200)
]
LOW_QUALITY_DOCS = [
    make_document(300 + i, generate_text(300 + i, 50).replace(" ", " ### "))
    for i in range(20)
]
DUPLICATE_DOCS = [
    make_document(400, CLEAN_DOCS[0][1]),
    make_document(401, CLEAN_DOCS[1][1].upper()),
    make_document(402, CLEAN_DOCS[2][1] + " more"),
]
CONTAMINATED_DOCS = [make_document(500, f"{generate_text(500, 900)} {BENCHMARK_TEXT}")]


def write_corpus(spark, directory, rows, labels):
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    create_dataframe(
        spark, [(1, BENCHMARK_TEXT)][: len(rows)], "item_id bigint, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:10]
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS,
        labels,
    )


def test_each_stage_transforms_previous_stage_output(spark, source, target):
    docs = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_outputs.append(
            check_and_strip_extra_columns(
                docs := materialize(stage(spark, docs, source))
            )
        )
    for rows, expected in zip(
        stage_outputs,
        (
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ),
    ):
        assert_same_rows([row for row in rows if row not in EDGE_CASE_ROWS], expected)
    words_before, words_after = (
        sum(len(split(row[1])) for row in rows) for rows in stage_outputs[-2:]
    )
    assert abs(words_before - words_after) <= 3 and len(set(stage_outputs[-1])) < len(
        stage_outputs[-1]
    )

    result = corpus_pipeline.run(spark, source, target)
    stored_df = read_token_files(spark, f"{target}/tokens")
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.DOCUMENT_VOCABULARY))
    encoded = [
        (doc_id, (*tokenizer.encode(text).ids, jobs.END_ID))
        for doc_id, text, *_ in stage_outputs[-1]
    ]
    assert_same_rows(
        [(row.doc_id, tuple(row.ids)) for row in stored_df.collect()], encoded
    )
    assert_same_rows(result, stored_df.select(result.columns))


def test_empty_tables_pass_through_every_stage(spark, tmp_path, target):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], []), target
    ).isEmpty()
    assert not list(Path(target).rglob("*.pfor"))
