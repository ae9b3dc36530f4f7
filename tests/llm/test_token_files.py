"""Tests for token files against the reference tokenizer, and for lossless PFOR block round trips."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyvault.llm import pfor, tokenizing
from tallyvault.llm.storage import open_file
from tallyvault.llm.tasks import offsets_of
from tallyvault.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyvault.llm.tokenizing import Vocabulary, encoder_for, resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, documents, generate_text

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_vocabulary_path(WORD_LEVEL), parse_special=True)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path(WORD_LEVEL))


def assert_round_trip(values, percentile):
    data, sizes = pfor.encode_blocks(np.array(values, np.uint32), percentile)
    assert (
        pfor.decode_blocks(data, offsets_of(sizes)[:-1])[: len(values)].tolist()
        == values
    )
    return data


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=300),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(values, percentile):
    assert_round_trip(values, percentile)


def test_pfor_round_trips_every_bit_width():
    rng = np.random.default_rng(1)
    assert_round_trip(
        np.concatenate(
            [rng.integers(0, 2**width, pfor.BLOCK_SIZE) for width in range(33)]
        ).tolist(),
        90,
    )


def test_outliers_are_patched_instead_of_widening_the_block():
    values = [70_000 + i % 8 for i in range(pfor.BLOCK_SIZE - 2)] + [2**31, 900_000]
    data = assert_round_trip(values, 90)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (70_000, 3, 2, 4)
    ]
    assert len(data) == 7 + 48 + 2 * 5 < len(assert_round_trip(values, 100))


TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0'sΣİJ̌́", "'re", "<|endoftext|>", "<|ENDOFTEXT|>", "12"]
)
LATIN1_TEXT = st.text(st.characters(max_codepoint=255), max_size=6)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(TEXT_FRAGMENTS | LATIN1_TEXT | st.text(max_size=4)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, tokenizer, texts):
    encoder = encoder_for(vocabulary)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert isinstance(encoder, tokenizing.WordEncoder)
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:stop].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_encoding_matches_tokenizer_for_all_latin1_pairs(vocabulary, tokenizer):
    text = " ".join(
        f"{chr(first)}{chr(second)}" for first in range(256) for second in range(256)
    )
    assert (
        encoder_for(vocabulary).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_word_cache_eviction_preserves_token_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 40, 100) for seed in range(5)):
        assert (
            encoder_for(vocabulary).encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_whitespace_preserving_vocabulary_encodes_full_text():
    path = resolve_vocabulary_path(BYTE_LEVEL)
    text = "two  words\n\nand more "
    ids, _ = encoder_for(Vocabulary.read(path)).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_files_contain_all_documents_in_order(spark, tmp_path, vocabulary, tokenizer):
    rows = [
        make_document(doc_id, generate_text(doc_id, doc_id * 7))
        for doc_id in reversed(range(40))
    ] + EDGE_CASE_ROWS
    output_dir = str(tmp_path / "with space 100%")
    manifest = sorted(
        write_token_files(
            documents(spark, rows), output_dir, vocabulary, 1, files=5
        ).collect()
    )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, 1)) for doc_id, text, *_ in rows
    ]
    assert_same_rows([(row.doc_id, tuple(row.ids)) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in stored_rows
    )

    stream = [token for row in stored_rows for token in row.ids]
    assert len(manifest) == 5
    for entry in manifest:
        with open_file(f"{output_dir}/{entry.file}") as source:
            assert source.size() == entry.n_bytes
            assert (
                TokenFile(source).ids(127, 260).tolist()
                == stream[entry.start + 127 : entry.start + 260]
            )


def test_hot_key_duplicates_are_spread_across_files(spark, target, vocabulary):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'some words' AS text"
    )
    manifest = write_token_files(
        duplicates_df, target, vocabulary, 1, files=4
    ).collect()
    assert max(entry.n_documents for entry in manifest) <= 300
    assert sorted(
        row.start for row in read_token_files(spark, target).collect()
    ) == list(range(0, 2400, 3))


def test_empty_input_writes_no_files_and_existing_directory_is_rejected(
    spark, target, vocabulary
):
    assert write_token_files(documents(spark, []), target, vocabulary, 1).isEmpty()
    assert read_token_files(spark, target).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, EDGE_CASE_ROWS), target, vocabulary, 1)


def test_truncated_file_is_rejected(spark, target, vocabulary):
    write_token_files(
        documents(spark, [make_document(1, "some words")]), target, vocabulary, 1
    )
    # Simulate a truncated file by dropping its last bytes.
    content = next(Path(target).glob("*.pfor")).read_bytes()[:-3]
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(content))
