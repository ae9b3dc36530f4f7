"""Tests for the block-wise EOS token scan against a sequential scan of each file."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyvault.llm.flat_tokens import count_tokens, write_flat_tokens
from tallyvault.llm.tokenizing import Vocabulary, resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, documents

EOS_TOKEN_ID = 0x0101

# In the last file, the EOS byte pattern also appears unaligned, spanning two other token ids.
TOKEN_FILES = {
    "empty.bin": [],
    "only ends.bin": [EOS_TOKEN_ID] * 9,
    "no_end.bin": [5] * 23,
    "long.bin": [
        EOS_TOKEN_ID,
        *[7] * 50,
        EOS_TOKEN_ID,
        8,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        9,
        9,
    ],
    "random.bin": np.random.default_rng(1)
    .choice([EOS_TOKEN_ID, 2, 3, 4, 5, 6], 300)
    .tolist(),
    "straddling.bin": [0x0100, 0x0001, EOS_TOKEN_ID],
}


def iter_document_spans(file_name, token_ids):
    start = ordinal = 0
    for stop, token_id in enumerate(token_ids, start=1):
        if token_id == EOS_TOKEN_ID or stop == len(token_ids):
            yield file_name, ordinal, start, stop - start, token_id == EOS_TOKEN_ID
            start, ordinal = stop, ordinal + 1


@pytest.mark.parametrize(
    ("id_bytes", "block_bytes"), [(2, 2), (2, 15), (4, 64), (2, 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_bytes, block_bytes):
    for file_name, token_ids in TOKEN_FILES.items():
        np.array(token_ids, f"<u{id_bytes}").tofile(tmp_path / file_name)
    (tmp_path / "notes.txt").write_text("not a token file")
    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, id_bytes, block_bytes)
    assert_same_rows(
        counts_df,
        [
            span
            for file_name, token_ids in TOKEN_FILES.items()
            for span in iter_document_spans(file_name, token_ids)
        ],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_written_token_counts_match_tokenizer(spark, target, rows):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    eos_id = tokenizer.token_to_id("<|endoftext|>")
    index_df = write_flat_tokens(
        documents(spark, rows), target, Vocabulary.read(path), eos_id
    )
    counts_df = count_tokens(spark, target, eos_id, block_bytes=4096).join(
        index_df, ["file", "ordinal"], "full"
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids) + 1, True)
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "terminated"), expected)


def test_rejects_embedded_eos_tokens_and_truncated_files(spark, tmp_path, target):
    vocabulary = Vocabulary.read(
        resolve_vocabulary_path("word_bpe_49k.json"), parse_special=True
    )
    with pytest.raises(Exception, match="encodes to the end id"):
        write_flat_tokens(
            documents(spark, [make_document(1, "a <|endoftext|> b")]),
            target,
            vocabulary,
            49407,
        )
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="whole number"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
