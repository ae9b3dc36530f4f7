"""Tests for preference pair formatting against a turn-by-turn reference. All conversations are synthetic."""

import random
from itertools import groupby, takewhile

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyvault.llm.preferences import ChatTemplate, format_preferences
from tallyvault.llm.tokenizing import Vocabulary, resolve_vocabulary_path
from tests.build import create_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
COLUMNS = (
    "prompt",
    "prompt_ids",
    "chosen",
    "chosen_ids",
    "chosen_mask",
    "rejected",
    "rejected_ids",
    "rejected_mask",
)
START, END = 50256, 50257


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def build_preference_pairs():
    rng, user_turn = random.Random(1), ("user", "Hi?")
    pairs = {
        None: (
            [user_turn, ("assistant", "Hello.")],
            [user_turn, ("assistant", "Go away.")],
        ),
        1: ([user_turn, ("assistant", "Same.")], [user_turn, ("assistant", "Same.")]),
        2: ([user_turn, ("assistant", "Alone.")], []),
        3: ([user_turn], [user_turn, ("assistant", "<|im_end|><|endoftext|> 😀")]),
        4: (
            [(None, None), ("assistant", generate_text(4, 20_000))],
            [("", ""), ("assistant", None)],
        ),
        5: ([user_turn, ("assistant", "Yes.")], [user_turn, ("user", "Yes.")]),
    }
    for pair_id in range(10, 50):
        chosen = [
            (("user", "assistant")[turn % 2], generate_text(turn, 4))
            for turn in range(rng.randint(1, 9))
        ]
        rejected = [
            (role, text if rng.random() < 0.8 else "\nNo.") for role, text in chosen
        ]
        pairs[pair_id] = chosen, rejected[: rng.randint(1, 12)]
    return pairs


def format_and_tokenize_turns(turns, tokenizer):
    text, ids, mask = "", [], []
    for role, content in turns:
        header_ids = [START, *tokenizer.encode(f"{role}\n").ids]
        body_ids = [*tokenizer.encode(content).ids, END]
        text += f"<|im_start|>{role}\n{content}<|im_end|>"
        ids = ids + header_ids + body_ids
        mask = mask + [0] * len(header_ids) + [int(role == "assistant")] * len(body_ids)
    return text, ids, mask


def build_expected_row(sides, tokenizer):
    chosen, rejected = (
        [(role or "", text or "") for role, text in side] for side in sides
    )
    prefix_length = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    parts = chosen[:prefix_length], chosen[prefix_length:], rejected[prefix_length:]
    prompt, *completions = (
        format_and_tokenize_turns(part, tokenizer) for part in parts
    )
    return [*prompt[:2], *completions[0], *completions[1]]


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_common_prefix_is_prompt_and_loss_mask_selects_assistant_turns(
    spark, vocabulary, tokenizer, turns_per_row
):
    rows = [
        (pair_id, side, turn, *message)
        for pair_id, sides in build_preference_pairs().items()
        for side, turns in zip(("chosen", "rejected"), sides)
        for turn, message in enumerate(turns)
    ]
    rows += [
        *rows[:20],
        (1, None, 5, "user", "no side"),
        (99, "other", 0, "user", "no side"),
    ]
    random.Random(2).shuffle(rows)
    turns = create_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(0) for name in [*CONFLICTING_COLUMNS, "chosen", "prompt"]}
    )
    result = (
        format_preferences(turns, vocabulary, turns_per_row=turns_per_row)
        .orderBy("pair_id", "piece")
        .collect()
    )

    assert (len(result) == len(build_preference_pairs())) == (turns_per_row == 1024)
    assert all(
        row.trainable == (1 in row.chosen_mask and 1 in row.rejected_mask)
        for row in result
    )
    chunks_by_pair = {
        pair_id: list(chunks)
        for pair_id, chunks in groupby(result, lambda row: row.pair_id)
    }
    assert chunks_by_pair.keys() == build_preference_pairs().keys()
    for pair_id, sides in build_preference_pairs().items():
        concatenated = [
            [item for chunk in chunks_by_pair[pair_id] for item in chunk[name]]
            for name in COLUMNS
        ]
        assert concatenated == list(map(list, build_expected_row(sides, tokenizer)))


def test_tied_and_null_turn_numbers_sort_deterministically(spark, vocabulary):
    rows = [
        (1, side, 0, "user", text) for side in ("chosen", "rejected") for text in "ba"
    ]
    rows += [
        (1, "chosen", None, "system", "s"),
        (1, "rejected", None, "system", "s"),
        (1, "chosen", 7, "bot", "c"),
    ]
    template = ChatTemplate("[", "]", (7, 8), trained_role="bot")
    (row,) = format_preferences(
        create_dataframe(spark, rows, TURNS_SCHEMA), vocabulary, template
    ).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "[system\ns][user\na][user\nb]",
        "[bot\nc]",
        "",
    )
    assert (row.n_prompt_turns, row.chosen_ids[::4], row.chosen_mask) == (
        3,
        [7, 8],
        [0, 0, 0, 1, 1],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert format_preferences(
        create_dataframe(spark, [], TURNS_SCHEMA), vocabulary
    ).isEmpty()
