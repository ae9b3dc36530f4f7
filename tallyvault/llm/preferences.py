"""Format conversation pairs for preference training.

The prompt is the common prefix of turns in the chosen and rejected conversations, and is rendered and encoded
once. The remaining turns on each side form its completion, with a loss mask marking the tokens to train on.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, concat, expr, lit, when

from tallyvault.llm.prefix import sum_preceding
from tallyvault.llm.tasks import (
    SLICE_BYTES,
    Batches,
    to_list_array,
    map_batches,
    offsets_of,
    split_by_size,
)
from tallyvault.llm.tokenizing import Encoder, Vocabulary, encoder_for

SIDES = ("chosen", "rejected")
PARTS = ("prompt", *SIDES)
TURNS_PER_ROW = 1024

SCHEMA = (
    "pair_id long, piece long, n_prompt_turns int, n_chosen_turns int, n_rejected_turns int, "
    "prompt string, chosen string, rejected string, prompt_ids array<int>, "
    "chosen_ids array<int>, chosen_mask array<tinyint>, rejected_ids array<int>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, the role, a newline, the text and ``end``.

    Each marker is a single special token, using the first two ids after the vocabulary by default. Marker strings
    inside a turn are encoded as plain text. The loss mask is 1 for the text and end marker of ``trained_role`` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_role: str = "assistant"


def format_preferences(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build training pairs from rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Each output row has the turn count, rendered text and token ids for the prompt and both completions, plus a loss
    mask per completion. ``trainable`` is true when both masks contain a 1. To bound row size, pairs are split into
    chunks of ``turns_per_row`` turn numbers, with one row per chunk, indexed by ``piece``. The sides are compared
    in order within each chunk. Concatenating a pair's chunks in order reconstructs the full pair.

    Null roles and texts are treated as empty strings, and long texts are not truncated. Null turn numbers sort
    first in chunk 0, ties on turn number are broken by role and text, and duplicate rows are dropped. Null ids are
    treated as regular ids. Extra columns and rows with a null or unrecognized side are ignored. Identical sides
    have empty completions, a pair with only one side has an empty prompt, and empty input produces empty output.
    """
    pairs = split_prompt_and_completions(turns, turns_per_row)
    size_bytes = sum(
        expr(f"octet_length(array_join({part}.text, ''))").cast("long")
        for part in PARTS
    )
    render = partial(
        _render_pairs, turns.sparkSession.sparkContext.broadcast(vocabulary), template
    )
    return map_batches(pairs.withColumn("size", size_bytes), render, SCHEMA).withColumn(
        "trainable",
        expr("array_contains(chosen_mask, 1Y) AND array_contains(rejected_mask, 1Y)"),
    )


def split_prompt_and_completions(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turn arrays for each ``pair_id`` and ``piece``."""
    keyed_turns = turns.filter(col("side").isin(*SIDES)).selectExpr(
        f"struct(CAST(pair_id AS BIGINT) AS pair_id, coalesce(turn DIV {turns_per_row}, 0) AS piece) AS place",
        "side",
        "struct(turn, struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS said) AS entry",
    )
    side_aggs = (
        expr(
            f"sort_array(collect_set(entry) FILTER (WHERE side = '{side}')).said AS {side}"
        )
        for side in SIDES
    )
    chunks = keyed_turns.groupBy("place").agg(*side_aggs)
    diff_flags = chunks.select(
        "place", expr("CAST(chosen != rejected AS INT) AS differs")
    )
    prior_diffs = diff_flags.select(
        "place",
        sum_preceding("differs", ["place.pair_id"], ["place.piece"]).alias("forks"),
    )
    turn_matches = concat(
        expr("zip_with(chosen, rejected, (one, other) -> one <=> other)"),
        array(lit(False)),
    )
    prefix_length = (
        when(col("forks").isNull(), array_position(turn_matches, False) - 1)
        .otherwise(0)
        .cast("int")
    )
    with_prefix = chunks.join(
        prior_diffs.filter("forks > 0"), "place", "left"
    ).withColumn("common", prefix_length)
    completions = (
        f"slice({side}, common + 1, size({side})) AS {side}" for side in SIDES
    )
    return with_prefix.selectExpr(
        "place.*", "slice(chosen, 1, common) AS prompt", *completions
    )


def _render_pairs(
    vocabulary: Broadcast, template: ChatTemplate, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary.value)
    for batch in batches:
        for start, stop in split_by_size(batch["size"].to_numpy(), SLICE_BYTES):
            pairs = batch[start:stop]
            columns = {"pair_id": pairs["pair_id"], "piece": pairs["piece"]}
            columns |= {
                f"n_{part}_turns": pairs[part].value_lengths() for part in PARTS
            }
            columns |= {part: _render(pairs[part], template) for part in PARTS}
            columns["prompt_ids"], _ = _encode(pairs["prompt"], template, encoder)
            for side in SIDES:
                columns[f"{side}_ids"], columns[f"{side}_mask"] = _encode(
                    pairs[side], template, encoder
                )
            yield pa.record_batch(columns)


def _render(conversations: pa.ListArray, template: ChatTemplate) -> pa.Array:
    roles, texts = conversations.flatten().flatten()
    turns = pc.binary_join_element_wise(
        template.start, roles, "\n", texts, template.end, ""
    )
    return pc.binary_join(
        to_list_array(turns, offsets_of(conversations.value_lengths().to_numpy())), ""
    )


def _encode(
    conversations: pa.ListArray, template: ChatTemplate, encoder: Encoder
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each conversation.

    Role headers and texts are encoded separately so that no token crosses a mask boundary.
    """
    roles, texts = conversations.flatten().flatten()
    interleaved_indices = np.arange(2 * len(roles)).reshape(2, len(roles)).T.ravel()
    segments = pa.concat_arrays(
        [pc.binary_join_element_wise(roles, "\n", ""), texts]
    ).take(interleaved_indices)
    ids, offsets = encoder.encode(segments)
    marker_ids = template.marker_ids or (encoder.size, encoder.size + 1)
    ids = np.insert(
        ids.astype(np.int32),
        np.repeat(offsets[::2], 2)[1:-1],
        np.tile(marker_ids, len(roles)),
    )
    segment_mask = np.zeros(len(segments), np.int8)
    segment_mask[1::2] = pc.equal(roles, template.trained_role).to_numpy(
        zero_copy_only=False
    )
    segment_lengths = np.diff(offsets) + 1
    row_offsets = offsets_of(segment_lengths)[
        2 * offsets_of(conversations.value_lengths().to_numpy())
    ]
    return to_list_array(ids, row_offsets), to_list_array(
        np.repeat(segment_mask, segment_lengths), row_offsets
    )
