"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.build import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row size hash shingle fingerprint kept stratum n_words shard virtual_slot chunk taken target before copy "
    "start file features label family paragraph side_ place piece count"
).split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    make_document(900, None),
    make_document(901, ""),
    make_document(902, " \t\r\n\x0b\x0c "),
    make_document(903, "one"),
    make_document(
        904,
        "ÀB Çd e f\x1cg\x85h i İ ß 𝒳 😀 nul\x00l é J̌ it's <|endoftext|>",
        None,
        None,
    ),
    make_document(905, generate_text(905, 30_000), "de", None),
    make_document(906, "again " * 3000),
    *[make_document(907, generate_text(907, 40))] * 2,
    make_document(907, generate_text(907, 40), "fr", "books"),
    make_document(907, generate_text(908, 40)),
    make_document(None, generate_text(909, 40)),
    make_document(None, generate_text(910, 40)),
    make_document(None, None, None, None),
    make_document(-5, generate_text(909, 40)),
    make_document(
        2**62,
        f"\n\n{generate_text(911, 12)}\n \n{generate_text(911, 12)}\r\n{generate_text(911, 12)}\n{generate_text(912, 200)} #$% <b>",
    ),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, adding extra columns with conflicting names."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "odd.name": create_map(lit(1), lit(2))
    }
    return (
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3, "text")
        .withColumns(extra_columns)
    )


def check_and_strip_extra_columns(docs_df: DataFrame) -> list[tuple]:
    """Assert that the extra columns added by ``documents`` are unchanged, and return the rows without them."""
    assert docs_df.columns[5:] == [*CONFLICTING_COLUMNS, "odd.name"]
    rows = docs_df.collect()
    assert all(
        row[5:] == (*["extra"] * len(CONFLICTING_COLUMNS), {1: 2}) for row in rows
    )
    return [row[:5] for row in rows]
