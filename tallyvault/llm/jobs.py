"""Corpus jobs. Each applies one operator, with its production settings, to the tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.llm import (
    decontamination,
    flat_tokens,
    licenses,
    mixing,
    preferences,
    quality,
    repeats,
    simhash,
)
from tallyvault.llm.sharding import ShardMapStore, assign_shards
from tallyvault.llm.token_files import read_token_files, write_token_files
from tallyvault.llm.tokenizing import Vocabulary, resolve_vocabulary_path
from tallyvault.sources.stored import resolve_target_folder

MIXTURE = mixing.Mixture(weights=(1, 2, 3), share=1.0, max_epochs=3)
DOCUMENT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language cutoffs calibrated on the labels."""
    return quality.evaluate_quality(
        table(spark, source, "documents"), table(spark, source, "labels")
    )


def quality_cutoffs(
    spark: SparkSession, source: str, stratum: str = "lang"
) -> DataFrame:
    """Return the calibrated cutoffs for each stratum, with the bound on their false rejection rate."""
    metrics = quality.compute_quality_metrics(
        table(spark, source, "documents"), stratum
    )
    return quality.calibrate_cutoffs(
        metrics, table(spark, source, "labels"), quality.QualityPolicy(stratum)
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its cluster of near duplicates."""
    return simhash.find_near_duplicates(table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    deduplicated = repeats.remove_repeats(table(spark, source, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """List contaminated documents with the benchmark items they contain."""
    return decontamination.find_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Train a license notice classifier with corpus text as negative examples, and predict each document's license."""
    docs = table(spark, source, "documents")
    return licenses.scan_licenses(
        docs, licenses.train_license_model(licenses.build_template_examples(docs))
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return mixing.plan_mix(table(spark, source, "documents"), MIXTURE)


def shard_assignment(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, rebalancing the shard map stored in ``target``.

    ``slot`` is the document's position in its shard. The sharding strategy (``law``) balances bytes instead of
    deriving the shard from the id, so assignments for a larger shard count can't be predicted and ``grown_shard``
    is null.
    """
    map_store = ShardMapStore(
        spark, f"{resolve_target_folder(spark, target)}/shard_map"
    )
    return assign_shards(
        table(spark, source, "documents"), map_store, shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def packed_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to compressed binary files, and return the metadata read back from them."""
    return store_tokens(table(spark, source, "documents"), target, tokenizer_dir)


def store_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``<target>/tokens`` and return each document's location, length and checksum as decoded from the files."""
    spark = docs.sparkSession
    folder = f"{resolve_target_folder(spark, target)}/tokens"
    vocabulary = Vocabulary.read(
        resolve_vocabulary_path(DOCUMENT_VOCABULARY, tokenizer_dir), parse_special=True
    )
    write_token_files(docs, folder, vocabulary, END_ID)
    return read_token_files(spark, folder, with_ids=False).drop("file")


def flat_token_counts(
    spark: SparkSession, source: str, end_id: int, id_bytes: int = 2
) -> DataFrame:
    """Count the tokens per document in a folder of flat, unindexed ``.bin`` files."""
    return flat_tokens.count_tokens(spark, source, end_id, id_bytes)


def preference_pairs(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format the ``preference_turns`` table as prompts with masked chosen and rejected completions."""
    return format_pairs(table(spark, source, "preference_turns"), tokenizer_dir)


def format_pairs(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversation pairs with the default template and a vocabulary that preserves case and whitespace."""
    return preferences.format_preferences(
        turns, Vocabulary.read(resolve_vocabulary_path(CHAT_VOCABULARY, tokenizer_dir))
    )
