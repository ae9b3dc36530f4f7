"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one. That output is materialized as Parquet in shared storage,
so losing an executor recomputes at most one stage's tasks. Every stage but the last preserves its input schema.
See the operator docstrings for how edge cases are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.llm import decontamination, jobs, mixing, quality, simhash
from tallyvault.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a cutoff calibrated on the ``labels`` table."""
    return quality.drop_low_quality(docs, jobs.table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, jobs.table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their id."""
    return mixing.mix_sources(docs, jobs.MIXTURE)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files, then read back and return each document's location, length and checksum."""
    return jobs.store_tokens(docs, target)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token files are written to ``<target>/tokens``, or to a new scratch folder if no target is given.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(output_stage(spark, docs, sf_dir, target))
