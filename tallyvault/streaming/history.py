"""Streaming sink that incrementally updates the account history, calendar and reports from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyvault.functions.columns import exprs, as_struct
from tallyvault.functions.fingerprint import pack_fingerprint, unpack_fingerprint
from tallyvault.operators import delta, history
from tallyvault.operators.skew import dictionary_join, repartition_small_scan
from tallyvault.plans.reports import Reports, Revision
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize
from tallyvault.sources.stored import AppendTable
from tallyvault.streaming.sink import StreamSink

STREAMED_VERSIONS_SCHEMA = schemas.table(
    history.STORED_VERSIONS_SCHEMA,
    schemas.required(landed_dttm=schemas.TIME, batch_no=schemas.INT),
    schemas.optional(replaces_batch_no=schemas.INT),
)
IS_REPLACEMENT = "replaces_batch_no IS NOT NULL"


class HistorySink(StreamSink):
    """Deduplicates changes to one version per id and fingerprint, dated by the earliest-landed duplicate.

    Unlike the scheduled load, this uses id and fingerprint as a composite key, because a batch may end within a
    transaction whose rows share a fingerprint. If files arrive out of order and a duplicate with an earlier
    landing time appears, it is also appended and records the batch number of the version it supersedes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = AppendTable(
            spark,
            f"{folder}/history/account_versions",
            STREAMED_VERSIONS_SCHEMA,
            ["capture_date"],
        )
        self.reports = Reports(spark, folder)

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        appended_df = self.versions.append(
            self._new_versions(batch_df, batch_no), batch_no
        )
        replacements_df = appended_df.filter(IS_REPLACEMENT)
        self.reports.refresh(
            appended_df,
            batch_no,
            (
                None
                if replacements_df.isEmpty()
                else self._revision(replacements_df, batch_no)
            ),
        )

    def read(self) -> DataFrame:
        return history.with_validity(_drop_superseded_versions(self.versions.read()))

    def _new_versions(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        change_struct = as_struct(["landed_dttm", *delta.HASHED_COLUMNS]).alias("copy")
        existing_df = delta.prune_by_capture_date(
            self.versions.read(batch_no - 1), batch_df
        ).select("id", "hash", change_struct, "batch_no")
        incoming_df = delta.stage_changes(repartition_small_scan(batch_df)).select(
            "id", "hash", change_struct, lit(batch_no)
        )
        superseded_batch_expr = (
            f"max(nullif(batch_no, {batch_no})) AS replaces_batch_no"
        )
        earliest_df = (
            existing_df.union(incoming_df)
            .groupBy("id", pack_fingerprint("hash").alias("hash"))
            .agg(*exprs("min(struct(copy, batch_no)) AS first", superseded_batch_expr))
            .filter(f"first.batch_no = {batch_no}")
            .select("id", "hash", "first.copy.*", "first.batch_no", "replaces_batch_no")
            .withColumn("hash", unpack_fingerprint("hash"))
        )
        return delta.by_capture_date(
            history.open_versions(delta.with_load_time(earliest_df))
        )

    def _revision(self, replacements_df: DataFrame, batch_no: int) -> Revision:
        """Split the previous versions into superseded and retained ones, for the affected accounts only."""
        affected_ids_df = materialize(replacements_df.select("id").distinct())
        previous_df = _drop_superseded_versions(
            materialize(
                dictionary_join(
                    self.versions.read(batch_no - 1),
                    affected_ids_df,
                    ["id"],
                    "left_semi",
                )
            )
        )
        superseded_keys_df = _get_superseded_keys(replacements_df)
        return Revision(
            *(
                previous_df.join(superseded_keys_df, superseded_keys_df.columns, how)
                for how in ("left_semi", "left_anti")
            )
        )


def _get_superseded_keys(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(IS_REPLACEMENT).selectExpr(
        "id", "hash", "replaces_batch_no AS batch_no"
    )


def _drop_superseded_versions(versions_df: DataFrame) -> DataFrame:
    superseded_keys_df = _get_superseded_keys(versions_df)
    return (
        versions_df
        if superseded_keys_df.isEmpty()
        else versions_df.join(
            superseded_keys_df, superseded_keys_df.columns, "left_anti"
        )
    )
