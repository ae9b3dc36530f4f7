"""Streaming sinks for contacts and for the raw text feed of the party and account model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count

from tallyvault.functions.columns import exprs
from tallyvault.operators.masters import (
    CUSTOMER,
    MasterData,
    resolve_master_key,
    source_bit,
)
from tallyvault.plans.model_loads import ModelTables
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.folders import materialize
from tallyvault.sources.schemas import BOOLEAN, INT, LONG, TEXT, TIME, required
from tallyvault.sources.stored import AppendTable, UpsertTable
from tallyvault.streaming.sink import StreamSink

CONTACT_REGISTER_SCHEMA = schemas.table(
    required(
        mdm_customer_rk=LONG,
        contact_desc=TEXT,
        source_bits=INT,
        first_seen_dttm=TIME,
        last_seen_dttm=TIME,
        any_trusted=BOOLEAN,
    )
)


class ContactRegisterSink(StreamSink):
    """Upserts one row per customer and contact value. Master data is resolved once, at initialization."""

    def __init__(self, spark: SparkSession, folder: str, master_data: MasterData):
        super().__init__(spark, folder)
        self.routes = materialize(master_data.routes())
        self.register = UpsertTable(
            spark, f"{folder}/contact_register", CONTACT_REGISTER_SCHEMA, _merge_entries
        )
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside/contacts", schemas.COUNTERPARTY_CONTACT
        )

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        resolved_df = resolve_master_key(batch_df, self.routes, "left")
        entries_df = resolved_df.filter(
            f"{CUSTOMER} IS NOT NULL AND contact_desc IS NOT NULL"
        ).select(
            CUSTOMER,
            "contact_desc",
            source_bit().alias("source_bits"),
            *exprs(
                "processed_dttm AS first_seen_dttm",
                "processed_dttm AS last_seen_dttm",
                "trust_system_flg IS TRUE AS any_trusted",
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.register.upsert(_merge_entries(entries_df), batch_no),
            lambda: self.set_aside.write(
                resolved_df.filter(f"{CUSTOMER} IS NULL"), batch_no
            ),
        )

    def read(self) -> DataFrame:
        register_df = self.register.read().withColumn(
            "source_bits", bit_count("source_bits").cast("bigint")
        )
        return register_df.withColumnRenamed("source_bits", "sources")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(CUSTOMER, "contact_desc").agg(
        *exprs(
            "bit_or(source_bits) AS source_bits",
            "min(first_seen_dttm) AS first_seen_dttm",
            "max(last_seen_dttm) AS last_seen_dttm",
            "bool_or(any_trusted) AS any_trusted",
        )
    )


class ModelFeedSink(StreamSink):
    """Loads incoming lines into the party, account and link tables. Load receipts make retries idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = ModelTables(spark, folder)

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        self.model.load(batch_df)

    def read(self) -> DataFrame:
        """Summarize the loaded and quarantined rows by target table and outcome."""
        loaded_dfs = [
            self.model.read(table).selectExpr(
                f"'{name}' AS target_table",
                "'loaded' AS outcome",
                "effective_from_date",
            )
            for name, table in self.model.tables.items()
        ]
        rejected_df = self.model.read(self.model.quarantine).selectExpr(
            "target_table", "outcome", "NULL"
        )
        grouped = reduce(DataFrame.union, [*loaded_dfs, rejected_df]).groupBy(
            "target_table", "outcome"
        )
        return grouped.agg(
            *exprs(
                "count(*) AS line_count", "max(effective_from_date) AS latest_from_date"
            )
        )
