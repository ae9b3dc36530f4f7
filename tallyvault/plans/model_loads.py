"""Jobs that load the party, account and link tables and their dictionary (lookup) tables."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by

from tallyvault.functions.clock import timestamp_literal
from tallyvault.functions.columns import format_temporal_columns, exprs, as_struct
from tallyvault.functions.parsing import TimeFormats
from tallyvault.operators import feed
from tallyvault.operators.accounts import ACCOUNT_KEY
from tallyvault.operators.quality import ConstraintViolation, require_primary_key
from tallyvault.operators.versions import (
    START,
    merge_versions,
    refresh_versions,
    add_audit_columns,
)
from tallyvault.plans.defaults import LOAD_USER, RUN_TIME
from tallyvault.session import run_concurrently
from tallyvault.sources import schemas
from tallyvault.sources.delimited import read_delimited
from tallyvault.sources.folders import materialize, stores_result
from tallyvault.sources.raw import read_raw_table
from tallyvault.sources.stored import (
    AppendTable,
    SnapshotTable,
    publish,
    resolve_target_folder,
)

logger = logging.getLogger(__name__)

# Business columns of each dictionary, in order: code, label, details.
DICTIONARY_COLUMNS = {
    "dict_currency": (
        "currency_cd",
        "currency_name",
        "currency_abc_cd",
        "currency_country",
    ),
    "dict_balance_account": (
        "second_order_account_num",
        "balance_name",
        "first_order_account_num",
        "balance_attribute",
    ),
    "dict_bank_branch": ("bank_cd", "bank_name", "bank_address", "bank_phone"),
    "dict_status": ("status_cd", "status_name"),
    "dict_counterparty_type": (
        "counterparty_type_cd",
        "counterparty_type_desc",
        "src_cd",
    ),
}

_NUMBERED_RETRIES_SCHEMA = schemas.table(
    feed.RETRIES_SCHEMA, schemas.required(load_no=schemas.INT)
)


class ModelTables:
    """The stored party, account and link tables, the quarantine, and a receipt for every feed line.

    Part 1 of a table holds its initial rows, and each load appends another part. A load writes its parsed lines
    first and their receipts last, so an interrupted load is invisible to readers and is completed by the next one.
    A replay reloads the quarantined lines and resets the quarantine to those that fail again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", schema)
            for name, schema in feed.FEED_TARGETS.items()
        }
        self.quarantine = AppendTable(
            spark, f"{folder}/feed/quarantine", feed.QUARANTINE_SCHEMA
        )
        self.receipts = AppendTable(
            spark, f"{folder}/feed/receipts", feed.RECEIPTS_SCHEMA, ["line_id"]
        )
        self.retries = AppendTable(
            spark, f"{folder}/feed/retries", _NUMBERED_RETRIES_SCHEMA
        )
        self.parsed = SnapshotTable(spark, f"{folder}/feed/parsed")

    def _last_load(self) -> int:
        return max(self.receipts.latest(), 1)

    def read(self, table: AppendTable) -> DataFrame:
        """Read a table as of the last completed load."""
        load_no = self._last_load()
        first_part = (
            self.quarantine.note(load_no).get("last_replay", 1)
            if table is self.quarantine
            else 1
        )
        return table.read(through=load_no, after=first_part - 1)

    def create(self, initial_rows: Mapping[str, DataFrame]) -> None:
        """Seed the tables with their initial rows, skipping any that are already seeded."""
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].write, df, 1)
                for name, df in initial_rows.items()
            ),
        )

    def load(self, lines: DataFrame) -> None:
        """Append or quarantine the lines that have no receipt yet."""
        self._finish_load()
        if self.receipts.latest():
            receipts = self.receipts.read()
            overlapping_receipts = receipts.filter(
                receipts.line_id >= lines.selectExpr("min(line_id)").scalar()
            )
            lines = lines.join(overlapping_receipts, "line_id", "left_anti")
        self.parsed.write(feed.parse_lines(lines), self._last_load() + 1)
        self._finish_load()

    def replay(self, formats: TimeFormats) -> None:
        """Reparse the quarantined lines with additional date and time formats, and load those that succeed."""
        self._finish_load()
        lines = self.read(self.quarantine).selectExpr(
            *schemas.MODEL_FEED.names, "outcome AS first_outcome"
        )
        self.parsed.write(
            feed.parse_lines(lines, formats=formats), self._last_load() + 1
        )
        self._finish_load()

    def last_retries(self) -> DataFrame:
        """Return the latest retry of each replayed line, with the line's outcome before its first replay."""
        retry_columns = [
            name
            for name in feed.RETRIES_SCHEMA.names
            if name not in ("line_id", "first_outcome")
        ]
        retries_by_line = self.read(self.retries).groupBy("line_id")
        first_outcome = min_by("first_outcome", "load_no")
        last_retry = max_by(as_struct(retry_columns), "load_no")
        summary = retries_by_line.agg(
            first_outcome.alias("first_outcome"), last_retry.alias("last")
        )
        return summary.select("line_id", "first_outcome", "last.*").select(
            feed.RETRIES_SCHEMA.names
        )

    def _finish_load(self) -> None:
        """Complete the pending load, if any, by routing its parsed lines to their target tables."""
        if (load_no := self.parsed.latest()) <= self._last_load():
            return
        parsed = self.parsed.read(load_no)
        is_replay = "first_outcome" in parsed.columns
        metadata = (
            {"last_replay": load_no} if is_replay else self.quarantine.note(load_no - 1)
        )

        def log_row_counts() -> None:
            lines_by_table = parsed.filter("outcome != 'unknown_target'").groupBy(
                "target_table"
            )
            for counts in lines_by_table.agg(
                *exprs("count_if(outcome = 'loaded')", "count_if(outcome != 'loaded')")
            ).collect():
                logger.info("%s: %d rows appended, %d rejected", *counts)

        writes = [
            partial(table.write, feed.loaded_rows(parsed, name), load_no)
            for name, table in self.tables.items()
        ]
        writes.append(
            partial(
                self.quarantine.write, feed.rejected_lines(parsed), load_no, metadata
            )
        )
        if is_replay:
            retries = feed.receipts(parsed, feed.RETRIES_SCHEMA).withColumn(
                "load_no", lit(load_no)
            )
            writes.append(partial(self.retries.write, retries, load_no))
        run_concurrently(self.spark, *writes, log_row_counts)
        self.receipts.write(feed.receipts(parsed).filter(lit(not is_replay)), load_no)


def account_model_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the three tables from their raw rows, load the feed into them, and return each line's receipt."""
    model = ModelTables(spark, resolve_target_folder(spark, target))
    model.create({name: read_raw_table(spark, source, name) for name in model.tables})
    model.load(read_raw_table(spark, source, "model_feed"))
    return model.receipts.read()


def feed_quarantine_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_formats: str = "dd.MM.yyyy|yyyy/MM/dd|yyyy-M-d",
    time_formats: str = "HH:mm:ss",
) -> DataFrame:
    """Load the feed, retry quarantined lines with additional pipe-separated formats, and return the retry results."""
    model = ModelTables(spark, resolve_target_folder(spark, target))
    model.load(read_raw_table(spark, source, "model_feed"))
    model.replay(TimeFormats(date_formats.split("|"), time_formats.split("|")))
    return format_temporal_columns(
        model.last_retries(),
        *(
            field.name
            for field in feed.RETRIES_SCHEMA
            if field.dataType == schemas.DATE
        ),
    )


def account_versions_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's new, backdated and corrected account versions and close the superseded validity periods."""
    target, table_name = resolve_target_folder(spark, target), "bank_account"
    snapshot = SnapshotTable(spark, f"{target}/merged_accounts", schemas.BANK_ACCOUNT)
    existing = (
        snapshot.read()
        if snapshot.latest()
        else read_raw_table(spark, source, table_name)
    )
    lines = read_raw_table(spark, source, "model_feed").filter(
        f"target_table = '{table_name}'"
    )
    parsed = feed.parse_lines(lines, {table_name: schemas.BANK_ACCOUNT})

    merge_metrics = Observation()
    merged = merge_versions(
        existing, feed.loaded_rows(parsed, table_name), ACCOUNT_KEY, "line_id"
    ).observe(
        merge_metrics,
        *exprs(
            "count_if(from_feed AND NOT replaces) AS inserted",
            "count_if(replaces) AS replaced",
        ),
    )
    published, _ = run_concurrently(
        spark,
        lambda: publish(merged.drop("replaces"), target, "merged_accounts"),
        lambda: publish(feed.rejected_lines(parsed), target, "set_aside/account_lines"),
    )
    logger.info(
        "%(inserted)d versions inserted, %(replaced)d replaced", merge_metrics.get
    )
    return format_temporal_columns(published, "account_close_date", "effective_to_date")


def _read_export(
    spark: SparkSession, name: str, path: str, separator: str, encoding: str
) -> DataFrame:
    file_schema = schemas.table(
        [
            field
            for field in schemas.RAW_TABLES[name]
            if field.name in DICTIONARY_COLUMNS[name]
        ]
    )
    return read_delimited(spark, path, file_schema, encoding, sep=separator)


def load_dictionary(
    spark: SparkSession,
    name: str,
    path: str,
    target: str,
    load_time: datetime = RUN_TIME,
    user: str = LOAD_USER,
    separator: str = ";",
    encoding: str = "utf-8",
) -> DataFrame:
    """Overwrite a dictionary from a delimited file that contains its business columns in table order."""
    records = _read_export(spark, name, path, separator, encoding)
    return publish(
        add_audit_columns(records, load_time, user),
        target,
        name,
        schemas.RAW_TABLES[name],
    )


@stores_result
def refresh_dictionary(
    spark: SparkSession,
    name: str,
    path: str,
    target: str,
    load_time: datetime = RUN_TIME,
    user: str = LOAD_USER,
    separator: str = ";",
    encoding: str = "utf-8",
) -> DataFrame:
    """Merge a full export into a versioned dictionary, adding a version for each new, changed or deleted code."""
    table = SnapshotTable(spark, f"{target}/{name}", schemas.RAW_TABLES[name])
    key_column = DICTIONARY_COLUMNS[name][0]
    if START not in table.schema.names:
        raise ValueError(f"{name} has no versions; replace it with load_dictionary")
    records = materialize(_read_export(spark, name, path, separator, encoding))
    existing = table.read()
    require_primary_key(records, [key_column], f"the export of {name}")
    if not existing.filter(
        col("processed_dttm") > timestamp_literal(load_time)
    ).isEmpty():
        raise ConstraintViolation(f"{name} holds a load that is later than {load_time}")
    return table.replace(
        refresh_versions(existing, records, key_column, load_time, user)
    )


def list_dictionaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records of the named dictionaries into a common schema."""

    def to_common_schema(name: str) -> DataFrame:
        column_aliases = zip(
            DICTIONARY_COLUMNS[name],
            ("code", "label", "detail_1", "detail_2"),
            strict=False,
        )
        return tables[name].selectExpr(
            f"'{name}' AS dictionary",
            *(
                f"CAST({column} AS STRING) AS {alias}"
                for column, alias in column_aliases
            ),
            *tables[name].drop(*DICTIONARY_COLUMNS[name]).columns,
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(to_common_schema, tables),
    )


def load_dictionaries(
    spark: SparkSession, files: Mapping[str, str], target: str | None = None, **options
) -> DataFrame:
    """Load each named dictionary from its file, passing ``options`` to ``load_dictionary``, and return their union."""
    target = resolve_target_folder(spark, target)
    loads = (
        partial(load_dictionary, spark, name, path, target, **options)
        for name, path in files.items()
    )
    return list_dictionaries(dict(zip(files, run_concurrently(spark, *loads))))
