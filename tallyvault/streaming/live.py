"""Streaming jobs that ingest Parquet files delivered to an inbox folder by an upstream system.

Each job processes the backlog and returns its sink's result, or runs until stopped if ``continuously`` is set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.functions.clock import run_timestamp
from tallyvault.plans.inputs import read_master_data
from tallyvault.sources import schemas
from tallyvault.streaming import changes
from tallyvault.streaming.history import HistorySink
from tallyvault.streaming.parties import ContactRegisterSink, ModelFeedSink

LOG_SINKS = {
    "history": HistorySink,
    "replica": changes.ReplicaSink,
    "windows": changes.OperationWindowSink,
    "ratios": changes.StatusRatioSink,
    "bursts": changes.BurstSink,
    "closures": changes.QuickClosureSink,
}


def follow_change_log(
    spark: SparkSession,
    inbox: str,
    target: str,
    sink: str = "history",
    continuously: bool = False,
) -> DataFrame:
    """Stream incoming change log files into one sink: history, replica, windows, ratios, bursts or closures."""
    if sink not in LOG_SINKS:
        raise ValueError(
            f"There is no sink {sink!r}; choose from {', '.join(LOG_SINKS)}"
        )
    return LOG_SINKS[sink](spark, target).follow(
        inbox, schemas.CHANGE_LOG, continuously
    )


def follow_contacts(
    spark: SparkSession,
    source: str,
    inbox: str,
    target: str,
    run_time: datetime | None = None,
    continuously: bool = False,
) -> DataFrame:
    """Stream incoming contact files into the contact register, using the master data valid at startup."""
    sink = ContactRegisterSink(
        spark, target, read_master_data(spark, source, run_timestamp(run_time))
    )
    return sink.follow(inbox, schemas.COUNTERPARTY_CONTACT, continuously)


def follow_model_feed(
    spark: SparkSession, inbox: str, target: str, continuously: bool = False
) -> DataFrame:
    """Stream incoming files of raw text lines into the party, account and link tables."""
    return ModelFeedSink(spark, target).follow(inbox, schemas.MODEL_FEED, continuously)
