"""Machine learning jobs. Each returns its predictions alongside the ground truth, where available."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvault.operators import learning
from tallyvault.operators.versions import START
from tallyvault.plans.defaults import DUMP_TIME, FORECAST_START, RUN_TIME
from tallyvault.plans.inputs import read_contacts, read_log


def contact_quality_model(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train on quality-checked contacts to predict the probability that an unchecked contact is good."""
    scored = learning.score_contacts(read_contacts(spark, source), run_time)
    return scored.select(
        "counterparty_rk",
        "contact_desc",
        START,
        "row_role",
        "is_good",
        "good_probability",
    )


def account_closure_model(
    spark: SparkSession, source: str, cutoff: datetime = DUMP_TIME
) -> DataFrame:
    """Use the change log to predict which accounts will be closed in the two weeks after the cutoff."""
    return learning.predict_closures(read_log(spark, source), cutoff)


def daily_operations_forecast(
    spark: SparkSession, source: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily inserts, updates and deletes."""
    return learning.forecast_operations(read_log(spark, source), start.date())
