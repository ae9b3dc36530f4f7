"""Tests for model accuracy on held-out data and for leakage of that data into training."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from tallyvault.functions.clock import timestamp_literal
from tallyvault.operators import learning
from tallyvault.plans import models
from tallyvault.plans.defaults import DUMP_TIME, FORECAST_START, RUN_TIME
from tallyvault.plans.inputs import read_contacts, read_log
from tallyvault.sources import schemas
from tests.build import create_dataframe, write_tables


def area_under_curve(labelled_scores):
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def test_contact_quality(spark, medium_source):
    contacts_df = read_contacts(spark, medium_source)
    predictions = models.contact_quality_model(spark, medium_source).collect()
    held_out = [
        (row.is_good, row.good_probability)
        for row in predictions
        if row.row_role == "test"
    ]
    assert len(predictions) == contacts_df.count()
    assert area_under_curve(held_out) >= 0.70
    assert abs(sum(label - score for label, score in held_out)) <= 0.05 * len(held_out)

    corrupted_code = expr("IF(counterparty_rk % 5 = 0, 'BAD', contact_quality_code)")
    relabelled_df = contacts_df.withColumn("contact_quality_code", corrupted_code)
    rerun_scores = sorted(
        row.good_probability
        for row in learning.score_contacts(relabelled_df, RUN_TIME).collect()
    )
    assert rerun_scores == pytest.approx(
        sorted(row.good_probability for row in predictions), abs=1e-9
    )


def test_account_closures(spark, medium_source):
    predictions = models.account_closure_model(spark, medium_source).collect()
    assert (
        area_under_curve(
            [(row.closed_soon, row.closure_probability) for row in predictions]
        )
        >= 0.63
    )

    pre_cutoff_df = read_log(spark, medium_source).filter(
        col("updated_dttm") < timestamp_literal(DUMP_TIME)
    )
    rerun_scores = {
        row.id: row.closure_probability
        for row in learning.predict_closures(pre_cutoff_df, DUMP_TIME).collect()
    }
    assert rerun_scores == pytest.approx(
        {row.id: row.closure_probability for row in predictions}, abs=1e-9
    )


def test_closure_model_selects_open_accounts_and_labels_closures_within_horizon(spark):
    changes = [
        (1, None, "I", -1),
        (1, "closed", "U", 0),
        (2, "opened", "I", -1),
        (2, "closed", "U", 14),
    ]
    changes += [(3, "closed", "U", -1), (4, "opened", "D", -1), (5, "opened", "I", 0)]
    log_rows = [
        (
            key,
            status,
            None,
            None,
            operation,
            DUMP_TIME + timedelta(day_offset),
            RUN_TIME,
        )
        for key, status, operation, day_offset in changes
    ]
    predictions_df = learning.predict_closures(
        create_dataframe(spark, log_rows, schemas.CHANGE_LOG), DUMP_TIME
    )
    assert sorted(predictions_df.collect()) == [
        (1, None, True, 0.5),
        (2, "opened", False, 0.5),
    ]


def test_forecast(spark, medium_source):
    forecast = sorted(models.daily_operations_forecast(spark, medium_source).collect())
    assert len(forecast) == 42
    total_absolute_error = sum(
        abs(row.actual_changes - row.predicted_changes) for row in forecast
    )
    assert total_absolute_error <= 0.25 * sum(row.actual_changes for row in forecast)

    pre_cutoff_df = read_log(spark, medium_source).filter(
        col("updated_dttm") < timestamp_literal(FORECAST_START)
    )
    rerun_forecast = sorted(
        learning.forecast_operations(pre_cutoff_df, FORECAST_START.date()).collect()
    )
    assert [row.predicted_changes for row in rerun_forecast] == pytest.approx(
        [row.predicted_changes for row in forecast]
    )


def test_model_learns_every_category(spark):
    train_df = spark.range(3000).selectExpr(
        "CAST(id % 150 AS STRING) AS branch", "id % 2 = 0 AS is_good"
    )
    predictions = learning.with_probability(
        train_df.distinct(), train_df, ["branch"], "is_good", "score"
    ).collect()
    assert len(predictions) == 150 and all(
        abs(row.score - row.is_good) < 0.4 for row in predictions
    )


def test_forecast_training_includes_oldest_days(spark):
    def forecast_total_changes(first_day_count):
        timestamps = [
            FORECAST_START - timedelta(days_ago)
            for days_ago in [*range(1, 73), *[73] * first_day_count]
        ]
        log_rows = [
            (key, None, None, None, "I", updated_at, RUN_TIME)
            for key, updated_at in enumerate(timestamps)
        ]
        forecast_df = learning.forecast_operations(
            create_dataframe(spark, log_rows, schemas.CHANGE_LOG), FORECAST_START.date()
        )
        return sum(row.predicted_changes for row in forecast_df.collect())

    assert forecast_total_changes(1) == pytest.approx(14)
    assert forecast_total_changes(20) < 13


@pytest.mark.parametrize(
    "job", [models.contact_quality_model, models.account_closure_model]
)
def test_probabilities_are_valid_for_edge_case_data(
    spark, awkward_source, hot_keys, job
):
    assert all(0 <= row[-1] <= 1 for row in job(spark, awkward_source).collect())


def test_forecast_is_zero_for_empty_log(spark, tmp_path):
    forecast = models.daily_operations_forecast(spark, write_tables(tmp_path)).collect()
    assert [row[2:] for row in forecast] == [(0, 0.0)] * 42
