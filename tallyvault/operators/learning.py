"""Models trained on warehouse tables: contact quality, account closure and daily volume."""

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyvault.functions.columns import exprs, as_struct, quoted
from tallyvault.functions.dates import iso_weekday
from tallyvault.functions.text import phone_digits, quality_flag
from tallyvault.operators.changes import CHANGE_ORDER, distinct_changes
from tallyvault.operators.skew import lookup_join
from tallyvault.operators.versions import START, business_day
from tallyvault.sources.folders import materialize

# One in every N parties is held out of training for model evaluation.
HOLDOUT_MODULUS = 5

# L2 regularization strength, expressed as an equivalent number of neutral examples.
SHRINKAGE = 5

CLOSURE_HORIZON = timedelta(days=14)

# Task size for the closure model, where each task sorts its changes once per cutoff.
CHANGES_PER_TASK = 200_000

# Half-life, in weeks, of the sample weights used to fit the daily volume trend.
TREND_HALF_LIFE = 4


def fit_regression(
    estimator: LogisticRegression, train_df: DataFrame
) -> LogisticRegressionModel:
    """Fit a model and drop its training summary, which references the session and can't be sent to executors."""
    model = estimator.fit(train_df)
    model._java_obj.setSummary(
        getattr(train_df.sparkSession._jvm, "scala.Option").empty()
    )
    return model


def with_probability(
    rows: DataFrame,
    train_df: DataFrame,
    features: Collection[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the probability that the boolean ``label_col`` is true, using a logistic regression fitted on ``train_df``."""
    return fit_probability(train_df, features, label_col, output_col)(rows)


def fit_probability(
    train_df: DataFrame, features: Collection[str], label_col: str, output_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a model once and return a reusable scoring function equivalent to ``with_probability``.

    String and boolean features are treated as categorical and encoded by feature hashing. Numeric features
    should be bucketed, because training rows are pre-aggregated by value combination so that the cost of a
    solver iteration doesn't grow with the table.
    """
    aggregated = materialize(
        train_df.groupBy(
            *features, col(label_col).cast("double").alias("label")
        ).count()
    )
    total, positives = aggregated.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if positives in (0, total):
        return lambda rows: rows.withColumn(
            output_col, lit((positives + 1) / (total + 2))
        )
    hasher = FeatureHasher(inputCols=list(features), outputCol="features")
    estimator = LogisticRegression(
        weightCol="count", regParam=SHRINKAGE / total, standardization=False
    )
    model = fit_regression(estimator, hasher.transform(aggregated))
    probability = vector_to_array("probability")[1].alias(output_col)
    return lambda rows: model.transform(hasher.transform(rows)).select(
        *map(quoted, rows.columns), probability
    )


def score_contacts(contacts: DataFrame, as_of: date | datetime) -> DataFrame:
    """Add each contact's dataset split (``row_role``), ``is_good`` label and predicted ``good_probability``.

    The features are source, type, trust flag, age, value format and value frequency.
    """
    duplicate_counts = (
        contacts.groupBy("contact_desc")
        .agg(expr("count(*) AS uses"))
        .filter("uses > 1")
    )
    feature_df = (
        lookup_join(contacts, duplicate_counts, ["contact_desc"], nulls_match=True)
        .withColumns(
            {
                "good": quality_flag("contact_quality_code"),
                "digits": phone_digits("contact_desc"),
            }
        )
        .selectExpr(
            *contacts.columns,
            "IF(contact_quality_code IS NULL, NULL, good) AS is_good",
            f"""CASE WHEN contact_quality_code IS NULL THEN 'unlabelled'
                     WHEN counterparty_rk % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS row_role""",
            r"""CASE WHEN digits RLIKE r'([0-9])\1{6}$' THEN 'filler'
                     WHEN digits IS NOT NULL THEN 'number'
                     WHEN contact_desc LIKE '%@%' THEN 'mail'
                     WHEN contact_type_cd = 'PostalAddress' THEN 'address' ELSE 'junk' END AS shape""",
            "CAST(floor(log(4, coalesce(uses, 1))) AS STRING) AS crowding",
            f"coalesce(datediff(DATE '{business_day(as_of)}', {START}) DIV 730, 0) AS age",
        )
    )
    features = [
        "src_cd",
        "contact_type_cd",
        "trust_system_flg",
        "shape",
        "crowding",
        "age",
    ]
    scored = with_probability(
        feature_df,
        feature_df.filter("row_role = 'train'"),
        features,
        "is_good",
        "good_probability",
    )
    return scored.selectExpr(
        *contacts.columns, "row_role", "is_good", "good_probability"
    )


def predict_closures(
    change_log: DataFrame, cutoff: datetime, horizon: timedelta = CLOSURE_HORIZON
) -> DataFrame:
    """Predict the probability that each account open at the cutoff is closed within the horizon.

    The model is trained on account snapshots from one and two horizons earlier, so neither features nor
    labels leak data from after the cutoff. ``closed_soon`` is the actual outcome according to the change log.
    """
    cutoffs = [f"TIMESTAMP_NTZ '{cutoff - lag * horizon}'" for lag in range(3)]
    horizon_interval = f"INTERVAL {int(horizon.total_seconds())} SECONDS"
    snapshots = materialize(
        distinct_changes(change_log, CHANGES_PER_TASK)
        .withColumn("change", as_struct([*CHANGE_ORDER, "operation_type"]))
        .selectExpr("*", f"explode(array({', '.join(cutoffs)})) AS cutoff")
        .filter(f"updated_dttm < cutoff + {horizon_interval}")
        .selectExpr("*", "updated_dttm < cutoff AS is_past")
        .groupBy("id", "cutoff")
        .agg(
            *exprs(
                "max(IF(is_past, change, NULL)) AS last",
                "count_if(is_past) AS changes",
                f"count_if(is_past AND updated_dttm >= cutoff - {horizon_interval}) AS recent_changes",
                "count_if(NOT is_past AND operation_type = 'U' AND status_nm = 'closed') > 0 AS closed_soon",
            )
        )
        .filter(
            "last.operation_type != 'D' AND last.status_nm IS DISTINCT FROM 'closed'"
        )
        .selectExpr(
            "id",
            f"cutoff = {cutoffs[0]} AS is_wanted",
            "last.status_nm AS last_status",
            "last.operation_type AS last_operation",
            "round(log2(changes)) AS activity",
            "round(log2(recent_changes + 1)) AS recent_activity",
            "round(log2(datediff(cutoff, last.updated_dttm) + 1)) AS idleness",
            "closed_soon",
        )
    )
    features = [
        "last_status",
        "last_operation",
        "activity",
        "recent_activity",
        "idleness",
    ]
    scoring_df = snapshots.filter("is_wanted")
    train_df = snapshots.filter("NOT is_wanted")
    predictions = with_probability(
        scoring_df, train_df, features, "closed_soon", "closure_probability"
    )
    return predictions.select("id", "last_status", "closed_soon", "closure_probability")


def forecast_operations(
    change_log: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast daily insert, update and delete counts, and return them alongside the actuals.

    Each operation's volume is modelled as a linear weekly trend times the weekday's share of weekly volume. The share
    is a median over complete weeks, so holidays don't distort it. The trend is fitted to all earlier days by weighted
    least squares, with higher weights for recent days.
    """
    daily_groups = distinct_changes(change_log).groupBy(
        expr("to_date(updated_dttm) AS day"), "operation_type"
    )
    daily_counts = materialize(daily_groups.agg(expr("count(*) AS changes")))
    log_start = daily_counts.agg(F.min("day")).first()[0] or start_date
    date_spine = (
        change_log.sparkSession.range(
            min((log_start - start_date).days, -7), days, numPartitions=1
        )
        .selectExpr(
            f"date_add(DATE '{start_date}', CAST(id AS INT)) AS day",
            "floor(id / 7) AS week",
            "explode(array('I', 'U', 'D')) AS operation_type",
        )
        .join(daily_counts, ["day", "operation_type"], "left")
        .fillna(0, "changes")
        .withColumn("weekday", iso_weekday("day"))
    )
    train_df = date_spine.filter("week < 0")
    week_window = "OVER (PARTITION BY operation_type, week)"
    weekly = train_df.selectExpr(
        "*",
        f"IF(count(*) {week_window} = 7, sum(changes) {week_window}, NULL) AS weekly",
    )
    shares = weekly.groupBy("operation_type", "weekday").agg(
        expr("median(try_divide(changes, weekly)) AS share")
    )
    weight = f"pow(2, week / {TREND_HALF_LIFE})"
    moments = {
        "x": "share * week",
        "xx": "share * week * week",
        "y": "changes",
        "xy": "changes * week",
    }
    means = (
        f"try_divide(sum({weight} * {term}), sum({weight} * share)) AS {name}"
        for name, term in moments.items()
    )
    weighted_means = (
        train_df.join(shares, ["operation_type", "weekday"])
        .groupBy("operation_type")
        .agg(*exprs(*means))
    )
    trend = weighted_means.selectExpr(
        "operation_type",
        "IF(xx - x * x > 1e-9, (xy - x * y) / (xx - x * x), 0) AS growth",
        "y - growth * x AS level",
    )
    forecast_df = (
        date_spine.filter("week >= 0")
        .join(trend, "operation_type")
        .join(shares, ["operation_type", "weekday"])
    )
    return forecast_df.selectExpr(
        "day AS forecast_date",
        "operation_type",
        "changes AS actual_changes",
        "greatest((level + growth * week) * share, 0) AS predicted_changes",
    )
