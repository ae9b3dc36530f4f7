"""Interval operations on periods defined by ``start_date`` (inclusive) and ``end_date`` (exclusive).

Rows are always aggregated to one per key and day before a window is applied. Window partition size is therefore
bounded by the number of calendar days, regardless of how many rows a key has.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from tallyvault.operators.skew import HotKeys, repartition_by_row_count, lookup_join
from tallyvault.sources.folders import materialize_with_counts

# Keys with more periods than this use a segment tree lookup instead of a range join.
HOT_KEY_PERIOD_THRESHOLD = 64

# A timeline task joins each period to every boundary date of its key, which takes a few kilobytes per period.
PERIODS_PER_TASK = 50_000

# Days are the leaves of a segment tree with heap-style node numbering. 23 levels span the years 1 to 9999.
_TREE_LEVELS = 23
_EPOCH_LEAF = 3 << (_TREE_LEVELS - 1)


def find_best_covering_value(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    best: Literal["max", "min"] = "max",
) -> DataFrame:
    """For each distinct key and ``day``, return the ``best`` (max or min) ``value`` of the key's covering periods.

    The value is null if no period covers the day. A range join would be quadratic for hot keys, so they use a
    segment tree, which gives the same result.
    """
    keys = list(keys)
    days = days.select(*keys, "day").distinct()
    regular_periods, hot_periods, hot_keys_df = _split_hot_keys(periods, keys)
    if hot_periods is None:
        return _find_best_by_range_join(days, regular_periods, keys, best)
    return _find_best_by_range_join(
        days.join(hot_keys_df, keys, "left_anti"), regular_periods, keys, best
    ).unionByName(
        _find_best_by_segment_tree(
            days.join(hot_keys_df, keys, "left_semi"), hot_periods, keys, best
        )
    )


def _split_hot_keys(
    periods: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return the non-empty periods of regular keys, those of hot keys (``None`` without any), and the hot keys."""
    periods = periods.filter("start_date < end_date").select(
        *keys, "start_date", "end_date", "value"
    )
    period_counts = periods.groupBy(*keys).count()
    hot_keys_df, counts = materialize_with_counts(
        period_counts.filter(f"count > {HOT_KEY_PERIOD_THRESHOLD}").drop("count")
    )
    if not counts["rows"]:
        return periods, None, hot_keys_df
    skewed_join_keys = HotKeys.find(periods.select(*keys))
    regular_periods, hot_periods = (
        lookup_join(periods, hot_keys_df, keys, how, hot=skewed_join_keys)
        for how in ("left_anti", "left_semi")
    )
    return regular_periods, hot_periods, hot_keys_df


def _find_best_by_range_join(
    days: DataFrame, periods: DataFrame, keys: list[str], best: str
) -> DataFrame:
    best_value = expr(
        f"{best}(IF(start_date <= day AND day < end_date, value, NULL)) AS value"
    )
    return days.join(periods, keys, "left").groupBy(*keys, "day").agg(best_value)


def _find_best_by_segment_tree(
    days: DataFrame, periods: DataFrame, keys: list[str], best: str
) -> DataFrame:
    """Decompose each period into segment tree nodes of 1, 2, 4, ... days, and keep the best value per node.

    At each level, only the outermost nodes that fit inside the period are needed. Each day then looks up the one
    node per level that contains it, so the work per row is logarithmic in the supported date range.
    """
    levels_sql = f"explode(sequence(0, {_TREE_LEVELS - 1})) AS level"
    best_value = expr(f"{best}(value) AS value")
    tree_nodes = (
        periods.selectExpr("*", levels_sql)
        .selectExpr(
            *keys,
            "value",
            f"shiftright(unix_date(start_date) + {_EPOCH_LEAF} - 1, level) + 1 AS first_block",
            f"shiftright(unix_date(end_date) + {_EPOCH_LEAF}, level) - 1 AS last_block",
        )
        .filter("first_block <= last_block")
        .selectExpr(
            *keys,
            "value",
            "stack(2, IF(first_block % 2 = 1, first_block, NULL), IF(last_block % 2 = 0, last_block, NULL)) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy(*keys, "block")
        .agg(best_value)
    )
    probes = days.selectExpr("*", levels_sql).selectExpr(
        "*", f"shiftright(unix_date(day) + {_EPOCH_LEAF}, level) AS block"
    )
    return (
        probes.join(tree_nodes, [*keys, "block"], "left")
        .groupBy(*keys, "day")
        .agg(best_value)
    )


def collapse_state_runs(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive rows with the same non-null ``state`` into maximal periods.

    ``states`` must have one row per key and ``day`` on which the state may change. Each key's last state must be null.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    changes = states.withColumn("prior", lag("state").over(window)).filter(
        "state IS DISTINCT FROM prior"
    )
    runs = changes.withColumn("end_date", lead("day").over(window)).filter(
        "state IS NOT NULL"
    )
    return runs.selectExpr(*keys, "day AS start_date", "end_date", "state")


def build_timeline(
    periods: DataFrame, keys: Sequence[str], state_sql: str
) -> DataFrame:
    """Resolve overlapping periods into non-overlapping runs of constant state.

    On each day, the period with the highest ``value`` takes precedence. ``state_sql`` derives the state from that
    value, or evaluates to null for days that should be excluded.
    """
    keys = list(keys)

    def get_boundary_dates(df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, "stack(2, start_date, end_date) AS day").distinct()

    regular_periods, hot_periods, _ = _split_hot_keys(periods, keys)
    # These keys are known to have few rows, so all steps can reuse a single shuffle by key.
    regular_periods = repartition_by_row_count(
        regular_periods, keys, periods.count(), PERIODS_PER_TASK
    )
    value_dfs = [
        _find_best_by_range_join(
            get_boundary_dates(regular_periods), regular_periods, keys, "max"
        )
    ]
    if hot_periods is not None:
        value_dfs.append(
            _find_best_by_segment_tree(
                get_boundary_dates(hot_periods), hot_periods, keys, "max"
            )
        )
    state_dfs = (
        df.selectExpr(*keys, "day", f"IF(value IS NULL, NULL, {state_sql}) AS state")
        for df in value_dfs
    )
    return reduce(DataFrame.union, (collapse_state_runs(df, keys) for df in state_dfs))


def assign_island_ids(
    periods: DataFrame,
    keys: Sequence[str],
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Add an ``island`` id shared by a key's periods that overlap or are adjacent, directly or transitively.

    Callers should first aggregate the periods to about one row per key and start.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = periods.withColumn(
        "island", when(col(start) <= max_previous_end, 0).otherwise(1)
    )
    return with_gap_flags.withColumn("island", F.sum("island").over(window))


def subtract_periods(
    periods: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's maximal date ranges that are covered by ``periods`` but not by ``exclusions``."""
    deltas_template = (
        "stack(2, start_date, {0}, {1}, end_date, -{0}, -{1}) AS (day, held, taken)"
    )
    deltas = periods.filter("start_date < end_date").selectExpr(
        *keys, deltas_template.format(1, 0)
    )
    deltas = deltas.union(
        exclusions.filter("start_date < end_date").selectExpr(
            *keys, deltas_template.format(0, 1)
        )
    )
    daily_deltas = deltas.groupBy(*keys, "day").agg(
        F.sum("held").alias("held"), F.sum("taken").alias("taken")
    )
    window = Window.partitionBy(*keys).orderBy("day")
    is_included = (F.sum("held").over(window) > 0) & (F.sum("taken").over(window) == 0)
    return collapse_state_runs(
        daily_deltas.withColumn("state", when(is_included, True)), keys
    ).drop("state")
