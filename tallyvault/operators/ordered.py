"""Skew-tolerant ordered window functions for keys that may be too large for a single task.

A hot key's rows are range-partitioned into *slices* at sampled boundaries, and the window runs within each
slice. State that crosses slice boundaries, such as the preceding row or a running count, comes from a small
summary table with one row per slice. Without hot keys this is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyvault.functions.columns import ColumnOrName, as_column, as_struct, quoted
from tallyvault.operators.skew import HotKeys, get_hot_key_threshold, key_hash_sql
from tallyvault.sources.folders import materialize_with_counts

# Approximate bounds on the total number of slices across all hot keys.
MIN_SLICES, MAX_SLICES = 16, 32_768
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's partial result within its own slice."""
    summary: Callable[[Column], Column]
    """Aggregates a whole slice, given its sort key struct."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the summaries of the key's other slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the ``within`` and ``carry`` results into the final value."""


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _shifted_struct(
    shift_fn: Callable[[ColumnOrName], Column],
    columns: Sequence[str],
    window: WindowSpec,
) -> Column:
    """Shift each column before building the struct, to avoid shuffling the struct alongside its source columns."""
    values = struct(*(shift_fn(name).over(window).alias(name) for name in columns))
    return when(shift_fn(lit(True)).over(window), values)


def lag_struct(*columns: str) -> WindowScan:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    row = as_struct(columns)
    return WindowScan(
        within=lambda window: _shifted_struct(lag, columns, window),
        summary=lambda order: max_by(row, order),
        carry=lambda summary, slice_window: lag(summary).over(slice_window),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> WindowScan:
    """Return the next row's columns as a struct, or null for a key's last row."""
    row = as_struct(columns)
    return WindowScan(
        within=lambda window: _shifted_struct(lead, columns, window),
        summary=lambda order: min_by(row, order),
        carry=lambda summary, slice_window: lead(summary).over(slice_window),
        combine=coalesce,
    )


def running_sum(value: ColumnOrName) -> WindowScan:
    """Compute the cumulative sum up to and including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _preceding_rows_window(slice_window)
        ),
        combine=lambda local_sum, carried_sum: coalesce(
            local_sum + carried_sum, local_sum, carried_sum
        ),
    )


def position() -> WindowScan:
    """Compute the 1-based row number within each key, as a ``bigint``."""
    return running_sum(lit(1))


def max_before(value: ColumnOrName) -> WindowScan:
    """Compute the maximum value over all preceding rows."""
    return WindowScan(
        within=lambda window: F.max(value).over(_preceding_rows_window(window)),
        summary=lambda order: F.max(value),
        carry=lambda summary, slice_window: F.max(summary).over(
            _preceding_rows_window(slice_window)
        ),
        combine=greatest,
    )


def last_before(value: ColumnOrName) -> WindowScan:
    """Return the last non-null value among the preceding rows."""
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summary=lambda order: max_by(value, when(as_column(value).isNotNull(), order)),
        carry=lambda summary, slice_window: last(summary, ignorenulls=True).over(
            _preceding_rows_window(slice_window)
        ),
        combine=coalesce,
    )


class KeyedOrder:
    """A window partitioned by ``keys`` and sorted ascending by the ``order`` columns.

    ``reference_df`` is sampled once to find the hot keys and their slice boundaries. It only needs a distribution
    similar to the rows scanned later, so a raw table can replace an expensive derived one. Rows that tie on
    ``order`` stay in one slice but their order is nondeterministic, so deduplicate first. If ``keys`` is empty, the
    whole table is treated as one hot key.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
        nulls_last: bool = False,
    ):
        self.keys = list(keys)
        self.order = [
            asc_nulls_last(name) if nulls_last else asc(name) for name in order
        ]
        sort_fields = (
            f"{name} IS NULL, {name}" if nulls_last else name
            for name in map(quoted, order)
        )
        self._place = expr(f"struct({', '.join(sort_fields)})")
        if hot is None:
            hot = (
                HotKeys.find(reference_df.select(*keys))
                if keys
                else HotKeys({0: reference_df.count()})
            )
        self.hot = hot
        self._cuts, self._cut_count = (
            self._sample_cuts(reference_df) if self.hot else (None, 0)
        )

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add a column for each scan."""
        return self.scan_in_steps(df, scans)

    def scan_in_steps(self, df: DataFrame, *steps: dict[str, WindowScan]) -> DataFrame:
        """Apply several sets of scans with a single shuffle. Each step may reference columns from earlier steps."""
        if not self._cut_count:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            for scans in steps:
                df = df.withColumns(
                    {name: scan.within(window) for name, scan in scans.items()}
                )
            return df

        df = self._with_slice(df)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        join_condition = expr(
            " AND ".join(
                f"{key} <=> _carried.{key}"
                for key in map(quoted, [*self.keys, "_slice"])
            )
        )
        for scans in steps:
            partial_results = df.withColumns(
                {name: scan.within(window) for name, scan in scans.items()}
            )
            joined = partial_results.join(
                self._small(self._carries(df, scans)), join_condition, "left"
            )
            result_cols = {
                name: scan.combine(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            df = joined.withColumns(result_cols).drop("_carried")
        return df.drop("_slice")

    def _sample_cuts(self, reference_df: DataFrame) -> tuple[DataFrame, int]:
        """Return each hot key's sampled slice boundaries as a sorted array, and the total boundary count."""
        hot_row_count = sum(self.hot.rows.values())
        rows_per_slice = max(
            min(
                get_hot_key_threshold(reference_df.sparkSession),
                hot_row_count // MIN_SLICES,
            ),
            hot_row_count // MAX_SLICES,
            1,
        )
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        hash_sql = key_hash_sql(self.keys)
        sample = reference_df.filter(self.hot.contain(hash_sql)).sample(
            stride / rows_per_slice, seed=2
        )
        boundaries, counts = materialize_with_counts(
            sample.select(expr(f"{hash_sql} AS _cut_key"), self._place.alias("cut"))
            .withColumn(
                "place", expr("row_number() OVER (PARTITION BY _cut_key ORDER BY cut)")
            )
            .filter(f"place % {stride} = 0")
        )
        return (
            boundaries.groupBy("_cut_key").agg(
                expr("sort_array(collect_list(cut)) AS _cuts")
            ),
            counts["rows"],
        )

    def _small(self, slice_metadata: DataFrame) -> DataFrame:
        """Broadcast a table with one entry per slice, unless sampling produced far more slices than planned."""
        return (
            broadcast(slice_metadata)
            if self._cut_count <= 2 * MAX_SLICES
            else slice_metadata
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries that sort before the row, using binary search."""
        if self.keys:
            df = df.join(
                self._small(self._cuts),
                expr(f"{key_hash_sql(self.keys)} = _cut_key"),
                "left",
            )
        else:
            df = df.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        df = df.withColumns({"_slice": lit(0), "_place": self._place})
        for bit in reversed(range(self._cut_count.bit_length())):
            step = 1 << bit
            df = df.withColumn(
                "_slice",
                expr(
                    f"_slice + IF(get(_cuts, _slice + {step - 1}) < _place, {step}, 0)"
                ),
            )
        return df.drop("_cut_key", "_cuts", "_place")

    def _carries(self, sliced_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one struct per hot key slice, with its keys, slice index and the values carried from other slices."""
        summaries = (
            sliced_df.filter(self.hot.contain(key_hash_sql(self.keys)))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(scan.summary(self._place).alias(name) for name, scan in scans.items())
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = [
            scan.carry(col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            struct(*self.keys, "_slice", *carry_cols).alias("_carried")
        )
