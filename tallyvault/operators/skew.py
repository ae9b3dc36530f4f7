"""Hot key detection and skew-aware joins.

A settlement account, a placeholder phone number or the walk-in customer can make up a third of a table.
Adaptive query execution (AQE) handles skew only when both sides of a join read directly from a shuffle, which
is not true of the usual "aggregate per key, then join back" pattern. Hot keys are therefore detected up front
from a small sample. The sample only affects partitioning, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tallyvault.functions.columns import exprs, quoted
from tallyvault.sources.folders import materialize

HOT_ROWS_SETTING = "spark.tallyvault.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# The hot key list is serialized with the tasks. Any key beyond this limit has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4096

MAX_DICTIONARY_BYTES = 16 * 1024 * 1024

# Size in 64-bit words of the Bloom filter that is broadcast in place of a larger table. Sized for ten million keys;
# beyond that, more false positives reach the exact join.
FILTER_WORDS = 1 << 20

# Minimum on-disk bytes per task, and the bytes per core at which a scan already saturates all cores.
MIN_TASK_BYTES = 128 * 1024
BUSY_CORE_BYTES = 4 * 1024 * 1024

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for the 64-bit hash that identifies hot keys. A collision only splits a key unnecessarily."""
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of hot keys, indexed by key hash.

    ``bunched`` is true if one of the largest keys is concentrated in a single partition, as happens with
    highly compressed duplicate rows.
    """

    rows: dict[int, int] = field(default_factory=dict)
    bunched: bool = False

    @classmethod
    def find(cls, *key_dfs: DataFrame) -> "HotKeys":
        """Detect hot keys in multiple DataFrames with one job, using all columns of each as its key."""
        return cls._count(
            [
                _sample_key_hashes(df, [df.columns], index)
                for index, df in enumerate(key_dfs)
            ]
        )

    @classmethod
    def find_in(cls, rows: DataFrame, *keys: Sequence[str]) -> "HotKeys":
        """Detect hot values for multiple keys of one DataFrame in a single pass."""
        return cls._count([_sample_key_hashes(rows, keys)])

    @classmethod
    def _count(cls, samples: list[DataFrame]) -> "HotKeys":
        threshold = get_hot_key_threshold(samples[0].sparkSession)
        fraction = _get_sample_fraction(samples[0].sparkSession)
        top_keys = (
            reduce(DataFrame.union, samples)
            .groupBy("frame", "key", "part")
            .count()
            .groupBy("frame", "key")
            .agg(
                *exprs(
                    f"CAST(sum(count) / {fraction}D AS BIGINT) AS rows",
                    "2 * max(count) > sum(count) AS bunched",
                )
            )
            .filter(f"rows >= {threshold}")
            .orderBy(desc("rows"))
            .take(MAX_HOT_KEYS)
        )
        is_concentrated = any(
            stats.bunched for stats in top_keys if 4 * stats.rows >= top_keys[0].rows
        )
        return cls(
            {stats.key: stats.rows for stats in reversed(top_keys)}, is_concentrated
        )

    def __bool__(self) -> bool:
        return bool(self.rows)

    def contain(self, hash_sql: str) -> Column:
        """Return a predicate that is true when a ``key_hash_sql`` expression matches a hot key."""
        return expr(_in_list_sql(hash_sql, self.rows))

    def salts(self, hash_sql: str, rows_per_task: int) -> Column:
        """Return the number of salts for a ``key_hash_sql`` expression: a power of two based on the key's row count."""
        keys_by_num_salts = defaultdict(list)
        for key, row_count in self.rows.items():
            keys_by_num_salts[
                min(
                    MAX_SALTS,
                    4 << (math.ceil(row_count / rows_per_task) - 1).bit_length(),
                )
            ].append(key)
        branches = " ".join(
            f"WHEN {_in_list_sql(hash_sql, keys)} THEN {num_salts}"
            for num_salts, keys in keys_by_num_salts.items()
        )
        return expr(f"CASE {branches} ELSE 1 END")


NO_HOT_KEYS = HotKeys()


def _in_list_sql(hash_sql: str, keys: Iterable[int]) -> str:
    return f"{hash_sql} IN ({', '.join(f'{key}L' for key in keys)})"


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark))


def _sample_key_hashes(
    rows: DataFrame, keys: Sequence[Sequence[str]], start_index: int = 0
) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {key_hash_sql(key)}" for index, key in enumerate(keys, start_index)
    )
    sample = rows.sample(_get_sample_fraction(rows.sparkSession), seed=1)
    return sample.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (frame, key)",
        "spark_partition_id() AS part",
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    nulls_match: bool = False,
    condition: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    Rows with a hot key are salted, and the matching lookup rows are replicated for every salt.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and ``condition`` is an additional SQL join
    predicate. Pass ``hot`` if hot keys are cheaper to detect in an upstream table than in ``rows``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would keep the repeated lookup rows")
    if hot is None:
        hot = HotKeys.find(rows.select(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(key_aliases)
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"{quoted(key)} {equality_op} {quoted(alias)}"
        for key, alias in key_aliases.items()
    ]
    if condition:
        predicates.append(f"({condition})")
    if hot:
        rows_per_task = get_hot_key_threshold(rows.sparkSession)
        dtypes = dict(rows.dtypes)
        cast_keys_sql = ", ".join(
            f"try_cast({quoted(key_aliases[key])} AS {dtypes[key]})" for key in keys
        )
        max_salt = hot.salts(f"xxhash64({cast_keys_sql})", rows_per_task) - 1
        rows = _with_salt(
            rows, hot.salts(key_hash_sql(keys), rows_per_task), hot.bunched
        )
        lookup = lookup.withColumn("_lookup_salt", explode(sequence(lit(0), max_salt)))
        predicates.append("_salt = _lookup_salt")
    joined = rows.join(lookup, expr(" AND ".join(predicates)), how)
    return joined.drop("_salt", "_lookup_salt", *key_aliases.values())


def _with_salt(rows: DataFrame, num_salts: Column, is_concentrated: bool) -> DataFrame:
    """Add a salt column that distributes even identical rows and is deterministic across task retries.

    The input partition ID provides this at no extra cost. Keys concentrated in one partition also need the
    row's position within that partition, which is deterministic only after sorting.
    """
    salt_source = spark_partition_id()
    if is_concentrated:
        rows = rows.sortWithinPartitions(expr(key_hash_sql(rows.columns)))
        salt_source += monotonically_increasing_id()
    return rows.withColumn("_salt", (salt_source % num_salts).cast("int"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work. Large scans are returned unchanged.

    A Parquet row group is read by a single task, so an incremental load with few files would leave most cores idle.
    If ``rows`` is a join result of unknown size, pass the ``scan`` that it is a subset of.
    """
    size_bytes = _estimate_size_bytes(rows if scan is None else scan)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * BUSY_CORE_BYTES
        else rows
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by key, sizing partitions by row count, with at least one partition per core.

    Spark sizes tasks by compressed bytes, a poor cost estimate when a task runs several sorts and aggregations.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, math.ceil(row_count / rows_per_task)), *keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return _estimate_size_bytes(table) <= MAX_DICTIONARY_BYTES


def dictionary_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a reference table, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(lookup):
        return lookup_join(rows, broadcast(lookup), keys, how, hot=NO_HOT_KEYS)
    return lookup_join(rows, lookup, keys, how)


def flag_possible_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose key is in ``others`` using a Bloom filter, without shuffling them. May flag false positives."""
    return _build_bloom_filter(others, keys, dict(rows.dtypes))(rows, flag_column)


def _build_bloom_filter(
    others: DataFrame, keys: Sequence[str], dtypes: dict[str, str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Materialize a Bloom filter of the keys in ``others`` and return a function that flags possible matches.

    The key columns of the probed DataFrame must have the given ``dtypes``.
    """
    hash_sql = key_hash_sql(keys)
    word_index = f"pmod({hash_sql}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS INT))"
        for shift in (40, 46, 52)
    )
    cast_keys = others.select(
        *(col(quoted(key)).try_cast(dtypes[key]).alias(key) for key in keys)
    )
    bloom_filter = materialize(
        cast_keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )

    def probe_filter(rows: DataFrame, flag_column: str) -> DataFrame:
        probed = rows.join(
            broadcast(bloom_filter), expr(f"{word_index} = _word"), "left"
        )
        return probed.withColumn(
            flag_column, expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
        ).drop("_word", "_bits")

    return probe_filter


def filter_by_key_decisions(
    rows: DataFrame, decisions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is marked ``kept`` in ``decisions``.

    ``decisions`` must be materialized, cover every key in ``rows``, and mark null keys as ``kept``.
    Rows are prefiltered with a Bloom filter of the kept keys. Its false positives are identified from
    ``decisions``, so only those keys need an anti join.
    """
    probe_filter = _build_bloom_filter(
        decisions.filter("kept"), keys, dict(rows.dtypes)
    )
    false_positives = probe_filter(decisions.filter("NOT kept"), "_passed").filter(
        "_passed"
    )
    return anti_join(
        probe_filter(rows, "_passed").filter("_passed").drop("_passed"),
        false_positives,
        keys,
        sparse=True,
    )


def prefilter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in the materialized table ``others``, without shuffling them.

    If ``others`` is too large to broadcast, a Bloom filter is used and the result may include false positives.
    """
    if fits_broadcast(others):
        return dictionary_join(rows, others.select(*keys).distinct(), keys, "left_semi")
    return (
        flag_possible_matches(rows, others, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    **options,
) -> DataFrame:
    """Run ``lookup_join`` against a materialized table that few rows match. Most unmatched rows skip the shuffle."""
    if fits_broadcast(lookup):
        return lookup_join(
            rows, broadcast(lookup), keys, how, hot=NO_HOT_KEYS, **options
        )
    flagged = flag_possible_matches(rows, lookup, keys, "_possible")
    joined = lookup_join(
        flagged.filter("_possible").drop("_possible"),
        lookup,
        keys,
        how,
        hot=hot,
        **options,
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter("NOT _possible").drop("_possible"), allowMissingColumns=True
    )


def semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Return rows whose key is in ``others``. Handles skew on either side. Pass ``sparse`` if few rows match."""
    return _key_join(rows, others, keys, "left_semi", **options)


def anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Return rows whose key is not in ``others``. Handles skew on either side. Pass ``sparse`` if few rows match."""
    return _key_join(rows, others, keys, "left_anti", **options)


def _key_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    how: str,
    sparse: bool = False,
    **options,
) -> DataFrame:
    distinct_keys = others.select(*keys).distinct()
    if sparse:
        return sparse_join(rows, materialize(distinct_keys), keys, how, **options)
    return lookup_join(rows, distinct_keys, keys, how, **options)
