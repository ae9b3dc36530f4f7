"""Data quality checks. Parquet does not enforce constraints, so each check is a query that reports violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct

from tallyvault.functions.columns import exprs, quoted
from tallyvault.functions.numbers import percentage
from tallyvault.operators.ordered import KeyedOrder, max_before
from tallyvault.operators.versions import END, START


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that must hold for the job to continue."""


def _any_null(columns: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{quoted(name)} IS NULL" for name in columns) + ")"


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count null and blank (empty or space-only) values per column in a single pass."""
    dtypes = dict(df.dtypes)
    column_stats = []
    for name in columns or df.columns:
        is_blank = f"trim({quoted(name)}) = ''" if dtypes[name] == "string" else "false"
        counts = exprs(
            "count(*) AS total_rows",
            f"count_if({quoted(name)} IS NULL) AS null_rows",
            f"count_if({is_blank}) AS blank_rows",
        )
        column_stats.append(struct(lit(name).alias("column_name"), *counts))
    report = df.agg(array(*column_stats).alias("tallies")).selectExpr("inline(tallies)")
    return report.withColumn(
        "missing_percentage", percentage(expr("null_rows + blank_rows"), "total_rows")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of null and duplicate primary keys.

    A duplicate key is *conflicting* if its rows differ; otherwise they are harmless exact duplicates.
    """
    row_counts = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        *exprs("sum(_copies) AS _rows", "count(*) AS _variants")
    )
    has_null_key = _any_null(keys)
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS total_rows",
        f"coalesce(sum(IF({has_null_key}, _rows, 0)), 0) AS null_key_rows",
        f"count_if(NOT {has_null_key} AND _rows > 1) AS repeated_keys",
        f"coalesce(sum(IF({has_null_key}, 0, _rows - 1)), 0) AS surplus_rows",
        f"count_if(NOT {has_null_key} AND _variants > 1) AS conflicting_keys",
    )


def require_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintViolation`` unless the primary key is non-null and unique."""
    violation = (
        df.groupBy(*keys).count().filter(f"count > 1 OR {_any_null(keys)}").first()
    )
    if violation:
        raise ConstraintViolation(
            f"The key of {table_name} is null or repeated, for example in {violation.asDict()}"
        )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return foreign key values missing from the parent table, with the orphan row count for each."""
    key_counts = (
        child_df.groupBy(col(foreign_key).alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    orphans = key_counts.join(
        parent_df.select(col(parent_key).alias("value")).distinct(),
        "value",
        "left_anti",
    )
    return orphans.selectExpr(
        "CAST(value AS STRING) AS missing_value", "count AS orphan_rows"
    )


def check_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's distinct periods that are empty, overlap an earlier period, or start after a gap.

    ``covered_to`` is the latest end date among the key's earlier non-empty periods.
    """
    periods = df.select(*keys, START, END)
    is_non_empty = f"{START} < {END}"
    with_coverage = KeyedOrder(periods, keys, [START, END]).scan(
        periods.distinct(),
        covered_to=max_before(expr(f"IF({is_non_empty}, {END}, NULL)")),
    )
    return with_coverage.selectExpr(
        *keys,
        START,
        END,
        f"""CASE WHEN NOT {is_non_empty} THEN 'empty'
                 WHEN {START} < covered_to THEN 'overlap'
                 WHEN {START} > covered_to THEN 'gap' END AS fault""",
        f"IF({is_non_empty}, covered_to, NULL) AS covered_to",
    ).filter("fault IS NOT NULL")


def check_account_numbers(accounts: DataFrame) -> DataFrame:
    """Return the validation rules that each account violates.

    An account number has 20 digits: digits 1 to 5 are the balance account and 6 to 8 are the currency code.
    """
    well_formed = col("account_num").rlike(r"\A[0-9]{20}\z")
    rule_results = accounts.withColumn("well_formed", well_formed).selectExpr(
        "account_num",
        START,
        """stack(4,
            'format', NOT well_formed,
            'balance', well_formed AND substr(account_num, 1, 5) != second_order_account_num,
            'currency', well_formed AND substr(account_num, 6, 3) != currency_cd,
            'dates', account_close_date < account_open_date) AS (rule_name, broken)""",
    )
    violations = rule_results.filter("broken").groupBy("account_num", "rule_name")
    return violations.agg(
        *exprs("count(*) AS failing_rows", f"min({START}) AS first_date")
    )
