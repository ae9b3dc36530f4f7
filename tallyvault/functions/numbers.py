"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, when

from tallyvault.functions.columns import ColumnOrName, as_column


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` for two counts, rounded half up to three decimals, or null if ``total`` is 0.

    Rounding uses integer division because a decimal quotient would be rounded twice.
    """
    part = as_column(part).cast("decimal(19,0)")
    total = as_column(total).cast("decimal(19,0)")
    thousandths = call_function(
        "div", part * 200_000 + total, when(total != 0, total * 2)
    )
    return (thousandths * expr("0.001")).cast("decimal(18,3)")
