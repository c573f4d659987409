"""Bill-to-payment matching shared by all building jobs.

A flat has at most one bill per period, so a per-flat window is bounded by the number of periods.
Payments are always aggregated to one row per bill before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.periods import is_valid_period, shift_period
from cuadre.operators.joins import aggregate_lookup, with_missing_periods
from cuadre.sources.schemas import BILL_KEY, FLAT_KEY, PERIOD
from cuadre.sources.tables import Tables

BILLS = "gasto_comun"
PAYMENTS = "pago_gasto_comun"

# Number of previous months checked when calculating a fine.
LOOKBACK_MONTHS = 2


def valid_bills(tables: Tables) -> DataFrame:
    """Return the bills whose period is a valid calendar month."""
    return tables[BILLS].filter(is_valid_period(F.col(PERIOD)))


def with_arrears(tables: Tables, periods: Sequence[int] | None = None) -> DataFrame:
    """Return the bills for ``periods`` (default: all) with an ``unpaid_periods`` column.

    It counts the consecutive months without a payment immediately before the bill, capped at two.
    Any payment row counts, regardless of its amount, and unbilled months are treated as billed.
    """
    bills = valid_bills(tables)
    payments = tables[PAYMENTS]
    if periods is not None:
        bills = tables.of_periods(
            BILLS, lambda col: col.isin(*periods) & is_valid_period(col)
        )
        earliest = shift_period(F.lit(min(periods)), -LOOKBACK_MONTHS)
        payments = tables.of_periods(
            PAYMENTS, lambda col: col.between(earliest, max(periods) - 1)
        )
    arrears = with_missing_periods(bills, payments, FLAT_KEY, PERIOD, LOOKBACK_MONTHS)
    return arrears.withColumnRenamed("missing_periods", "unpaid_periods")


def with_unpaid_flag(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``is_unpaid``, true when no payment row matches the bill's period and flat."""
    with_counts = aggregate_lookup(bills, payments, BILL_KEY, payment_rows=F.count("*"))
    return with_counts.withColumn("is_unpaid", F.col("payment_rows") == 0).drop(
        "payment_rows"
    )
