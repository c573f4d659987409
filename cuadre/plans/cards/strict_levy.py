"""Levy on the current year's cash advances, with strict validation.

Purchases with a cash advance are exempt, each amount must match exactly one band, and a year is
only published if every expected advance was processed. This job writes to the same two tables as
the first-match levy, so use separate warehouses to keep both outputs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import LEVY_RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.functions.rules import first_match
from cuadre.operators.ordering import sort_for_report
from cuadre.operators.summaries import sort_by_month, monthly_sparse
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.levy import (
    LEVY_DETAIL,
    LEVY_SUMMARY,
    to_levy_detail,
    totals_by_type,
    with_levy,
)
from cuadre.plans.cards.transactions import (
    CARD_TABLES,
    DETAIL_ORDER,
    advance_types,
    customer_transactions,
    filter_by_types,
    get_transactions_for_years,
    deduplicate_transactions,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.scratch import literal_frame
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

# Summary labels, and the LIKE pattern that identifies super advance type names.
PLAIN_LABEL = "Avance en Efectivo"
SUPER_LABEL = "Súper Avance en Efectivo"
SUPER_PATTERN = "S%PER%"

VALIDATION_ERRORS = ("no_customer", "no_band", "several_bands")


def strict_validation_status() -> Column:
    """Return the first validation error for a levied advance, or ``processed`` if it is valid."""
    band_count = F.col("band_count")
    return first_match(
        [
            (F.col("numrun").isNull(), "no_customer"),
            (F.col("monto_total_transaccion").isNull() | (band_count == 0), "no_band"),
            (band_count > 1, "several_bands"),
        ],
        "processed",
    )


def strict_category() -> Column:
    """Map the transaction type name to its summary label."""
    is_super = F.upper("tipo_transaccion").like(SUPER_PATTERN)
    return F.when(is_super, SUPER_LABEL).otherwise(PLAIN_LABEL)


def build_strict_summary(detail: DataFrame) -> DataFrame:
    """Sum amounts and levies by month and category, keeping groups with a positive amount.

    If any levy in a group is null, the group's total is null rather than understated.
    """
    return monthly_sparse(
        totals_by_type(detail).withColumn("tipo_transaccion", strict_category()),
        "tipo_transaccion",
        positive="monto_total_transacciones",
        monto_total_transacciones=F.sum("amount"),
        aporte_total_abif=F.when(F.bool_and("all_levied"), F.sum("levy")),
    )


def run_strict_levy(
    tables: Tables, warehouse: Warehouse, *, run_date: date = LEVY_RUN_DATE
) -> RunResult:
    """Rebuild the levy detail and summary for the run date's year; publish if counts reconcile."""
    tables.require(*CARD_TABLES)
    transactions = get_transactions_for_years(tables, run_date.year)
    types = advance_types(tables).filter(~F.col("is_purchase"))
    # Count independently of the lookup joins to detect any rows they drop or duplicate.
    expected_count = deduplicate_transactions(
        filter_by_types(transactions, types)
    ).count()

    advances = customer_transactions(transactions, types, card_holders(tables), "left")
    validated = with_levy(advances, tables).withColumn(
        "outcome", strict_validation_status()
    )
    is_processed = F.col("outcome") == "processed"
    error_counts = dict.fromkeys(VALIDATION_ERRORS, 0)

    with warehouse.release() as release:
        detail_rows = to_levy_detail(validated.filter(is_processed), name_width=None)
        detail = release.replace(LEVY_DETAIL, detail_rows)
        summary = release.replace(LEVY_SUMMARY, build_strict_summary(detail))
        processed_count = release.rows(LEVY_DETAIL)
        if processed_count != expected_count:
            error_counts.update(
                validated.filter(~is_processed).groupBy("outcome").count().collect()
            )
            reasons = ", ".join(
                f"{error}: {count}" for error, count in error_counts.items()
            )
            release.refuse(
                f"processed {processed_count} of {expected_count} advances ({reasons})"
            )
    return report(
        "strict levy",
        release,
        {LEVY_DETAIL: detail, LEVY_SUMMARY: summary},
        year=run_date.year,
        expected=expected_count,
        **error_counts,
        processed=processed_count,
    )


def strict_levy_detail(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = LEVY_RUN_DATE,
) -> DataFrame:
    """Run :func:`run_strict_levy` and return processed advances by date, even if unpublished."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_strict_levy(tables, warehouse, run_date=run_date)
    return sort_for_report(result.tables[LEVY_DETAIL], *DETAIL_ORDER)


def strict_levy_summary(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = LEVY_RUN_DATE,
) -> DataFrame:
    """Run :func:`run_strict_levy` and return totals by month and category, even if unpublished."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_strict_levy(tables, warehouse, run_date=run_date)
    return sort_by_month(result.tables[LEVY_SUMMARY], "tipo_transaccion")


def strict_levy_checked_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    years: Sequence[int] = (2024, 2025, 2026),
) -> DataFrame:
    """Run the strict levy for each year and report its counts and the published totals after it.

    A rejected year leaves the last published tables in place and does not block later years.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    metric_names = ("expected", *VALIDATION_ERRORS, "processed")
    rows = []
    for year in years:
        result = run_strict_levy(tables, warehouse, run_date=date(year, 12, 31))
        detail = warehouse.read_or_empty(LEVY_DETAIL, result.tables[LEVY_DETAIL].schema)
        totals = detail.agg(F.count("*"), total("monto_transaccion")).first()
        rows.append(
            (
                year,
                *(result.figures[name] for name in metric_names),
                result.published,
                *totals,
            )
        )
    metrics_ddl = ", ".join(f"{name} bigint" for name in metric_names)
    return literal_frame(
        spark,
        rows,
        f"levy_year int, {metrics_ddl}, published boolean, stored_rows bigint, stored_amount bigint",
    )
