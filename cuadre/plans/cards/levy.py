"""Levy on the current year's cash advances, using first-match band rules.

The rate comes from the band containing the advance's total amount. If bands overlap, the one with
the smallest lower bound takes precedence. Null amounts are treated as 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import LEVY_RUN_DATE
from cuadre.functions.dates import format_date
from cuadre.functions.money import percent_of
from cuadre.functions.rules import name_matches
from cuadre.functions.text import truncate_text
from cuadre.operators.bands import with_bands
from cuadre.operators.joins import fits_broadcast
from cuadre.operators.ordering import with_line_numbers
from cuadre.operators.summaries import active_months, sort_by_month, monthly_dense
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.transactions import (
    CARD_TABLES,
    DETAIL_ORDER,
    advance_types,
    customer_transactions,
    filter_by_types,
    transaction_month,
    get_transactions_for_years,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_band_list
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

LEVY_DETAIL = "detalle_aporte_sbif"
LEVY_SUMMARY = "resumen_aporte_sbif"

# Maximum stored type name length, the summary labels, and the regex that matches super advances.
TYPE_NAME_WIDTH = 40
PLAIN_LABEL = "Avance"
SUPER_LABEL = "Súper Avance"
SUPER_PATTERN = "SUPER|SÚPER"


def levy_bands(tables: Tables) -> DataFrame:
    """Return the amount bands and their levy percentages."""
    return get_band_list(tables, "tramo_aporte_sbif")


def with_levy(advances: DataFrame, tables: Tables) -> DataFrame:
    """Add the band columns and the levy ``aporte_sbif``, null if the band or rate is missing."""
    amount = F.zeroifnull("monto_total_transaccion")
    banded = with_bands(advances, amount, levy_bands(tables))
    return banded.withColumn("aporte_sbif", percent_of(amount, F.col("first_percent")))


def build_levied_advances(tables: Tables, transactions: DataFrame) -> DataFrame:
    """Return the deduplicated advances that match a customer, each with its levy."""
    advances = customer_transactions(
        transactions, advance_types(tables), card_holders(tables)
    )
    return with_levy(advances, tables)


def to_levy_detail(
    advances: DataFrame, name_width: int | None = TYPE_NAME_WIDTH
) -> DataFrame:
    """Project levied advances to the detail schema; ``monto_transaccion`` is the total amount."""
    type_name = (
        F.col("tipo_transaccion")
        if name_width is None
        else truncate_text("tipo_transaccion", name_width)
    )
    return advances.select(
        "numrun",
        "dvrun",
        "nro_tarjeta",
        "nro_transaccion",
        "fecha_transaccion",
        type_name.alias("tipo_transaccion"),
        F.col("monto_total_transaccion").alias("monto_transaccion"),
        "aporte_sbif",
    )


def build_levy_detail(tables: Tables, year: int) -> DataFrame:
    """Build the levy detail for a year's advances whose card matches a customer."""
    return to_levy_detail(
        build_levied_advances(tables, get_transactions_for_years(tables, year))
    )


def levy_category() -> Column:
    """Derive the summary label from the type name, truncated as in the detail table."""
    is_super = name_matches(
        truncate_text("tipo_transaccion", TYPE_NAME_WIDTH), SUPER_PATTERN
    )
    return F.when(is_super, SUPER_LABEL).otherwise(PLAIN_LABEL)


def totals_by_type(detail: DataFrame) -> DataFrame:
    """Pre-aggregate the detail by month and type name, so classification runs once per group."""
    return detail.groupBy(transaction_month(), "tipo_transaccion").agg(
        F.sum("monto_transaccion").alias("amount"),
        F.sum("aporte_sbif").alias("levy"),
        F.bool_and(F.col("aporte_sbif").isNotNull()).alias("all_levied"),
    )


def build_levy_summary(detail: DataFrame, months: DataFrame) -> DataFrame:
    """Sum amounts and levies for both categories in each given month, filling gaps with zeros."""
    return monthly_dense(
        months,
        totals_by_type(detail).withColumn("tipo_transaccion", levy_category()),
        "tipo_transaccion",
        (PLAIN_LABEL, SUPER_LABEL),
        monto_total_transacciones=F.sum("amount"),
        aporte_total_abif=F.sum("levy"),
    )


def run_advance_levy(
    tables: Tables, warehouse: Warehouse, *, run_date: date = LEVY_RUN_DATE
) -> RunResult:
    """Rebuild the levy detail and summary for the run date's year.

    Nothing is published if the band list is empty or any advance has a null levy.
    """
    tables.require(*CARD_TABLES)
    year = run_date.year
    transactions = get_transactions_for_years(tables, year).drop(
        "monto_transaccion", "fecha_carga"
    )
    # Left join: advances without a matching customer still count toward active months.
    types = advance_types(tables)
    holders = card_holders(tables)
    advances = customer_transactions(transactions, types, holders, "left")
    if fits_broadcast(transactions):
        months = active_months(
            filter_by_types(transactions, types), "fecha_transaccion"
        )
    else:
        # The detail and active months both read these rows, so avoid rescanning a large source.
        advances = materialize(advances)
        months = active_months(advances, "fecha_transaccion")
    new_detail = to_levy_detail(with_levy(advances.dropna(subset="numrun"), tables))
    with warehouse.release() as release:
        release.measure(LEVY_DETAIL, unlevied=F.count_if(F.isnull("aporte_sbif")))
        detail = release.replace(LEVY_DETAIL, new_detail)
        summary = release.replace(LEVY_SUMMARY, build_levy_summary(detail, months))
        if levy_bands(tables).isEmpty():
            release.refuse("the list of levy bands is empty")
        if null_levy_count := release.figures(LEVY_DETAIL)["unlevied"]:
            release.refuse(f"{null_levy_count} advances have no band or no percentage")
    return report(
        "advance levy",
        release,
        {LEVY_DETAIL: detail, LEVY_SUMMARY: summary},
        year=year,
        detail_rows=release.rows(LEVY_DETAIL),
        summary_rows=release.rows(LEVY_SUMMARY),
    )


def advance_levy_detail(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = LEVY_RUN_DATE,
) -> DataFrame:
    """Run :func:`run_advance_levy` and return the levy per advance, even if unpublished."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_advance_levy(tables, warehouse, run_date=run_date)
    return result.tables[LEVY_DETAIL]


def advance_levy_summary(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = LEVY_RUN_DATE,
) -> DataFrame:
    """Run :func:`run_advance_levy`; return the levy by month and category, even if unpublished."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_advance_levy(tables, warehouse, run_date=run_date)
    return sort_by_month(result.tables[LEVY_SUMMARY], "tipo_transaccion")


def advance_levy_report(
    spark: SparkSession, source: Source, *, run_date: date = LEVY_RUN_DATE
) -> DataFrame:
    """Return the year's levy detail with chronological line numbers and DD/MM/YYYY dates."""
    detail = build_levy_detail(Tables.open(spark, source), run_date.year)
    return (
        with_line_numbers(detail, *DETAIL_ORDER)
        .withColumn("fecha_transaccion", format_date("fecha_transaccion"))
        .withColumnRenamed("monto_transaccion", "monto_total_transaccion")
    )
