"""Monthly statements per card: spending, points and cash advance levy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.plans.cards.levy import build_levy_detail
from cuadre.plans.cards.points import (
    PointsRules,
    member_transactions,
    build_points_detail,
)
from cuadre.plans.cards.transactions import CARD_TABLES, transaction_month
from cuadre.plans.runs import RunResult, report
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Warehouse

STATEMENTS = "card_statements"


def build_monthly_statements(
    tables: Tables, year: int, rules: PointsRules = PointsRules()
) -> DataFrame:
    """Build one row per card and month with points or levy activity in the given year.

    ``card_number`` is a string because card numbers can have 30 digits. An advance with no matching
    band is counted but adds no levy.
    """
    tables.require(*CARD_TABLES)
    points = build_points_detail(
        member_transactions(tables, year, rules), tables, rules
    )
    levies = build_levy_detail(tables, year)
    is_levy = F.col("is_levy")
    card_number = F.col("nro_tarjeta").cast("string").alias("card_number")
    return (
        points.withColumn("is_levy", F.lit(False))
        .unionByName(
            levies.withColumn("is_levy", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(card_number, transaction_month(), "numrun")
        .agg(
            F.count_if(~is_levy).alias("transactions"),
            total("monto_transaccion", where=~is_levy).alias("spent"),
            total("puntos_allthebest").alias("points"),
            F.count_if(is_levy).alias("advances"),
            total("aporte_sbif").alias("levy"),
        )
    )


def run_card_statements(
    tables: Tables,
    warehouse: Warehouse,
    *,
    year: int,
    rules: PointsRules = PointsRules()
) -> RunResult:
    """Overwrite one year's partition of the card statements, leaving other years unchanged."""
    statements = build_monthly_statements(tables, year, rules)
    with warehouse.release() as release:
        written = release.replace_partition(STATEMENTS, statements, year)
    metrics = {"year": year, "rows": release.rows(STATEMENTS)}
    return report("card statements", release, {STATEMENTS: written}, **metrics)
