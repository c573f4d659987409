"""Card year-end close pipeline: last year's points, then this year's first-match levy."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import LEVY_RUN_DATE, RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.plans.cards.levy import LEVY_DETAIL, LEVY_SUMMARY, run_advance_levy
from cuadre.plans.cards.points import (
    CATEGORIES,
    POINTS_DETAIL,
    POINTS_SUMMARY,
    PointsRules,
    run_card_points,
)
from cuadre.plans.cards.transactions import CARD_TABLES
from cuadre.plans.runs import (
    CONTROL_TOTALS,
    RunResult,
    build_control_row,
    run_recovery_drill,
    run_stages,
)
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse


def run_card_year_close(
    tables: Tables,
    warehouse: Warehouse,
    *,
    points_date: date = RUN_DATE,
    levy_date: date = LEVY_RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> RunResult:
    """Rebuild the points and levy tables and compute their control totals.

    An interrupted run is resumed if its input files are unchanged.
    """
    points_year = points_date.year - 1
    levy_year = levy_date.year
    tables.pin(*CARD_TABLES)
    stages = {
        "points": partial(
            run_card_points, tables, warehouse, run_date=points_date, rules=rules
        ),
        "levy": partial(run_advance_levy, tables, warehouse, run_date=levy_date),
    }
    arguments = f"{points_date} {levy_date} {rules}"
    fingerprint = tables.fingerprint(*CARD_TABLES)
    levy_result = run_stages(
        warehouse, "card year close", arguments, fingerprint, stages
    )["levy"]

    total_points = sum(F.col(f"total_puntos_{category}") for category in CATEGORIES)
    rows = []
    for name, points_col in {
        POINTS_DETAIL: "puntos_allthebest",
        POINTS_SUMMARY: total_points,
    }.items():
        row = build_control_row(
            name, points_year, warehouse.read(name), total(points_col)
        )
        rows.append(row.withColumn("published", F.lit(True)))
    for name, levy_col in {
        LEVY_DETAIL: "aporte_sbif",
        LEVY_SUMMARY: "aporte_total_abif",
    }.items():
        row = build_control_row(
            name, levy_year, levy_result.tables[name], total(levy_col)
        )
        rows.append(row.withColumn("published", F.lit(levy_result.published)))
    return RunResult(
        "card year close",
        {"points_year": points_year, "levy_year": levy_year},
        {CONTROL_TOTALS: reduce(DataFrame.unionByName, rows)},
        levy_result.refusals,
    )


def card_year_close_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    points_date: date = RUN_DATE,
    levy_date: date = LEVY_RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Run the year-end close as a recovery drill and return control totals for its four tables.

    The failure is injected at the worst-case point, between the levy detail and summary writes.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    job = partial(
        run_card_year_close,
        tables,
        points_date=points_date,
        levy_date=levy_date,
        rules=rules,
    )
    return run_recovery_drill(job, warehouse, stop_before=LEVY_SUMMARY).tables[
        CONTROL_TOTALS
    ]
