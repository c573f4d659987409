"""Run all scheduled jobs for a run date and expose their output tables as SQL views."""

import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import UF_VALUE
from cuadre.functions.aggregates import total
from cuadre.plans.buildings.bills import BILLS, PAYMENTS
from cuadre.plans.buildings.notices import FINE_COLUMN, NOTICES, run_fee_period
from cuadre.plans.cards.levy import LEVY_DETAIL, LEVY_SUMMARY, run_advance_levy
from cuadre.plans.cards.points import (
    CATEGORIES,
    POINTS_DETAIL,
    POINTS_SUMMARY,
    run_card_points,
)
from cuadre.plans.cards.transactions import CARD_TABLES
from cuadre.plans.clinic.accreditation import CLINIC_TABLES, clinic_stages
from cuadre.plans.clinic.community_service import POSTINGS
from cuadre.plans.clinic.fines import FINES
from cuadre.plans.loans.deferral_rules import LOANS
from cuadre.plans.loans.loyalty import REWARDS, run_loyalty_rewards
from cuadre.plans.runs import CONTROL_TOTALS, RunResult, run_stages
from cuadre.plans.staff.logins import LOGINS, run_employee_logins
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.views import quoted
from cuadre.sources.warehouse import Output, Warehouse

# Default billing month for building fees in a yearly run.
FEE_MONTH = 5

_INPUT_TABLES = sorted({*CARD_TABLES, *CLINIC_TABLES, LOANS, BILLS, PAYMENTS})


def run_all_jobs(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date | None = None,
    uf_value: int = UF_VALUE,
    fee_period: int | None = None,
    database: str | None = None,
) -> RunResult:
    """Run every scheduled job and compute control totals for the ten output tables.

    ``run_date`` defaults to today. A job that refuses to publish reports its reasons, leaves its
    tables unchanged (empty on the first run) and does not block other jobs. An interrupted run
    resumes if the input files are unchanged. Each table gets a view of its latest published rows
    in ``database``, which defaults to ``cuadre_<output folder name>``.
    """
    run_date = run_date or date.today()
    period = fee_period or run_date.year * 100 + FEE_MONTH
    folder_name = warehouse.root.path.rpartition("/")[2]
    database = database or "cuadre_" + re.sub("[^a-z0-9]", "_", folder_name.lower())
    tables.pin(*_INPUT_TABLES)
    warehouse.keep_views_in(database)

    def build_stage(
        job: Callable[..., RunResult], **options: object
    ) -> Callable[[], RunResult]:
        return partial(
            _run_and_ensure_tables, partial(job, tables, **options), warehouse
        )

    stages = {
        "rewards": build_stage(run_loyalty_rewards, run_date=run_date),
        "logins": build_stage(run_employee_logins, run_date=run_date),
        **clinic_stages(tables, warehouse, run_date.year),
        "points": build_stage(run_card_points, run_date=run_date),
        "levy": build_stage(run_advance_levy, run_date=run_date),
        "fees": build_stage(run_fee_period, period=period, uf_value=uf_value),
    }
    arguments = f"{run_date} {uf_value} {period}"
    results = run_stages(
        warehouse, "all jobs", arguments, tables.fingerprint(*_INPUT_TABLES), stages
    )

    totals = _control_totals(warehouse.spark, database, results)
    refusals = [
        f"{name}: {reason}"
        for name, result in results.items()
        for reason in result.refusals
    ]
    return RunResult(
        "all jobs",
        {
            "jobs": len(results),
            "refused": sum(not result.published for result in results.values()),
        },
        {
            CONTROL_TOTALS: materialize(
                totals.select(F.lit(run_date).alias("run_date"), "*")
            )
        },
        tuple(refusals),
    )


def all_jobs_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_dates: Sequence[date] = (date(2025, 12, 31), date(2026, 12, 31)),
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Call :func:`run_all_jobs` for each date on one warehouse and union the control totals."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    runs = (
        run_all_jobs(tables, warehouse, run_date=run_date, uf_value=uf_value)
        for run_date in run_dates
    )
    return reduce(DataFrame.union, (result.tables[CONTROL_TOTALS] for result in runs))


def _run_and_ensure_tables(
    job: Callable[[Warehouse], RunResult], warehouse: Warehouse
) -> RunResult:
    """Run a job and, if it refuses to publish, create its missing output tables with no rows."""
    result = job(warehouse)
    if missing := [
        name for name in result.tables if result.refusals and not warehouse.has(name)
    ]:
        with warehouse.release() as release:
            for name in missing:
                release.replace(name, result.tables[name].limit(0))
    return result


def _control_totals(
    spark: SparkSession, database: str, results: dict[str, RunResult]
) -> DataFrame:
    """Return one row of control totals per output table, read via its view as a consumer would."""
    total_points = sum(F.col(f"total_puntos_{category}") for category in CATEGORIES)
    controls = {
        REWARDS: ("rewards", total("monto_pesos_todosuma")),
        LOGINS: ("logins", F.count_distinct("nombre_usuario")),
        FINES: ("fines", total("monto_multa")),
        POSTINGS: ("postings", total("total_aten_medicas")),
        POINTS_DETAIL: ("points", total("puntos_allthebest")),
        POINTS_SUMMARY: ("points", total(total_points)),
        LEVY_DETAIL: ("levy", total("aporte_sbif")),
        LEVY_SUMMARY: ("levy", total("aporte_total_abif")),
        NOTICES: ("fees", total(FINE_COLUMN)),
        BILLS: ("fees", total("multa_gc")),
    }
    table_totals = (
        spark.table(f"{quoted(database)}.{name}").agg(
            F.lit(name).alias("table_name"),
            F.lit(results[stage].published).alias("published"),
            F.count("*").alias("row_count"),
            control_total.alias("control_total"),
        )
        for name, (stage, control_total) in controls.items()
    )
    return reduce(DataFrame.union, table_totals)
