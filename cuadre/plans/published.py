"""End-of-run reports built only from published tables.

Each report includes all stored columns, sorted and with line numbers. Reports are read-only and
neither run jobs nor read source tables, so their results change only when the job is rerun.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.periods import parse_period_label
from cuadre.operators.joins import lookup
from cuadre.operators.ordering import with_line_numbers
from cuadre.plans.buildings.bills import BILLS
from cuadre.plans.buildings.notices import (
    FINE_COLUMN,
    NOTICES,
    fined_bills,
    run_fee_period,
)
from cuadre.plans.cards.levy import LEVY_DETAIL, LEVY_SUMMARY, run_advance_levy
from cuadre.plans.cards.points import POINTS_DETAIL, run_card_points
from cuadre.plans.cards.transactions import DETAIL_ORDER
from cuadre.plans.clinic.community_service import (
    POSTINGS,
    SURNAMES,
    build_posting_report,
    run_community_service,
)
from cuadre.plans.clinic.fines import FINES, run_late_payment_fines
from cuadre.plans.loans.deferral import (
    TAIL_INSTALMENTS,
    run_deferral_batch,
    format_schedule_tail,
)
from cuadre.plans.loans.deferral_rules import DEFERRAL_REQUEST, LOAN, SCHEDULE
from cuadre.plans.loans.loyalty import REWARDS
from cuadre.plans.staff.logins import LOGINS
from cuadre.sources.folders import Folder
from cuadre.sources.schemas import BILL_KEY, INSTALMENT_KEY, PERIOD, TRANSACTION_KEY
from cuadre.sources.scratch import literal_frame, create_scratch_folder
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse


def rewards_report(warehouse: Warehouse) -> DataFrame:
    """Return published rewards, ordered by customer number descending."""
    return with_line_numbers(warehouse.read(REWARDS), F.bitwise_not("nro_cliente"))


def logins_report(warehouse: Warehouse) -> DataFrame:
    """Return published usernames and initial passwords, ordered by employee ID."""
    return with_line_numbers(warehouse.read(LOGINS), "id_emp")


def points_report(warehouse: Warehouse) -> DataFrame:
    """Return published points, ordered by date, customer and transaction."""
    return with_line_numbers(warehouse.read(POINTS_DETAIL), *DETAIL_ORDER)


def levy_report(warehouse: Warehouse) -> DataFrame:
    """Return published levies, ordered by date, customer and transaction."""
    return with_line_numbers(warehouse.read(LEVY_DETAIL), *DETAIL_ORDER)


def levy_summary_report(warehouse: Warehouse) -> DataFrame:
    """Return the published levy summary, ordered chronologically by month, then by category."""
    summary = warehouse.read(LEVY_SUMMARY)
    return with_line_numbers(
        summary, parse_period_label("mes_anno"), "tipo_transaccion"
    )


def fines_report(warehouse: Warehouse) -> DataFrame:
    """Return published late-payment fines, ordered by due date and patient."""
    return with_line_numbers(
        warehouse.read(FINES), "fecha_venc_pago", "pac_nombre", "ate_id"
    )


def notices_report(
    warehouse: Warehouse, *, periods: Sequence[int] | None = None
) -> DataFrame:
    """Return published notices for ``periods`` (default all), ordered by building name and flat."""
    return with_line_numbers(
        warehouse.read(NOTICES, periods), "nombre_edif", "nro_depto", *BILL_KEY
    )


def fined_bills_report(
    warehouse: Warehouse, *, periods: Sequence[int] | None = None
) -> DataFrame:
    """Return fined bills for ``periods`` (default all), ordered by period, building and flat."""
    return with_line_numbers(fined_bills(warehouse.read(BILLS, periods)), *BILL_KEY)


def billed_periods_report(warehouse: Warehouse) -> DataFrame:
    """Aggregate published bill counts, amounts and fines by period for source reconciliation."""
    totals = (
        F.count("*").alias("bills"),
        total("monto_total_gc").alias("amount"),
        F.count_if(F.col("multa_gc") > 0).alias("fined_bills"),
        total("multa_gc").alias("fines"),
    )
    return warehouse.read(BILLS).groupBy(PERIOD).agg(*totals).orderBy(PERIOD)


def postings_report(warehouse: Warehouse) -> DataFrame:
    """Return published postings, ordered by unit and paternal surname."""
    return build_posting_report(warehouse.read(POSTINGS), warehouse.read(SURNAMES))


def tails_report(
    warehouse: Warehouse,
    *,
    loans: Sequence[int] | DataFrame,
    within: int = TAIL_INSTALMENTS,
) -> DataFrame:
    """Return the last instalments of ``loans`` in the published schedule, skipping unknown IDs."""
    if not isinstance(loans, DataFrame):
        loans = literal_frame(
            warehouse.spark, [(loan,) for loan in loans], f"{LOAN} bigint"
        )
    schedule = warehouse.read(SCHEDULE)
    instalments = lookup(
        schedule, loans.select(LOAN).distinct(), [LOAN], INSTALMENT_KEY, "semi"
    )
    last_instalments = instalments.groupBy(LOAN).agg(
        F.max("nro_cuota").alias("nro_cuota")
    )
    return format_schedule_tail(schedule, last_instalments, within)


def published_reports_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    loans: Sequence[int] | None = None,
    deliver_to: str | None = None,
) -> DataFrame:
    """Run six jobs, export reports from their published tables, and return an index of all rows.

    Each report is written in full to a new Parquet folder named after it under ``deliver_to``. The
    tails report covers ``loans``, which defaults to all loans with a deferral request. Reports are
    skipped for jobs that have never published.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    notices_only = partial(run_fee_period, charge=False)
    card_jobs = run_card_points, run_advance_levy
    clinic_jobs = run_late_payment_fines, run_community_service
    for job in (*card_jobs, *clinic_jobs, notices_only, run_deferral_batch):
        job(tables, warehouse)

    deferral_requests = tables["solicitud"].filter(F.col("tipo") == DEFERRAL_REQUEST)
    build_tails = partial(
        tails_report, loans=deferral_requests if loans is None else loans
    )
    report_specs = {
        POINTS_DETAIL: ("points", points_report, TRANSACTION_KEY, "puntos_allthebest"),
        LEVY_DETAIL: ("levy", levy_report, TRANSACTION_KEY, "aporte_sbif"),
        FINES: ("fines", fines_report, ["ate_id"], "monto_multa"),
        NOTICES: ("notices", notices_report, BILL_KEY, FINE_COLUMN),
        POSTINGS: ("postings", postings_report, ["med_run"], "total_aten_medicas"),
        SCHEDULE: ("tails", build_tails, INSTALMENT_KEY, "valor_cuota"),
    }
    folder = (
        create_scratch_folder(spark)
        if deliver_to is None
        else Folder(spark, deliver_to)
    )

    def export_report(
        name: str, report_fn: Callable, key: Sequence[str], metric: str
    ) -> DataFrame:
        report_df = report_fn(warehouse)
        path = (folder / name).path
        report_df.write.parquet(path)
        exported = spark.read.schema(report_df.schema).parquet(path)
        return exported.select(F.lit(name), "line_no", F.concat_ws("/", *key), metric)

    index = [
        export_report(*spec)
        for table, spec in report_specs.items()
        if warehouse.has(table)
    ]
    return reduce(DataFrame.union, index).toDF(
        "report_name", "line_no", "row_key", "figure"
    )
