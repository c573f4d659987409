"""Apply deferrals to the source schedule in a single batch, and preview their impact.

For a schedule that persists across runs, see :mod:`cuadre.plans.loans.deferral_book`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import shift_due_date
from cuadre.functions.money import apply_surcharge
from cuadre.operators.ordering import with_line_numbers, top_per_group
from cuadre.operators.summaries import filter_near_group_max
from cuadre.plans.loans.deferral_rules import (
    LOAN,
    LOANS,
    SCHEDULE,
    DeferralRules,
    generate_deferred_instalments,
    apply_deferrals,
    chain_deferrals,
    surcharge_rate,
    is_accepted,
    validate_requests,
    get_last_instalments,
    get_loan_terms,
    overflowed,
    with_waiver,
)
from cuadre.plans.runs import RunResult, logger, report
from cuadre.sources.schemas import INSTALMENT_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Release, Warehouse

REJECTS = "deferral_rejects"
APPLIED = "deferrals_applied"
OVERFLOWS = "deferrals_overflowed"
REQUEST_COLUMNS = ("id_solicitud", "nro_cliente", LOAN, "cuotas_postergar", "outcome")

# A schedule's tail includes instalments within this offset of the maximum instalment number.
TAIL_INSTALMENTS = 2


def validate_source_requests(tables: Tables, rules: DeferralRules) -> DataFrame:
    """Validate all deferral requests against the source schedule."""
    tables.require("solicitud", LOANS, SCHEDULE, "catalogo")
    terms = get_loan_terms(
        tables, tables[LOANS], get_last_instalments(tables[SCHEDULE]), rules
    )
    return materialize(validate_requests(tables["solicitud"], terms))


def get_first_deferrals(
    validated: DataFrame, tables: Tables, run_date: date, rules: DeferralRules
) -> DataFrame:
    """Select each loan's earliest accepted request as its deferral for the batch."""
    earliest = top_per_group(
        validated.filter(is_accepted()), [LOAN], ["id_solicitud"], 1
    )
    year = run_date.year - 1
    return materialize(
        with_waiver(earliest, "id_solicitud", tables[LOANS], year, rules)
    )


def record_overflows(deferrals: DataFrame, release: Release, *, replace: bool) -> int:
    """Write deferrals whose amount overflowed to the overflow table and return their count."""
    overflows = overflowed(deferrals)
    count = overflows.count()
    if count:
        location = f"table {OVERFLOWS} in {release.warehouse.root.path}"
        logger.warning(
            "%d deferrals outgrew a bigint and have no value; see %s", count, location
        )
    if replace and release.warehouse.has(OVERFLOWS):
        release.replace(OVERFLOWS, overflows)
    elif count:
        release.append(OVERFLOWS, overflows)
    return count


def format_schedule_tail(
    schedule: DataFrame, max_numbers: DataFrame, within: int = TAIL_INSTALMENTS
) -> DataFrame:
    """Return instalments at most ``within`` below each loan's maximum number, with line numbers."""
    tails = materialize(
        filter_near_group_max(schedule, max_numbers, "nro_cuota", within)
    )
    return with_line_numbers(tails, LOAN, "fecha_venc_cuota", "nro_cuota")


def run_deferral_batch(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> RunResult:
    """Apply at most one deferral per loan, then publish the schedule and unapplied requests."""
    if warehouse.has(APPLIED):
        raise ValueError(
            f"{warehouse.root.path} holds a deferral book, which a batch would erase"
        )
    validated = validate_source_requests(tables, rules)
    deferrals = get_first_deferrals(validated, tables, run_date, rules)
    unapplied = (
        validated.join(deferrals, "id_solicitud", "anti")
        .select(*REQUEST_COLUMNS)
        .replace("accepted", "superseded", subset="outcome")
    )
    with warehouse.release() as release:
        schedule = release.replace(
            SCHEDULE, apply_deferrals(tables[SCHEDULE], deferrals)
        )
        rejects = release.replace(REJECTS, unapplied)
        overflow_count = record_overflows(deferrals, release, replace=True)
    return report(
        "deferral batch",
        release,
        {SCHEDULE: schedule, REJECTS: rejects},
        applied=deferrals.count(),
        not_applied=release.rows(REJECTS),
        overflowed=overflow_count,
    )


def instalment_deferral(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Run :func:`run_deferral_batch` and return the full updated schedule."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_deferral_batch(tables, warehouse, run_date=run_date, rules=rules)
    return result.tables[SCHEDULE]


def deferral_request_outcomes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Return each request's surcharge rate or rejection reason, and publish rejected requests."""
    validated = validate_source_requests(Tables.open(spark, source), rules)
    with Warehouse(spark, output).release() as release:
        release.replace(
            REJECTS, validated.filter(~is_accepted()).select(*REQUEST_COLUMNS)
        )
    label = F.col("product.label").alias("tipo_credito")
    return validated.select("id_solicitud", label, "outcome", "tasa")


def schedule_tail_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    within: int = TAIL_INSTALMENTS,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """List each deferred loan's instalments at most ``within`` below its new maximum number."""
    tables = Tables.open(spark, source)
    deferrals = get_first_deferrals(
        validate_source_requests(tables, rules), tables, run_date, rules
    )
    max_number = (F.col("last_number") + F.col("cuotas_postergar")).alias("nro_cuota")
    schedule = apply_deferrals(tables[SCHEDULE], deferrals)
    return format_schedule_tail(schedule, deferrals.select(LOAN, max_number), within)


def waiver_overwrites(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Return each waived instalment with its ``forgiven`` amount and any overwritten payment.

    A waiver overwrites the payment columns, so this is the only audit trail of the actual payment.
    """
    tables = Tables.open(spark, source)
    deferrals = get_first_deferrals(
        validate_source_requests(tables, rules), tables, run_date, rules
    )
    waivers = deferrals.filter("waived").withColumnRenamed("last_number", "nro_cuota")
    return waivers.join(tables[SCHEDULE], list(INSTALMENT_KEY)).select(
        *INSTALMENT_KEY,
        "id_solicitud",
        (F.col("valor_cuota") - F.zeroifnull("monto_pagado")).alias("forgiven"),
        F.col("fecha_pago_cuota").alias("erased_payment_day"),
        F.col("monto_pagado").alias("erased_payment"),
    )


def repeated_deferrals(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Return instalments added by applying all valid requests in order, compounding surcharges.

    Requests whose amount overflows bigint keep their instalments and go in the overflow table.
    """
    accepted = validate_source_requests(Tables.open(spark, source), rules).filter(
        is_accepted()
    )
    deferrals = materialize(chain_deferrals(accepted))
    with Warehouse(spark, output).release() as release:
        record_overflows(deferrals, release, replace=True)
    return generate_deferred_instalments(deferrals)


def deferral_offers(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Quote each loan's deferral options: new amount, surcharge, final due date and waiver flag."""
    tables = Tables.open(spark, source)
    terms = get_loan_terms(
        tables, tables[LOANS], get_last_instalments(tables[SCHEDULE]), rules
    )
    eligible = terms.filter(
        F.col("product").isNotNull() & F.col("last_number").isNotNull()
    )
    allowed_counts = F.sequence(F.lit(1).cast("bigint"), "product.most")
    instalment_count = F.col("cuotas_postergar")
    last_value = F.col("last_value")
    new_value = apply_surcharge(last_value, surcharge_rate())
    return (
        with_waiver(
            materialize(eligible), LOAN, tables[LOANS], run_date.year - 1, rules
        )
        .withColumn("cuotas_postergar", F.explode(allowed_counts))
        .select(
            LOAN,
            instalment_count,
            "last_number",
            new_value.alias("new_value"),
            (instalment_count * (new_value - last_value)).alias("surcharge"),
            shift_due_date(F.col("last_due"), instalment_count).alias("final_due"),
            "waived",
        )
    )
