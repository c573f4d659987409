"""Loan portfolio reports: arrears ageing, vintage curves and schedule data quality checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.defaults import ARREARS_CUT_OFF, MATURITY_CUT_OFF
from cuadre.functions.aggregates import total
from cuadre.functions.dates import days_late, shift_due_date
from cuadre.functions.money import floored_blocks
from cuadre.functions.periods import period_of
from cuadre.functions.rules import first_match
from cuadre.operators.joins import aggregate_lookup
from cuadre.operators.summaries import explode_values
from cuadre.plans.loans.deferral_rules import LOAN, SCHEDULE
from cuadre.sources.catalog import get_catalog_rows
from cuadre.sources.tables import Source, Tables

# Maximum days overdue (inclusive) for each ageing bucket; longer arrears fall in the last bucket.
AGEING_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
LAST_BUCKET = "over_90"
# An instalment paid more than this many days late counts as missed.
GRACE_DAYS = 30

_LONGEST_MOVE_MONTHS = 1200
_INSTALMENTS_PER_CHUNK = 4096


def is_missed() -> Column:
    """Return true for instalments that are unpaid or were paid after the grace period."""
    is_past_grace = days_late("fecha_venc_cuota", "fecha_pago_cuota") > GRACE_DAYS
    return F.col("fecha_pago_cuota").isNull() | F.coalesce(is_past_grace, F.lit(False))


def loan_arrears_ageing(
    spark: SparkSession, source: Source, *, cut_off: date = ARREARS_CUT_OFF
) -> DataFrame:
    """Aggregate loans by product and the age of their oldest overdue instalment at ``cut_off``."""
    tables = Tables.open(spark, source)
    as_of = F.lit(cut_off)
    arrears = (
        tables[SCHEDULE]
        .filter(
            (F.col("fecha_venc_cuota") < as_of)
            & (F.coalesce("fecha_pago_cuota", as_of) >= as_of)
        )
        .groupBy(LOAN)
        .agg(
            F.datediff(as_of, F.min("fecha_venc_cuota")).alias("days"),
            F.count("*").alias("instalments"),
            F.sum("valor_cuota").alias("amount"),
        )
    )
    days_overdue = F.zeroifnull("days")
    bucket_rules = (
        (days_overdue <= max_days, name) for name, max_days in AGEING_BUCKETS.items()
    )
    bucket = first_match(bucket_rules, LAST_BUCKET)
    loans = tables["credito_cliente"].filter(F.col("fecha_otorga_cred") < as_of)
    products = get_catalog_rows(tables, "credito").select(
        F.col("codigo").alias("cod_credito")
    )
    return aggregate_lookup(
        explode_values(products, "bucket", [*AGEING_BUCKETS, LAST_BUCKET]),
        loans.join(arrears, LOAN, "left").withColumn("bucket", bucket),
        ["cod_credito", "bucket"],
        loans=F.count("*"),
        overdue_instalments=F.sum("instalments"),
        overdue_amount=F.sum("amount"),
    )


def loan_vintage_curves(
    spark: SparkSession,
    source: Source,
    *,
    cut_off: date = MATURITY_CUT_OFF,
    instalments: int = 12
) -> DataFrame:
    """Compute the cumulative delinquency rate by origination month and instalment number."""
    tables = Tables.open(spark, source)
    is_delinquent = (F.col("fecha_venc_cuota") < F.lit(cut_off)) & is_missed()
    first_delinquency = F.min(F.when(is_delinquent, F.col("nro_cuota"))).alias(
        "first_bad"
    )
    cohorts = (
        tables["credito_cliente"]
        .filter(F.col("fecha_otorga_cred").isNotNull())
        .join(tables[SCHEDULE].groupBy(LOAN).agg(first_delinquency), LOAN)
        .groupBy(period_of("fecha_otorga_cred").alias("cohort"), "first_bad")
        .count()
    )
    return (
        explode_values(cohorts, "instalment_no", range(1, instalments + 1))
        .groupBy("cohort", "instalment_no")
        .agg(
            F.sum("count").alias("loans"),
            total("count", where=F.col("first_bad") <= F.col("instalment_no")).alias(
                "bad_loans"
            ),
        )
        .withColumn("bad_share", F.col("bad_loans") / F.col("loans"))
    )


def schedule_calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find instalments that follow a sequence gap or deviate from the expected monthly due date.

    Expected dates derive from the loan's *anchor*, its lowest-numbered instalment with a due date.
    Schedules are chunked by instalment number so that a very long one cannot overload one task.
    """
    instalment_no = F.col("nro_cuota")
    due_date = F.col("fecha_venc_cuota")
    chunk_keys = [LOAN, "stretch"]
    schedule = Tables.open(spark, source)[SCHEDULE].select(
        LOAN,
        instalment_no,
        due_date,
        floored_blocks(instalment_no, _INSTALMENTS_PER_CHUNK).alias("stretch"),
    )
    dated_instalment_no = F.when(due_date.isNotNull(), instalment_no)
    loan_window = Window.partitionBy(LOAN)
    chunk_context = (
        schedule.groupBy(*chunk_keys)
        .agg(
            F.max(instalment_no).alias("highest"),
            F.min(dated_instalment_no).alias("first_dated"),
            F.min_by(due_date, dated_instalment_no).alias("first_due"),
        )
        .select(
            *chunk_keys,
            F.lag("highest")
            .over(loan_window.orderBy("stretch"))
            .alias("number_before"),
            F.min("first_dated").over(loan_window).alias("anchor_number"),
            F.min_by("first_due", "first_dated").over(loan_window).alias("anchor_due"),
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(instalment_no)
    default_previous_no = F.least(instalment_no - 1, F.lit(0))
    previous_no = F.coalesce(
        F.lag(instalment_no).over(chunk_window), "number_before", default_previous_no
    )
    month_offset = F.try_subtract(instalment_no, F.col("anchor_number"))
    is_in_range = month_offset.between(-_LONGEST_MOVE_MONTHS, _LONGEST_MOVE_MONTHS)
    audited = schedule.join(chunk_context, chunk_keys).select(
        LOAN,
        instalment_no,
        due_date,
        F.when(is_in_range, shift_due_date(F.col("anchor_due"), month_offset)).alias(
            "expected_due"
        ),
        (instalment_no - previous_no - 1).alias("missing_before"),
    )
    has_expected_due_date = F.coalesce(due_date == F.col("expected_due"), F.lit(False))
    return audited.filter((F.col("missing_before") > 0) | ~has_expected_due_date)
