"""Reports on the clinic's patients, doctors and bills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.aggregates import distinct_estimate, distinct_sketch, total
from cuadre.functions.dates import completed_years
from cuadre.functions.money import RATE_TYPE
from cuadre.functions.periods import (
    month_index_to_period,
    period_to_month_index,
    period_of,
)
from cuadre.operators.bands import with_bands
from cuadre.operators.joins import lookup
from cuadre.operators.summaries import explode_values
from cuadre.plans.clinic.fines import age_bands
from cuadre.plans.clinic.visits import (
    VISITS,
    filter_known_specialties,
    payment_delay_days,
    deduplicate_visits,
)
from cuadre.sources.catalog import get_code_list
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

# Aggregation levels of the lateness rollup, indexed by grouping_id over specialty and month.
_ROLLUP_LEVELS = ["specialty_month", "specialty", "month", "total"]


def patient_age_discounts(
    spark: SparkSession, source: Source, *, on: date = date(2026, 2, 28)
) -> DataFrame:
    """Return each person's age in completed years and highest senior discount as of a date."""
    tables = Tables.open(spark, source)
    age = F.when(
        F.col("fecha_nacimiento") <= F.lit(on), completed_years("fecha_nacimiento", on)
    )
    people = tables["persona"].select("numrun", age.alias("age"))
    return with_bands(people, F.col("age"), age_bands(tables)).select(
        "numrun",
        "age",
        F.col("band_count").alias("matching_bands"),
        F.zeroifnull("max_percent").cast(RATE_TYPE).alias("discount"),
    )


def busiest_doctors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top doctors by visits per unit and year, with ties and unit and clinic metrics."""
    tables = Tables.open(spark, source)
    visit_counts = materialize(
        deduplicate_visits(tables[VISITS].filter(F.col("fecha_atencion").isNotNull()))
        .groupBy(F.year("fecha_atencion").alias("visit_year"), "med_run")
        .agg(F.count("*").alias("visits"))
    )
    doctors = (
        tables["empleado"]
        .join(get_code_list(tables, "unidad", "uni_id"), "uni_id", "semi")
        .select("uni_id", F.col("numrun_emp").alias("med_run"))
    )
    yearly_max = visit_counts.groupBy("visit_year").agg(
        F.max("visits").alias("clinic_max")
    )
    active_doctors = visit_counts.join(doctors, "med_run")
    unit_metrics = (
        active_doctors.groupBy("visit_year", "uni_id")
        .agg(
            F.max("visits").alias("visits"),
            F.count("*").alias("active_doctors"),
            F.sum("visits").alias("unit_visits"),
        )
        .join(
            doctors.groupBy("uni_id").agg(F.count("*").alias("unit_doctors")), "uni_id"
        )
        .join(yearly_max, "visit_year")
    )
    return lookup(
        active_doctors, unit_metrics, ["visit_year", "uni_id", "visits"], ["med_run"]
    ).select(
        "visit_year",
        "med_run",
        "uni_id",
        "visits",
        "unit_doctors",
        (F.col("unit_doctors") - F.col("active_doctors")).alias("idle_doctors"),
        "unit_visits",
        "clinic_max",
    )


def clinic_lateness_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize on-time, late and unpaid bills by specialty and due month. Subtotals use key 0."""
    tables = Tables.open(spark, source)
    bills = filter_known_specialties(tables[VISITS], tables).filter(
        F.col("fecha_venc_pago").isNotNull()
    )
    delay = payment_delay_days()
    metrics = {
        "bills": F.count("*"),
        "late_bills": F.count_if(delay > 0),
        "unpaid_bills": F.count_if(delay.isNull()),
        "days_late": total(delay, where=delay > 0),
    }
    # Pre-aggregate the bills, because cube replicates its input once per grouping set.
    return (
        deduplicate_visits(bills)
        .groupBy("esp_id", period_of("fecha_venc_pago").alias("due_month"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .cube("esp_id", "due_month")
        .agg(
            F.grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select(
            F.lit(_ROLLUP_LEVELS)[F.col("level")].alias("row_level"),
            F.zeroifnull("esp_id").alias("esp_id"),
            F.zeroifnull("due_month").alias("due_month"),
            *metrics,
            F.try_divide("days_late", "late_bills").alias("mean_days_late"),
        )
    )


def approx_rolling_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per specialty, monthly and over a trailing 12-month window.

    Visits are scanned once to build monthly sketches, and each sketch is reused in 12 windows.
    """
    tables = Tables.open(spark, source)
    monthly_sketches = (
        filter_known_specialties(tables[VISITS], tables)
        .dropna(subset=["fecha_atencion", "pac_run"])
        .groupBy("esp_id", period_of("fecha_atencion").alias("seen_in"))
        .agg(distinct_sketch("pac_run").alias("patients"))
    )
    window_end = month_index_to_period(
        period_to_month_index(F.col("seen_in")) + F.col("age")
    ).cast("int")
    return (
        explode_values(monthly_sketches, "age", range(12))
        .groupBy("esp_id", window_end.alias("year_month"))
        .agg(
            distinct_estimate(F.when(F.col("age") == 0, F.col("patients"))).alias(
                "patients_month"
            ),
            distinct_estimate("patients").alias("patients_12_months"),
        )
        .filter(F.col("patients_month") > 0)
    )
