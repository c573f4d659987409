"""Checks to run before issuing logins: employee ID gaps and username collisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.money import truncated_blocks
from cuadre.operators.ordering import find_case_collisions, with_line_numbers
from cuadre.plans.staff.logins import (
    FIRST_ID,
    ID_STEP,
    get_employees_with_status,
    build_login_rows,
)
from cuadre.sources.tables import Source, Tables


def employee_id_gaps(
    spark: SparkSession,
    source: Source,
    *,
    first_id: int = FIRST_ID,
    step: int = ID_STEP
) -> DataFrame:
    """Find ranges in the ID sequence, up to the highest ID in use, that would get no login.

    Gaps are derived from consecutive IDs that do get a login. The full sequence is never generated,
    so a mistyped, very large ID adds no cost.
    """
    employees = get_employees_with_status(Tables.open(spark, source), "left")
    offset = F.col("id_emp") - first_id
    slot = F.col("slot")
    gap_start = F.col("start")
    in_range = employees.filter(offset >= 0).withColumn(
        "slot", truncated_blocks(offset, step)
    )
    # A sentinel row one slot past the highest ID closes any trailing gap.
    sentinel = in_range.agg(
        (F.max(slot) + 1).alias("slot"), F.lit(True).alias("has_status")
    ).dropna()
    sequence = (
        in_range.filter(offset % step == 0)
        .select("slot", "has_status")
        .unionByName(sentinel)
    )

    numbered = with_line_numbers(sequence, "slot").withColumnRenamed(
        "line_no", "headcount"
    )
    eligible = with_line_numbers(numbered.filter("has_status"), "slot")
    previous = eligible.select(
        (F.col("line_no") + 1).alias("line_no"),
        (slot + 1).alias("start"),
        F.col("headcount").alias("headcount_before"),
    )
    return (
        eligible.join(previous, "line_no", "left")
        .fillna(0, ["start", "headcount_before"])
        .filter(gap_start < slot)
        .select(
            (first_id + gap_start * step).alias("first_id"),
            (first_id + (slot - 1) * step).alias("last_id"),
            (slot - gap_start).alias("missing_ids"),
            (F.col("headcount") - F.col("headcount_before") - 1).alias(
                "without_status"
            ),
        )
    )


def login_collisions(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find case-insensitive username collisions, ranked by employee ID within each username."""
    logins = build_login_rows(Tables.open(spark, source), run_date)
    return find_case_collisions(logins, "id_emp", "nombre_usuario")
