"""Markov chain projection of each building's arrears, fitted on its own history.

A flat's state is its number of unpaid periods: 0, 1 or 2. A single aggregation fits a 3x3
transition matrix for every building, which is then applied once per projected month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.defaults import FEE_PERIOD, UF_VALUE
from cuadre.functions.periods import period_to_month_index, trailing_periods
from cuadre.operators.summaries import explode_values
from cuadre.plans.buildings.bills import LOOKBACK_MONTHS, PERIOD, with_arrears
from cuadre.sources.schemas import FLAT_KEY
from cuadre.sources.tables import Source, Tables

ARREARS_STATES = range(LOOKBACK_MONTHS + 1)


def fee_arrears_projection(
    spark: SparkSession,
    source: Source,
    *,
    period: int = FEE_PERIOD,
    history_months: int = 15,
    months_ahead: int = 12,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Project the expected flat count per state and the fines for the months after ``period``."""
    window = Window.partitionBy(*FLAT_KEY).orderBy(PERIOD)
    state = F.col("unpaid_periods")
    month = period_to_month_index(F.col(PERIOD))
    next_state = F.when(
        F.lead(month).over(window) == month + 1, F.lead(state).over(window)
    )
    transition_counts = [
        F.array(
            *(
                F.count_if((state == src) & (F.col("next_state") == dst))
                for dst in ARREARS_STATES
            )
        )
        for src in ARREARS_STATES
    ]
    initial_counts = [
        F.count_if((state == src) & (F.col(PERIOD) == period)) for src in ARREARS_STATES
    ]
    buildings = (
        with_arrears(
            Tables.open(spark, source), trailing_periods(period, history_months)
        )
        .withColumn("next_state", next_state)
        .groupBy("id_edif")
        .agg(
            F.array(*transition_counts).alias("moves"),
            F.array(*initial_counts).cast("array<double>").alias("start"),
        )
        .filter(F.array_max("start") > 0)
    )
    months = F.sequence(F.lit(1), "months_ahead")
    flat_counts = F.col("flats")
    return (
        explode_values(buildings, "months_ahead", range(1, months_ahead + 1))
        .withColumn(
            "flats",
            F.aggregate(months, "start", lambda acc, _: _project_next_month(acc)),
        )
        .select(
            "id_edif",
            "months_ahead",
            *(flat_counts[state].alias(f"flats_{state}") for state in ARREARS_STATES),
            (
                uf_value * sum(state * flat_counts[state] for state in ARREARS_STATES)
            ).alias("expected_fines"),
        )
    )


def _project_next_month(flat_counts: Column) -> Column:
    return F.array(
        *(
            sum(
                flat_counts[src] * _transition_probability(src, dst)
                for src in ARREARS_STATES
            )
            for dst in ARREARS_STATES
        )
    )


def _transition_probability(src: int, dst: int) -> Column:
    """Estimate P(``dst`` | ``src``). A state with no observed transitions is absorbing."""
    counts = F.col("moves")[src]
    probability = F.try_divide(
        counts[dst], sum(counts[state] for state in ARREARS_STATES)
    )
    return F.coalesce(probability, F.lit(float(src == dst)))
