"""Approximate card activity metrics. Tasks shuffle a few small sketches instead of raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.aggregates import distinct_estimate, distinct_sketch
from cuadre.operators.joins import fits_broadcast
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    all_advances,
    drop_undated,
    transaction_month,
    with_type,
)
from cuadre.sources.tables import Source, Tables

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Cards tracked per possible heavy hitter. Keeps the count error within a fifth of the threshold.
_TRACKED_PER_HEAVY_CARD = 20


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active and cash advance customers per month and per year (month 0)."""
    tables = Tables.open(spark, source)
    holders = card_holders(tables)
    activity = with_type(drop_undated(tables[TRANSACTIONS]), tables).select(
        "nro_tarjeta",
        F.year("fecha_transaccion").alias("activity_year"),
        F.month("fecha_transaccion").alias("month"),
        "is_advance",
    )
    if fits_broadcast(holders):
        activity = activity.withColumn("count", F.lit(1))
        holders = F.broadcast(holders)
    else:
        # Pre-aggregate to a few rows per card and month so hot keys cannot skew the join.
        activity = activity.groupBy(*activity.columns).count()
    return (
        activity.join(holders, "nro_tarjeta")
        .groupBy("activity_year", "month")
        .agg(
            F.sum("count").alias("rows"),
            distinct_sketch("numrun").alias("users"),
            distinct_sketch(F.when(F.col("is_advance"), F.col("numrun"))).alias(
                "borrowers"
            ),
        )
        .withColumn("activity_month", F.explode(F.array("month", F.lit(0))))
        .groupBy("activity_year", "activity_month")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            distinct_estimate("users").alias("customers"),
            distinct_estimate("borrowers").alias("advance_customers"),
        )
    )


def approx_advance_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of raw advance amounts per year and type, for setting band limits."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "monto_total_transaccion", fractions, _QUANTILE_ACCURACY
    )
    keys = ["advance_year", "cod_tptran_tarjeta"]
    return (
        drop_undated(all_advances(Tables.open(spark, source)))
        .filter(F.col("monto_total_transaccion").isNotNull())
        .withColumn("advance_year", F.year("fecha_transaccion"))
        .groupBy(*keys)
        .agg(F.count("*").alias("advances"), quantiles.alias("amounts"))
        .select(*keys, "advances", F.posexplode("amounts").alias("place", "amount"))
        .select(
            *keys,
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "advances",
            "amount",
        )
    )


def approx_heavy_cards(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: cards with at least ``share`` of a month's raw rows.

    False positives are possible, but cards below ``share / 2`` are never returned.
    """
    # Midpoint between guaranteed inclusion (share) and guaranteed exclusion (share / 2).
    threshold = 0.75 * share
    top_cards = F.call_function(
        "approx_top_k",
        F.col("nro_tarjeta"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(_TRACKED_PER_HEAVY_CARD / share)),
    )
    return (
        drop_undated(Tables.open(spark, source)[TRANSACTIONS])
        .groupBy(transaction_month())
        .agg(F.count("*").alias("month_rows"), top_cards.alias("cards"))
        .select("*", F.inline("cards").alias("nro_tarjeta", "estimated_rows"))
        .filter(F.col("estimated_rows") >= threshold * F.col("month_rows"))
        .select("year_month", "nro_tarjeta", "month_rows", "estimated_rows")
    )
