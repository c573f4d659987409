"""Detect cash advances that are anomalous for their customer, for review before reporting.

Each advance is compared with the customer's *other* advances (leave-one-out), so it cannot skew its
own baseline. Baselines for customers with few advances are smoothed toward those of all customers.
Scores measure surprisal in nats: a score of 7 is about as rare as one in a thousand.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.rules import first_match
from cuadre.models.fitting import smoothed_mean
from cuadre.operators.joins import lookup
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.transactions import all_advances, with_holder
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

_TYPE_COLUMN = "cod_tptran_tarjeta"
_OUTPUT_COLUMNS = (
    *TRANSACTION_KEY,
    "numrun",
    "fecha_transaccion",
    "monto_total_transaccion",
)
# Weight of the global prior in each customer's baseline, as a number of advances.
_CUSTOMER_PRIOR_WEIGHT = 5
# Variance floor, so a 10% deviation is not anomalous even if all amounts of a type are equal.
_MIN_VARIANCE = 0.01
_NIGHT_END_HOUR = 6


def unusual_advance_scores(
    spark: SparkSession, source: Source, *, review_from: float = 7.0
) -> DataFrame:
    """Score every advance by how unusual its amount, type and time are for its customer.

    ``score`` is the sum of the three component scores, and ``main_reason`` names the largest.
    """
    tables = Tables.open(spark, source)
    advances = materialize(
        with_holder(all_advances(tables), card_holders(tables)).select(
            *_OUTPUT_COLUMNS,
            _TYPE_COLUMN,
            # asinh acts like a log transform, but is also defined for zero and negative amounts.
            F.asinh("monto_total_transaccion").alias("size"),
            (F.hour("fecha_transaccion") < _NIGHT_END_HOUR)
            .cast("int")
            .alias("at_night"),
        )
    )
    advance_count, night_count = advances.agg(F.count("*"), total("at_night")).first()
    components = {
        "amount": _amount_anomaly_score(),
        "type": _type_anomaly_score(),
        "time": _time_anomaly_score(
            night_share=(night_count + 1) / (advance_count + 2)
        ),
    }
    score = F.round(sum(map(F.col, components)), 6)
    max_component = F.greatest(*components)
    return (
        _with_customer_stats(_with_type_baselines(advances, advance_count))
        .withColumns({name: F.zeroifnull(expr) for name, expr in components.items()})
        .select(
            *_OUTPUT_COLUMNS,
            score.alias("score"),
            first_match(
                (F.col(name) == max_component, name) for name in components
            ).alias("main_reason"),
            (score >= review_from).alias("needs_review"),
        )
    )


def _with_type_baselines(advances: DataFrame, advance_count: int) -> DataFrame:
    """Add per-type baselines and ``excess``, the deviation of ``size`` from the type's mean."""
    baselines = advances.groupBy(_TYPE_COLUMN).agg(
        (F.count("*") / max(advance_count, 1)).alias("type_share"),
        F.avg("size").alias("type_size"),
        F.greatest(F.var_pop("size"), F.lit(_MIN_VARIANCE)).alias("type_variance"),
    )
    joined = lookup(advances, materialize(baselines), [_TYPE_COLUMN], TRANSACTION_KEY)
    return joined.withColumn("excess", F.col("size") - F.col("type_size"))


def _with_customer_stats(advances: DataFrame) -> DataFrame:
    """Add each customer's advance count per type (``of_type``) and totals across all types."""
    excess = F.col("excess")
    customer_window = Window.partitionBy("numrun")
    aggregations = {
        "advances": F.count("*"),
        "priced": F.count(excess),
        "excess_sum": F.sum(excess),
        "excess_squares": F.sum(excess**2),
        "nights": F.sum("at_night"),
    }
    customer_stats = advances.groupBy("numrun", _TYPE_COLUMN).agg(
        F.count("*").alias("of_type"),
        *(
            F.sum(expr).over(customer_window).alias(name)
            for name, expr in aggregations.items()
        ),
    )
    return lookup(
        advances, materialize(customer_stats), ["numrun", _TYPE_COLUMN], TRANSACTION_KEY
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score against the customer's smoothed leave-one-out baseline."""
    excess = F.col("excess")
    other_count = F.col("priced") - 1
    other_sum = F.col("excess_sum") - excess
    mean = smoothed_mean(other_sum, other_count, 0.0, _CUSTOMER_PRIOR_WEIGHT)
    sum_sq_deviations = (
        F.col("excess_squares")
        - excess**2
        - 2 * mean * other_sum
        + other_count * mean**2
    )
    variance = smoothed_mean(
        sum_sq_deviations, other_count, F.col("type_variance"), _CUSTOMER_PRIOR_WEIGHT
    )
    return (excess - mean) ** 2 / (2 * variance)


def _type_anomaly_score() -> Column:
    same_type_count = F.col("of_type") - 1
    other_count = F.col("advances") - 1
    return -F.log(
        smoothed_mean(
            same_type_count, other_count, F.col("type_share"), _CUSTOMER_PRIOR_WEIGHT
        )
    )


def _time_anomaly_score(night_share: float) -> Column:
    at_night = F.col("at_night")
    other_count = F.col("advances") - 1
    night_prob = smoothed_mean(
        F.col("nights") - at_night, other_count, night_share, _CUSTOMER_PRIOR_WEIGHT
    )
    return -F.log(F.when(at_night == 1, night_prob).when(at_night == 0, 1 - night_prob))
