"""Incrementally update card points and tier crossings as transactions arrive in any order.

Both tables are partitioned by year and customer key block. Each batch reads and rewrites only the
partitions it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.aggregates import total
from cuadre.operators.joins import materialize_dimension, lookup
from cuadre.operators.ordering import (
    partition_by_range,
    top_per_group,
    with_preceding_sums,
)
from cuadre.operators.summaries import explode_values
from cuadre.plans.cards.points import PointsRules, member_cards
from cuadre.plans.cards.transactions import TRANSACTIONS, drop_undated, with_type
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Release, Warehouse, key_block, collect_partitions
from cuadre.streaming.feeds import Feed
from cuadre.streaming.ingest import start_card_stream

YEAR_POINTS = "customer_year_points"
YEAR_POINTS_SCHEMA = (
    "numrun bigint, points_year int, year_total bigint, blocks bigint, earns_bonus boolean, "
    "rate bigint, points bigint"
)
BONUS_SPENDING = "bonus_customer_spending"
CROSSINGS = "tier_crossings"
CROSSINGS_SCHEMA = (
    "numrun bigint, points_year int, threshold bigint, nro_tarjeta bigint, nro_transaccion bigint, "
    "reached_at timestamp_ntz, running_total bigint"
)

_CUSTOMER_YEAR_KEY = ["numrun", "points_year"]
_RUNS_PER_BLOCK = 4_000_000


def start_card_points(
    tables: Tables,
    feed: Feed,
    warehouse: Warehouse,
    *,
    rules: PointsRules = PointsRules(),
) -> StreamingQuery:
    """Maintain one row of points per customer and year.

    Spending and blocks are additive, and points are derived from them, so a tier change
    recalculates the whole year's points without reading any earlier transactions.
    """
    cards = member_cards(tables, rules).select("nro_tarjeta", "numrun", "earns_bonus")
    holders = materialize_dimension(cards, "nro_tarjeta")
    year = F.year("fecha_transaccion").alias("points_year")

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        enriched_df = lookup(batch_df, holders, ["nro_tarjeta"], TRANSACTION_KEY)
        spending = with_type(enriched_df, tables).select(
            "numrun",
            year,
            F.col("monto_transaccion").alias("year_total"),
            F.when(F.col("type_listed"), rules.blocks()).alias("blocks"),
            "earns_bonus",
        )
        incoming_df = materialize(spending)
        affected_partitions = collect_partitions(
            incoming_df, _customer_year_partition()
        )
        existing_df = warehouse.read_or_empty(
            YEAR_POINTS, YEAR_POINTS_SCHEMA, affected_partitions
        )
        updated_df = (
            incoming_df.unionByName(existing_df.select(incoming_df.columns))
            .groupBy(*_CUSTOMER_YEAR_KEY)
            .agg(
                total("year_total").alias("year_total"),
                total("blocks").alias("blocks"),
                F.bool_or("earns_bonus").alias("earns_bonus"),
            )
            .withColumn("rate", rules.rate(F.col("year_total")))
            .withColumn("points", F.col("blocks") * F.col("rate"))
        )
        release.replace_partitions(YEAR_POINTS, updated_df, _customer_year_partition())

    transactions = drop_undated(feed.read(tables.spark, TRANSACTIONS))
    return start_card_stream(
        "card_points", transactions, process_batch, feed, warehouse
    )


def customer_year_points(warehouse: Warehouse) -> DataFrame:
    """Return the current spending, blocks, rate and points per customer and year."""
    return warehouse.read_or_empty(YEAR_POINTS, YEAR_POINTS_SCHEMA).drop("earns_bonus")


def find_first_crossings(spending: DataFrame, thresholds: list[int]) -> DataFrame:
    """Find the transaction where a customer's yearly running total first reaches each threshold."""
    amount = F.zeroifnull("monto_transaccion")
    order_by = ["fecha_transaccion", *TRANSACTION_KEY]
    partitioned_df = partition_by_range(spending, *_CUSTOMER_YEAR_KEY, *order_by)
    cumulative_df = with_preceding_sums(
        partitioned_df, _CUSTOMER_YEAR_KEY, order_by, before=amount
    )
    prior_total = F.col("before")
    threshold = F.col("threshold")
    candidates = explode_values(cumulative_df, "threshold", thresholds).filter(
        prior_total + amount >= threshold
    )
    return top_per_group(
        candidates, [*_CUSTOMER_YEAR_KEY, "threshold"], order_by, 1
    ).select(
        *_CUSTOMER_YEAR_KEY,
        threshold.cast("bigint"),
        *TRANSACTION_KEY,
        F.col("fecha_transaccion").alias("reached_at"),
        (prior_total + amount).alias("running_total"),
    )


def start_tier_crossings(
    tables: Tables,
    feed: Feed,
    warehouse: Warehouse,
    *,
    rules: PointsRules = PointsRules(),
) -> StreamingQuery:
    """Track when each bonus customer's yearly spending first reaches each tier.

    A late-arriving transaction can move or invalidate a crossing, so the customer-years in each
    batch are recomputed. Those that reached the top tier before their new transactions are skipped.
    """
    cards = (
        member_cards(tables, rules)
        .filter("earns_bonus")
        .select("nro_tarjeta", "numrun")
    )
    holders = materialize_dimension(cards, "nro_tarjeta")
    thresholds = [tier.low for tier in rules.tiers]
    partition_expr = _customer_year_partition()

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        enriched_df = lookup(batch_df, holders, ["nro_tarjeta"], TRANSACTION_KEY)
        incoming_df = materialize(
            enriched_df.withColumn("points_year", F.year("fecha_transaccion"))
        )
        release.append_partitions(BONUS_SPENDING, incoming_df, partition_expr)
        affected_partitions = collect_partitions(incoming_df, partition_expr)
        existing_df = warehouse.read_or_empty(
            CROSSINGS, CROSSINGS_SCHEMA, affected_partitions
        )
        keys_to_recompute = materialize(
            incoming_df.groupBy(*_CUSTOMER_YEAR_KEY)
            .agg(F.min("fecha_transaccion").alias("earliest"))
            .join(
                existing_df.filter(F.col("threshold") == max(thresholds)),
                _CUSTOMER_YEAR_KEY,
                "left",
            )
            .filter("reached_at IS NULL OR earliest <= reached_at")
            .select(*_CUSTOMER_YEAR_KEY)
        )
        history_df = warehouse.read_or_empty(
            BONUS_SPENDING, incoming_df.schema, affected_partitions
        )
        affected_spending = lookup(
            history_df.unionByName(incoming_df),
            keys_to_recompute,
            _CUSTOMER_YEAR_KEY,
            TRANSACTION_KEY,
            "semi",
        )
        unchanged_df = existing_df.join(keys_to_recompute, _CUSTOMER_YEAR_KEY, "anti")
        updated_df = unchanged_df.unionByName(
            find_first_crossings(affected_spending, thresholds)
        )
        release.replace_partitions(
            CROSSINGS, updated_df, partition_expr, clearing=affected_partitions
        )

    transactions = drop_undated(feed.read(tables.spark, TRANSACTIONS)).select(
        *TRANSACTION_KEY, "fecha_transaccion", "monto_transaccion", "fecha_carga"
    )
    return start_card_stream(
        "tier_crossings", transactions, process_batch, feed, warehouse
    )


def tier_crossings(warehouse: Warehouse) -> DataFrame:
    """Return the tier crossings based on all transactions processed so far."""
    return warehouse.read_or_empty(CROSSINGS, CROSSINGS_SCHEMA)


def _customer_year_partition() -> Column:
    return F.concat_ws("-", "points_year", key_block("numrun", _RUNS_PER_BLOCK))
