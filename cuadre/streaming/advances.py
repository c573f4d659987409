"""Streaming jobs for cash advances: levy calculation and per-card burst detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.aggregates import total
from cuadre.functions.periods import format_period_label, period_of
from cuadre.operators.joins import materialize_dimension, lookup
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.levy import to_levy_detail, levy_category, with_levy
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    advance_types,
    drop_undated,
    filter_by_types,
    transaction_month,
)
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Release, Warehouse, collect_partitions
from cuadre.streaming.feeds import Feed
from cuadre.streaming.ingest import start_card_stream

LEVIED = "advances_levied"
QUARANTINE = "advances_set_aside"
MONTHLY_LEVY = "monthly_levy"
MONTHLY_LEVY_SCHEMA = (
    "mes_anno string, tipo_transaccion string, levied bigint, set_aside bigint, "
    "monto_total_transacciones bigint, aporte_total_abif bigint"
)
SESSIONS = "advance_spells"
SESSIONS_SCHEMA = (
    "nro_tarjeta bigint, year_month int, first_at timestamp_ntz, last_at timestamp_ntz, "
    "advances bigint, amount bigint"
)

# Advances at most BURST_GAP apart share a session; MIN_BURST_ADVANCES or more make it a burst.
BURST_GAP = timedelta(minutes=30)
MIN_BURST_ADVANCES = 3


def start_advance_levy(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Levy each advance by first-match rules or quarantine it, and update the monthly summary."""
    holders = materialize_dimension(card_holders(tables), "nro_tarjeta")
    is_levied = F.col("aporte_sbif").isNotNull()
    metrics = {
        "levied": F.count_if(is_levied),
        "set_aside": F.count_if(~is_levied),
        "monto_total_transacciones": total("monto_transaccion", where=is_levied),
        "aporte_total_abif": total("aporte_sbif"),
    }

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        enriched_df = lookup(batch_df, holders, ["nro_tarjeta"], TRANSACTION_KEY)
        advances = enriched_df.join(advance_types(tables), "cod_tptran_tarjeta")
        detail = to_levy_detail(with_levy(advances, tables))
        batch_totals = (
            release.append(LEVIED, detail.filter(is_levied))
            .unionByName(release.append(QUARANTINE, detail.filter(~is_levied)))
            .groupBy(transaction_month(), "tipo_transaccion")
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
            .select(format_period_label(F.col("year_month")), levy_category(), *metrics)
        )
        summary = (
            monthly_levy(warehouse)
            .union(batch_totals)
            .groupBy("mes_anno", "tipo_transaccion")
        )
        release.replace(
            MONTHLY_LEVY, summary.agg(*(F.sum(name).alias(name) for name in metrics))
        )

    return start_card_stream(
        "advance_levy", _read_advances(tables, feed), process_batch, feed, warehouse
    )


def monthly_levy(warehouse: Warehouse) -> DataFrame:
    """Return the current summary of levied and quarantined advances per month and category."""
    return warehouse.read_or_empty(MONTHLY_LEVY, MONTHLY_LEVY_SCHEMA)


def start_advance_bursts(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Sessionize each card's advances; a late-arriving advance can merge two sessions.

    Advances in one tumbling window as wide as the session gap always share a session, so they are
    pre-aggregated before any shuffle. Stored sessions are split at month boundaries. This bounds a
    task's rows per card by the number of windows in a month, and lets a batch rewrite only the
    months it affects.
    """
    tumbling_window = F.window("first_at", f"{BURST_GAP.total_seconds():.0f} seconds")
    card_month_key = ["nro_tarjeta", "year_month"]

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        events = batch_df.select(
            "nro_tarjeta",
            transaction_month(),
            F.col("fecha_transaccion").alias("first_at"),
            F.col("fecha_transaccion").alias("last_at"),
            F.lit(1).alias("advances"),
            F.col("monto_total_transaccion").alias("amount"),
        )
        partial_sessions = _aggregate_sessions(
            events.withColumn("spell", tumbling_window), card_month_key
        )
        months = collect_partitions(batch_df, transaction_month())
        sessions = warehouse.read_or_empty(
            SESSIONS, SESSIONS_SCHEMA, months
        ).unionByName(partial_sessions)
        release.replace_partitions(
            SESSIONS, _merge_sessions(sessions, card_month_key), F.col("year_month")
        )

    return start_card_stream(
        "advance_bursts", _read_advances(tables, feed), process_batch, feed, warehouse
    )


def advance_bursts(warehouse: Warehouse) -> DataFrame:
    """Return all bursts so far, including open ones, merging sessions across month boundaries."""
    is_burst = F.col("advances") >= MIN_BURST_ADVANCES
    gap = F.lit(BURST_GAP)
    is_near_boundary = period_of(F.col("first_at") - gap) != period_of(
        F.col("last_at") + gap
    )
    sessions = warehouse.read_or_empty(SESSIONS, SESSIONS_SCHEMA).drop("year_month")
    boundary_sessions = _merge_sessions(
        sessions.filter(is_near_boundary), ["nro_tarjeta"]
    )
    return (
        sessions.filter(~is_near_boundary)
        .unionByName(boundary_sessions)
        .filter(is_burst)
    )


def _read_advances(tables: Tables, feed: Feed) -> DataFrame:
    return filter_by_types(
        drop_undated(feed.read(tables.spark, TRANSACTIONS)), advance_types(tables)
    )


def _merge_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sessions in each group that overlap or are at most ``BURST_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "starts_anew", F.col("first_at") > max_prior_end + F.lit(BURST_GAP)
    )
    return _aggregate_sessions(
        flagged_df.withColumn("spell", F.count_if("starts_anew").over(window)), keys
    )


def _aggregate_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        sessions.groupBy(*keys, "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("advances").alias("advances"),
            total("amount").alias("amount"),
        )
        .drop("spell")
    )
