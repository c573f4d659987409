"""Deduplicate the card transaction feed and split it into clean and quarantine tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.aggregates import total
from cuadre.functions.rules import first_match
from cuadre.operators.joins import materialize_dimension, lookup
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.transactions import TRANSACTIONS, with_type
from cuadre.sources.ledgers import append_new_loads
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Release, Warehouse
from cuadre.streaming.feeds import Feed, start_stream

CLEAN = "transactions_clean"
QUARANTINE = "transactions_set_aside"


def start_card_stream(
    name: str,
    transactions: DataFrame,
    process_batch: Callable[[DataFrame, Release], None],
    feed: Feed,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Start a stream that passes each transaction to ``process_batch`` exactly once.

    Each batch is deduplicated against the stream's ledger entries for the same load days, so
    duplicates are dropped however late they arrive.
    """

    def process_new_rows(batch_df: DataFrame, release: Release) -> None:
        process_batch(
            append_new_loads(release, f"{name}_ledger", batch_df, TRANSACTION_KEY),
            release,
        )

    return start_stream(name, transactions, process_new_rows, feed, warehouse)


def start_transaction_ingest(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Ingest each transaction once, with its customer if valid or its rejection reason if not."""
    holders = materialize_dimension(card_holders(tables).drop("dvrun"), "nro_tarjeta")
    rejection_rules = [
        (F.col("fecha_transaccion").isNull(), "no_date"),
        (F.col("numrun").isNull(), "no_customer"),
        (~F.col("type_listed"), "no_type"),
    ]

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        enriched_df = lookup(
            batch_df, holders, ["nro_tarjeta"], TRANSACTION_KEY, "left"
        )
        classified_df = with_type(enriched_df, tables).withColumn(
            "status", first_match(rejection_rules, "clean")
        )
        is_clean = F.col("status") == "clean"
        release.append(
            CLEAN, classified_df.filter(is_clean).select(*batch_df.columns, "numrun")
        )
        release.append(
            QUARANTINE,
            classified_df.filter(~is_clean).select(*batch_df.columns, "status"),
        )

    transactions = feed.read(tables.spark, TRANSACTIONS)
    return start_card_stream(
        "transaction_ingest", transactions, process_batch, feed, warehouse
    )


def get_ingest_totals(warehouse: Warehouse) -> DataFrame:
    """Return the count and total amount of ingested transactions per load day and status."""
    schema = "fecha_carga timestamp_ntz, monto_transaccion bigint, status string"
    clean_df = warehouse.read_or_empty(CLEAN, schema).withColumn(
        "status", F.lit("clean")
    )
    return (
        clean_df.unionByName(
            warehouse.read_or_empty(QUARANTINE, schema), allowMissingColumns=True
        )
        .groupBy(F.to_date("fecha_carga").alias("load_day"), "status")
        .agg(
            F.count("*").alias("transactions"),
            total("monto_transaccion").alias("amount"),
        )
    )
