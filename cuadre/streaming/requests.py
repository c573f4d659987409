"""Streaming jobs for loan customer requests: loyalty enrolments and deferrals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.defaults import RUN_DATE
from cuadre.plans.loans.deferral_book import book_requests
from cuadre.plans.loans.deferral_rules import DeferralRules
from cuadre.plans.loans.loyalty import REWARD_REQUEST, resolve_requests
from cuadre.sources.ledgers import append_new_ids
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Release, Warehouse, key_block, collect_partitions
from cuadre.streaming.feeds import Feed, start_stream

ENROLMENTS = "loyalty_enrolments"
ENROLMENTS_SCHEMA = "nro_cliente bigint, first_request bigint, enrolled_at timestamp_ntz, requests bigint"
QUARANTINE = "enrolments_set_aside"
LEDGER = "loyalty_enrolment_ledger"


def start_loyalty_enrolment(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that upserts one row per customer, dated by their earliest reward request."""
    partition = key_block("nro_cliente")
    earliest_request = F.min(F.struct("enrolled_at", "first_request"))
    is_rejected = F.col("refusal").isNotNull()

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        new_requests_df = append_new_ids(release, LEDGER, batch_df, "id_solicitud")
        resolved_df = materialize(resolve_requests(new_requests_df, tables))
        release.append(QUARANTINE, resolved_df.filter(is_rejected).drop("nro_cliente"))
        accepted_df = resolved_df.filter(~is_rejected).select(
            "nro_cliente", "id_solicitud", "fecha_solicitud", F.lit(1)
        )
        affected_partitions = collect_partitions(accepted_df, partition)
        merged_df = (
            warehouse.read_or_empty(ENROLMENTS, ENROLMENTS_SCHEMA, affected_partitions)
            .union(accepted_df)
            .groupBy("nro_cliente")
            .agg(
                earliest_request["first_request"].alias("first_request"),
                earliest_request["enrolled_at"].alias("enrolled_at"),
                F.sum("requests").alias("requests"),
            )
        )
        release.replace_partitions(ENROLMENTS, merged_df, partition)

    requests_df = feed.read(tables.spark, "solicitud").filter(
        F.col("tipo") == REWARD_REQUEST
    )
    return start_stream(
        "loyalty_enrolment", requests_df, process_batch, feed, warehouse
    )


def loyalty_enrolments(warehouse: Warehouse) -> DataFrame:
    """Return the customers enrolled so far."""
    return warehouse.read_or_empty(ENROLMENTS, ENROLMENTS_SCHEMA)


def start_deferral_requests(
    tables: Tables,
    feed: Feed,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> StreamingQuery:
    """Start a stream that applies each deferral request to the stored schedule exactly once.

    Files must arrive in request order. Requests are deduplicated against the deferral book's log,
    so this stream can share a warehouse with the batch job.
    Read the result with :func:`cuadre.plans.loans.deferral_book.summarize_deferred_loans`.
    """
    process_batch = partial(
        book_requests, tables=tables, run_date=run_date, rules=rules
    )
    requests_df = feed.read(tables.spark, "solicitud")
    return start_stream(
        "deferral_requests", requests_df, process_batch, feed, warehouse
    )
