"""Streaming jobs for payments: late clinic bills per four-week window, and building bill status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.aggregates import total
from cuadre.functions.periods import period_partition
from cuadre.functions.rules import first_match
from cuadre.plans.buildings.bills import BILLS, PAYMENTS, PERIOD
from cuadre.plans.clinic.visits import (
    VISITS,
    filter_known_specialties,
    payment_delay_days,
)
from cuadre.sources.ledgers import append_new_ids, append_new_loads
from cuadre.sources.schemas import BILL_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Release, Warehouse, key_block, collect_partitions
from cuadre.streaming.feeds import Feed, start_stream

LATE_BILLS = "late_bill_spans"
LATE_BILLS_SCHEMA = "span_start date, esp_id bigint, payments bigint, late_payments bigint, days_late bigint"
VISIT_LEDGER = "late_bill_monitor_ledger"
BILL_STATUS = "bill_payment_status"
AWAITING_BILL = "payments_awaiting_bill"
BILL_STATUS_SCHEMA = (
    "anno_mes_pcgc bigint, id_edif bigint, nro_depto bigint, is_billed boolean, billed bigint, "
    "payments bigint, paid_amount bigint, last_paid_on date, status string"
)
PAYMENT_LEDGER = "fee_payment_match_ledger"

# Spark aligns windows to the Unix epoch, 1 January 1970, which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"
_BUILDINGS_PER_BLOCK = 100_000
_UNKNOWN_LOAD_DAY = "1970-01-01"


def start_late_bill_monitor(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Track payments, late payments and days late per specialty over sliding windows.

    A new 28-day window starts every Monday.
    """
    delay = payment_delay_days()
    year = F.year("span_start")
    sliding_window = F.window("fecha_pago", "28 days", "7 days", _MONDAY_WINDOW_OFFSET)
    metrics = {
        "payments": F.count("*"),
        "late_payments": F.count_if(delay > 0),
        "days_late": total(delay, where=delay > 0),
    }

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        batch_totals = materialize(
            append_new_ids(release, VISIT_LEDGER, batch_df, "ate_id")
            .groupBy(sliding_window.alias("span_start"), "esp_id")
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
            .withColumn("span_start", F.col("span_start.start").cast("date"))
        )
        years = collect_partitions(batch_totals, year)
        updated_df = (
            warehouse.read_or_empty(LATE_BILLS, LATE_BILLS_SCHEMA, years)
            .unionByName(batch_totals)
            .groupBy("span_start", "esp_id")
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        release.replace_partitions(LATE_BILLS, updated_df, year)

    paid_visits = filter_known_specialties(
        feed.read(tables.spark, VISITS), tables
    ).filter(delay.isNotNull())
    bills = paid_visits.select("ate_id", "esp_id", "fecha_venc_pago", "fecha_pago")
    return start_stream("late_bill_monitor", bills, process_batch, feed, warehouse)


def late_bill_spans(warehouse: Warehouse) -> DataFrame:
    """Return the payment metrics for all four-week windows so far, including open ones."""
    return warehouse.read_or_empty(LATE_BILLS, LATE_BILLS_SCHEMA)


def start_fee_payment_match(
    tables: Tables, feed: Feed, warehouse: Warehouse
) -> StreamingQuery:
    """Track each building bill's payments and status, whether the bill or payment arrives first.

    The two feeds are unioned and aggregated by bill key. Totals of unmatched payments are held in a
    separate table until their bill arrives.
    """
    building_block = key_block("id_edif", _BUILDINGS_PER_BLOCK)
    partition_expr = F.concat_ws("-", period_partition(F.col(PERIOD)), building_block)
    status = first_match(
        [
            (F.col("payments") == 0, "unpaid"),
            (F.col("paid_amount") < F.col("billed"), "short"),
        ],
        "paid",
    )
    is_payment = F.col("payment").isNotNull()
    is_billed = F.col("is_billed")
    loaded_at = F.coalesce(
        "payment.fecha_carga", F.lit(_UNKNOWN_LOAD_DAY).cast("timestamp_ntz")
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        batch_payments = batch_df.filter(is_payment).select(
            "payment", loaded_at.alias("fecha_carga")
        )
        new_payments = append_new_loads(
            release, PAYMENT_LEDGER, batch_payments, ["payment"]
        ).select("payment.*")
        payment_updates = new_payments.select(
            *BILL_KEY,
            F.lit(False).alias("is_billed"),
            F.lit(1).alias("payments"),
            F.col("monto_cancelado").alias("paid_amount"),
            F.col("fecha_cancelacion").alias("last_paid_on"),
        )
        combined_df = batch_df.filter(~is_payment).unionByName(
            payment_updates, allowMissingColumns=True
        )
        affected_partitions = collect_partitions(combined_df, partition_expr)
        for table in (BILL_STATUS, AWAITING_BILL):
            existing_df = warehouse.read_or_empty(
                table, BILL_STATUS_SCHEMA, affected_partitions
            )
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
        updated_df = materialize(
            combined_df.groupBy(*BILL_KEY)
            .agg(
                F.bool_or(is_billed).alias("is_billed"),
                F.max("billed").alias("billed"),
                total("payments").alias("payments"),
                total("paid_amount").alias("paid_amount"),
                F.max("last_paid_on").alias("last_paid_on"),
            )
            .withColumn("status", status)
        )
        release.replace_partitions(
            BILL_STATUS, updated_df.filter(is_billed), partition_expr
        )
        release.replace_partitions(
            AWAITING_BILL,
            updated_df.filter(~is_billed),
            partition_expr,
            affected_partitions,
        )

    bills = feed.read(tables.spark, BILLS).select(
        *BILL_KEY,
        F.lit(True).alias("is_billed"),
        F.col("monto_total_gc").alias("billed"),
    )
    # Payments have no primary key, so deduplicate on a whole-row struct, where nulls compare equal.
    payments = feed.read(tables.spark, PAYMENTS).select(F.struct("*").alias("payment"))
    bills_and_payments = bills.unionByName(payments, allowMissingColumns=True)
    return start_stream(
        "fee_payment_match", bills_and_payments, process_batch, feed, warehouse
    )


def bill_payment_status(warehouse: Warehouse) -> DataFrame:
    """Return every bill so far with its payment totals and status: unpaid, short or paid."""
    return warehouse.read_or_empty(BILL_STATUS, BILL_STATUS_SCHEMA).drop(
        "is_billed", "billed"
    )
