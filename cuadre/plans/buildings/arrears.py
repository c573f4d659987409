"""Arrears reports: outstanding fees by flat and payer, and questionable fine decisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.periods import (
    is_valid_period,
    period_to_month_index,
    format_period_label,
    period_start,
    shift_period,
)
from cuadre.functions.rules import first_match
from cuadre.operators.joins import aggregate_lookup
from cuadre.plans.buildings.bills import (
    BILLS,
    PAYMENTS,
    PERIOD,
    valid_bills,
    with_unpaid_flag,
)
from cuadre.sources.schemas import BILL_KEY, FLAT_KEY
from cuadre.sources.tables import Source, Tables


def shift_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List each building's payment periods with a validity flag and the two previous periods."""
    period = F.col(PERIOD)
    derived = {
        "first_day": period_start(period),
        "back_one": shift_period(period, -1),
        "back_two": shift_period(period, -2),
        "mes_anno": format_period_label(period),
    }
    return (
        Tables.open(spark, source)[PAYMENTS]
        .distinct()
        .groupBy("id_edif", PERIOD)
        .agg(F.count("*").alias("payments"))
        .withColumn("is_valid", is_valid_period(period))
        .withColumns(
            {name: F.when(F.col("is_valid"), value) for name, value in derived.items()}
        )
    )


def doubtful_fee_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills fined after an unbilled month, or not fined after an underpaid month.

    The earliest billed period is excluded because there is no data for its previous month.
    """
    tables = Tables.open(spark, source)
    bills = valid_bills(tables)
    join_keys = list(BILL_KEY)
    next_period = shift_period(F.col(PERIOD), 1).alias(PERIOD)
    previous_bills = bills.select(
        next_period,
        *FLAT_KEY,
        F.col("monto_total_gc").alias("previous_billed"),
        F.lit(True).alias("was_billed"),
    )
    previous_payments = (
        tables[PAYMENTS]
        .distinct()
        .groupBy(next_period, *FLAT_KEY)
        .agg(total("monto_cancelado").alias("previous_paid"))
    )
    finding = first_match(
        [
            (
                F.col("was_billed").isNull() & F.col("previous_paid").isNull(),
                "fined_unbilled",
            ),
            (F.col("previous_paid") < F.col("previous_billed"), "short_paid"),
        ]
    )
    return (
        bills.filter(F.col(PERIOD) > bills.agg(F.min(PERIOD)).scalar())
        .join(previous_bills, join_keys, "left")
        .join(previous_payments, join_keys, "left")
        .select(
            *join_keys, finding.alias("finding"), "previous_billed", "previous_paid"
        )
        .filter(F.col("finding").isNotNull())
    )


def fee_arrears_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each flat's streaks of consecutive unpaid months, ended by a paid or unbilled month."""
    tables = Tables.open(spark, source)
    flat_window = Window.partitionBy(*FLAT_KEY)
    # Gaps and islands: month index minus row number is constant within a streak.
    streak_id = period_to_month_index(F.col(PERIOD)) - F.row_number().over(
        flat_window.orderBy(PERIOD)
    )
    return (
        with_unpaid_flag(valid_bills(tables), tables[PAYMENTS])
        .withColumn(
            "is_latest", F.lead(PERIOD).over(flat_window.orderBy(PERIOD)).isNull()
        )
        .filter("is_unpaid")
        .withColumn("streak", streak_id)
        .groupBy(*FLAT_KEY, "streak")
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            F.count("*").alias("unpaid_months"),
            total("monto_total_gc").alias("unpaid_amount"),
            F.bool_or("is_latest").alias("still_open"),
        )
        .drop("streak")
    )


def flat_payer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flat's period ranges with the same payer, including unpaid bill counts."""
    tables = Tables.open(spark, source)
    flat_window = Window.partitionBy(*FLAT_KEY).orderBy(PERIOD)
    payer = F.col("numrun_rpgc")
    return (
        with_unpaid_flag(tables[BILLS], tables[PAYMENTS])
        .withColumn("is_latest", F.lead(PERIOD).over(flat_window).isNull())
        .withColumn("is_handover", ~payer.eqNullSafe(F.lag(payer).over(flat_window)))
        .withColumn("spell", F.count_if("is_handover").over(flat_window))
        .groupBy(*FLAT_KEY, "spell")
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            F.max(payer).alias("numrun_rpgc"),
            F.count("*").alias("bills"),
            F.count_if("is_unpaid").alias("unpaid_bills"),
            F.bool_or("is_latest").alias("is_current"),
        )
        .drop("spell")
    )


def building_collection_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Sum fees billed and collected per building and period, with the cumulative shortfall."""
    tables = Tables.open(spark, source)
    bills = aggregate_lookup(
        tables[BILLS],
        tables[PAYMENTS].distinct(),
        BILL_KEY,
        payments=F.count("*"),
        paid=F.sum("monto_cancelado"),
    )
    window = Window.partitionBy("id_edif").orderBy(PERIOD)
    return (
        bills.groupBy("id_edif", PERIOD)
        .agg(
            F.count("*").alias("bills"),
            F.count_if(F.col("payments") > 0).alias("paid_bills"),
            total("monto_total_gc").alias("billed"),
            total("paid").alias("collected"),
        )
        .withColumn("collection_rate", F.try_divide("collected", "billed"))
        .withColumn(
            "running_shortfall",
            F.sum(F.col("billed") - F.col("collected")).over(window),
        )
    )


def fee_payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each flat's payments to its bills FIFO, returning balances and settlement dates.

    Running totals per flat avoid joining bills to payments. A bill is settled on the earliest date
    when cumulative payments reach the cumulative amount billed up to and including that bill.
    """
    tables = Tables.open(spark, source)
    amount = F.col("monto_total_gc")
    bills = tables[BILLS].filter(amount > 0).select(*BILL_KEY, amount)
    daily_payments = (
        tables[PAYMENTS]
        .filter((F.col("monto_cancelado") > 0) & F.col("fecha_cancelacion").isNotNull())
        .distinct()
        .groupBy(*FLAT_KEY, "fecha_cancelacion")
        .agg(F.sum("monto_cancelado").alias("paid"))
    )
    flat_window = Window.partitionBy(*FLAT_KEY)
    running_window = flat_window.orderBy(PERIOD, "fecha_cancelacion")
    is_bill = amount.isNotNull()
    running_total = F.when(is_bill, F.sum(amount).over(running_window)).otherwise(
        F.sum("paid").over(running_window)
    )
    shortfall = F.col("level") - F.zeroifnull("total_paid")
    outstanding = F.least(amount, F.greatest(shortfall, F.lit(0)))
    return (
        bills.unionByName(daily_payments, allowMissingColumns=True)
        .withColumns(
            {"level": running_total, "total_paid": F.sum("paid").over(flat_window)}
        )
        .withColumn(
            "settled_on",
            F.min("fecha_cancelacion").over(flat_window.orderBy(F.desc("level"))),
        )
        .filter(is_bill)
        .select(
            *FLAT_KEY,
            PERIOD,
            (amount - outstanding).alias("covered"),
            outstanding.alias("outstanding"),
            "settled_on",
        )
    )
