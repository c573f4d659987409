"""Append-only card transaction ledger and late-arriving data metrics."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.dates import in_date_range
from cuadre.functions.periods import period_of
from cuadre.operators.joins import merge_rows_by_key
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    drop_undated,
    transaction_month,
    deduplicate_transactions,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.ledgers import KEY_BUCKETS, append_new_keys, rebucket_ledger
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.scratch import literal_frame, materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

LEDGER = "transaction_ledger"
LOAD_METRICS = ("offered", "repeated", "refused", "inserted")

_REBUCKET_DATE = date(2026, 1, 1)
_LOAD_METRICS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*LOAD_METRICS, "ledger_rows", "ledger_amount")
)


def run_ledger_load(
    tables: Tables, warehouse: Warehouse, *, buckets: int = KEY_BUCKETS
) -> RunResult:
    """Append transactions whose key is not already in the ledger, regardless of load time.

    The ledger is never shuffled. The first load sets the number of ``buckets``. Each load opens
    only the buckets for its keys, and a small load reads only the pages that could contain them.
    The extract is scanned once, with row counts collected during deduplication. Large extracts are
    also sampled to detect heavily duplicated keys.
    """
    extract = tables[TRANSACTIONS]
    observation = Observation()
    counters = {"copies": F.lit(1), "timed": F.isnotnull("fecha_carga").cast("int")}
    deduplicated = merge_rows_by_key(
        extract.withColumns(counters), TRANSACTION_KEY, list(counters)
    )
    metrics = F.count("*").alias("keys"), *(
        total(name).alias(name) for name in counters
    )
    incoming = materialize(
        deduplicated.observe(observation, *metrics).select(extract.columns)
    )
    input_count = observation.get["copies"]
    distinct_count = observation.get["keys"]
    if observation.get["timed"] < input_count:
        raise ValueError(f"a row without fecha_carga cannot be filed in {LEDGER}")
    with warehouse.release() as release:
        appended = append_new_keys(release, LEDGER, incoming, TRANSACTION_KEY, buckets)
    inserted_count = release.rows(LEDGER)
    return report(
        "ledger load",
        release,
        {LEDGER: appended},
        offered=input_count,
        repeated=input_count - distinct_count,
        refused=distinct_count - inserted_count,
        inserted=inserted_count,
    )


def run_ledger_rebucket(warehouse: Warehouse, *, buckets: int) -> RunResult:
    """Rewrite the ledger with a new number of ``buckets`` once it outgrows the current count.

    Data and bucket count are committed in one release, so they stay consistent after a failure.
    """
    with warehouse.release() as release:
        rebucketed = rebucket_ledger(release, LEDGER, TRANSACTION_KEY, buckets)
    row_count = release.rows(LEDGER)
    return report(
        "ledger refile", release, {LEDGER: rebucketed}, buckets=buckets, rows=row_count
    )


def transaction_ledger_append(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the ledger in one batch per load year and return each batch's reconciliation metrics.

    Each batch also includes the previous December, so no rows are missed between extracts.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    transactions = tables[TRANSACTIONS]
    years = transactions.select(F.year("fecha_carga")).distinct().collect()
    metrics = []
    for (year,) in sorted(years):
        in_load_window = in_date_range(
            "fecha_carga", date(year - 1, 12, 1), date(year + 1, 1, 1)
        )
        extract = tables.replacing(
            **{TRANSACTIONS: transactions.filter(in_load_window)}
        )
        metrics.append((year, *_load_with_metrics(extract, warehouse)))
    return literal_frame(spark, metrics, f"load_year int, {_LOAD_METRICS_SCHEMA}")


def transaction_ledger_refile(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rebucket_date: date = _REBUCKET_DATE,
    buckets: int = 2 * KEY_BUCKETS,
) -> DataFrame:
    """Load the ledger up to ``rebucket_date``, rebucket it, then load the full source.

    Returns metrics for both loads. The second must skip exactly the keys that the first inserted.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    before = _load_with_metrics(
        tables.as_loaded_before(TRANSACTIONS, rebucket_date), warehouse
    )
    run_ledger_rebucket(warehouse, buckets=buckets)
    metrics = [("before", *before), ("after", *_load_with_metrics(tables, warehouse))]
    return literal_frame(spark, metrics, f"stage string, {_LOAD_METRICS_SCHEMA}")


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transaction load delays per month, to help decide when a month can be closed.

    The 99th percentile is exact, computed from a histogram with one row per day of delay.
    """
    after_month_end = period_of("fecha_carga") > period_of("fecha_transaccion")
    histogram = (
        deduplicate_transactions(drop_undated(Tables.open(spark, source)[TRANSACTIONS]))
        .groupBy(
            transaction_month(),
            F.datediff("fecha_carga", "fecha_transaccion").alias("delay"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(after_month_end).alias("late_rows"),
            total("monto_transaccion", where=after_month_end).alias("late_amount"),
        )
    )
    window = Window.partitionBy("year_month")
    reaches_p99 = (
        F.sum("rows").over(window.orderBy("delay")) * 100
        >= F.sum("rows").over(window) * 99
    )
    return (
        histogram.withColumn("covers", reaches_p99)
        .groupBy("year_month")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum("late_rows").alias("after_month_end"),
            F.sum("late_amount").alias("late_amount"),
            F.max("delay").alias("max_delay"),
            F.min(F.when(F.col("covers"), F.col("delay"))).alias("p99_delay"),
        )
    )


def _load_with_metrics(extract: Tables, warehouse: Warehouse) -> tuple[int, ...]:
    """Run a load and return its metrics, followed by the ledger's row count and total amount."""
    metrics = run_ledger_load(extract, warehouse).figures
    ledger_totals = (
        warehouse.read(LEDGER).agg(F.count("*"), total("monto_transaccion")).first()
    )
    return *(metrics[name] for name in LOAD_METRICS), *ledger_totals
