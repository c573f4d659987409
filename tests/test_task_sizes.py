"""Tests that task sizes stay bounded with few session shuffle partitions. All data is synthetic."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cuadre.models.segments import build_customer_features
from cuadre.operators import joins, sieves
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.ledger import LEDGER, run_ledger_load
from cuadre.plans.cards.transactions import TRANSACTIONS, with_holder
from cuadre.sources.tables import Tables
from cuadre.streaming.feeds import Feed
from cuadre.streaming.ingest import CLEAN, start_transaction_ingest
from cuadre.streaming.points import customer_year_points, start_card_points
from tests.support import (
    assert_matches_sql,
    codes,
    max_task_shuffle_read_rows,
    make_records,
    rows_of,
    settings,
    spark_jobs,
    fetch_sorted_sql_rows,
    write_tables,
)
from tests.test_expected_results import QUERIES, SQL_FILES

ROWS, CARDS, TASKS = 12_000, 400, 24


@pytest.fixture(scope="module")
def card_tables(tmp_path_factory):
    """Write skewed card tables: 20% of transactions are on one card and 2% are duplicated."""

    def make_transaction(n: int) -> tuple:
        event_time = datetime(2025, 1, 1) + timedelta(minutes=40 * n)
        card_id = (n - n // 5) % CARDS if n % 5 else 7
        return card_id, n, event_time, 1 + n % 2, 100_000 + 37 * n, event_time

    folder = tmp_path_factory.mktemp("cards")
    rows = {
        TRANSACTIONS: make_records(
            "nro_tarjeta nro_transaccion fecha_transaccion cod_tptran_tarjeta monto_transaccion "
            "fecha_carga",
            *map(make_transaction, [*range(ROWS), *range(0, ROWS, 50)]),
        ),
        "tarjeta_cliente": make_records(
            "nro_tarjeta numrun", *((n, n) for n in range(CARDS))
        ),
        "cliente": make_records(
            "nro_cliente numrun cod_tipo_cliente", *((n, n, 1) for n in range(CARDS))
        ),
        "catalogo": codes("tipo_cliente", "Pensionados")
        + codes("tipo_transaccion_tarjeta", "Compra", "Avance"),
    }
    return write_tables(folder, rows)


@pytest.fixture
def outgrown(spark, card_tables, as_if_large, monkeypatch):
    """Yield the table folder, with two shuffle partitions for data that needs ``TASKS`` tasks."""
    size_bytes = (card_tables / f"{TRANSACTIONS}.parquet").stat().st_size
    monkeypatch.setattr(joins, "TASK_BYTES", size_bytes // TASKS, raising=False)
    monkeypatch.setattr(joins, "_SAMPLE_BYTES_PER_PIECE", size_bytes // TASKS // 64)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield card_tables


def test_deduplication_with_broadcast_join_uses_small_tasks(spark, outgrown):
    tables = Tables(spark, outgrown)
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    with settings(spark, broadcast_conf), spark_jobs(spark) as jobs:
        joined_rows = rows_of(
            with_holder(tables[TRANSACTIONS], card_holders(tables)), "nro_transaccion"
        )
    assert joined_rows == [*zip(range(ROWS))]
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def test_customer_features_use_small_tasks(spark, outgrown):
    with spark_jobs(spark) as jobs:
        log_counts = rows_of(
            build_customer_features(Tables(spark, outgrown)), "log_count"
        )
    assert (
        len(log_counts),
        sum(round(10**log_count) for (log_count,) in log_counts),
    ) == (CARDS, ROWS)
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def test_hot_key_is_aggregated_before_shuffle(spark, outgrown):
    key = F.when(F.col("id") % 2 == 1, F.col("id")).alias("key")
    skewed_df = spark.range(ROWS).select(
        F.lit(1).alias("copies"), key, (key * 2).alias("value")
    )
    with spark_jobs(spark) as jobs:
        merged_rows = rows_of(joins.merge_rows_by_key(skewed_df, ["key"], ["copies"]))
    assert merged_rows == [
        *((1, n, 2 * n) for n in range(1, ROWS, 2)),
        (ROWS // 2, None, None),
    ]
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def test_estimate_task_count_returns_none_for_unknown_size(spark):
    assert (
        joins.estimate_task_count(spark.sparkContext.parallelize([(1,)]).toDF("id int"))
        is None
    )


def assert_correct_without_skew(spark, folder, query_name: str) -> None:
    with spark_jobs(spark) as jobs:
        assert_matches_sql(
            QUERIES[query_name](spark, folder),
            SQL_FILES[query_name].read_text(),
            folder,
        )
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def test_count_reconciliation_uses_small_tasks(spark, outgrown):
    assert_correct_without_skew(spark, outgrown, "points_count_reconciliation")


def test_top_earners_aggregation_uses_small_tasks(spark, outgrown):
    with spark_jobs(spark) as jobs:
        top_earners = rows_of(QUERIES["points_top_earners"](spark, outgrown, places=2))
    expected_ranking = fetch_sorted_sql_rows(
        SQL_FILES["points_top_earners"].read_text(), outgrown
    )
    assert top_earners == [row for row in expected_ranking if row[2] <= 2]
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def test_tier_migration_uses_small_tasks(spark, outgrown):
    assert_correct_without_skew(spark, outgrown, "points_tier_migration")


def test_running_balance_uses_small_tasks(spark, outgrown):
    assert_correct_without_skew(spark, outgrown, "points_running_balance")


def test_ledger_load_uses_small_tasks(spark, outgrown, warehouse, monkeypatch):
    tables = Tables(spark, outgrown)
    initial_tables = tables.replacing(
        **{TRANSACTIONS: tables[TRANSACTIONS].filter("nro_transaccion < 99")}
    )
    run_ledger_load(initial_tables, warehouse)
    monkeypatch.setattr(sieves, "MAX_FILTER_WORDS", 128)
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    with settings(spark, small_partition_conf), spark_jobs(spark) as jobs:
        metrics = run_ledger_load(tables, warehouse).figures
    assert metrics == {
        "offered": ROWS + 240,
        "repeated": 240,
        "refused": 99,
        "inserted": ROWS - 99,
    }
    assert rows_of(warehouse.read(LEDGER), "nro_transaccion") == [*zip(range(ROWS))]
    assert max_task_shuffle_read_rows(spark, jobs) < ROWS / 8


def max_stream_task_rows(spark, folder, start_query, warehouse, feed_folder) -> int:
    """Stream all transactions as one micro-batch and return the max shuffle rows read by a task."""
    (feed_folder / TRANSACTIONS).mkdir()
    shutil.copy(folder / f"{TRANSACTIONS}.parquet", feed_folder / TRANSACTIONS)
    query = start_query(Tables(spark, folder), Feed(str(feed_folder)), warehouse)
    query.awaitTermination()
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return max_task_shuffle_read_rows(
        spark, sc.statusTracker().getJobIdsForGroup(query.runId)
    )


def test_card_points_use_small_tasks_for_large_micro_batch(
    spark, outgrown, warehouse, tmp_path
):
    max_task_rows = max_stream_task_rows(
        spark, outgrown, start_card_points, warehouse, tmp_path
    )
    totals = rows_of(
        customer_year_points(warehouse).agg(F.count("*"), F.sum("year_total"))
    )
    assert totals == [(CARDS, sum(100_000 + 37 * n for n in range(ROWS)))]
    assert max_task_rows < ROWS / 8


def test_ingest_uses_small_tasks_for_large_micro_batch(
    spark, outgrown, warehouse, tmp_path
):
    max_task_rows = max_stream_task_rows(
        spark, outgrown, start_transaction_ingest, warehouse, tmp_path
    )
    assert rows_of(warehouse.read(CLEAN), "nro_transaccion") == [*zip(range(ROWS))]
    assert max_task_rows < ROWS / 8
