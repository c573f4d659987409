"""Tests for key lookups in a large ledger. All transactions are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadre.operators.sieves import MAX_PUSHED_KEYS, prefilter_by_keys
from cuadre.plans.cards.ledger import LEDGER, run_ledger_load, run_ledger_rebucket
from cuadre.plans.cards.transactions import TRANSACTIONS
from cuadre.plans.maintenance import run_compaction
from cuadre.plans.runs import (
    AFTER_RELEASE,
    BEFORE_RELEASE,
    SimulatedFailure,
    FaultInjectingWarehouse,
)
from cuadre.sources import warehouse as warehouse_module
from cuadre.sources.ledgers import KEY_BUCKETS, append_new_ids
from cuadre.sources.schemas import TABLES, TRANSACTION_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Tables
from tests.support import (
    local_path,
    rows_of,
    settings,
    count_shuffle_write_rows,
    spark_jobs,
    unreadable,
)

HISTORY_ROWS = 40_000


def load(spark, warehouse, ids: range, **options) -> tuple[int, int]:
    """Load one transaction per ID, a third on one card, and return (refused, inserted) counts."""
    df = spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS nro_tarjeta",
        "id AS nro_transaccion",
        "TIMESTAMP_NTZ '2026-01-01' AS fecha_carga",
    )
    tables = Tables(spark, **{TRANSACTIONS: df.to(TABLES[TRANSACTIONS].schema)})
    metrics = run_ledger_load(tables, warehouse, **options).figures
    return metrics["refused"], metrics["inserted"]


def keys_in(file: str) -> list[tuple]:
    table = pq.ParquetFile(local_path(file)).read(TRANSACTION_KEY)
    return list(zip(*table.to_pydict().values()))


@pytest.mark.parametrize(
    ("count", "threshold"),
    [(0, "1m"), (MAX_PUSHED_KEYS, "1m"), (2000, "1m"), (2000, "-1")],
)
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, count, threshold):
    df = spark.range(50_000).selectExpr(
        "id", "string(id % 7) AS a", "nullif(id div 7, 0) AS b"
    )
    keys_df = materialize(df.filter(F.col("id") < count))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_rows = set(rows_of(prefilter_by_keys(df, keys_df, ["a", "b"])))
    assert filtered_rows >= set(rows_of(keys_df.dropna()))
    assert len(filtered_rows) <= count + 400 * (threshold == "-1")


def test_prefilter_pushes_small_key_set_down_to_parquet(spark, capsys):
    df = materialize(spark.range(100).selectExpr("id AS a", "id AS b"))
    prefilter_by_keys(df, df.filter("a = 5"), ["a", "b"]).explain("formatted")
    assert "EqualTo(a,5), EqualTo(b,5)" in capsys.readouterr().out


def test_small_load_prunes_buckets_and_rejects_existing_keys_without_shuffling_history(
    spark, warehouse, as_if_large
):
    assert load(spark, warehouse, range(HISTORY_ROWS)) == (0, HISTORY_ROWS)
    keys_by_file = {file: keys_in(file) for file in warehouse.read(LEDGER).inputFiles()}
    assert len(keys_by_file) == KEY_BUCKETS
    assert max(map(len, keys_by_file.values())) < 1.2 * HISTORY_ROWS / KEY_BUCKETS
    other_files = [
        local_path(file) for file, keys in keys_by_file.items() if (7, 300) not in keys
    ]
    with unreadable(other_files), spark_jobs(spark) as jobs:
        assert load(spark, warehouse, range(300, 301)) == (1, 0)
    assert count_shuffle_write_rows(spark, jobs) < 20

    with spark_jobs(spark) as jobs:
        assert load(
            spark, warehouse, range(HISTORY_ROWS - 100, HISTORY_ROWS + 200)
        ) == (100, 200)
    assert count_shuffle_write_rows(spark, jobs) < HISTORY_ROWS / 20
    assert rows_of(warehouse.read(LEDGER), "nro_transaccion") == [
        *zip(range(HISTORY_ROWS + 200))
    ]


def test_merged_files_stay_sorted_and_first_load_sets_bucket_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    load_counts = [
        load(spark, warehouse, range(0, 600, step), buckets=step) for step in (3, 2, 1)
    ]
    assert load_counts == [(0, 200), (100, 200), (400, 200)]
    assert warehouse.partitions(LEDGER) == {"0": 2, "1": 2, "2": 2}
    merged_files = warehouse.read(LEDGER).inputFiles()
    compacted_files = (
        run_compaction(warehouse, table=LEDGER).tables[LEDGER].inputFiles()
    )
    assert all(
        keys == sorted(keys) for keys in map(keys_in, merged_files + compacted_files)
    )


def test_load_rejects_table_not_bucketed_by_key(spark, warehouse):
    with warehouse.release() as release:
        release.replace(LEDGER, spark.range(1))
    with pytest.raises(ValueError, match="not filed by its key"):
        load(spark, warehouse, range(1))


def test_existing_keys_are_rejected_after_interrupted_rebucket(spark, warehouse):
    load(spark, warehouse, range(100), buckets=2)
    for fail_at, buckets, row_count in [
        (BEFORE_RELEASE, 2, 100),
        (AFTER_RELEASE, 5, 101),
    ]:
        with pytest.raises(SimulatedFailure):
            run_ledger_rebucket(FaultInjectingWarehouse(warehouse, fail_at), buckets=5)
        assert load(spark, warehouse, range(row_count - 1, row_count + 1)) == (1, 1)
        assert len(warehouse.partitions(LEDGER)) == buckets
    assert rows_of(warehouse.read(LEDGER), "nro_transaccion") == [*zip(range(102))]
    assert all(
        keys == sorted(keys)
        for keys in map(keys_in, warehouse.read(LEDGER).inputFiles())
    )
    with pytest.raises(ValueError, match="at least one bucket"):
        run_ledger_rebucket(warehouse, buckets=0)


def test_empty_ledger_can_be_loaded_and_rebucketed(spark, warehouse):
    assert load(spark, warehouse, range(0)) == (0, 0)
    assert run_ledger_rebucket(warehouse, buckets=3).figures == {
        "buckets": 3,
        "rows": 0,
    }


def append_ids(warehouse, *range_args: int) -> int:
    with warehouse.release() as release:
        append_new_ids(
            release, "ids", warehouse.spark.range(*range_args, numPartitions=2), "id"
        )
    return release.rows("ids")


def test_append_new_ids_prunes_partitions_and_does_not_shuffle_existing_ids(
    spark, warehouse, as_if_large
):
    assert append_ids(warehouse, 0, 2_000_000, 50) == HISTORY_ROWS
    with unreadable(map(local_path, warehouse.read("ids", [1]).inputFiles())):
        with spark_jobs(spark) as jobs:
            assert append_ids(warehouse, 49, 52) == 2
    assert count_shuffle_write_rows(spark, jobs) < 30


def test_unpartitioned_ids_are_partitioned_on_next_load(spark, warehouse):
    with warehouse.release() as release:
        release.replace("ids", spark.range(3))
    assert append_ids(warehouse, 2, 5) == 2
    assert list(warehouse.partitions("ids")) == ["0"]
    assert rows_of(warehouse.read("ids")) == [*zip(range(5))]
