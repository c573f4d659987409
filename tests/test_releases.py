"""Tests for release write metrics and retention of replaced folders."""

import pytest
from pyspark.sql import functions as F

from cuadre.cli import main
from cuadre.sources import warehouse as warehouse_module
from cuadre.sources.warehouse import Warehouse
from tests.support import local_path, rows_of, spark_jobs

TENS_BUCKET_EXPR = "floor(id / 10)"


def folders(warehouse) -> set:
    """Return all folders that contain Parquet files, whether published or not."""
    return {file.parent for file in local_path(warehouse.root.uri).rglob("*.parquet")}


def folders_of(frame) -> set:
    return {local_path(file).parent for file in frame.inputFiles()}


@pytest.mark.parametrize("count", [0, 25])
def test_metrics_are_collected_during_write_without_extra_jobs(spark, warehouse, count):
    df = spark.range(100).groupBy("id").count().filter(F.col("id") < count)
    with warehouse.release() as release:
        release.measure("whole", highest=F.max("id"))
        release.replace("whole", df)
        release.replace("parted", df, by=F.expr(TENS_BUCKET_EXPR))
        release.replace_in_buckets("bucketed", df, "id", 2)
    with spark_jobs(spark) as jobs:
        assert release.figures("whole") == {
            "rows": count,
            "highest": count - 1 if count else None,
        }
        assert release.rows("parted") == release.rows("bucketed") == count
    assert jobs == []


def test_written_row_count_excludes_compacted_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    for count in (3, 4):
        with warehouse.release() as release:
            release.append("a", spark.range(count))
        assert (release.rows("a"), warehouse.partitions("a")) == (count, {"all": 1})


def test_repeated_refreshes_use_bounded_space_and_keep_recent_releases(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, keep_releases=2)
    versions = []
    for count in range(1, 6):
        with warehouse.release() as release:
            versions.append(release.replace("a", spark.range(count)))
            release.append("log", spark.range(1))
        retained_dfs = (*versions[-2:], warehouse.read("log"))
        assert folders(warehouse) == set().union(*map(folders_of, retained_dfs))
    assert [version.count() for version in versions[-2:]] == [4, 5]
    assert len(list(tmp_path.glob("a/*/*"))) == 2


def test_cleanup_removes_only_replaced_partitions_and_earlier_rejected_writes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, keep_releases=1)
    warehouse.keep_views_in("expiring")
    with warehouse.release() as release:
        release.replace_partitions(
            "a", spark.range(5, 30, 10), F.expr(TENS_BUCKET_EXPR)
        )
    with warehouse.release() as release:
        rejected_df = release.replace("a", spark.range(2))
        release.refuse("does not reconcile")
    assert rejected_df.count() == 2
    with warehouse.release() as release:
        release.replace_partitions(
            "a", spark.range(11, 12), F.expr(TENS_BUCKET_EXPR), clearing=[2]
        )
    assert rows_of(spark.table("expiring.a")) == [(5,), (11,)]
    assert folders(warehouse) == folders_of(warehouse.read("a"))
    assert warehouse.unused_folders("a") == []

    with warehouse.release() as release:
        release.replace_partitions(
            "a", spark.range(0), F.expr(TENS_BUCKET_EXPR), clearing=[0, 1]
        )
    assert rows_of(spark.table("expiring.a")) == []


def test_unused_folders_from_earlier_run_are_listed_but_not_deleted(
    spark, warehouse, capsys
):
    with warehouse.release() as release:
        release.replace_partitions("a", spark.range(20), F.expr(TENS_BUCKET_EXPR))
    previous_df = warehouse.read("a", [0])
    with Warehouse(spark, warehouse.root.path, keep_releases=1).release() as release:
        release.replace_partition("a", spark.range(1), 0)
    assert previous_df.count() == 10
    assert main(["unused", "--output", warehouse.root.path]) == 0
    assert set(map(local_path, capsys.readouterr().out.split())) == folders_of(
        previous_df
    )


def test_keep_releases_rejects_zero(spark):
    with pytest.raises(ValueError, match="current release"):
        Warehouse(spark, keep_releases=0)
