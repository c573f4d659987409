"""Tests for joins that reuse bucketed dimensions and cached hot keys from an earlier job."""

import pytest
from pyspark.sql import functions as F

from cuadre.operators import joins
from cuadre.operators.joins import HotKeys, materialize_dimension, lookup, lookup_once
from cuadre.plans.cards.holders import card_holders, run_holder_buckets
from cuadre.plans.cards.levy import run_advance_levy
from cuadre.plans.cards.strict_levy import run_strict_levy
from cuadre.sources.tables import Tables
from tests.awkward import generate_edge_case_rows
from tests.support import (
    make_records,
    rows_of,
    settings,
    count_shuffle_write_rows,
    spark_jobs,
    unreadable,
    write_tables,
)
from tests.test_operators import (
    make_dimension_df,
    max_task_row_fraction,
    make_skewed_fact_df,
)


@pytest.mark.parametrize("hot_key", [7, 499, None])
def test_bucketed_join_matches_plain_join(spark, as_if_large, hot_key):
    fact_df = make_skewed_fact_df(spark, hot_key)
    bucketed_dim = materialize_dimension(make_dimension_df(spark), "key")
    for how in ("inner", "left", "semi", "anti"):
        joined_df = lookup(fact_df, bucketed_dim, ["key"], ["id"], how)
        dim_df = make_dimension_df(spark)
        assert joined_df.columns == fact_df.join(dim_df, "key", how).columns
        assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key", how))


def test_lookup_once_deduplicates_with_or_without_hot_keys(spark, as_if_large):
    bucketed_dim = materialize_dimension(make_dimension_df(spark), "key")
    uniform_df = spark.range(3_000).withColumn("key", F.col("id") % 500)
    skewed_df = spark.range(3_000).select(F.lit(1).cast("long"), F.lit(1))
    for duplicates_df in (uniform_df, skewed_df):
        joined_df = lookup_once(
            uniform_df.union(duplicates_df), bucketed_dim, ["key"], ["id"]
        )
        assert rows_of(joined_df) == rows_of(
            uniform_df.join(make_dimension_df(spark), "key")
        )


@pytest.mark.parametrize("join", [lookup, lookup_once])
def test_bucketed_join_shuffles_only_facts_and_avoids_skew(spark, as_if_large, join):
    large_dim_df = spark.range(100_000).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        bucketed_dim = materialize_dimension(large_dim_df, "key")
    joined_df = join(
        make_skewed_fact_df(spark, 7), bucketed_dim, ["key"], ["id"], "left"
    )
    with spark_jobs(spark) as jobs:
        assert max_task_row_fraction(joined_df) < 0.15
    assert count_shuffle_write_rows(spark, jobs) == 6_000


@pytest.mark.parametrize("unowned", [0, 2_000])
def test_card_holders_join_does_not_broadcast_customers(
    spark, tmp_path, capsys, unowned
):
    owned_cards = [(n, n // 2) for n in range(6_000)]
    cards = [*owned_cards, *((-1 - n, None) for n in range(unowned))]
    rows = {
        "cliente": make_records("nro_cliente numrun", *((n, n) for n in range(6_000))),
        "tarjeta_cliente": make_records("nro_tarjeta numrun", *cards),
    }
    folder = write_tables(tmp_path, rows)
    # Both tables exceed the broadcast threshold, but Spark's size estimate for the customers
    # falls below it once they are pruned to the join key.
    threshold = min((folder / f"{name}.parquet").stat().st_size for name in rows) // 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        holders_df = card_holders(Tables(spark, folder)).select("nro_tarjeta", "numrun")
        assert rows_of(holders_df) == owned_cards
        holders_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [numrun" not in plan
    assert "SortMergeJoin [numrun" in plan


def test_stale_holder_buckets_are_ignored(spark, warehouse, tmp_path, caplog):
    def write_source_tables(*cards):
        customers = make_records("nro_cliente numrun", (1, 100))
        rows = {
            "cliente": customers,
            "tarjeta_cliente": make_records("nro_tarjeta numrun", *cards),
        }
        return Tables(spark, write_tables(tmp_path, rows))

    run_holder_buckets(write_source_tables(), warehouse)
    assert card_holders(Tables(spark, warehouse.root.path)).isEmpty()
    write_source_tables((8, 100))
    assert rows_of(card_holders(Tables(spark, warehouse.root.path))) == [(100, 8, None)]
    assert "have changed since" in caplog.text


def test_hot_keys_are_cached_until_input_files_change(spark, tmp_path):
    def find_hot_keys(fact_df):
        return rows_of(HotKeys.find(fact_df, ["key"], ["id"]).pieces, "key")

    path = str(tmp_path / "facts")
    make_skewed_fact_df(spark, 7).write.parquet(path)
    assert find_hot_keys(spark.read.parquet(path)) == [(7,)]
    reloaded_df = spark.read.parquet(path)
    with unreadable(tmp_path.glob("facts/*.parquet")):
        assert find_hot_keys(reloaded_df) == [(7,)]
    assert HotKeys.find(reloaded_df.filter("key != 7"), ["key"], ["id"]) is None
    make_skewed_fact_df(spark, None).write.mode("append").parquet(path)
    assert find_hot_keys(spark.read.parquet(path)) == [(7,), (None,)]


def test_later_jobs_on_same_files_do_not_resample_hot_keys(
    spark, warehouse, tmp_path, as_if_large, monkeypatch
):
    folder = write_tables(tmp_path, generate_edge_case_rows())
    run_advance_levy(Tables(spark, folder), warehouse)
    monkeypatch.setattr(
        joins, "_sample_hot_keys", lambda *_: pytest.fail("sampled again")
    )
    for job in (run_advance_levy, run_strict_levy):
        job(Tables(spark, folder), warehouse)
