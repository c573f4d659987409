"""Tests comparing generic operators with brute force on the small- and large-table code paths."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.operators.bands import MAX_INLINE_BANDS, with_bands
from cuadre.operators.changes import update_by_key, find_new_rows, upsert
from cuadre.operators.components import connected_components
from cuadre.operators.joins import HotKeys, fits_broadcast, lookup, lookup_once
from cuadre.operators.ordering import (
    partition_by_range,
    with_line_numbers,
    top_per_group,
    with_preceding_sums,
    with_group_total,
)
from cuadre.operators.summaries import sort_by_month
from cuadre.sources.scratch import literal_frame
from tests.support import rows_of, settings


def make_skewed_fact_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 500)
    return spark.range(6_000).withColumn("key", key)


def make_dimension_df(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


def max_task_row_fraction(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, hot_key):
    fact_df = make_skewed_fact_df(spark, hot_key)
    joined_df = lookup(fact_df, make_dimension_df(spark), ["key"], ["id"], how)
    assert rows_of(joined_df) == rows_of(
        fact_df.join(make_dimension_df(spark), "key", how)
    )


@pytest.mark.parametrize("join", [lookup, lookup_once])
@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_tasks(spark, as_if_large, join, hot_key):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join(
            make_skewed_fact_df(spark, hot_key),
            make_dimension_df(spark),
            ["key"],
            ["id"],
            "left",
        )
        assert max_task_row_fraction(joined_df) < 0.15


def test_heavily_duplicated_row_is_detected_and_deduplicated(spark, as_if_large):
    fact_df = make_skewed_fact_df(spark, 7)
    duplicated_df = fact_df.union(
        spark.range(3_000).select(F.lit(1).cast("long"), F.lit(1))
    )
    assert not HotKeys.find(fact_df, ["key"], ["id"]).has_hot_row
    assert HotKeys.find(duplicated_df, ["key"], ["id"]).has_hot_row
    joined_df = lookup_once(duplicated_df, make_dimension_df(spark), ["key"], ["id"])
    assert rows_of(joined_df) == rows_of(fact_df.join(make_dimension_df(spark), "key"))


@pytest.mark.parametrize("join", [lookup, lookup_once])
def test_small_fact_table_prefilters_large_dimension_with_semi_join(
    spark, capsys, join
):
    fact_df = make_skewed_fact_df(spark, None)
    dim_df = spark.range(3, 2_000_000).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    joined_df = join(fact_df, dim_df, ["key"], ["id"], "left")
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key", "left"))


def test_fits_broadcast_requires_all_source_tables_to_be_small(spark):
    small_df = make_dimension_df(spark)
    assert fits_broadcast(small_df.join(small_df, "key").join(small_df, "key"))
    assert not fits_broadcast(small_df.join(spark.range(10**10).toDF("key"), "key"))


@pytest.mark.parametrize("count", [0, 12, 4 * MAX_INLINE_BANDS])
def test_bands_match_brute_force(spark, count):
    choice = random.Random(count).choice
    bounds = [None, -(2**63), -1_000, -1, 0, 1, 5, 99, 100, 101, 10**12, 2**63 - 1]
    percents = [None, Decimal(-1), Decimal("2.5"), Decimal(9)]
    bands = [
        (code, choice(bounds), choice(bounds), choice(percents))
        for code in range(count)
    ]
    schema = "codigo bigint, desde bigint, hasta bigint, porcentaje decimal(7,4)"
    values = list(enumerate([*bounds, 50, 50, -7]))

    expected = []
    for row_id, value in values:
        matches = sorted(
            (low, code, percent)
            for code, low, high, percent in bands
            if None not in (low, value, high) and low <= value <= high
        )
        max_percent = max(
            (percent for *_, percent in matches if percent is not None), default=None
        )
        expected.append(
            (
                row_id,
                value,
                len(matches),
                *(matches or [(None,) * 3])[0][1:],
                max_percent,
            )
        )

    df = literal_frame(spark, values, "row int, value bigint")
    banded_df = with_bands(df, F.col("value"), literal_frame(spark, bands, schema))
    assert rows_of(banded_df) == expected


def test_preceding_sums_and_group_totals_span_range_partitions(spark, as_if_large):
    choice = random.Random(1).choice
    rows = [
        (choice([1, 2, 2, 2, 2, 2, 3]), n, choice([None, -3, 0, 5, n]))
        for n in range(400)
    ]
    partitioned_df = partition_by_range(
        literal_frame(spark, rows, "k int, n int, v bigint"), "k", "n"
    )
    assert partitioned_df.filter("k = 2").select("_range").distinct().count() > 2

    value = F.col("v")
    result_df = with_preceding_sums(partitioned_df, ["k"], ["n"], sum=value)
    result_df = with_group_total(result_df, ["k"], "total", value)
    expected = []
    for key, position, _ in rows:
        group = [(n, v) for k, n, v in rows if k == key and v is not None]
        preceding_values = [v for n, v in group if n < position]
        group_total = sum(v for _, v in group)
        expected.append((key, position, sum(preceding_values), group_total))
    assert rows_of(result_df, "k", "n", "sum", "total") == sorted(expected)


@pytest.mark.parametrize("hot_key", [7, None])
def test_split_separates_hot_key_rows(spark, as_if_large, hot_key):
    fact_df = make_skewed_fact_df(spark, hot_key)
    hot_rows, other_rows = map(
        rows_of, HotKeys.find(fact_df, ["key"], ["id"]).split(fact_df)
    )
    assert hot_rows == [row for row in rows_of(fact_df) if row[1] == hot_key]
    assert other_rows == [row for row in rows_of(fact_df) if row[1] != hot_key]


def test_rows_are_numbered_and_sorted_with_nulls_last(spark, as_if_large):
    df = spark.range(1_000).select(
        F.nullif(F.col("id") * 37 % 1_000, F.lit(0)).alias("v")
    )
    numbered_rows = [tuple(row) for row in with_line_numbers(df, "v").collect()]
    assert numbered_rows == [*((n, n) for n in range(1, 1_000)), (1_000, None)]
    assert with_line_numbers(df.filter("v < 0"), "v").collect() == []


def test_month_labels_sort_chronologically(spark):
    labels_df = literal_frame(
        spark, [("012026",), ("122025",), ("022025",)], "mes_anno string"
    )
    assert [row[0] for row in sort_by_month(labels_df).collect()] == [
        "022025",
        "122025",
        "012026",
    ]


def test_inserts_upserts_and_updates(spark):
    target_df = literal_frame(spark, [(1, "a"), (2, "b")], "k int, v string")
    source_df = literal_frame(spark, [(2, None), (3, "c")], "k int, v string")
    assert rows_of(find_new_rows(source_df.union(source_df), target_df, ["k"])) == [
        (3, "c")
    ]
    assert rows_of(upsert(target_df, source_df, ["k"])) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert rows_of(update_by_key(target_df, source_df, ["k"])) == [(1, "a"), (2, None)]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(900, 999)),
        (5_000, 5_000),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in components.items() if node > min(group)
    )
    assert (
        rows_of(connected_components(literal_frame(spark, edges, "a long, b long")))
        == expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(20_000).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], limit).filter("group = 1")
    assert rows_of(top_df, "place", "id") == [
        (n + 1, 19_999 - 2 * n) for n in range(limit)
    ]
