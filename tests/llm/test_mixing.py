"""Tests for source mixing against a reference weighted fair queue. All documents are synthetic."""

import heapq
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from cuadre.llm.mixing import cyclic_weights, mix_sources, mixed_documents, word_count
from cuadre.sources.scratch import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import rows_of

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS = {
    "hot": 1,
    "mid": 2,
    "small": 2,
    "tiny": 5,
    None: 1,
    "unwanted": 0,
    "absent": 9,
}
COUNTS = {
    "hot": 600,
    "mid": 150,
    "small": 70,
    "tiny": 4,
    None: 90,
    "unwanted": 9,
    "unlisted": 9,
}
SOURCES = [source for source, count in COUNTS.items() for _ in range(count)]
ROWS = [
    (n, source, random.Random(n).randint(0, 40)) for n, source in enumerate(SOURCES)
]


def reference_targets(
    sizes: dict, weights: dict, budget: int, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, active = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while active:
        unit_share = Fraction(budget, sum(weights[source] for source in active))
        targets |= {
            source: min(unit_share * weights[source], max_epochs * sizes[source])
            for source in active
        }
        capped = {
            source
            for source in active
            if targets[source] < unit_share * weights[source]
        }
        budget -= sum(targets[source] for source in capped)
        active = active - capped if capped else set()
    return {source: float(target) for source, target in targets.items()}


def sum_sizes_by_source(rows) -> Counter:
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    return sizes


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        literal_frame(spark, ROWS, DOC_SIZES_SCHEMA).repartition(4), WEIGHTS
    )


def test_caps_targets_and_redistributes_excess(mix):
    sizes = sum_sizes_by_source(ROWS)
    targets = dict(rows_of(mix.sources(), "source", "target"))
    assert targets == pytest.approx(reference_targets(sizes, WEIGHTS, sizes.total()))
    assert [source for source in COUNTS if targets[source] == 3 * sizes[source]] == [
        "small",
        "tiny",
    ]
    assert sizes.total() * 2 / 11 < targets["small"]


def test_mix_matches_reference_fair_queue(spark, mix):
    epochs_df = literal_frame(spark, ROWS, DOC_SIZES_SCHEMA).withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]))
    )
    sort_key = F.xxhash64(F.lit(0), "epoch", "doc_id", "size")
    shuffled = epochs_df.where("size > 0").orderBy("epoch", sort_key).collect()
    queues = []
    for source, target in rows_of(
        mix.sources().where("target > 0"), "source", "target"
    ):
        source_rows = [row for row in shuffled if row.source == source]
        cumulative_sizes = accumulate(row.size for row in source_rows)
        queues.append(
            [
                (size / target, source or "", row)
                for size, row in zip(cumulative_sizes, source_rows)
            ]
        )
    expected = []
    offset = 0
    budget = sum_sizes_by_source(ROWS).total()
    for position, (_, _, row) in enumerate(heapq.merge(*queues)):
        if offset < budget:
            expected.append(
                (*row[:3], position, offset, row.epoch, min(row.size, budget - offset))
            )
        offset += row.size
    assert list(map(tuple, mix.documents().collect())) == expected

    usage_by_doc = Counter()
    for row in expected:
        usage_by_doc[row[0]] += row[-1]
    assert rows_of(mix.usage(), "doc_id", "taken") == [
        (n, usage_by_doc[n]) for n, *_ in ROWS
    ]
    assert usage_by_doc.total() == budget


def test_every_prefix_of_mix_preserves_source_proportions(mix):
    targets = dict(rows_of(mix.sources(), "source", "target"))
    usage_by_source = Counter()
    for row in mix.documents().collect():
        usage_by_source[row.source] += row.taken
        progress = usage_by_source.total() / sum(targets.values())
        assert all(
            abs(usage_by_source[source] - progress * target) < 60
            for source, target in targets.items()
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, as_if_large):
    df = literal_frame(spark, ROWS[::-1], DOC_SIZES_SCHEMA).repartition(2)
    assert mix_sources(df, WEIGHTS).documents().collect() == mix.documents().collect()
    assert rows_of(mix_sources(df, WEIGHTS, seed=1).usage()) != rows_of(mix.usage())


def test_budget_above_all_caps_uses_weighted_sources_for_max_epochs(spark):
    mixed = mix_sources(
        literal_frame(spark, ROWS, DOC_SIZES_SCHEMA),
        WEIGHTS,
        budget=10**12,
        max_epochs=2,
    )
    expected = [(n, 2 * size * bool(WEIGHTS.get(source))) for n, source, size in ROWS]
    assert rows_of(mixed.usage(), "doc_id", "taken") == expected


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "\uffff", "😀", None]
    df = literal_frame(spark, [(name,) for name in names[::-1] * 2], "source string")
    assert rows_of(cyclic_weights(df, (1, 2, 3, 4))) == list(
        zip(names, (1, 2, 3, 4, 1, 2))
    )


def test_sample_mix_approximates_targets_without_python_udfs(spark, sample_folder):
    result_df = mixed_documents(spark, sample_folder)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    documents_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    texts = rows_of(documents_df, "doc_id", "source", "text")
    rows = [(n, source, len(text.encode().split())) for n, source, text in texts]
    sizes = sum_sizes_by_source(rows)
    usage_by_source = Counter()
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle((1, 2, 3)))), sizes.total()
    )
    for (n, source, size), row in zip(rows, rows_of(result_df), strict=True):
        assert row[:4] == (n, size, sizes[source], pytest.approx(targets[source]))
        assert row[4] <= 3 * size
        usage_by_source[source] += row[4]
    assert usage_by_source.total() == sizes.total()
    for name, target in targets.items():
        assert abs(usage_by_source[name] - target) < max(
            size for _, source, size in rows if source == name
        )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    conflicting_columns = ("queue", "target", "TAKEN", "epoch", "weight")
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), *conflicting_columns
    ).withColumn("size", word_count())
    usage_df = mix_sources(df, {None: 0.5}).usage()
    assert set(df.columns) - set(usage_df.columns) == {"TAKEN"}
    expected = [(n, len((text or "").encode().split())) for n, text in EDGE_CASE_ROWS]
    assert Counter(rows_of(usage_df, "doc_id", "taken")) == Counter(expected)

    invalid_sizes_df = literal_frame(
        spark, [(1, "a", None), (2, "a", -4), (3, "b", 0)], DOC_SIZES_SCHEMA
    )
    assert (
        rows_of(mix_sources(invalid_sizes_df, {}, budget=5).usage(), "target", "taken")
        == [(0, 0)] * 3
    )
    empty_mix = mix_sources(invalid_sizes_df.limit(0), {"a": 1})
    assert empty_mix.usage().isEmpty() and empty_mix.documents().isEmpty()


def test_rejects_zero_max_epochs(spark):
    with pytest.raises(ValueError, match="epoch"):
        mix_sources(literal_frame(spark, [], DOC_SIZES_SCHEMA), {}, max_epochs=0)
