"""Tests that pruned, sharded search returns the same hits as brute-force BM25."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from cuadre.llm import search as search_module
from cuadre.llm.search import Bm25, build_index, search, similar_documents
from cuadre.llm.wand import ScoreThreshold, PostingLists
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import local_path, rows_of, settings


def terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_bm25(rows, queries, k=10, k1=1.2, b=0.75) -> list[tuple]:
    corpus = [(doc_id, terms(text)) for doc_id, text in rows]
    lengths = [counts.total() for _, counts in corpus]
    doc_freq = Counter(term for _, counts in corpus for term in counts)
    hits = []
    idf = {
        t: math.log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
        for t, n in doc_freq.items()
    }
    length_norms = [k1 * (1 - b + b * length / np.mean(lengths)) for length in lengths]
    for query_id, text in sorted(queries, key=lambda query: query[0]):
        query_terms, scored = terms(text).keys(), []
        for (doc_id, counts), length_norm in zip(corpus, length_norms):
            if shared := query_terms & counts.keys():
                parts = (
                    idf[t] * counts[t] * (k1 + 1) / (counts[t] + length_norm)
                    for t in shared
                )
                scored.append((-math.fsum(parts), doc_id))
        hits += [
            (query_id, n, hit[1], -hit[0])
            for n, hit in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def assert_same_hits(df, expected) -> None:
    actual = rows_of(df)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def make_queries(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def test_sample_hits_match_brute_force(spark, sample_folder):
    rows = rows_of(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    )
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 100 == 0])
    assert_same_hits(similar_documents(spark, sample_folder), expected)


@pytest.mark.parametrize("band_blocks", [1, 2, 16])
def test_merges_tied_hits_across_shards_passes_and_query_blocks(spark, band_blocks):
    rng = random.Random(0)
    texts = [generate_text(n, rng.randint(1, 80)) for n in range(600)] + [
        generate_text(7, 30)
    ] * 300
    rows = list(enumerate(rng.sample(texts, len(texts))))
    queries = [
        *rows[::40],
        (1000, "KA lo"),
        (1001, generate_text(7, 30)),
        (1002, "nothing known"),
    ]
    index = build_index(documents(spark, rows, partitions=20))
    assert index.shard_count == 20
    queries_df = make_queries(spark, queries)
    weights = Bm25(2, 0.5)
    hits = search(
        index,
        queries_df,
        k=5,
        weights=weights,
        block_terms=400,
        band_blocks=band_blocks,
    )
    assert_same_hits(hits, brute_force_bm25(rows, queries, k=5, k1=2, b=0.5))


def test_writes_one_file_per_shard(spark):
    rows = [(n, generate_text(n, 20)) for n in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}):
        index = build_index(documents(spark, rows, partitions=1), shard_postings=1)
    row_counts = [
        pq.read_metadata(local_path(file)).num_rows
        for file in index.shards.inputFiles()
    ]
    assert index.shard_count > 1
    assert row_counts == [1] * index.shard_count


@pytest.mark.parametrize(("stripe_bytes", "stripes"), [(1 << 30, 1), (1, 7)])
def test_replicates_queries_once_per_index_stripe_without_explode(
    spark, monkeypatch, capsys, stripe_bytes, stripes
):
    def spy_in_tiles(*args):
        tiles.append(in_tiles(*args))
        return tiles[-1]

    tiles, in_tiles = [], search_module._in_tiles
    monkeypatch.setattr(search_module, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(search_module, "_TILES_PER_CORE", 0)
    monkeypatch.setattr(search_module, "_STRIPE_BYTES", stripe_bytes)
    rows = [(n, generate_text(n, 20)) for n in range(70)]
    hits = search(
        build_index(documents(spark, rows, partitions=7)), make_queries(spark, rows[:5])
    )
    assert_same_hits(hits, brute_force_bm25(rows, rows[:5]))
    assert tiles[-1].where("block IS NOT NULL").count() == stripes
    tiles[-1].explain()
    assert "explode" not in capsys.readouterr().out


def test_does_not_collect_queries_or_thresholds_to_driver(spark, monkeypatch):
    rows = [(n, generate_text(n, 20)) for n in range(90)]
    index = build_index(documents(spark, rows, partitions=9))
    queries_df = make_queries(spark, rows)
    with monkeypatch.context() as patched:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patched.setattr(type(queries_df), name, None)
        hits = search(index, queries_df, k=3, block_terms=30)
    assert_same_hits(hits, brute_force_bm25(rows, rows, k=3))


@pytest.mark.parametrize("seed", range(5))
def test_pruning_skips_most_postings_without_losing_hits(seed):
    rng = np.random.default_rng(seed)
    term_probs = 1 / np.arange(1, 61) ** 1.5
    max_scores = np.ceil(10 * np.log1p(1 / term_probs))[:, None]
    scores = np.ceil(rng.uniform(0.6, 1, (60, 20_000)) * max_scores)
    scores *= rng.random(scores.shape) < term_probs[:, None]
    ids = rng.permutation(20_000)
    totals = scores.sum(axis=0)
    ranking = np.lexsort((ids, -totals))
    for threshold in (
        ScoreThreshold(0, 0),
        *(ScoreThreshold(totals[ranking[n]], ids[ranking[n]]) for n in (30, 9)),
    ):
        postings = PostingLists(
            ids, (scores > 0).sum(axis=1), scores.nonzero()[1], scores[scores > 0]
        )
        hit_ids, hit_scores = postings.search(np.arange(60), 10, threshold)
        assert (hit_ids == ids[ranking[:10]]).all()
        assert (hit_scores == totals[ranking[:10]]).all()
    assert postings.visited < 0.45 * np.count_nonzero(scores)


def test_handles_edge_cases_and_conflicting_columns(spark):
    index = build_index(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score", "term")
    )
    hits = search(
        index,
        with_conflicting_columns(make_queries(spark, EDGE_CASE_ROWS), "doc_id", "rank"),
    )
    rows_with_id = [row for row in EDGE_CASE_ROWS if row[0] is not None]
    assert_same_hits(hits, brute_force_bm25(rows_with_id, set(rows_with_id)))


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_queries_return_no_hits(spark, rows, queries):
    assert search(
        build_index(documents(spark, rows)), make_queries(spark, queries)
    ).isEmpty()
