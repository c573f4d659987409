"""Tests DartMinHash similarity estimates and near-duplicate clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cuadre.llm import text_duplicates
from cuadre.llm.arrays import mix64
from cuadre.llm.darts import NO_DART, compute_minhash_signatures
from cuadre.llm.text_duplicates import (
    DuplicateRules,
    document_duplicates,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    """Cluster texts by exact weighted Jaccard similarity over all pairs that share a shingle."""
    counts, docs_by_shingle = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle in counts[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    groups = set(map(tuple, docs_by_shingle.values()))
    pairs = {pair for group in groups for pair in combinations(group, 2)}
    sizes = {doc_id: shingles.total() for doc_id, shingles in counts.items()}
    edges = [
        (left, right)
        for left, right in pairs
        if 0.8 <= sizes[left] / sizes[right] <= 1.25
        and (counts[left] & counts[right]).total()
        / (counts[left] | counts[right]).total()
        >= 0.8
    ]
    return sorted(reference_components(texts, edges).items())


@pytest.mark.parametrize("scale", [0.001, 1, 40])
@pytest.mark.parametrize("elements", [3, 300])
def test_signature_match_rate_estimates_weighted_jaccard(scale, elements):
    left, right = np.random.default_rng(elements).exponential(scale, (2, elements))
    hashes = np.tile(mix64(np.arange(elements, dtype=np.uint64)), 2)
    signatures = compute_minhash_signatures(
        np.repeat([0, 1], elements), hashes, np.append(left, right), 3, 4000
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (signatures[2] == NO_DART).all()
    unbatched = compute_minhash_signatures(
        np.zeros(elements, np.int64), hashes[:elements], right, 1, 4000
    )
    assert (unbatched[0] == signatures[1]).all()


def test_sample_clusters_match_brute_force(spark, sample_folder):
    df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    texts = dict(rows_of(df, "doc_id", "text"))
    actual = rows_of(document_duplicates(spark, sample_folder))
    assert actual == [
        (doc_id, root, doc_id == root) for doc_id, root in brute_force_clusters(texts)
    ]


def test_large_buckets_split_across_blocks_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    near_duplicates = [
        replace_words(original, *rng.sample(range(150), rng.randint(1, 5)))
        for _ in range(120)
    ]
    padded = [
        f"{boilerplate} {generate_text(n, rng.randint(5, 50))}" for n in range(100, 200)
    ]
    chain = [
        replace_words(generate_text(3, 100), *range(0, 10 * steps, 10))
        for steps in range(10)
    ]
    variants = [
        replace_words(text, 140, mark="twin")
        for text in near_duplicates[:20] + padded[:20]
    ]
    rows = near_duplicates + padded + chain + variants + [original] * 100
    rng.shuffle(rows)
    rules = DuplicateRules(block_texts=7, tile_texts=7)
    clusters_df = near_duplicate_classes(documents(spark, enumerate(rows)), rules)
    assert rows_of(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        dict(enumerate(rows))
    )


def test_skew_from_near_duplicates_and_boilerplate_avoids_tiling(spark, monkeypatch):
    tiled, in_tiles = [], text_duplicates.in_tiles
    monkeypatch.setattr(
        text_duplicates,
        "in_tiles",
        lambda *args: tiled.append(in_tiles(*args)) or tiled[-1],
    )
    near_duplicates = [replace_words(generate_text(1, 200), n) for n in range(150)]
    pages = [
        f"{generate_text(2, 100)} {' '.join([f'own{n}'] * (14 + n % 30))}"
        for n in range(150)
    ]
    df = documents(spark, enumerate(near_duplicates + pages))
    clusters_df = near_duplicate_classes(df, DuplicateRules(block_texts=10))
    assert rows_of(clusters_df.filter("kept"), "doc_id") == [
        (0,),
        *((n,) for n in range(150, 300)),
    ]
    assert [tiles_df.count() for tiles_df in tiled] == [0]


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    words = [f"w{n}" for n in range(104)]
    line = "one two three four five six "
    texts = [
        words,
        words[:84],
        words[21:],
        [line] * 10,
        [line] * 30,
        [line.upper()] * 29,
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert [row[1] for row in rows_of(clusters_df)] == [0, 0, 2, 3, 4, 4]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (21, ""),
        (22, replace_words(EDGE_CASE_ROWS[8][1], 39_000)),
        (None, "no id here"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "kept", "class_id", "weight")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row[0] for row in rows_of(deduplicated_df, "doc_id")] == [
        *range(9),
        21,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
