"""Test near-duplicate links and connected components of synthetic vectors against brute force."""

import math

import numpy as np
import pytest

from cuadre.llm.embedding_duplicates import (
    EmbeddingRules,
    embedding_duplicates,
    find_near_duplicate_vectors,
)
from cuadre.llm.inverted_lists import candidates
from cuadre.llm.quantiser import fit_quantiser, unit_vectors
from cuadre.sources.scratch import literal_frame
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import rows_of


def table(spark, rows):
    return literal_frame(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )


def make_embeddings_with_duplicates(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate random vectors, near-threshold neighbours, and near- and exact-duplicate clusters."""
    rng = np.random.default_rng(count)
    base_vectors = unit_vectors(rng.normal(size=(count, 32)))
    labels = np.arange(count) % 2
    sources = np.append(np.arange(count), np.repeat([0, 1], count // 4))
    noise_scale = np.repeat([0.034, 0.022, 0], [count, count // 4, count // 4])[:, None]
    perturbed = 3 * (
        base_vectors[sources] + noise_scale * rng.normal(size=(len(sources), 32))
    )
    return np.vstack([base_vectors, perturbed]).astype(np.float32), np.append(
        labels, labels[sources]
    )


def search(spark, count: int, rules: EmbeddingRules) -> tuple[list[tuple], np.ndarray]:
    vectors, labels = make_embeddings_with_duplicates(count)
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    unit_vecs = unit_vectors(vectors)
    is_link = (unit_vecs @ unit_vecs.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(is_link, False)
    return rows_of(find_near_duplicate_vectors(table(spark, rows), rules)), is_link


def test_single_inverted_list_with_many_tiles_matches_brute_force(spark, as_if_large):
    actual, is_link = search(
        spark, 200, EmbeddingRules(list_size=10_000, block_size=40)
    )
    roots = reference_components(range(len(is_link)), zip(*np.nonzero(is_link)))
    assert actual == [
        (n, row.sum(), roots[n], roots[n] == n) for n, row in enumerate(is_link)
    ]


def test_two_level_index_has_high_recall_and_no_false_positives(spark):
    actual, is_link = search(
        spark, 1000, EmbeddingRules(list_size=12, training_vectors=600)
    )
    link_counts = np.array([row[1] for row in actual])
    expected = is_link.sum(axis=1)
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.99 * expected.sum()
    assert link_counts[expected == 1].mean() >= 0.98


@pytest.mark.parametrize("block_size", [30, 4096])
def test_pq_candidates_cover_probed_links_and_exclude_unrelated_vectors(
    spark, block_size
):
    linked, _ = make_embeddings_with_duplicates(2400)
    unrelated = np.random.default_rng(1).normal(size=(1500, 32)).astype(np.float32)
    vectors = np.vstack([linked, unrelated])
    unit_vecs = unit_vectors(vectors)
    quantiser = fit_quantiser(
        unit_vecs[::4], lists=100, subspaces=4, cosine=0.98, recall=0.99
    )
    probed = quantiser.nearest_lists(quantiser.project(unit_vecs))
    expected = set()
    for query, target in zip(
        *np.nonzero(unit_vecs @ unit_vecs.T - np.eye(len(unit_vecs)) >= 0.98)
    ):
        if (
            probed[query, 0] <= (list_id := probed[target, 0])
            and list_id in probed[query].tolist()
        ):
            expected |= {
                (target, list_id, True),
                (query, list_id, probed[query, 0] == list_id),
            }

    rows = [(n, 0, 32, vector) for n, vector in enumerate(vectors.tolist())]
    schema = "original bigint, label int, length int, embedding array<float>"
    actual = rows_of(
        candidates(literal_frame(spark, rows, schema), quantiser, 0.98, block_size)
    )
    assert len(quantiser.levels) == 2
    assert expected <= set(actual)
    assert max(actual)[0] < len(linked)


def test_sample_link_counts_match_brute_force(spark, sample_folder):
    ids, vectors, labels = zip(
        *rows_of(spark.read.parquet(f"{sample_folder}/embeddings.parquet"))
    )
    unit_vecs = unit_vectors(np.array(vectors))
    link_counts = (
        (unit_vecs @ unit_vecs.T >= 0.98) & np.equal.outer(labels, labels)
    ).sum(axis=1) - 1
    result_df = embedding_duplicates(spark, sample_folder)
    assert rows_of(result_df, "vec_id", "n_links") == list(zip(ids, link_counts))


def test_table_distances_are_within_quantisation_error():
    points = unit_vectors(np.random.default_rng(0).normal(size=(2000, 20)))
    quantiser = fit_quantiser(points, lists=30, subspaces=6, cosine=0.98, recall=0.99)
    residuals = quantiser.project(points[:300]) - quantiser.centroids(4)
    codes, errors = quantiser.encode(residuals)
    approximate = np.sqrt(np.maximum(quantiser.table_distances(codes, residuals), 0))
    exact = np.linalg.norm(residuals[:, None] - residuals, axis=2)
    assert (abs(approximate - exact) <= errors[:, None] + 1e-3).all()
    assert 1 < quantiser.probes < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *(
            (20, [1.0, 0.0], 1),
            (20, [1.0, 0.0], 1),
            (21, [1e-30, 0.0], 1),
            (22, [1e30, 1e29], 1),
        ),
        *((23, [1.0, 0.0], None), (24, [1.0, 0.0], None)),
        *((25, [1.0, 0.0], 2), (26, [-1.0, 0.0], 1)),
        *((27, [1.0, 0.0, 0.0], 1), (28, [1.0, 0.0, 0.1], 1), (29, [1.0, 0.0, 9.0], 1)),
        *((30, [5.0], 1), (None, [1.0, 0.0], 1)),
    ]
    df = with_conflicting_columns(
        table(spark, rows), "root", "links", "kept", "original", "list"
    )
    actual = rows_of(find_near_duplicate_vectors(df))
    expected_linked = [(20, 2, 20), (21, 2, 20), (22, 2, 20), (27, 1, 27), (28, 1, 27)]
    assert [row[:3] for row in actual if row[1]] == expected_linked
    assert [row[0] for row in actual] == [*range(12), *range(20, 31)]
    assert all(row[2:] == (row[0], True) for row in actual if not row[1])


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_or_single_row_input_has_no_duplicates(spark, rows):
    assert rows_of(find_near_duplicate_vectors(table(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
