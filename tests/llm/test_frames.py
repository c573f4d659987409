"""Test the helpers shared by the corpus operators."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuadre.llm.arrays import component_labels
from cuadre.llm.frames import TILE_KEY, in_tiles, per_text, split_by_bloom_filter
from cuadre.llm.texts import chunk_bounds, hash_strings
from tests.llm.corpus import reference_components
from tests.support import rows_of


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_labels_match_brute_force(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(component_labels(20, left, right))) == reference_components(
        range(20), edges
    )


@given(st.lists(st.text()))
def test_string_hashes_are_distinct_and_position_independent(strings):
    hashes = hash_strings(pa.array(["before", *strings])[1:]).tolist()
    assert hashes == [hash_strings(pa.array([value]))[0] for value in strings]
    assert len(set(hashes)) == len(set(strings))


def test_chunks_cover_all_texts_and_isolate_oversized_text():
    bounds = list(chunk_bounds(pa.array(["a", "b" * 9000, "", "c"]), 2000))
    assert bounds == [slice(0, 1), slice(1, 2), slice(2, 4)]


def test_per_text_maps_null_to_empty_and_replaces_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(NULL, cast(X'61FF' AS string))) AS text")
    assert rows_of(texts_df.select(per_text(lambda chunk: chunk, "string"))) == [
        ("",),
        ("a�",),
    ]


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    candidates, non_matches = (
        rows_of(df)
        for df in split_by_bloom_filter(spark.range(5000), spark.range(0, 5000, 50))
    )
    assert sorted(candidates + non_matches) == rows_of(spark.range(5000))
    assert all(row_id % 50 for (row_id,) in non_matches)
    assert len(candidates) < 105


def test_tiles_have_bounded_size_and_cover_all_required_pairs(spark):
    df = spark.range(120).withColumn("group", F.col("id") < 100)
    tiles = defaultdict(list)
    tiled_df = in_tiles(df, ["group"], "id", F.col("id") < 30, F.lit(0.1))
    for *tile_key, row_id in rows_of(tiled_df, "group", *TILE_KEY, "id"):
        tiles[*tile_key].append(row_id)
    covered_pairs = {
        pair for members in tiles.values() for pair in combinations(members, 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(100), 2) if pair[0] < 30
    }
    assert max(map(len, tiles.values())) <= 35
    assert all(group for group, *_ in tiles)
