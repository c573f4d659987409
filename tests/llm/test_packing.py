"""Test that sequence packing preserves every document's token IDs and uses few sequences."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadre.llm import bins
from cuadre.llm.byte_pairs import BytePairTokenizer
from cuadre.llm.packing import (
    split_documents,
    assemble_sequences,
    pack_pieces,
    packed_documents,
)
from cuadre.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_of

TOKENIZER_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = BytePairTokenizer(TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_FILE))
LIBRARY.encode_special_tokens = True


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(max_examples=1000, deadline=None)
@given(st.text() | st.text(" \n\t\r\x1c\x85\u00a0\u2028's=a1é", max_size=60))
def test_token_ids_match_reference_for_arbitrary_text(text):
    assert TOKENIZER.encode(text).tolist() == reference_token_ids(text)


def test_token_ids_match_reference_for_long_whitespace_run():
    text = " " * 1_100_000 + "end"
    assert TOKENIZER.encode(text).tolist() == reference_token_ids(text)


def test_tokenizer_applies_configured_normalizer(tmp_path):
    config = json.loads(TOKENIZER_FILE.read_text("utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    ids = BytePairTokenizer(tmp_path / "lower.json").encode("Some WORDS")
    assert ids.tolist() == reference_token_ids("some words")


@given(st.lists(st.integers(1, 30), max_size=60))
def test_improve_packing_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    initial = bins.best_fit_decreasing(sizes, 30)
    improved = bins.improve_packing(initial, 30)
    assert sorted(size for items in improved for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in improved)
    assert sum(sum(items) ** 2 for items in improved) >= sum(
        sum(items) ** 2 for items in initial
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([[7], [3]], [[3, 7]]),
        ([[2, 7], [8]], [[2, 8], [7]]),
        ([[3, 3, 3], [7]], [[3, 3], [3, 7]]),
        ([[4, 4], [3, 3, 3], [3]], [[3, 3, 4], [3, 3, 4]]),
    ],
)
def test_improve_packing_moves_and_swaps_items(before, after):
    assert sorted(map(sorted, bins.improve_packing(before, 10))) == after


@pytest.mark.parametrize(
    ("lengths", "closed"),
    [(range(200, 1400), 0.8), (range(300, 700), 0.8), (range(400, 1000), 0.4)],
)
def test_pack_bins_narrows_gap_between_best_fit_and_lower_bound(lengths, closed):
    sizes = random.Random(0).choices(lengths, k=3000)
    best_fit = len(bins.best_fit_decreasing(sizes, 2048))
    lower_bound = math.ceil(sum(sizes) / 2048)
    assert (
        best_fit - len(bins.pack_bins(sizes, 2048))
        >= closed * (best_fit - lower_bound)
        > 0
    )


def test_sample_pieces_match_reference_token_ids_and_pack_near_optimally(
    spark, sample_folder
):
    expected = []
    documents_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    for doc_id, text in rows_of(documents_df, "doc_id", "text"):
        ids = np.array([*reference_token_ids(text), 0], TOKEN_ID_DTYPE)
        start = 0
        for piece_index, piece in enumerate(
            np.split(ids, range(len(ids) - 2048, 0, -2048)[::-1])
        ):
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
            start += len(piece)
    packed_df = packed_documents(spark, sample_folder)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = validated_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, (30, " a" * 63), (31, " a" * 64), (32, " a" * 127)]
    pieces_df = split_documents(
        with_conflicting_columns(documents(spark, rows), "ids"), TOKENIZER, capacity=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "lot"), capacity=64, lot_size=500
    )
    assert set(CONFLICTING_COLUMNS) < set(packed_df.columns)
    validated_sequence_lengths(packed_df, 64)
    sequences = {
        row[0]: np.frombuffer(row[1], TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    piece_lengths = defaultdict(list)
    placements = rows_of(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        ids_by_doc[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
        piece_lengths[doc_id].append(length)
    assert ids_by_doc == {
        row[0]: [*reference_token_ids(row[1]), 0] * rows.count(row) for row in rows
    }
    assert [piece_lengths[doc_id] for doc_id in (30, 31, 32)] == [
        [64],
        [1, 64],
        [64, 64],
    ]


def test_duplicate_rows_do_not_skew_packing_batches(spark):
    duplicates_df = spark.range(4000).select(F.lit(5).alias("length"))
    packed_df = pack_pieces(duplicates_df, capacity=50, lot_size=500)
    assert len(validated_sequence_lengths(packed_df, 50)) == 400
    batch_sizes_df = packed_df.groupBy(F.shiftright("sequence_id", 32)).count()
    assert max(row["count"] for row in batch_sizes_df.collect()) < 600


def test_small_inputs_pack_within_one_bin_of_optimal():
    def find_min_bin_count(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        candidates = (
            (*loads[:n], load + sizes[0], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        )
        return min(
            find_min_bin_count(sizes[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 30
        )

    inputs = [random.Random(seed).choices(range(5, 20), k=8) for seed in range(200)]
    gaps = Counter(
        len(bins.pack_bins(sizes, 30)) - find_min_bin_count(sizes) for sizes in inputs
    )
    assert set(gaps) <= {0, 1}
    assert gaps[0] >= 0.97 * len(inputs)


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(spark.range(1).withColumn("length", F.lit(length).cast("bigint")))


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(split_documents(documents(spark, []), TOKENIZER))
    ).isEmpty()
