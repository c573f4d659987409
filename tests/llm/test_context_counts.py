"""Test that per-context counts are exact for both in-memory lookups and joins."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from cuadre.llm import context_counts
from cuadre.llm.context_counts import (
    ContextTable,
    count_grams,
    filter_frequent_contexts,
    extract_grams,
    longest_grams,
    build_context_table,
)


def context_bit_events(window: bytes, flip: int = 0) -> list[tuple[bytes, int]]:
    """Return a (context, bit prefix) pair for each bit of the last byte and each context order."""
    prefixes = [(window[5] | 256) >> shift ^ flip for shift in range(7, -1, -1)]
    return [
        (window[5 - order : 5], prefix) for prefix in prefixes for order in range(6)
    ]


def test_bit_counts_match_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    windows = sorted({bytes(rng.choices(b"\x00abp\xff", k=6)) for _ in range(600)})
    keys = [int.from_bytes(window, "little") for window in windows]
    counts = [rng.randrange(1, 1000) for _ in windows[::2]]
    event_counts = Counter()
    for window, count in zip(windows[::2], counts):
        event_counts.update(dict.fromkeys(context_bit_events(window), count))
    expected = {
        key: [
            event_counts[event]
            for flip in (0, 1)
            for event in context_bit_events(window, flip)
        ]
        for key, window in zip(keys, windows)
    }

    def look_up_counts(batch, lookup_fn):
        bit_counts = [
            lookup_fn(grams).ravel()
            for grams in extract_grams(batch["window"].to_numpy()).T
        ]
        return pa.table({"window": batch["window"], "found": bit_counts})

    counts_df = spark.createDataFrame(
        list(zip(keys[::2], counts)), "window bigint, count bigint"
    )
    grams_df = count_grams(counts_df)
    table = build_context_table(grams_df.toArrow())
    local_result = look_up_counts(pa.table({"window": keys}), table.bit_counts)
    assert dict(zip(keys, local_result["found"].to_pylist())) == expected

    monkeypatch.setattr(context_counts, "_GRAMS_PER_PART", 16)
    windows_df = spark.createDataFrame(
        [(key, key % 3) for key in keys], "window bigint, lot bigint"
    )
    schema = "window bigint, found array<float>"
    for limit in (0, 300):
        frequent_table = build_context_table(
            filter_frequent_contexts(grams_df, limit).toArrow()
        )
        joined_df = context_counts.map_with_gram_counts(
            windows_df, grams_df, frequent_table, look_up_counts, schema
        )
        assert dict(joined_df.collect()) == expected


def test_context_table_scales_with_gram_count_and_rejects_unseen_contexts():
    contexts = np.random.default_rng(0).choice(1 << 40, 1_400_000, replace=False)
    stored, unseen = np.split(longest_grams(contexts), 2)
    counts = np.arange(1, len(stored) + 1)
    table = ContextTable.of(stored, counts)
    assert 0.5 < len(table) / len(table.starts) <= 1
    assert table.has_contexts(stored).all()
    assert not table.has_contexts(unseen).any()
    same_bit_counts, flipped_bit_counts = table.bit_counts(stored[:50_000])
    assert (same_bit_counts == counts[:50_000]).all() and not flipped_bit_counts.any()
