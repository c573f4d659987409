"""Hashed counts of the bits that follow every context of 0 to 5 bytes.

A *window* is six bytes encoded as a little-endian integer. Its suffixes form six *grams*, each of
which packs the context length, the context bytes and the next byte into one integer. Gram counts
are stored in a DataFrame. Tasks load them into a hash table with check bits, sized by the number
of grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import run_indices, concat_ranges
from cuadre.llm.texts import as_binary, utf8_bytes
from cuadre.sources.scratch import materialize

ORDERS = 6
# Maps an array of grams to their :meth:`ContextTable.bit_counts`.
CountLookup = Callable[[np.ndarray], np.ndarray]

_HISTORY_BITS = 8 * (ORDERS - 1)
_HISTORY = (1 << _HISTORY_BITS) - 1
_HASH_BITS = _HISTORY_BITS + 3
_CHECK_BITS = 24
# Fibonacci hashing multiplier: an odd number near 2**43 divided by the golden ratio.
_MULTIPLIER = int(2**_HASH_BITS * (5**0.5 - 1) / 2) | 1
# Common prefix length of two bytes, indexed by their XOR. The last entry marks a check mismatch.
_SHARED_BITS = np.array([*(8 - xor.bit_length() for xor in range(256)), 9])
_GRAMS_PER_PART = 1 << 19
_GRAM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ContextTable:
    """Hash table of next-byte ``counts`` by context, with bucket offsets in ``starts``.

    A context's hash selects its bucket. Each entry in ``tags`` holds 24 check bits and the next
    byte, so one probe covers all eight bits of that byte. The hash is injective, and there are
    always enough buckets for the bucket index and check bits to cover the whole hash, so lookups
    never return another context's counts.
    """

    starts: np.ndarray
    tags: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTable":
        """Build a table with at least as many buckets as grams."""
        bucket_bits = max((len(grams) - 1).bit_length(), _HASH_BITS - _CHECK_BITS)
        buckets, tags = _hash_grams(grams, bucket_bits)
        sort_order = np.argsort(buckets << 32 | tags)
        starts = np.zeros((1 << bucket_bits) + 1, np.int32)
        np.cumsum(np.bincount(buckets, minlength=1 << bucket_bits), out=starts[1:])
        return cls(starts, tags[sort_order], counts[sort_order].astype(np.float32))

    def __len__(self) -> int:
        return len(self.tags)

    def has_contexts(self, grams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the grams whose context is in the table."""
        gram_indices, _, tag_xor = self._probe(grams)
        return np.bincount(gram_indices[tag_xor < 256], minlength=len(grams)) > 0

    def bit_counts(self, grams: np.ndarray) -> np.ndarray:
        """Count matches and mismatches for each bit of a gram, given its context and earlier bits.

        The result has shape ``(2, 8, len(grams))``: match or mismatch, bit of the last byte, gram.
        """
        gram_indices, entries, tag_xor = self._probe(grams)
        flat_indices = (_SHARED_BITS * len(grams)).take(
            np.minimum(tag_xor, 256)
        ) + gram_indices
        by_prefix_length = np.bincount(
            flat_indices, self.counts[entries], 10 * len(grams)
        ).reshape(10, -1)
        counts = np.empty((2, 8, len(grams)), np.float32)
        counts[1] = by_prefix_length[:8]
        for prefix_length in range(7, 0, -1):
            by_prefix_length[prefix_length] += by_prefix_length[prefix_length + 1]
        counts[0] = by_prefix_length[1:9]
        return counts

    def _probe(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gram index, entry index and tag XOR for every entry in each gram's bucket."""
        buckets, tags = _hash_grams(grams, len(self.starts).bit_length() - 1)
        starts = self.starts[buckets].astype(np.intp)
        lengths = self.starts[buckets + 1] - starts
        gram_indices = run_indices(lengths)
        entries = concat_ranges(starts, lengths)
        return gram_indices, entries, self.tags[entries] ^ tags[gram_indices]


def extract_grams(windows: np.ndarray) -> np.ndarray:
    """Return the suffix grams of each window, with one row per context length."""
    return _encode_grams(windows, np.arange(ORDERS)[:, None])


def longest_grams(windows: np.ndarray) -> np.ndarray:
    """Return the last row of :func:`extract_grams`, which has the longest and rarest contexts."""
    return _encode_grams(windows, ORDERS - 1)


def count_grams(windows: DataFrame) -> DataFrame:
    """Aggregate the ``count`` per ``window`` into a ``count`` per ``gram``."""
    grams = windows.select(_explode_grams(), "count")
    return materialize(grams.groupBy("gram").agg(F.sum("count").alias("count")))


def filter_frequent_contexts(grams: DataFrame, limit: int) -> DataFrame:
    """Keep all grams of frequent contexts, using a power-of-two cutoff to fit ``limit`` rows."""
    contexts = grams.groupBy(_gram_context()).agg(
        F.floor(F.log2(F.sum("count"))).alias("magnitude"),
        F.count("*").alias("size"),
        F.collect_list(F.struct("gram", "count")).alias("grams"),
    )
    min_magnitude, total_grams = math.inf, 0
    for magnitude, size in sorted(
        contexts.groupBy("magnitude").sum("size").collect(), reverse=True
    ):
        total_grams += size
        if total_grams <= limit:
            min_magnitude = magnitude
    return contexts.filter(F.col("magnitude") >= min_magnitude).select(
        F.inline("grams")
    )


def build_context_table(grams: pa.Table) -> ContextTable:
    """Build a :class:`ContextTable` from the ``gram`` and ``count`` columns."""
    return ContextTable.of(grams["gram"].to_numpy(), grams["count"].to_numpy())


def map_with_gram_counts(
    shards: DataFrame,
    grams: DataFrame,
    at_hand: ContextTable,
    func: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard (``lot``) of windows, with a count lookup for their grams.

    The grams stay in Spark, hash-partitioned by context into partitions of bounded size. A shard
    requests each gram once, and only if its context is missing from the local table ``at_hand``,
    so task memory does not grow with the model.
    """

    def process_shard(windows: pa.Table, fetched: pa.Table) -> pa.Table:
        sort_order = np.argsort(fetched["gram"].to_numpy())
        fetched_grams = np.append(
            fetched["gram"].to_numpy()[sort_order], np.iinfo(np.int64).max
        )
        values = (
            utf8_bytes(fetched["bits"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, 2, 8)
        )

        def get_counts(query_grams: np.ndarray) -> np.ndarray:
            counts = at_hand.bit_counts(query_grams)
            indices = np.searchsorted(fetched_grams, query_grams)
            is_fetched = fetched_grams[indices] == query_grams
            counts[:, :, is_fetched] = values[
                sort_order[indices[is_fetched]]
            ].transpose(1, 2, 0)
            return counts

        return func(windows, get_counts)

    num_partitions = (grams.count() + ORDERS * shards.count()) // _GRAMS_PER_PART + 1
    partition_id = F.pmod(F.xxhash64(_gram_context()), F.lit(num_partitions))
    missing_grams = shards.mapInArrow(
        partial(_find_missing_grams, at_hand), "lot bigint, gram bigint"
    )
    requests = missing_grams.distinct().withColumn("part", partition_id)
    responses = (
        requests.groupBy("part")
        .cogroup(grams.withColumn("part", partition_id).groupBy("part"))
        .applyInArrow(_look_up_counts, "lot bigint, gram bigint, bits binary")
    )
    return (
        shards.groupBy("lot")
        .cogroup(responses.groupBy("lot"))
        .applyInArrow(process_shard, schema)
    )


def _encode_grams(windows: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    signed = windows.view(np.int64)
    contexts = (
        orders << _HISTORY_BITS | (signed & _HISTORY) >> _HISTORY_BITS - 8 * orders
    )
    return contexts << 8 | signed >> _HISTORY_BITS


def _hash_grams(grams: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket index and tag of each gram."""
    digest = (grams >> 8) * _MULTIPLIER & (1 << _HASH_BITS) - 1
    return digest >> _HASH_BITS - bucket_bits, (digest << 8 | grams & 255).astype(
        np.uint32
    )


def _explode_grams() -> Column:
    """Explode ``window`` into one row per ``gram``, matching :func:`extract_grams`."""
    history = F.col("window").bitwiseAND(_HISTORY)
    byte = F.shiftright("window", _HISTORY_BITS)
    contexts = (
        F.shiftright(history, _HISTORY_BITS - 8 * order) + (order << _HISTORY_BITS)
        for order in range(ORDERS)
    )
    return F.explode(F.array(*(context * 256 + byte for context in contexts))).alias(
        "gram"
    )


def _gram_context() -> Column:
    return F.shiftright("gram", 8)


def _find_missing_grams(
    at_hand: ContextTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's grams whose context is missing from ``at_hand``.

    Check the longest context first: a table that contains it also contains all shorter ones.
    """
    for batch in batches:
        shard_ids = batch["lot"].to_numpy()
        windows = batch["window"].to_numpy()
        for order in reversed(range(ORDERS)):
            is_missing = ~at_hand.has_contexts(_encode_grams(windows, order))
            shard_ids = shard_ids[is_missing]
            windows = windows[is_missing]
            yield pa.record_batch(
                {"lot": shard_ids, "gram": _encode_grams(windows, order)}
            )


def _look_up_counts(questions: pa.Table, grams: pa.Table) -> pa.Table:
    """Return the bit counts of the requested grams, omitting those with an unseen context."""
    table = build_context_table(grams)
    query_grams = questions["gram"].to_numpy()
    counts = np.empty((len(query_grams), 2, 8), np.float32)
    for start in range(0, len(query_grams), _GRAM_BATCH_SIZE):
        batch = slice(start, start + _GRAM_BATCH_SIZE)
        counts[batch] = table.bit_counts(query_grams[batch]).transpose(2, 0, 1)
    responses = questions.select(["lot", "gram"]).append_column(
        "bits", as_binary(counts)
    )
    return responses.filter(counts.any(axis=(1, 2)))
