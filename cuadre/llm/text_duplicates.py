"""Near-duplicate detection using DartMinHash LSH banding and exact verification.

1. Compute a signature of each text's word shingles, weighted by frequency. Texts with identical
   shingles are exact duplicates, and only one representative goes on to the later steps.
2. Texts that match on a whole signature band share a bucket. Each bucket is merged into the group
   of its most central text, the *anchor*, so a text is shuffled once per anchor, not once per band.
3. Split each group into bounded blocks that all include the anchor. Compute exact pairwise
   similarities within each block and emit one edge per text.
4. In multi-block groups, compare texts not connected to the anchor against all others in tiles,
   after pruning texts with too much unique content to match anything.

Skew from exact duplicates is handled in step 1, from near duplicates in step 3, and from pages that
only share boilerplate by the pruning in step 4. Buckets are never capped, and candidate pairs are
never materialized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm import darts
from cuadre.llm.arrays import (
    component_labels,
    mix64,
    run_indices,
    concat_ranges,
    run_sums,
    runs,
    run_offsets,
)
from cuadre.llm.frames import (
    TILE_KEY,
    in_tiles,
    per_text,
    read_table,
    split_by_bloom_filter,
    iter_text_chunks,
    sanitise_text,
)
from cuadre.llm.texts import (
    ROW_BITS,
    Words,
    chunk_bounds,
    hash_strings,
    to_list_array,
    to_struct_array,
)
from cuadre.operators.components import connected_components
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ["high_digest", "low_digest"]
_SKETCH_SCHEMA = (
    "high_digest bigint, low_digest bigint, weight bigint, buckets array<bigint>"
)
_SKETCH_CHUNK_BYTES = 256 << 10
_MAX_MATRIX_CELLS = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DuplicateRules:
    """Similarity threshold and search settings for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingles is at least
    ``threshold``. LSH misses such a pair with probability at most
    ``(1 - threshold**band_size)**bands``, or 1 in 17,000 by default. The last three settings do not
    affect results: they limit the texts per block, texts per tile side, and shingles in either.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    block_texts: int = 64
    tile_texts: int = 400
    block_shingles: int = 400_000


def near_duplicate_classes(
    documents: DataFrame, rules: DuplicateRules = DuplicateRules()
) -> DataFrame:
    """Assign each ``doc_id`` the smallest id in its connected component as ``class_id``.

    The document with that id is flagged as ``kept``. Texts are lowercased, split on whitespace and
    never truncated. A text shorter than one shingle forms a single shingle. Null or empty texts
    match nothing. Rows sharing an id, counted in ``n_rows``, are treated as one document with the
    matches of all their texts. Null ids and other columns are ignored. Empty input returns an empty
    result.
    """
    docs_with_id = documents.select("doc_id", "text").filter(
        F.col("doc_id").isNotNull()
    )
    sketch = per_text(
        partial(_compute_sketches, rules),
        _SKETCH_SCHEMA,
        chunk_bytes=_SKETCH_CHUNK_BYTES,
    )
    sketches = materialize(
        docs_with_id.select("doc_id", sketch.alias("of")).select("doc_id", "of.*")
    )
    representatives = materialize(
        sketches.filter(F.col("weight") > 0)
        .groupBy(*_FINGERPRINT_COLUMNS, "weight", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    exact_roots = representatives.filter(F.col("copies") > 1).select(
        *_FINGERPRINT_COLUMNS, "doc_id"
    )
    exact_roots = materialize(exact_roots.withColumnRenamed("doc_id", "root"))
    exact_edges = lookup(
        sketches.select("doc_id", *_FINGERPRINT_COLUMNS),
        exact_roots,
        _FINGERPRINT_COLUMNS,
        ["doc_id"],
    )

    near_edges = _verify_candidates(
        docs_with_id, _find_candidate_groups(representatives), rules
    )
    roots = connected_components(near_edges.union(exact_edges.select("doc_id", "root")))
    class_id = F.coalesce("root", "doc_id")
    return (
        sketches.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .withColumns({"class_id": class_id, "kept": class_id == F.col("doc_id")})
        .select("doc_id", "class_id", "kept", "n_rows")
    )


def drop_near_duplicates(
    documents: DataFrame, rules: DuplicateRules = DuplicateRules()
) -> DataFrame:
    """Keep the document with the smallest id of each class, with all its columns.

    Among rows sharing an id, the one whose text sorts last is kept. Rows with a null id are always
    kept. Rows that miss the Bloom filter of affected ids are not shuffled.
    """
    return split_near_duplicates(documents, rules)[0]


def split_near_duplicates(
    documents: DataFrame, rules: DuplicateRules = DuplicateRules()
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`drop_near_duplicates` result and the classes of ids with dropped rows."""
    classes = near_duplicate_classes(documents, rules)
    affected = materialize(classes.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    has_id = F.col("doc_id").isNotNull()
    candidates, unaffected = split_by_bloom_filter(
        documents.filter(has_id), affected.select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    deduplicated = (
        candidates.select("doc_id", F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .join(affected.filter(~F.col("kept")), "doc_id", "anti")
    )
    return (
        unaffected.union(deduplicated.select("row.*")).union(documents.filter(~has_id)),
        affected,
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate classes for ``documents``, using five-word shingles and a 0.8 threshold."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).drop("n_rows")


def _find_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``weight`` rows; texts in a bucket share an anchor."""
    bucketed = representatives.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    # A text is in one bucket per band, so this window is small.
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    candidates, _ = split_by_bloom_filter(bucketed, shared_buckets.select("bucket"))
    members = lookup(candidates, shared_buckets, ["bucket"], ["doc_id"]).withColumn(
        "company", centrality
    )
    members = materialize(members.drop("count"))
    most_central = F.max_by("doc_id", F.struct("company", "doc_id"))
    anchors = materialize(members.groupBy("bucket").agg(most_central.alias("anchor")))
    grouped = lookup(members, anchors, ["bucket"], ["doc_id"])
    return materialize(grouped.select("anchor", "doc_id", "weight").distinct())


def _verify_candidates(
    documents: DataFrame, groups: DataFrame, rules: DuplicateRules
) -> DataFrame:
    """Return ``(doc_id, root)`` edges connecting all near duplicates within each group."""
    id_type = dict(documents.dtypes)["doc_id"]
    schema = f"anchor {id_type}, doc_id {id_type}, weight bigint, root {id_type}, is_loose boolean"

    def compare_texts(rows: pa.Table) -> pa.Table:
        return _link_similar_texts(rules, rows)

    load = _block_load_fraction(rules.block_texts, rules.block_shingles)
    block_counts = materialize(
        groups.groupBy("anchor").agg(F.ceil(F.sum(load)).alias("blocks"))
    )
    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("anchor", "doc_id"), "blocks"))
    block_ids = F.when(F.col("doc_id") == F.col("anchor"), all_blocks).otherwise(
        hashed_block
    )
    block_results = materialize(
        lookup(groups, block_counts, ["anchor"], ["doc_id"])
        .join(_prefilter_texts(documents, groups), "doc_id")
        .withColumn("block", F.explode(block_ids))
        .groupBy("anchor", "block")
        .applyInArrow(compare_texts, schema)
    )

    multi_block_anchors = materialize(
        block_counts.filter(F.col("blocks") > 1).select("anchor")
    )
    multi_block_rows = materialize(
        lookup(
            block_results, multi_block_anchors, ["anchor"], ["doc_id"], "semi"
        ).distinct()
    )
    edges = block_results.select("doc_id", "root")
    if multi_block_rows.filter("is_loose").isEmpty():
        return edges
    texts = _with_unique_shingle_share(
        materialize(_prefilter_texts(documents, multi_block_rows)), rules
    )
    candidates = _prune_candidates(
        multi_block_rows.drop("root").distinct().join(texts, "doc_id"), rules.threshold
    )
    load = _block_load_fraction(rules.tile_texts, rules.block_shingles)
    tiles = in_tiles(candidates, ["anchor"], "doc_id", F.col("is_loose"), load)
    tile_results = tiles.groupBy("anchor", *TILE_KEY).applyInArrow(
        compare_texts, schema
    )
    return edges.union(tile_results.select("doc_id", "root"))


def _block_load_fraction(texts: int, max_shingles: int) -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    weight_fraction = F.least(F.col("weight") / max_shingles, F.lit(1.0))
    return F.greatest(weight_fraction, F.lit(1 / texts))


def _prefilter_texts(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return the texts for ``target_ids``, plus any Bloom filter false positives."""
    candidates, _ = split_by_bloom_filter(documents, target_ids.select("doc_id"))
    return candidates.select("doc_id", sanitise_text()).distinct()


def _prune_candidates(rows: DataFrame, threshold: float) -> DataFrame:
    """Drop texts with too much unique shingle weight to reach the similarity threshold.

    The upper bound assumes a match that contains all of the text's shared shingles and has the
    lowest weight in the group.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    unique_weight = F.col("weight") * F.col("own_share")
    shared_weight = F.col("weight") - unique_weight
    candidates = materialize(
        rows.filter(shared_weight >= min_similarity * F.col("weight"))
    )
    min_weights = materialize(
        candidates.groupBy("anchor").agg(F.min("weight").alias("lightest"))
    )
    with_min_weight = lookup(candidates, min_weights, ["anchor"], ["doc_id"])
    return with_min_weight.filter(
        shared_weight
        >= min_similarity * (unique_weight + F.greatest(shared_weight, "lightest"))
    )


def _with_unique_shingle_share(texts: DataFrame, rules: DuplicateRules) -> DataFrame:
    """Add ``own_share``, the fraction of each text's weight from shingles unique to that text."""

    def compute_shingle_shares(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            text_idx, shingle, count = _count_shingles(
                chunk["text"], rules.shingle_words
            )
            share = count / np.bincount(text_idx, count)[text_idx]
            key = chunk["key"].take(text_idx)
            yield pa.record_batch(
                {"key": key, "shingle": shingle.view(np.int64), "share": share}
            )

    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    unique_shares = (
        keyed.mapInArrow(
            compute_shingle_shares, "key bigint, shingle bigint, share double"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("key").alias("key"),
            F.min("share").alias("share"),
        )
        .filter(F.col("texts") == 1)
        .groupBy("key")
        .agg(F.sum("share").alias("own_share"))
    )
    return (
        keyed.join(unique_shares, "key", "left").fillna({"own_share": 0.0}).drop("key")
    )


def _count_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, hash and count per distinct shingle per text in a chunk, in text order."""
    words = Words.of(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    # Zero-pad each text so that a short text still fills one shingle.
    starts = run_offsets(words.per_text + size)
    padded_hashes = np.zeros(len(words.entry) + size * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.per_text)] = hash_strings(
        words.vocabulary
    )[words.entry]
    shingles_per_text = np.maximum(
        words.per_text - size + 1, np.minimum(words.per_text, 1)
    )
    shingle_starts = concat_ranges(starts, shingles_per_text)
    digest = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(size):
        digest = mix64(digest + padded_hashes[offset:][shingle_starts])
    hash_bits = 64 - ROW_BITS
    keys, counts = runs(
        np.sort(
            run_indices(shingles_per_text).view(np.uint64) << hash_bits
            | digest >> ROW_BITS
        )
    )
    return (keys >> hash_bits).view(np.int64), mix64(keys << ROW_BITS), counts


def _compute_sketches(rules: DuplicateRules, texts: pa.Array) -> pa.StructArray:
    text_idx, shingle, count = _count_shingles(texts, rules.shingle_words)
    signature = darts.compute_minhash_signatures(
        text_idx, shingle, count, len(texts), rules.bands * rules.band_size
    )
    buckets = mix64(signature).reshape(-1, rules.band_size).sum(axis=1)
    distinct_counts = np.bincount(text_idx, minlength=len(texts))
    shingle_with_count = shingle + count.view(np.uint64)
    return to_struct_array(
        high_digest=run_sums(mix64(shingle_with_count), distinct_counts).view(np.int64),
        low_digest=run_sums(mix64(~shingle_with_count), distinct_counts).view(np.int64),
        weight=run_sums(count, distinct_counts),
        buckets=to_list_array(buckets.view(np.int64), np.full(len(texts), rules.bands)),
    )


def _link_similar_texts(rules: DuplicateRules, rows: pa.Table) -> pa.Table:
    """Cluster one block or tile, flagging texts not connected to the anchor as ``is_loose``."""
    rows = rows.sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    weight = rows["weight"].to_numpy()
    overlap, totals = _compute_shingle_overlaps(
        rows["text"].combine_chunks(), rules.shingle_words
    )
    union = np.maximum(totals[:, None] + totals - overlap, 1)
    labels = component_labels(
        len(ids), *np.nonzero(np.triu(overlap / union >= rules.threshold, 1))
    )
    is_disconnected = ~np.isin(labels, labels[ids == rows["anchor"][0].as_py()])
    columns = {
        "doc_id": ids,
        "weight": weight,
        "root": ids[labels],
        "is_loose": is_disconnected,
    }
    return pa.table({"anchor": rows["anchor"], **columns})


def _compute_shingle_overlaps(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle weight shared by each pair of different texts, and each text's total."""
    text_idx_chunks, feature_chunks = [], []
    for rows in chunk_bounds(texts):
        local_idx, shingle, count = _count_shingles(texts[rows], size)
        # Number each shingle's occurrences so that set intersection gives the smaller count.
        text_idx_chunks.append(np.repeat(local_idx + rows.start, count))
        feature_chunks.append(
            np.repeat(shingle, count) + concat_ranges(0, count).view(np.uint64)
        )
    text_idx = np.concatenate(text_idx_chunks)
    features = np.concatenate(feature_chunks)
    order = np.argsort(features)
    _, doc_freq = runs(features[order])
    row = text_idx[order][np.repeat(doc_freq > 1, doc_freq)]
    column = run_indices(doc_freq[doc_freq > 1])

    overlap = np.zeros((len(texts), len(texts)))
    width = max(_MAX_MATRIX_CELLS // len(texts), 1)
    for start in range(0, np.count_nonzero(doc_freq > 1), width):
        low, high = np.searchsorted(column, [start, start + width])
        incidence = np.zeros((len(texts), column[high - 1] - start + 1), np.float32)
        incidence[row[low:high], column[low:high] - start] = 1
        overlap += incidence @ incidence.T
    return overlap, np.bincount(text_idx, minlength=len(texts))
