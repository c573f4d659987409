"""Near-duplicate embedding search using an inverted file, product quantisation and exact reranking.

Identical vectors are first deduplicated to one representative. The inverted lists then select
candidate vectors and their lists from the quantised codes alone (:mod:`cuadre.llm.inverted_lists`).
Only candidates are fetched in full for exact cosine similarity, so most vectors are never shuffled.

A list that is too large for one task is split into tiles. Each tile returns a link count and one
link per vector rather than all pairs. Counting links in a dense cluster of distinct but similar
vectors still takes time quadratic in the cluster size, distributed across its tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.arrays import component_labels
from cuadre.llm.frames import TILE_KEY, in_tiles, read_table, split_by_bloom_filter
from cuadre.llm.inverted_lists import candidates, unit_matrix
from cuadre.llm.quantiser import Quantiser, fit_quantiser
from cuadre.operators.components import connected_components
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_FINGERPRINT = ["high_digest", "low_digest"]
# A quantised vector uses about a quarter of the memory of a full one.
_CODED_PER_FULL = 4


@dataclass(frozen=True)
class EmbeddingRules:
    """Cosine similarity threshold and index settings for near-duplicate search.

    The quantiser is fitted on at most ``training_vectors`` vectors and then encodes all vectors. It
    has one list per ``list_size`` vectors of the most frequent label, and probes enough lists to
    reach ``recall`` on trial pairs right at the threshold. ``block_size`` bounds task memory.
    """

    threshold: float = 0.98
    recall: float = 0.999
    list_size: int = 256
    subspaces: int = 8
    training_vectors: int = 16_384
    block_size: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame, rules: EmbeddingRules = EmbeddingRules()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Return each ``vec_id`` with its link count (``n_links``), the smallest id in its connected
    component (``component_id``), and whether it is that smallest id (``kept``). Rows with a null
    label get no links, nor do vectors that are null, empty or zero or contain a null or non-finite
    value. Vectors of different lengths never link. Duplicate ids resolve to the greatest
    (label, embedding) pair. Rows with a null id are dropped, other columns are ignored, and empty
    input gives empty output.
    """
    digests = [F.xxhash64("label", "embedding"), F.hash("label", "embedding")]
    vectors = _deduplicate_by_id(embeddings).withColumns(
        {
            **dict(zip(_FINGERPRINT, digests)),
            "can_link": _is_valid_vector(),
            "length": F.size("embedding"),
        }
    )
    metadata = materialize(vectors.drop("embedding"))
    valid_rows = metadata.filter("can_link")
    representatives = materialize(
        valid_rows.groupBy("label", "length", *_FINGERPRINT).agg(
            F.min("vec_id").alias("original"), F.count("*").alias("copies")
        )
    )
    vectors = vectors.filter("can_link").withColumnRenamed("vec_id", "original")
    matches = materialize(_search(vectors, representatives, rules))
    roots = connected_components(matches.select("original", "root")).toDF(
        "original", "root"
    )
    link_counts = matches.groupBy("original").agg(F.sum("links").alias("links"))
    fingerprint_links = materialize(
        representatives.join(link_counts, "original", "left")
        .join(roots, "original", "left")
        .select(
            *_FINGERPRINT,
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
            F.coalesce("root", "original").alias("root"),
        )
        .filter(F.col("links") > 0)
    )
    linked = lookup(
        valid_rows.select("vec_id", *_FINGERPRINT),
        fingerprint_links,
        _FINGERPRINT,
        ["vec_id"],
    )
    component_id = F.coalesce("root", "vec_id")
    return metadata.join(linked.drop(*_FINGERPRINT), "vec_id", "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link count and component of each ``embeddings`` row at cosine threshold 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep one row per id, shuffling only vectors of duplicate ids and Bloom false positives."""
    rows_with_id = embeddings.select("vec_id", "label", "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    duplicate_ids = materialize(
        rows_with_id.groupBy("vec_id").count().filter(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return rows_with_id
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows_with_id, duplicate_ids.select("vec_id")
    )
    deduplicated = possible_duplicates.groupBy("vec_id").agg(
        F.max(F.struct("label", "embedding")).alias("row")
    )
    return unique_rows.union(deduplicated.select("vec_id", "row.*"))


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("label").isNotNull() & is_finite & is_nonzero


def _search(
    vectors: DataFrame, representatives: DataFrame, rules: EmbeddingRules
) -> DataFrame:
    """Return the per-tile link count (``links``) and ``root`` of each linked ``original``."""
    vector_cols = ["label", "length", "embedding"]
    possible_duplicates, unique_rows = split_by_bloom_filter(
        vectors, representatives.filter(F.col("copies") > 1).select("high_digest")
    )
    deduplicated = possible_duplicates.groupBy(*vector_cols).agg(
        F.min("original").alias("original")
    )
    distinct = unique_rows.select(*vector_cols, "original").union(deduplicated)
    quantiser = _train_quantiser(distinct, representatives, rules)
    if quantiser is None:
        no_links = F.lit(0).cast("bigint").alias("links")
        return representatives.select(
            "original", no_links, F.col("original").alias("root")
        )
    block_size = _CODED_PER_FULL * rules.block_size
    candidate_rows = materialize(
        candidates(distinct, quantiser, rules.threshold, block_size)
    )
    prefiltered, _ = split_by_bloom_filter(
        vectors.select(*vector_cols, "original"), candidate_rows.select("original")
    )
    candidate_vectors = materialize(
        candidate_rows.join(
            representatives.select("original", "copies"), "original"
        ).join(prefiltered, "original")
    )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(rules.threshold, tile)

    group_cols = ["label", "length", "list"]
    id_type = dict(representatives.dtypes)["original"]
    tiles = in_tiles(
        candidate_vectors,
        group_cols,
        "original",
        F.col("is_home"),
        F.lit(1 / rules.block_size),
    )
    schema = f"original {id_type}, links bigint, root {id_type}"
    return tiles.groupBy(*group_cols, *TILE_KEY).applyInArrow(rerank, schema)


def _train_quantiser(
    vectors: DataFrame, representatives: DataFrame, rules: EmbeddingRules
) -> Quantiser | None:
    """Fit a quantiser sized for the most frequent label, or return ``None`` for empty input."""
    sizes = representatives.groupBy("label", "length").count().groupBy("length")
    sizes = sizes.agg(F.max("count").alias("largest"), F.sum("count").alias("total"))
    top_group = sizes.orderBy(F.desc("largest"), "length").first()
    if top_group is None:
        return None
    sample_key = F.pmod(F.xxhash64("original"), F.lit(top_group.total))
    sample = (
        vectors.filter(
            (F.col("length") == top_group.length)
            & (sample_key < 2 * rules.training_vectors)
        )
        .orderBy(sample_key, "original")
        .limit(rules.training_vectors)
        .select("embedding")
        .toArrow()
    )
    num_lists = math.ceil(top_group.largest / rules.list_size)
    return fit_quantiser(
        unit_matrix(sample), num_lists, rules.subspaces, rules.threshold, rules.recall
    )


def _rerank(threshold: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("original")
    ids, copies, block = (
        tile[name].to_numpy() for name in ("original", "copies", "block")
    )
    left, right = (np.flatnonzero(block == tile[name][0].as_py()) for name in TILE_KEY)
    vectors = unit_matrix(tile)
    is_link = vectors[left] @ vectors[right].T >= threshold
    if tile["low_block"][0] == tile["high_block"][0]:
        is_link = np.triu(is_link, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_link @ copies[right]
    link_counts[right] += copies[left] @ is_link
    row, column = np.nonzero(is_link)
    roots = ids[component_labels(len(tile), left[row], right[column])]
    return pa.table({"original": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
