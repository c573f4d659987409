"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own documents into shards of bounded size, so a frequent term is spread over
all shards. Document lengths and frequencies are aggregated over the whole corpus, so scores are
comparable across shards and merging their top hits is exact.

Queries are packed into blocks of bounded size, one per row. A *tile* pairs a bounded group of
blocks (a *band*) with a bounded group of shards (a *stripe*). Its task keeps the blocks in memory
and streams the shards. Tiles run in parallel, and neither queries nor thresholds pass through the
driver. Blocks and shards are multi-megabyte rows, so they are stored, read and copied one by one.

Shards are searched in waves that grow by a factor of eight, and a query's current k-th hit is its
initial threshold for the next wave. This lets WAND prune from the first document, and keeps task
output proportional to the number of queries rather than to queries times shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.arrays import mix64, runs
from cuadre.llm.frames import (
    free_memory,
    per_text,
    read_table,
    iter_text_chunks,
    sanitise_text,
)
from cuadre.llm.texts import ROW_BITS, Words, to_list_array
from cuadre.llm.wand import ScoreThreshold, PostingLists
from cuadre.operators.ordering import top_per_group
from cuadre.sources.profiles import estimate_source_bytes
from cuadre.sources.scratch import literal_frame, materialize

_SHARD_SCHEMA = (
    "draw double, doc_ids array<bigint>, lengths array<bigint>, terms array<string>, "
    "sizes array<int>, documents binary, frequencies binary"
)
_QUERY_BLOCK_SCHEMA = (
    "number bigint, query_ids array<bigint>, sizes array<bigint>, places array<int>, "
    "terms array<string>, frequencies array<bigint>"
)
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"
_TERM_CHARACTERS = r"\pL\pM\pN"
# Term scores are rounded up to a multiple of this, so that identical texts tie exactly.
_SCORE_STEP = 2.0**-30
_WAVE_GROWTH = 8
# Approximate limit on stored index bytes per stripe, roughly the size of a full band.
_STRIPE_BYTES = 128 << 20
_TILES_PER_CORE = 2


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards, per-term document frequencies and corpus statistics."""

    shards: DataFrame
    terms: DataFrame
    shard_count: int
    documents: int
    mean_length: float


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` and length normalization ``b``."""

    k1: float = 1.2
    b: float = 0.75


def build_index(
    documents: DataFrame, *, shard_postings: int = 3_000_000
) -> SearchIndex:
    """Build an inverted index of ``text``. Terms are lower-cased runs of letters, marks and digits.

    A null or empty text counts as a document but never matches. Rows are not deduplicated. Rows
    with a null ``doc_id`` are dropped, and other columns are ignored. ``shard_postings`` bounds
    task memory without affecting results. Empty input produces an empty index.
    """
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    valid_docs = valid_docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    shards = valid_docs.mapInArrow(
        partial(_index_partition, shard_postings), _SHARD_SCHEMA
    )
    # Assign shards round-robin, offset by partition id, to keep the stripes balanced.
    stripe_key = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 32)
    shards = materialize(shards.withColumn("turn", stripe_key), large_rows=True)
    terms = shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF("term", "size")
    terms = materialize(terms.groupBy("term").agg(F.sum("size").alias("frequency")))
    lengths = shards.select(F.explode("lengths").alias("length"))
    doc_count, mean_length = lengths.agg(F.count("*"), F.avg("length")).first()
    return SearchIndex(shards, terms, shards.count(), doc_count, mean_length or 1.0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    weights: Bm25 = Bm25(),
    block_terms: int = 1_000_000,
    band_blocks: int = 16,
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id``, scored against its full ``text``.

    The output columns are ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are
    broken by ascending ``doc_id``. Query terms are deduplicated. A hit must share at least one term
    with the query, so a null or empty query returns no rows. Rows with the same ``query_id`` form
    one query, and rows with a null id are dropped. Each task holds a band of ``band_blocks`` blocks
    of about ``block_terms`` terms each, and the index is shuffled once per band. Neither setting
    affects results.
    """
    terms = per_text(_distinct_terms, "array<string>")
    query_terms = materialize(
        queries.filter(F.col("query_id").isNotNull())
        .select(F.col("query_id").cast("bigint"), F.explode(terms).alias("term"))
        .distinct()
    )
    num_blocks = max(math.ceil(query_terms.count() / block_terms), 1)
    block_id = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).alias("number")
    blocks = materialize(
        _build_query_blocks(query_terms.select("*", block_id), index.terms),
        large_rows=True,
    )
    num_bands = math.ceil(num_blocks / band_blocks)
    search_tile = _TileSearcher(
        weights, index.documents, index.mean_length, k
    ).search_tile

    top_hits = literal_frame(queries.sparkSession, [], f"{_HITS_SCHEMA}, place int")
    lower_bound = 0.0
    for wave in range(int(math.log(max(index.shard_count, 1), _WAVE_GROWTH)), -1, -1):
        upper_bound = _WAVE_GROWTH**-wave
        kth_hits = top_hits.filter(F.col("place") == k).groupBy(block_id)
        thresholds = kth_hits.agg(
            F.collect_list(F.struct("query_id", "score", "doc_id")).alias("bars")
        )
        tiles = _in_tiles(
            blocks.join(thresholds, "number", "left"),
            index.shards.filter(
                (F.col("draw") >= lower_bound) & (F.col("draw") < upper_bound)
            ),
            num_bands,
            _choose_stripe_count(index, upper_bound - lower_bound, num_bands),
        )
        hits = tiles.mapInArrow(search_tile, _HITS_SCHEMA).union(top_hits.drop("place"))
        top_hits = materialize(
            top_per_group(hits, ["query_id"], [F.desc("score"), "doc_id"], k)
        )
        lower_bound = upper_bound
    score = (F.col("score") * _SCORE_STEP).alias("score")
    return top_hits.select("query_id", F.col("place").alias("rank"), "doc_id", score)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten matches in ``documents`` for each document with an id divisible by 100."""
    documents = read_table(spark, folder, "documents")
    queries = documents.filter(F.col("doc_id") % 100 == 0)
    return search(
        build_index(documents),
        queries.select(F.col("doc_id").alias("query_id"), "text"),
    )


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    words = Words.made_of(texts, _TERM_CHARACTERS)
    text_indices, term_ids, _ = words.frequencies()
    return to_list_array(
        words.vocabulary.take(term_ids), np.bincount(text_indices, minlength=len(texts))
    )


class _IndexShardBuilder:
    def __init__(self) -> None:
        self.documents = self.postings = 0
        self._texts: list[pa.RecordBatch] = []
        self._postings: list[pa.RecordBatch] = []

    def add(self, chunk: pa.RecordBatch) -> None:
        words = Words.made_of(chunk["text"], _TERM_CHARACTERS)
        text_indices, term_ids, term_freqs = words.frequencies()
        postings = {
            "term": pa.DictionaryArray.from_arrays(
                term_ids.astype(np.int32), words.vocabulary
            ),
            "document": (text_indices + self.documents).astype("<u2"),
            "frequency": term_freqs.astype("<u4"),
        }
        self._postings.append(pa.record_batch(postings))
        doc_ids = chunk["doc_id"].to_numpy().copy()
        self._texts.append(
            pa.record_batch({"doc_id": doc_ids, "length": words.per_text})
        )
        self.documents += len(chunk)
        self.postings += len(term_ids)

    def finish(self) -> pa.RecordBatch:
        """Return the shard as one row. Its ``draw``, a hash in [0, 1), assigns it to a wave."""
        texts = pa.concat_batches(self._texts)
        postings = pa.Table.from_batches(self._postings).unify_dictionaries()
        terms = postings["term"].combine_chunks()
        term_ids = terms.indices.to_numpy()
        order = term_ids.astype(np.int64) << 32
        order |= np.arange(len(order), dtype=np.int32)
        order.sort()
        order &= 0xFFFFFFFF
        arrays = {
            "doc_ids": texts["doc_id"],
            "lengths": texts["length"],
            "terms": terms.dictionary,
            "sizes": np.bincount(term_ids).astype(np.int32),
        }
        return pa.record_batch(
            {
                "draw": (mix64(texts["doc_id"].to_numpy()[:1].view(np.uint64)) >> 11)
                * 2.0**-53,
                **{
                    name: to_list_array(values, [len(values)])
                    for name, values in arrays.items()
                },
                "documents": [postings["document"].to_numpy()[order].tobytes()],
                "frequencies": [postings["frequency"].to_numpy()[order].tobytes()],
            }
        )


def _index_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    builder = _IndexShardBuilder()
    for chunk in iter_text_chunks(batches):
        if builder.postings >= limit or builder.documents + len(chunk) > 1 << ROW_BITS:
            yield builder.finish()
            builder = _IndexShardBuilder()
        builder.add(chunk)
    if builder.documents:
        yield builder.finish()


def _build_query_blocks(asked: DataFrame, terms: DataFrame) -> DataFrame:
    """Build one row per block ``number``. Terms are deduplicated per block to avoid join skew."""
    term_stats = asked.select("number", "term").distinct().join(terms, "term")
    term_stats = term_stats.select(
        F.col("number").alias("block"), F.col("term").alias("known"), "frequency"
    )
    return (
        asked.groupBy("number")
        .cogroup(term_stats.groupBy("block"))
        .applyInArrow(_pack_query_block, _QUERY_BLOCK_SCHEMA)
    )


def _pack_query_block(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Pack queries as runs of indices (``places``) into the block's ``terms``.

    Both the terms and each query's indices are ordered by descending document frequency.
    """
    known = known.sort_by([("frequency", "descending"), ("known", "ascending")])
    terms = known["known"].combine_chunks()
    pairs = pa.table(
        {"query_id": asked["query_id"], "place": pc.index_in(asked["term"], terms)}
    )
    pairs = pairs.drop_null().sort_by(
        [("query_id", "ascending"), ("place", "ascending")]
    )
    query_ids, sizes = runs(pairs["query_id"].to_numpy())
    arrays = {
        "query_ids": query_ids,
        "sizes": sizes,
        "places": pairs["place"].to_numpy(),
        "terms": terms,
        "frequencies": known["frequency"].to_numpy(),
    }
    list_columns = {
        name: to_list_array(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.table({"number": asked["number"][:1], **list_columns})


def _choose_stripe_count(index: SearchIndex, share: float, bands: int) -> int:
    """Return the smallest stripe count that bounds tile size and keeps the cluster busy.

    ``share`` is the fraction of the index to search. Each stripe requires a copy of all queries.
    """
    min_for_cores = (
        _TILES_PER_CORE
        * index.shards.sparkSession.sparkContext.defaultParallelism
        / bands
    )
    min_for_size = share * estimate_source_bytes(index.shards) / _STRIPE_BYTES
    return max(
        math.ceil(min(max(min_for_cores, min_for_size), share * index.shard_count)), 1
    )


def _copies(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Replicate each row ``count`` times, adding the replica index as column ``name``.

    ``explode`` would buffer all copies of a row in memory before emitting the first.
    """

    def replicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica_id in range(count):
                yield batch.append_column(
                    name, pa.array(np.full(len(batch), replica_id, np.int32))
                )

    first_replica = rows.withColumn(name, F.lit(0))
    return (
        first_replica
        if count == 1
        else rows.mapInArrow(replicate_batches, first_replica.schema)
    )


def _in_tiles(
    blocks: DataFrame, shards: DataFrame, bands: int, stripes: int
) -> DataFrame:
    """Build one partition per tile, with ``block`` rows sorted before ``shard`` rows."""
    band = (F.col("number") % bands).alias("band")
    stripe = (F.col("turn") % stripes).alias("stripe")
    block_replicas = _copies(
        blocks.select(F.struct("*").alias("block"), band), stripes, "stripe"
    )
    shard_replicas = _copies(
        shards.select(F.struct("*").alias("shard"), stripe), bands, "band"
    )
    return (
        block_replicas.unionByName(shard_replicas, allowMissingColumns=True)
        .repartitionById(
            bands * stripes, (F.col("band") * stripes + F.col("stripe")).cast("int")
        )
        .sortWithinPartitions(F.isnull("block"))
        .select("block", "shard")
    )


class _QueryBlock:
    """A query block unpacked in a task: ``queries`` by id and their current score thresholds."""

    def __init__(self, row: pa.StructScalar, documents: int) -> None:
        sizes, term_ids, doc_freqs = (
            row[name].values.to_numpy() for name in ("sizes", "places", "frequencies")
        )
        self.terms = row["terms"].values
        self.rarity = np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        self.queries = dict(
            zip(row["query_ids"].as_py(), np.split(term_ids, np.cumsum(sizes)))
        )
        self.bars = dict.fromkeys(self.queries, ScoreThreshold(0, 0))
        for hit in row["bars"].as_py() or ():
            self.bars[hit["query_id"]] = ScoreThreshold(hit["score"], hit["doc_id"])


@dataclass(frozen=True)
class _TileSearcher:
    """Searches tiles using shared BM25 parameters and corpus statistics."""

    weights: Bm25
    documents: int
    mean_length: float
    k: int

    def search_tile(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a tile's hits that meet each query's threshold, raising it as hits are found."""
        free_memory()
        blocks = []
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if row["block"].is_valid:
                blocks.append(_QueryBlock(row["block"], self.documents))
            else:
                for block in blocks:
                    yield from self._hits(block, row["shard"])

    def _hits(
        self, block: _QueryBlock, shard: pa.StructScalar
    ) -> Iterator[pa.RecordBatch]:
        shard_term_ids = (
            pc.index_in(block.terms, shard["terms"].values).fill_null(-1).to_numpy()
        )
        if (shard_term_ids < 0).all():
            return
        postings = self._scored_lists(shard, shard_term_ids, block.rarity)
        hits = []
        for query_id, query in block.queries.items():
            term_ids = shard_term_ids[query]
            doc_ids, scores = postings.search(
                term_ids[term_ids >= 0], self.k, block.bars[query_id]
            )
            hits.append((np.full(len(doc_ids), query_id), doc_ids, scores))
            if len(doc_ids) == self.k:
                block.bars[query_id] = ScoreThreshold(scores[-1], doc_ids[-1])
        columns = [np.concatenate(column) for column in zip(*hits)]
        yield pa.record_batch(columns, names=["query_id", "doc_id", "score"])

    def _scored_lists(
        self, shard: pa.StructScalar, places: np.ndarray, idf: np.ndarray
    ) -> PostingLists:
        doc_ids, lengths, sizes = (
            shard[name].values.to_numpy() for name in ("doc_ids", "lengths", "sizes")
        )
        doc_indices = np.frombuffer(shard["documents"].as_buffer(), "<u2")
        term_freqs = np.frombuffer(shard["frequencies"].as_buffer(), "<u4")
        k1, b = self.weights.k1, self.weights.b
        upper_bounds = np.zeros(len(sizes))
        upper_bounds[places[places >= 0]] = idf[places >= 0] * (k1 + 1) / _SCORE_STEP
        scores = (k1 * (1 - b + b * lengths / self.mean_length))[doc_indices]
        scores += term_freqs
        np.divide(term_freqs, scores, out=scores)
        scores *= np.repeat(upper_bounds, sizes)
        return PostingLists(
            doc_ids, sizes.astype(np.int64), doc_indices, np.ceil(scores, out=scores)
        )
