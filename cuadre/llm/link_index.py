"""Token ID mappings between two tokenizers, computed from an inverted index of a corpus's links.

For each pair of linked token IDs (:mod:`cuadre.llm.alignment`) and each document block, a *posting*
stores a bit-sliced index of compressed bitmaps. Bit plane ``k`` contains the documents whose link
count for the pair has bit ``k`` set, and the OR of all planes contains every document with the
pair. Population counts then give the pair's document and link counts. Document scores are computed
from the same postings, so each text is encoded once, and texts, token sequences and bitmaps are
never shuffled.

Linked tokens end at the same offset, so one token's bytes are a suffix of the other's. The number
of pairs is therefore bounded by the vocabularies, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from cuadre.llm.alignment import CHUNK_BYTES, Aligner, Alignment
from cuadre.llm.arrays import runs, run_offsets
from cuadre.llm.bitmaps import BITMAP, BLOCK, SLOT_BITS, Bitmaps
from cuadre.llm.byte_pairs import BytePairTokenizer
from cuadre.llm.frames import free_memory, read_table, sanitise_text
from cuadre.llm.piece_model import read_piece_model
from cuadre.llm.texts import chunk_bounds, to_list_array, to_struct_array
from cuadre.llm.token_ids import resolve_tokenizer_path
from cuadre.sources.scratch import materialize

PAIR_KEY = ("id_a", "id_b")

# Within a task, each bitmap key packs both token IDs and the bit plane index.
_ID_BITS = 21
_PLANE_BITS = 5
_POSTING_BATCH_SIZE = 1024
_POSTING_TYPE = pa.struct(
    {
        "id_a": pa.int32(),
        "id_b": pa.int32(),
        "block": pa.int64(),
        "documents": BITMAP,
        "planes": pa.list_(pa.struct({"weight": pa.int64(), "bitmap": BITMAP})),
    }
)


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index of token links: numbered ``documents``, ``postings`` and counted ``pairs``.

    Each (``id_a``, ``id_b``) pair is linked ``n_links`` times across ``n_documents`` documents.
    ``is_best`` is true if no pair with the same ``id_b`` has more links, so the best pairs map
    B's vocabulary onto A's.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    def sum_over_links(self, pair_values_df: DataFrame) -> DataFrame:
        """Return every document with the per-pair integer values summed over its links.

        ``pair_values_df`` has ``id_a``, ``id_b`` and one column per value to sum. Missing pairs
        and nulls contribute 0.
        """
        value_cols = [name for name in pair_values_df.columns if name not in PAIR_KEY]
        sums_expr = F.array(
            *(F.zeroifnull(F.sum(name)).cast("bigint") for name in value_cols)
        )
        matched_df = pair_values_df.join(
            self.pairs.select(*PAIR_KEY), list(PAIR_KEY), "semi"
        )
        # Broadcast the per-pair values, whose row count is bounded by the vocabularies. A shuffle
        # join would spread each block's postings across partitions.
        lookup_df = F.broadcast(
            matched_df.groupBy(*PAIR_KEY).agg(sums_expr.alias("values"))
        )
        sums_df = (
            self.postings.join(lookup_df, list(PAIR_KEY))
            .select("block", "planes", "values")
            .mapInArrow(_aggregate_postings, "number bigint, sums array<bigint>")
            .groupBy("number")
            .agg(
                F.array(
                    *(F.sum(F.col("sums")[i]) for i in range(len(value_cols)))
                ).alias("sums")
            )
        )
        totals = {
            name: F.zeroifnull(F.col("sums")[i]) for i, name in enumerate(value_cols)
        }
        joined_df = self.documents.join(sums_df, "number", "left")
        return joined_df.withColumns(totals).drop("number", "sums")

    def scores(self) -> DataFrame:
        """Return the documents with ``n_best`` and ``count_sum`` scores.

        ``n_best`` counts a document's links that belong to best pairs. ``count_sum`` sums the
        corpus-wide frequency of each link's pair.
        """
        metrics = F.col("is_best").cast("int").alias("n_best"), F.col("n_links").alias(
            "count_sum"
        )
        return self.sum_over_links(self.pairs.select(*PAIR_KEY, *metrics))

    def documents_with(self, id_a: int, id_b: int) -> DataFrame:
        """Return the ``doc_id`` and link count (``times``) of each document containing the pair."""
        pair_df = self.pairs.where((F.col("id_a") == id_a) & (F.col("id_b") == id_b))
        counts_df = self.sum_over_links(
            pair_df.select(*PAIR_KEY, F.lit(1).alias("times"))
        )
        return counts_df.where(F.col("times") > 0).select("doc_id", "times")


def index_links(documents_df: DataFrame, aligner: Aligner) -> LinkIndex:
    """Align the full ``text`` of each document and build an inverted index of its links.

    Every row becomes a document, including duplicates and rows with a null ``doc_id``, with token
    counts ``n_a`` and ``n_b``, plus ``n_groups``, ``n_links`` and ``groups_sha256``. Text that is
    null, empty or fails a tokenizer round trip gets zero counts and an empty digest. All pairs
    tied for the highest link count are marked as best. Other columns are ignored, and empty input
    produces an empty index.
    """
    id_type = to_arrow_type(documents_df.select("doc_id").schema[0].dataType)
    int_fields = dict.fromkeys(
        ("number", "n_a", "n_b", "n_groups", "n_links"), pa.int64()
    )
    document_type = pa.struct(
        {"doc_id": id_type, **int_fields, "groups_sha256": pa.string()}
    )
    schema = pa.schema({"document": document_type, "posting": _POSTING_TYPE})
    # The same task writes a block's documents and postings, keeping document numbers consistent.
    index_df = materialize(
        documents_df.select(
            F.col("doc_id").alias("doc_id"),
            sanitise_text(),
            F.monotonically_increasing_id().alias("number"),
        ).mapInArrow(partial(_index_blocks, aligner, schema), from_arrow_schema(schema))
    )
    postings_df = index_df.where(F.col("posting.block").isNotNull()).select("posting.*")
    pair_counts_df = postings_df.groupBy(*PAIR_KEY).agg(
        F.sum(F.bitmap_count("documents.bits")).alias("n_documents"),
        F.sum(F.aggregate("planes", F.lit(0).cast("bigint"), _add_plane)).alias(
            "n_links"
        ),
    )
    # Each window partition has at most one row per token ID in A's vocabulary.
    max_links = F.max("n_links").over(Window.partitionBy("id_b"))
    return LinkIndex(
        index_df.where(F.col("document.number").isNotNull()).select("document.*"),
        postings_df,
        materialize(
            pair_counts_df.withColumn("is_best", F.col("n_links") == max_links)
        ),
    )


def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return alignment statistics and link frequency scores for each row of ``documents``."""
    aligner = Aligner(
        BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)),
        read_piece_model(resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)),
    )
    scores_df = index_links(read_table(spark, data_dir, "documents"), aligner).scores()
    return scores_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _add_plane(links: Column, plane: Column) -> Column:
    return links + plane["weight"] * F.bitmap_count(plane["bitmap"]["bits"])


def _index_blocks(
    aligner: Aligner, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each block, yielding batches whose rows contain either a document or a posting."""

    def build_batch(column_name: str, values: pa.StructArray) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(values), field.type) for field in schema
        }
        return pa.record_batch(null_columns | {column_name: values}, schema)

    free_memory()
    for block, chunks in groupby(
        _iter_block_chunks(batches), lambda batch: batch["number"][0].as_py() // BLOCK
    ):
        partials = []
        for chunk in chunks:
            alignment = aligner.align(chunk["text"])
            partials.append(
                _build_bit_planes(alignment, chunk["number"].to_numpy() % BLOCK)
            )
            if sum(len(planes.values) for planes in partials[1:]) > len(
                partials[0].values
            ):
                partials = [Bitmaps.union(partials)]
            document_stats = to_struct_array(
                doc_id=chunk["doc_id"],
                number=chunk["number"],
                n_a=alignment.a.per_text,
                n_b=alignment.b.per_text,
                n_groups=alignment.groups,
                n_links=alignment.groups,
                groups_sha256=aligner.digests(alignment),
            )
            yield build_batch("document", document_stats)
        yield build_batch("posting", _postings(block, Bitmaps.union(partials)))


def _iter_block_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded text size that do not cross block boundaries."""
    for batch in batches:
        for block_batch in _split_batch_by_key(
            batch, batch["number"].to_numpy() // BLOCK
        ):
            for chunk_slice in chunk_bounds(block_batch["text"], CHUNK_BYTES):
                yield block_batch[chunk_slice]


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _, lengths = runs(keys)
    return map(batch.slice, run_offsets(lengths), lengths)


def _build_bit_planes(alignment: Alignment, slots: np.ndarray) -> Bitmaps:
    """Build the bit planes of per-document link counts for every pair in the alignment."""
    ids_a, ids_b = (
        side.ids[side.linked].astype(np.int64) for side in (alignment.a, alignment.b)
    )
    if (ids_a | ids_b).max(initial=0) >> _ID_BITS:
        raise ValueError(f"a vocabulary has more than 2**{_ID_BITS} ids")
    links = (ids_a << _ID_BITS | ids_b) << SLOT_BITS | np.repeat(
        slots, alignment.groups
    )
    unique_links, counts = runs(np.sort(links))
    bitmap_keys, members = [], []
    for plane in range(int(counts.max(initial=1)).bit_length()):
        plane_links = unique_links[counts >> plane & 1 == 1]
        bitmap_keys.append(plane_links >> SLOT_BITS << _PLANE_BITS | plane)
        members.append(plane_links % BLOCK)
    return Bitmaps.of(np.concatenate(bitmap_keys), np.concatenate(members))


def _postings(block: int, planes: Bitmaps) -> pa.StructArray:
    bitmap_keys, bitmaps = planes.to_arrow()
    pair_keys, document_bitmaps = planes.folded(_PLANE_BITS).to_arrow()
    weighted_planes = to_struct_array(
        weight=1 << bitmap_keys % (1 << _PLANE_BITS), bitmap=bitmaps
    )
    return to_struct_array(
        id_a=(pair_keys >> _ID_BITS).astype(np.int32),
        id_b=(pair_keys % (1 << _ID_BITS)).astype(np.int32),
        block=np.full(len(pair_keys), block),
        documents=document_bitmaps,
        planes=to_list_array(weighted_planes, runs(bitmap_keys >> _PLANE_BITS)[1]),
    )


def _aggregate_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-document partial sums for each run of consecutive postings from the same block."""
    free_memory()
    for batch in batches:
        for postings in _split_batch_by_key(batch, batch["block"].to_numpy()):
            sums = np.zeros((len(postings["values"][0]), BLOCK), np.int64)
            for offset in range(0, len(postings), _POSTING_BATCH_SIZE):
                chunk = postings.slice(offset, _POSTING_BATCH_SIZE)
                values = chunk["values"].flatten().to_numpy().reshape(len(chunk), -1)
                weights, bitmaps = chunk["planes"].flatten().flatten()
                plane_counts = pc.list_value_length(chunk["planes"]).to_numpy()
                plane_indices, slots = Bitmaps.from_arrow(bitmaps).members()
                for column_sums, column_values in zip(sums, values.T):
                    weighted_values = (
                        np.repeat(column_values, plane_counts) * weights.to_numpy()
                    )
                    np.add.at(column_sums, slots, weighted_values[plane_indices])
            slots = np.flatnonzero(sums.any(axis=0))
            sums_array = to_list_array(
                sums.T[slots].ravel(), np.full(len(slots), len(sums))
            )
            document_numbers = postings["block"][0].as_py() * BLOCK + slots
            yield pa.record_batch({"number": document_numbers, "sums": sums_array})
