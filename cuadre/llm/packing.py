"""Pack documents into fixed-length training sequences with minimal splitting.

Only documents longer than a sequence are split. The pieces are distributed evenly across shards
(the ``lot`` column), each with the corpus's length distribution, and each shard is bin-packed by
its own task (:mod:`cuadre.llm.bins`). Sharding hashes the row number, so a large source or group of
duplicates cannot cause skew. The pieces in each shard's least-filled sequence are then pooled and
repacked.
"""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import bins
from cuadre.llm.byte_pairs import BytePairTokenizer
from cuadre.llm.frames import per_text, read_table
from cuadre.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from cuadre.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = (
    "number bigint, length bigint, sequence_id bigint, offset bigint, is_spare boolean"
)


def split_documents(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    *,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``
    and packed ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or
    empty text produces just ``end_id``. Every row is processed, including duplicates and rows with
    a null id. Other columns are ignored.
    """

    def split_text(text: str) -> list[tuple]:
        ids = np.append(tokenizer.encode(text), np.uint32(end_id)).astype(
            TOKEN_ID_DTYPE
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        spans = enumerate(zip([0, *ends], ends))
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in spans
        ]

    def split_batch(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(split_text, texts.to_pylist()), pa.list_(_PIECE_TYPE))

    return documents.select("doc_id", F.inline(per_text(split_batch, _PIECES_SCHEMA)))


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_LENGTH, lot_size: int = 16_384
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those names are replaced, and others are passed through. Each task holds
    about ``lot_size`` rows. Rows of equal length are placed in input order. Raises ``ValueError``
    if a length is null, below 1 or above ``capacity``. Empty input returns an empty result.
    """
    row = F.struct("*").dropFields("sequence_id", "offset").alias("row")
    # Materialize so that row numbers stay stable across task retries.
    numbered = materialize(
        pieces.select(row, F.monotonically_increasing_id().alias("number"))
    )
    has_valid_length = F.col("row.length").between(1, capacity)
    row_count, valid_count = numbered.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    placements = _places(
        numbered.select("number", "row.length"), row_count, capacity, lot_size
    )
    return numbered.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as ids, so each group is small.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split, pack and assemble documents into the token sequences of :func:`packing_plan`."""
    return assemble_sequences(
        pack_pieces(split_documents(documents, _load_default_tokenizer(tokenizer_dir)))
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece, with a CRC-32 checksum in place of its ids."""
    pieces = split_documents(documents, _load_default_tokenizer(tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` of the ``documents`` table for 2,048-token sequences."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def _load_default_tokenizer(tokenizer_dir: str | None) -> BytePairTokenizer:
    return BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def _places(
    pieces: DataFrame, row_count: int, capacity: int, lot_size: int
) -> DataFrame:
    """Pack each shard, repacking the least-filled sequences until the shard count stops falling."""

    def pack(lot: pa.Table) -> pa.Table:
        return _pack_shard(lot, capacity)

    final_placements = []
    first_shard_id = 0
    num_shards = max(math.ceil(row_count / lot_size), 1)
    while True:
        shard_id = first_shard_id + F.pmod(F.xxhash64("number"), F.lit(num_shards))
        sharded = pieces.select(
            "number", F.col("length").cast("bigint"), shard_id.alias("lot")
        )
        placements = materialize(
            sharded.groupBy("lot").applyInArrow(pack, _PLACEMENT_SCHEMA)
        )
        pieces = placements.filter("is_spare")
        next_num_shards = (
            math.ceil(pieces.count() / lot_size) if num_shards > 1 else num_shards
        )
        if next_num_shards >= num_shards:
            return reduce(DataFrame.union, final_placements, placements)
        final_placements.append(placements.filter(~F.col("is_spare")))
        first_shard_id = first_shard_id + num_shards
        num_shards = next_num_shards


def _pack_shard(lot: pa.Table, capacity: int) -> pa.Table:
    lengths = lot["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_index in np.argsort(-lot["number"].to_numpy()).tolist():
        rows_by_length[lengths[row_index]].append(row_index)
    sequence_ids, offsets = np.zeros((2, len(lot)), np.int64)
    first_id = lot["lot"][0].as_py() << 32
    sequences_by_fill = sorted(bins.pack_bins(lengths, capacity), key=sum)
    for sequence_id, sequence in enumerate(sequences_by_fill, first_id):
        offset = 0
        for length in sequence:
            row_index = rows_by_length[length].pop()
            sequence_ids[row_index], offsets[row_index] = sequence_id, offset
            offset += length
    placements = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "is_spare": sequence_ids == first_id,
    }
    return pa.table({"number": lot["number"], "length": lot["length"], **placements})
