"""DataFrame helpers shared by several operators."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.texts import CHUNK_BYTES, chunk_bounds
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

# Columns that identify a tile within a group in the output of :func:`in_tiles`.
TILE_KEY = ("low_block", "high_block")

_BATCH_BYTES = CHUNK_BYTES * 3 // 4
_BITMAP_WORDS = 1 << 20


def configure_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MB. Spark's defaults suit small rows, not whole documents."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Call :func:`configure_arrow_batches`, then read ``<data_dir>/<table_name>.parquet``."""
    configure_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key's text maps to ``fold``. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def free_memory() -> None:
    """Release memory left over from earlier tasks, since Spark reuses Python workers."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of bounded size."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_memory()
        for texts in batches:
            chunk_slices = chunk_bounds(texts, chunk_bytes)
            yield pa.concat_arrays([func(texts[bounds]) for bounds in chunk_slices])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitise_text(column))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks with a bounded amount of ``text``."""
    free_memory()
    for batch in batches:
        for bounds in chunk_bounds(batch["text"]):
            yield batch[bounds]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluated once per row. Replaces same-named columns."""
    field_names = df.select(struct).schema[0].dataType.names
    replaced = {name.lower() for name in field_names}
    retained = [
        name.replace("`", "``") for name in df.columns if name.lower() not in replaced
    ]
    return df.select(*(f"`{name}`" for name in retained), F.inline(F.array(struct)))


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace same-named fields."""
    field_names = df.schema["row"].dataType.names
    retained = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in extra_cols
    )
    return df.select(*retained, *extra_cols)


def filter_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Keep rows whose ``count`` meets a power-of-two threshold that leaves at most ``limit``."""
    magnitude = F.floor(F.log2("count"))
    min_magnitude, cumulative_rows = math.inf, 0
    for exponent, num_rows in sorted(
        counts_df.groupBy(magnitude).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows <= limit:
            min_magnitude = exponent
    return counts_df.filter(magnitude >= min_magnitude)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches and definite non-matches, without shuffling it.

    ``keys_df`` has a single column, which must also be in ``df``. The keys are hashed into a bitmap
    of at most 2**20 words, so it can always be broadcast. False positives increase as the bitmap
    fills, and must be removed by a subsequent exact join.
    """
    key_hash = F.xxhash64(keys_df.columns[0])
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    hashed_df = df.select(F.struct("*").alias("row"), word, bit.alias("bit"))
    joined_df = hashed_df.join(F.broadcast(bitmap_df), "word", "left")
    is_set = F.zeroifnull("bits").bitwiseAND(F.col("bit")) != 0
    return joined_df.filter(is_set).select("row.*"), joined_df.filter(~is_set).select(
        "row.*"
    )


def in_tiles(
    rows: DataFrame, group: Sequence[str], key: str, is_host: Column, load: Column
) -> DataFrame:
    """Partition each group into bounded tiles that pair every host row with every other row.

    Hosts (rows matching ``is_host``) and guests (the rest) are hashed into separate blocks by
    ``key``; ``load`` is the fraction of a block that a row occupies. A tile pairs a host block,
    ``low_block``, with itself or a later block, ``high_block``. Each row is replicated to every
    tile of its ``block``. Guest blocks are never paired, so a group without hosts yields no rows.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, load).otherwise(0.0)))

    block_counts_df = rows.groupBy(*group).agg(
        count_blocks(is_host).alias("hosts"), count_blocks(~is_host).alias("guests")
    )
    host_blocks = F.col("hosts")
    guest_blocks = F.col("guests")
    key_hash = F.xxhash64(key, *group)
    joined_df = lookup(
        rows, materialize(block_counts_df.filter(host_blocks > 0)), group, [key]
    )
    block = F.when(is_host, F.pmod(key_hash, host_blocks)).otherwise(
        host_blocks + F.pmod(key_hash, guest_blocks)
    )
    last_partner = (
        F.when(is_host, host_blocks + guest_blocks).otherwise(host_blocks) - 1
    )
    partners = F.explode(F.sequence(F.lit(0).cast("bigint"), last_partner))
    return joined_df.select(
        *rows.columns, block.alias("block"), partners.alias("partner")
    ).select(
        *rows.columns,
        "block",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )
