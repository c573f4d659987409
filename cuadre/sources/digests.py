"""Per-partition digests of a source table, used to detect which partitions have changed.

A digest is a row count and a sum of row hashes, so a partition's digest is the sum of its per-file
digests. These are stored with the job's tables, and later runs read only new files. Moving rows
between files does not change a partition's digest.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.sources.listings import FileListing, file_fingerprint
from cuadre.sources.scratch import literal_frame
from cuadre.sources.tables import Tables, conform_to_schema
from cuadre.sources.warehouse import Release, collect_partitions

# Maps each partition name to [row count, sum of row hashes].
Digests = Mapping[str, list[int]]


def compute_partition_digests(
    tables: Tables,
    table: str,
    partition_expr: Column,
    release: Release,
    digest_table: str,
) -> Digests:
    """Compute a digest for each partition of ``tables[table]``, as defined by ``partition_expr``.

    Per-file digests are stored in ``digest_table``. A table supplied as a DataFrame has no file
    listing to compare, so it requires a full scan.
    """
    listing = tables.listing(table)
    if listing is None:
        return _aggregate_file_digests(
            _compute_file_digests(tables[table], F.lit(0), partition_expr)
        )
    cached = release.warehouse.mark(digest_table)
    if cached and cached["files"] == listing.fingerprint:
        return cached["digests"]
    if cached:
        file_digests_df = _refresh_file_digests(
            release.warehouse.read(digest_table), listing, table, partition_expr
        )
    else:
        file_digests_df = _compute_file_digests(
            tables[table], file_fingerprint(), partition_expr
        )
    digests = _aggregate_file_digests(release.replace(digest_table, file_digests_df))
    release.mark(digest_table, {"files": listing.fingerprint, "digests": digests})
    return digests


def find_changed_partitions(previous: Digests, current: Digests) -> set[str]:
    """Return the partitions that were added, modified or removed."""
    return {
        name
        for name in {*previous, *current}
        if previous.get(name) != current.get(name)
    }


def _refresh_file_digests(
    stored_df: DataFrame, listing: FileListing, table: str, partition_expr: Column
) -> DataFrame:
    """Drop the stored digests of removed files and add digests for new files."""
    processed_files = set(collect_partitions(stored_df, F.col("file")))
    removed_files = [
        (fingerprint,) for fingerprint in processed_files - listing.files.keys()
    ]
    refreshed_df = stored_df.join(
        literal_frame(stored_df.sparkSession, removed_files, "file bigint"),
        "file",
        "anti",
    )
    if new_files := listing.files.keys() - processed_files:
        refreshed_df = refreshed_df.union(
            _compute_file_digests(
                conform_to_schema(listing.read(new_files), table),
                file_fingerprint(),
                partition_expr,
            )
        )
    return refreshed_df.hint("rebalance")


def _compute_file_digests(
    df: DataFrame, file_id: Column, partition_expr: Column
) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (expr for name in df.columns for expr in (name, F.isnull(name)))
    hash_sum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(38)"))
    grouped = df.groupBy(
        file_id.alias("file"), partition_expr.cast("string").alias("partition")
    )
    return grouped.agg(F.count("*").alias("rows"), hash_sum.alias("hashes"))


def _aggregate_file_digests(file_digests_df: DataFrame) -> Digests:
    totals = (
        file_digests_df.groupBy("partition")
        .agg(F.sum("rows"), F.sum("hashes"))
        .collect()
    )
    return {
        partition: [row_count, int(hash_sum)]
        for partition, row_count, hash_sum in totals
    }
