"""Ledger tables that track previously seen rows, to deduplicate them however late they arrive.

Large volumes of duplicates are reduced before any shuffle, and only ledger partitions that could
contain a duplicate are read. Each ``append`` function appends new rows once and returns them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.changes import find_new_rows
from cuadre.operators.joins import estimate_task_count
from cuadre.operators.sieves import prefilter_by_keys
from cuadre.sources.warehouse import Release, Warehouse, key_block, collect_partitions

# Default bucket count for ledgers looked up by key alone. The initial load can override it.
KEY_BUCKETS = 16


def read_existing_keys(
    warehouse: Warehouse,
    table: str,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
) -> DataFrame:
    """Return the table's keys that match ``lookup_df``, possibly with a few false positives.

    ``partition_expr`` computes a key's partition number. Only the partitions of the lookup keys
    are read, and their other keys are filtered out during the scan.
    """
    if not warehouse.has(table):
        return lookup_df.select(*key_cols).limit(0)
    if not _has_numeric_partitions(warehouse, table):
        raise ValueError(
            f"table {table} in {warehouse.root.path} is not filed by its key"
        )
    existing_df = warehouse.read(
        table, collect_partitions(lookup_df, partition_expr)
    ).select(*key_cols)
    return prefilter_by_keys(existing_df, lookup_df, key_cols)


def append_new_keys(
    release: Release,
    ledger: str,
    df: DataFrame,
    key_cols: Sequence[str],
    num_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Append and return the rows whose keys do not appear anywhere in the ledger.

    ``df`` must be materialized and have distinct keys. The ledger is bucketed by a hash of the
    full key to avoid skew from any one account, and each file is sorted. The initial load sets
    ``num_buckets``, and only :func:`rebucket_ledger` changes it.
    """
    num_buckets = release.warehouse.mark(_bucket_count_marker(ledger)) or num_buckets
    bucket = _register_hash_bucketing(release, ledger, key_cols, num_buckets)
    existing_df = read_existing_keys(release.warehouse, ledger, df, key_cols, bucket)
    if num_tasks := estimate_task_count(df):
        # Spark pushes an anti join below a left-side repartition, so repartition the right side.
        existing_df = existing_df.repartition(num_tasks, *key_cols)
    new_df = df.join(existing_df, list(key_cols), "anti").select(df.columns)
    return release.append_partitions(ledger, new_df, bucket)


def rebucket_ledger(
    release: Release, ledger: str, key_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Rewrite a ledger of any layout into ``num_buckets`` buckets, which later loads also use."""
    bucket = _register_hash_bucketing(release, ledger, key_cols, num_buckets)
    return release.replace(ledger, release.warehouse.read(ledger), bucket)


def append_new_ids(
    release: Release, ledger: str, df: DataFrame, key_col: str
) -> DataFrame:
    """Append and return new rows, identified by a single numeric key.

    The ledger is partitioned by key range, and each file is sorted. A ledger written without
    range partitions is scanned in full once and repartitioned in the process.
    """
    partition_expr = key_block(key_col)
    warehouse = release.warehouse
    release.keep_sorted(ledger, [key_col])
    if _has_numeric_partitions(warehouse, ledger):
        existing_df = read_existing_keys(
            warehouse, ledger, df, [key_col], partition_expr
        )
    else:
        existing_df = release.replace(ledger, warehouse.read(ledger), partition_expr)
    return release.append_partitions(
        ledger, find_new_rows(df, existing_df, [key_col]), partition_expr
    )


def append_new_loads(
    release: Release, ledger: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append and return new rows, partitioning each batch by its ``fecha_carga`` date range.

    Duplicates within a feed share a load timestamp, so only partitions that cover the incoming
    load dates are read.
    """
    load_date = F.to_date("fecha_carga")
    warehouse = release.warehouse
    distinct_dates = collect_partitions(df, load_date)
    if None in distinct_dates:
        raise ValueError(f"a row without fecha_carga cannot be filed in {ledger}")
    days = sorted(map(str, distinct_dates))
    matching_spans = [
        span for span in warehouse.partitions(ledger) if _span_contains_any(span, days)
    ]
    existing_df = warehouse.read_or_empty(ledger, df.schema, matching_spans).filter(
        load_date.isin(days)
    )
    return release.append(
        ledger,
        find_new_rows(df, existing_df, key_cols),
        "..".join(days[:1] + days[-1:]),
    )


def _has_numeric_partitions(warehouse: Warehouse, table: str) -> bool:
    return all(map(str.isdigit, warehouse.partitions(table)))


def _bucket_count_marker(ledger: str) -> str:
    return f"{ledger} buckets"


def _register_hash_bucketing(
    release: Release, ledger: str, key_cols: Sequence[str], num_buckets: int
) -> Column:
    """Record the bucketing spec in the same release as the data; return the bucket expression."""
    if num_buckets < 1:
        raise ValueError(f"a ledger needs at least one bucket, not {num_buckets}")
    release.mark(_bucket_count_marker(ledger), num_buckets)
    release.keep_sorted(ledger, key_cols)
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def _span_contains_any(span: str, days: Sequence[str]) -> bool:
    start, _, end = span.partition("..")
    return any(start <= day <= end for day in days)
