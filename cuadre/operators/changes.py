"""Inserts, updates and merges, expressed as transformations of a table's existing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import merge_rows_by_key


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, deduplicated by key."""
    new_rows = merge_rows_by_key(incoming, key).join(
        existing.select(*key), list(key), "anti"
    )
    return new_rows.select(incoming.columns)


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert incoming rows, replacing existing rows with the same key and keeping the rest."""
    return incoming.unionByName(existing.join(incoming.select(*key), list(key), "anti"))


def update_by_key(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``changes``, including null values.

    Keys must be unique in ``changes``. Changes that match no existing row are ignored.
    """
    update_cols = [name for name in changes.columns if name not in key]
    change_structs = changes.select(*key, F.struct(*update_cols).alias("_change"))
    change = F.col("_change")
    updates = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in update_cols
    }
    return (
        existing.join(change_structs, list(key), "left")
        .withColumns(updates)
        .select(existing.columns)
    )


def changed_cells(
    df: DataFrame, key: Sequence[str], updates: Mapping[str, Column]
) -> DataFrame:
    """Return the key, ``column_name``, ``old_value`` and ``new_value`` of each changed cell."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_value"),
            value.alias("new_value"),
        )
        for name, value in updates.items()
    ]
    change_log = df.select(*key, F.inline(F.array(*cells)))
    return change_log.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
