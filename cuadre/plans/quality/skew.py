"""Detect skewed keys that would cause straggler tasks in a plain join."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.plans.quality.checks import FOREIGN_KEYS
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables


def hot_join_keys(
    spark: SparkSession, source: Source, *, tasks: int = 100
) -> DataFrame:
    """Find join key values, including null, that exceed ``1 / tasks`` of their table's rows.

    ``pieces`` is the number of tasks to split the key across. The jobs detect hot keys by sampling;
    this computes exact counts in one scan per table. Code lists are broadcast, so they are skipped.
    """
    tables, key_dfs = Tables.open(spark, source), []
    for table, targets in FOREIGN_KEYS.items():
        if columns := [column for column, target in targets.items() if "." in target]:
            keys = tables[table].unpivot([], columns, "column_name", "join_key")
            key_dfs.append(keys.select(F.lit(table).alias("table_name"), "*"))
    group_cols = ["table_name", "column_name"]
    grouped = reduce(DataFrame.union, key_dfs).groupBy(*group_cols, "join_key")
    counts = materialize(grouped.agg(F.count("*").alias("key_rows")))
    # Safe to broadcast: there is only one row per declared join column.
    totals = F.broadcast(
        counts.groupBy(group_cols).agg(F.sum("key_rows").alias("table_rows"))
    )
    splits = F.ceil(F.col("key_rows") * tasks / F.col("table_rows"))
    return (
        counts.join(totals, group_cols)
        .withColumn("pieces", splits)
        .filter(F.col("pieces") > 1)
    )
