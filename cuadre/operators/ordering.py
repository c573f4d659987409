"""Line numbers and running totals that never move a whole table or group into one partition.

Rows are range-partitioned by sort order into roughly equal partitions, so a large group spans
several. Each partition is processed independently, then offset using per-partition aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.operators.joins import lookup, repartition_by_size, estimate_task_count
from cuadre.sources.scratch import checkpoint, materialize

_RANGE_COLUMN = "_range"


def sort_for_report(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort ascending with nulls last, as all reports do."""
    return df.orderBy(*map(F.asc_nulls_last, keys))


def with_line_numbers(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort rows in report order and prepend a consecutive ``line_no`` starting at 1."""
    ordered = checkpoint(
        sort_for_report(df, *keys).withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        ordered.groupBy(_RANGE_COLUMN).agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, next_line = {}, 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_line - first_position
        next_line += row_count
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    line_no = F.col("_position") + offset_array[F.col(_RANGE_COLUMN)]
    return ordered.select(line_no.alias("line_no"), *df.columns)


def partition_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and materialize rows for the running sums and group totals below."""
    num_tasks = estimate_task_count(df)
    partitioned = (
        df.repartitionByRange(num_tasks, *order_by)
        if num_tasks
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(_RANGE_COLUMN, F.spark_partition_id()))


def with_preceding_sums(
    partitioned: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sums: Column
) -> DataFrame:
    """Add running sums over the preceding rows in each group, starting at 0 on the first row.

    The input must come from :func:`partition_by_range` on ``keys``, then ``order_by``. ``keys``
    must be non-null, and ``order_by`` must be unique within each group.
    """
    partition_keys = [*keys, _RANGE_COLUMN]
    preceding_ranges = _preceding_rows_window(keys, [_RANGE_COLUMN])
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_ranges).alias(f"_carried_{name}")
                for name in sums
            ),
            F.count("*").over(preceding_ranges).alias("_earlier_ranges"),
        )
        # Only one group can continue into a partition, so at most one row per partition remains.
        .filter(F.col("_earlier_ranges") > 0)
    )
    preceding_rows = _preceding_rows_window(partition_keys, order_by)
    return (
        repartition_by_size(partitioned, *partition_keys)
        .join(F.broadcast(offsets), partition_keys, "left")
        .select(
            *partitioned.columns,
            *(
                _add(
                    F.sum(value).over(preceding_rows), F.col(f"_carried_{name}")
                ).alias(name)
                for name, value in sums.items()
            ),
        )
    )


def with_group_total(
    partitioned: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the group's total of ``value`` to each row.

    The input must come from :func:`partition_by_range`, in an order that keeps groups contiguous.
    """
    partition_keys = [*keys, _RANGE_COLUMN]
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(total(value).alias("_here"))
        .select(
            *partition_keys,
            (F.sum("_here").over(group_window) - F.col("_here")).alias("_elsewhere"),
        )
        # Only a partition's first and last groups can extend past it, leaving at most two rows.
        .filter(F.col("_elsewhere") != 0)
    )
    group_total = _add(
        F.sum(value).over(Window.partitionBy(*partition_keys)), F.col("_elsewhere")
    )
    joined = repartition_by_size(partitioned, *partition_keys).join(
        F.broadcast(offsets), partition_keys, "left"
    )
    return joined.select(*partitioned.columns, group_total.alias(name))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Up to its window group limit threshold, Spark applies the limit to each input partition before
    the shuffle. Above it, groups are first salted and the limit is applied per salt value.
    """

    def limit_per_group(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return rows.withColumn("place", row_number).filter(F.col("place") <= limit)

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
        )
    return limit_per_group(df, *keys)


def find_case_collisions(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Find case-insensitive text duplicates, with their count (``holders``) and rank by key."""
    normalized = df.select(key, text_col, F.upper(text_col).alias("folded"))
    duplicates = (
        normalized.groupBy("folded")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    collisions = partition_by_range(
        lookup(normalized, duplicates, ["folded"], [key]), "folded", key
    )
    ranked = with_preceding_sums(collisions, ["folded"], [key], earlier=F.lit(1))
    return ranked.select(
        key, text_col, "holders", (F.col("earlier") + 1).alias("holder_rank")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
