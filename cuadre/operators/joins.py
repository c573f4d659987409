"""Skew-aware joins between fact and dimension tables.

A dimension whose files fit within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. If only
the facts fit, as in a streaming micro-batch, their keys prune the dimension before the shuffle.
Otherwise both sides are shuffled and hot keys are salted: their fact rows are spread across
several tasks, each with a replica of the dimension row. Sampling only affects which keys are
salted, never the result. Hot keys are cached, so later jobs on the same files skip sampling.

If the dimension is bucketed by the join key, only the facts are shuffled.

Deduplication holds all of a task's keys in memory, at many times their file or shuffle size.
The task count for large fact tables therefore scales with input size, regardless of session config.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cuadre.functions.periods import period_to_month_index
from cuadre.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from cuadre.sources.profiles import get_or_compute_profile, estimate_source_bytes
from cuadre.sources.scratch import materialize, create_scratch_folder

# Target source file bytes per task, for tasks that hold their rows in memory.
TASK_BYTES = 8 << 20

# A key is hot if it exceeds 1/N of an average task's rows, and is salted into splits of that size.
_SPLITS_PER_TASK = 4
_SAMPLE_BYTES_PER_PIECE = 16 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
# A bucket may receive up to this many tasks' worth of facts, to avoid shuffling the dimension.
_TASKS_PER_BUCKET = 2
_SALT_COLUMN = "_salt"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
    *,
    whole_tables: bool = False,
) -> DataFrame:
    """Join facts to a dimension; ``how`` is inner, left, semi or anti.

    ``row_key`` lists the columns that identify a fact row. The salt is their hash, so partitioning
    is deterministic across task retries.

    ``whole_tables`` declares that both sides are unfiltered, forcing a shuffle join if both are
    large. Otherwise Spark may underestimate a narrow projection of a wide table and broadcast it.
    """
    keys = list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    if fits_broadcast(facts):
        return facts.join(_prune_dimension(dimension, facts, keys), keys, how)
    if get_bucket_count(dimension, on):
        return _join_bucketed_dimension(
            facts, dimension, keys[0], row_key, how, once=False
        )
    if hot_keys := HotKeys.find(facts, on, row_key):
        facts = hot_keys.salt(facts)
        dimension = hot_keys.replicate(dimension)
        keys = [*on, _SALT_COLUMN]
    if whole_tables:
        dimension = dimension.hint("merge")
    return facts.join(dimension, keys, how).drop(_SALT_COLUMN)


def lookup_once(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Deduplicate facts and join them to a dimension, as in :func:`lookup`.

    Duplicates share a join key and salt, so one shuffle serves both deduplication and the join.
    """
    keys = list(on)
    num_tasks = estimate_task_count(facts)
    if fits_broadcast(dimension):
        return merge_rows_by_key(facts, row_key).join(F.broadcast(dimension), keys, how)
    if fits_broadcast(facts):
        dimension = _prune_dimension(dimension, facts, keys)
    elif get_bucket_count(dimension, on):
        return _join_bucketed_dimension(
            facts, dimension, keys[0], row_key, how, once=True
        )
    elif hot_keys := HotKeys.find(facts, on, row_key):
        if hot_keys.has_hot_row:
            # Salting cannot spread duplicates of a single row, so deduplicate before the shuffle.
            facts = merge_rows_by_key(facts, row_key)
        facts = hot_keys.salt(facts)
        dimension = hot_keys.replicate(dimension)
        keys = [*on, _SALT_COLUMN]
    partitioned = (
        facts.repartition(num_tasks, *keys) if num_tasks else facts.repartition(*keys)
    )
    return (
        partitioned.dropDuplicates([*keys, *row_key])
        .join(dimension, keys, how)
        .drop(_SALT_COLUMN)
    )


def merge_rows_by_key(
    rows: DataFrame,
    key: Sequence[str],
    sum_cols: Sequence[str] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Return one row per key, summing ``sum_cols`` and taking other columns from an arbitrary row.

    Intended for nearly unique keys, where map-side aggregation would hold a whole scan task in
    memory for little benefit. For large inputs, only hot keys are aggregated before the shuffle.
    ``num_tasks`` defaults to :func:`estimate_task_count` of ``rows``.
    """

    def merge_rows(df: DataFrame) -> DataFrame:
        if not sum_cols:
            return df.dropDuplicates(list(key))
        value_cols = (name for name in df.columns if name not in key)
        aggregates = (
            (F.sum if name in sum_cols else F.first)(name).alias(name)
            for name in value_cols
        )
        return df.groupBy(*key).agg(*aggregates).select(df.columns)

    num_tasks = num_tasks or estimate_task_count(rows)
    if not num_tasks:
        return merge_rows(rows)
    if hot_keys := HotKeys.find(rows, key, key):
        hot_rows, other_rows = hot_keys.split(rows)
        rows = merge_rows(hot_rows).union(other_rows)
    return merge_rows(rows.repartition(num_tasks, *key))


def materialize_dimension(dimension: DataFrame, key: str) -> DataFrame:
    """Materialize a dimension with unique keys so that :func:`lookup` need not shuffle it."""
    if fits_broadcast(dimension):
        return materialize(dimension)
    if get_bucket_count(dimension, [key]):
        return dimension
    spark = dimension.sparkSession
    path = create_scratch_folder(spark).path
    num_buckets = shuffle_partitions(spark)
    write_bucketed(dimension.repartition(num_buckets, key), path, key, num_buckets)
    return read_bucketed(spark, path, dimension.schema, key, num_buckets)


def aggregate_lookup(
    entities: DataFrame, facts: DataFrame, on: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add sums or counts of each entity's facts, defaulting to 0 if it has none.

    Facts are aggregated to one row per key before the join, which avoids join skew.
    """
    totals = facts.groupBy(*on).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    joined = entities.join(totals, list(on), "left")
    return joined.withColumns({name: F.zeroifnull(name) for name in aggregates})


def with_missing_periods(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    period: str,
    lookback_months: int,
) -> DataFrame:
    """Add ``missing_periods``: consecutive months with no event just before each row's period.

    The count is capped at ``lookback_months``. Each event is exploded into that many subsequent
    months, so a single equi-join covers all periods.
    """
    month = period_to_month_index(F.col(period))
    distance = F.col("_distance")
    event_gaps = (
        events.withColumn(
            "_distance", F.explode(F.lit(list(range(1, lookback_months + 1))))
        )
        .groupBy(*keys, (month + distance).alias("_month"))
        .agg((F.min(distance) - 1).alias("missing_periods"))
    )
    joined = df.withColumn("_month", month).join(event_gaps, [*keys, "_month"], "left")
    return joined.fillna({"missing_periods": lookback_months}).select(
        *df.columns, "missing_periods"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's total source size is within the session's broadcast threshold.

    Source size is an upper bound for a dimension, which has no more rows than its source tables.
    Spark's own estimate multiplies the sizes of joined tables, so joined dimensions never qualify.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_source_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the number of tasks needed for each to process ``TASK_BYTES`` of source data.

    Returns ``None`` if Spark already uses at least that many tasks, or if the size is unknown.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    if source_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return None
    num_tasks = math.ceil(source_bytes / TASK_BYTES)
    cores = spark.sparkContext.defaultParallelism
    return num_tasks if num_tasks > min(cores, shuffle_partitions(spark)) else None


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by window or join keys, using :func:`estimate_task_count`."""
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


@dataclass(frozen=True)
class HotKeys:
    """Join keys too frequent for one task, each with its number of salt values in ``_pieces``.

    There are at most four hot keys per join task, so they can be broadcast. ``has_hot_row`` is true
    if a single row has too many duplicates for one task.
    """

    pieces: DataFrame
    on: Sequence[str]
    row_key: Sequence[str]
    has_hot_row: bool

    @classmethod
    def find(
        cls, facts: DataFrame, on: Sequence[str], row_key: Sequence[str]
    ) -> Self | None:
        """Detect hot keys from a sample of the facts, returning ``None`` if there are none."""
        spark = facts.sparkSession
        keys = facts.select(*dict.fromkeys([*on, *row_key]))
        num_splits = _SPLITS_PER_TASK * max(
            shuffle_partitions(spark), estimate_task_count(facts) or 0
        )
        cache_key = (
            f"hot keys {list(on)} of rows {list(row_key)} in {num_splits} pieces"
        )
        profile_json = get_or_compute_profile(
            keys, cache_key, partial(_sample_hot_keys, keys, on, row_key, num_splits)
        )
        key_stats = json.loads(profile_json)
        if not key_stats:
            return None
        schema = ArrayType(
            keys.select(*on, F.lit(1).cast("bigint").alias("_pieces")).schema
        )
        parsed = spark.range(0, 1, 1, 1).select(
            F.inline(F.from_json(F.lit(profile_json), schema))
        )
        # Deduplicate keys that serialize to the same JSON, or the join would duplicate fact rows.
        salt_counts = parsed.groupBy(*on).agg(F.max("_pieces").alias("_pieces"))
        return cls(
            salt_counts, on, row_key, any(stats["_hot_row"] for stats in key_stats)
        )

    def salt(self, facts: DataFrame) -> DataFrame:
        """Add a hash-based salt to fact rows with a hot key; all other rows get salt 0."""
        return self._with_salt(facts, F.pmod(F.xxhash64(*self.row_key), "_pieces"))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension row once per salt value."""
        salts = F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1)
        return self._with_salt(dimension, F.explode(salts))

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split facts into hot-key rows and all other rows, without a shuffle."""
        return self._join(facts, "semi"), self._join(facts, "anti")

    def flag(self, facts: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true for rows with a hot key."""
        is_hot = F.col("_pieces").isNotNull().alias(name)
        return self._join(facts, "left").select(*facts.columns, is_hot)

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = self._join(df, "left").fillna({"_pieces": 1})
        return joined.select(*df.columns, salt.alias(_SALT_COLUMN))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        # Use null-safe equality: null can be a hot key, and an outer join must keep those rows.
        aliases = {key: f"_hot_{key}" for key in self.on}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        return df.join(
            F.broadcast(self.pieces.withColumnsRenamed(aliases)), conditions, how
        )


def _prune_dimension(
    dimension: DataFrame, small_facts: DataFrame, keys: list[str]
) -> DataFrame:
    return dimension.join(F.broadcast(small_facts.select(keys)), keys, "semi")


def _join_bucketed_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str,
    once: bool,
) -> DataFrame:
    """Join facts to a bucketed dimension by repartitioning them to match its buckets.

    Salting would also shuffle the dimension. Instead, hot-key facts are spread across buckets by a
    synthetic key, and their few dimension rows are broadcast. The dimension is only shuffled when
    the facts are too large for its bucket count and need more tasks.
    """
    dim_cols = [name for name in dimension.columns if name != key]
    fact_cols = [key, *(name for name in facts.columns if name != key)]
    dim_structs, dim_row = dimension.select(key, F.struct("*").alias("_found")), F.col(
        "_found"
    )
    hot_keys = HotKeys.find(facts, [key], row_key)
    num_tasks = get_bucket_count(dimension, [key])
    required_tasks = estimate_task_count(facts) or 0
    bucketed = dim_structs.withColumnRenamed(key, "_bucketed")
    if required_tasks > _TASKS_PER_BUCKET * num_tasks:
        num_tasks = required_tasks
        bucketed = bucketed.repartition(required_tasks, "_bucketed")
    if once and hot_keys and hot_keys.has_hot_row:
        facts = merge_rows_by_key(facts, row_key)
    flagged = (
        hot_keys.flag(facts, "_is_hot")
        if hot_keys
        else facts.withColumn("_is_hot", F.lit(False))
    )
    synthetic_key = F.hash(*row_key).try_cast(facts.schema[key].dataType)
    routed = flagged.withColumn(
        "_route", F.when(F.col("_is_hot"), synthetic_key).otherwise(F.col(key))
    )
    routed = routed.repartition(num_tasks, "_route")
    if once:
        routed = routed.dropDuplicates(["_route", *row_key])
    conditions = [F.col("_route") == F.col("_bucketed"), ~F.col("_is_hot")]
    joined = routed.join(bucketed, conditions, "left")
    if hot_keys:
        hot_dim = hot_keys.split(dim_structs)[0].withColumnRenamed("_found", "_sent")
        joined, dim_row = joined.join(F.broadcast(hot_dim), key, "left"), F.coalesce(
            dim_row, "_sent"
        )
    if how != "left":
        joined = joined.filter(
            dim_row.isNull() if how == "anti" else dim_row.isNotNull()
        )
    output_dim_cols = dim_cols if how in ("inner", "left") else []
    return joined.select(
        *fact_cols, *(dim_row[name].alias(name) for name in output_dim_cols)
    )


def _sample_hot_keys(
    keys: DataFrame, on: Sequence[str], row_key: Sequence[str], pieces: int
) -> str:
    """Return a JSON array of the keys with more than ``1 / pieces`` of the sampled rows."""
    sample_fraction = (
        pieces * _SAMPLE_BYTES_PER_PIECE / max(estimate_source_bytes(keys), 1)
    )
    counts = (
        keys.sample(min(1.0, max(sample_fraction, _MIN_SAMPLE_FRACTION)), seed=1)
        .groupBy(*on, F.xxhash64(*row_key))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*on)
        .agg(F.sum("_copies").alias("_rows"), F.max("_copies").alias("_copies"))
    )
    rows_per_split = F.greatest(counts.agg(F.sum("_rows")).scalar() / pieces, F.lit(1))
    key_stats = F.struct(
        *on,
        F.ceil(F.col("_rows") / rows_per_split).alias("_pieces"),
        (F.col("_copies") > rows_per_split).alias("_hot_row"),
    )
    hot_keys = counts.filter(F.col("_rows") > rows_per_split).select(
        F.to_json(key_stats)
    )
    return f"[{', '.join(key_json for (key_json,) in hot_keys.collect())}]"
