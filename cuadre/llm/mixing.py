"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, randomly reordered every epoch. A document's virtual finish
time is its source's cumulative size divided by the source's target (Demers, Keshav and Shenker,
1989). The queues are merged by finish time and truncated at the budget, so the source proportions
hold in every contiguous range of the mix as well as overall.

Cumulative sums are range-partitioned on the sort order, so a large source is spread across many
tasks. Source metadata also stays in a DataFrame, so it scales to one source per host in a web
crawl. Planning never shuffles text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.frames import read_table, unpack_row
from cuadre.operators.joins import lookup
from cuadre.operators.ordering import (
    partition_by_range,
    with_line_numbers,
    with_preceding_sums,
)
from cuadre.sources.scratch import materialize

# A DataFrame with ``source`` and ``weight`` columns, or an equivalent mapping.
Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: the numbered input ``rows``, per-source ``queues`` and the ``schedule``."""

    rows: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the mix in order, with one row per sampled copy of a document.

        Adds the zero-based ``position`` and ``epoch``, the start ``offset``, and the amount
        ``taken``, which equals the document's size except possibly in the last row.
        """
        scheduled_rows = self.schedule.join(self.rows.select("number", "row"), "number")
        return unpack_row(
            scheduled_rows, "position", "offset", "epoch", "taken"
        ).orderBy("position")

    def usage(self) -> DataFrame:
        """Return each input row once, with ``source_size``, ``target``, ``taken``, ``copies``."""
        document_usage = self.schedule.groupBy("number").agg(
            F.sum("taken").alias("taken"), F.count("*").alias("copies")
        )
        rows = self.rows.join(document_usage, "number", "left").fillna(
            0, ["taken", "copies"]
        )
        rows = lookup(rows, self.queues, ["queue"], ["number"])
        return unpack_row(rows, "source_size", "target", "taken", "copies")

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``weight``, ``source_size``, ``target`` and ``taken``."""
        source_usage = self.schedule.groupBy("queue").agg(F.sum("taken").alias("taken"))
        return self.queues.join(source_usage, "queue", "left").select(
            "queue.source",
            "weight",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )


def word_count(column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(column, F.lit(_WORD_PATTERN))).cast("bigint")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of rows that have a ``doc_id``, a ``source`` and a ``size`` in words or tokens.

    The ``budget`` defaults to the total size and is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. If every source is capped, the mix is smaller than the budget. A source's shortfall
    from its target is less than the size of its largest document.

    A null source is treated like any other. Sources without a positive weight and rows without a
    positive size are never sampled. Multiple weights for one source are summed, and duplicate rows
    are treated as separate documents. The order depends only on ids and ``seed``, with input order
    breaking ties between rows of the same id and size. Other columns are passed through unless
    their names collide with an output column. Empty input returns an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    # Materialize so that row numbers stay stable across task retries.
    row_number = F.monotonically_increasing_id().alias("number")
    rows = materialize(
        documents.select(F.struct("*").alias("row"), _queue_key(), size, row_number)
    )
    sources = materialize(
        rows.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.max("size").alias("largest"))
        .join(_build_weight_table(documents.sparkSession, weights), "queue", "left")
        .fillna(0.0, "weight")
    )
    total_size, slack, total_weight = sources.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("source_size", "largest", "weight"))
    ).first()
    budget = total_size if budget is None else budget
    queues = _with_targets(sources, budget, total_weight, max_epochs)
    finish_times = _with_finish_times(rows, queues, slack, max_epochs, seed)
    return MixPlan(
        rows, queues, materialize(_limit_to_budget(budget, materialize(finish_times)))
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked_sources = with_line_numbers(documents.select("source").distinct(), "source")
    cycle_index = (F.col("line_no") - 1) % len(cycle)
    return ranked_sources.select(
        "source", F.lit(list(cycle))[cycle_index].alias("weight")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, folder, "documents")
    document_sizes = documents.select("doc_id", "source", word_count().alias("size"))
    usage = mix_sources(document_sizes, cyclic_weights(documents, (1, 2, 3))).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _queue_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = (
            F.struct(F.lit(name), F.lit(float(weight)))
            for name, weight in weights.items()
        )
        weight_array = F.array(*pairs).cast(
            "array<struct<source: string, weight: double>>"
        )
        weights = spark.range(1).select(F.inline(weight_array))
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    return valid_weights.groupBy(_queue_key()).agg(F.sum(weight).alias("weight"))


def _with_targets(
    sources: DataFrame, budget: int, total_weight: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: ``min(cap, weight * level)``.

    Sources saturate in order of ``cap / weight``. Each source gives a candidate for the shared
    level by capping all preceding sources and dividing the remaining budget by the remaining
    weight. No candidate exceeds the true level, so the maximum is exact.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    sort_keys = ["full_at", "queue"]
    partitioned = partition_by_range(
        sources.filter(weight > 0).withColumn("full_at", cap / weight), *sort_keys
    )
    prefix_sums = with_preceding_sums(
        partitioned, [], sort_keys, capped=cap, capped_weight=weight
    )
    level = (budget - F.col("capped")) / F.greatest(
        total_weight - F.col("capped_weight"), weight
    )
    (max_level,) = prefix_sums.agg(F.max(level)).first()
    return sources.withColumn(
        "target", F.least(cap.cast("double"), weight * (max_level or 0.0))
    )


def _with_finish_times(
    rows: DataFrame, queues: DataFrame, slack: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its virtual ``finish`` time.

    At time 1, each queue's shortfall from its target is less than its largest document's size.
    ``slack``, the sum of those sizes, bounds how much more any queue can receive, so epochs beyond
    that bound are not generated.
    """
    num_epochs = F.least(
        F.ceil((F.col("target") + slack) / F.col("source_size")), F.lit(max_epochs)
    )
    eligible_rows = rows.filter(F.col("size") > 0).select(
        "queue", "row.doc_id", "size", "number"
    )
    copies = (
        lookup(eligible_rows, queues.filter(F.col("target") > 0), ["queue"], ["number"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), num_epochs.cast("int") - 1))
        )
        .select(*eligible_rows.columns, "target", "epoch")
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
    )
    sort_keys = ["epoch", "draw", "doc_id", "size", "number"]
    partitioned = partition_by_range(copies, "queue", *sort_keys)
    prefix_sums = with_preceding_sums(
        partitioned, ["queue"], sort_keys, ahead=F.col("size")
    )
    finish_time = (F.col("ahead") + F.col("size")) / F.col("target")
    return prefix_sums.select(
        "queue", "number", "epoch", "size", "ahead", finish_time.alias("finish")
    )


def _limit_to_budget(budget: int, finish_times: DataFrame) -> DataFrame:
    """Schedule document copies by finish time and keep those that start within the budget."""
    sort_keys = ["finish", "queue", "ahead"]
    schedule = with_preceding_sums(
        partition_by_range(finish_times, *sort_keys),
        [],
        sort_keys,
        position=F.lit(1),
        offset=F.col("size"),
    )
    taken = F.least("size", budget - F.col("offset")).alias("taken")
    return schedule.filter(F.col("offset") < budget).select(
        "queue", "number", "position", "offset", "epoch", taken
    )
