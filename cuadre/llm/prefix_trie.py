"""Build a prefix trie over conversations and compute the tokens saved by prefix sharing.

Turns are dictionary-encoded, so no text is shuffled. Conversations are sorted by their turn ids and
split into bounded-size shards, which avoids skew from common prefixes and heavily duplicated
conversations. Each shard builds a ternary search tree and aggregates its metrics locally
(:mod:`cuadre.llm.trie_shards`). Only the nodes on shard boundaries are then merged.

A very long conversation is split into *sections*, so no task has to hold all of it. Sections that
share a prefix form a subtrie, whose totals are propagated to the parent section.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.llm.trie_shards import NODE_SCHEMA, SUBTREE_METRICS, shard_nodes
from cuadre.operators.joins import lookup
from cuadre.operators.ordering import partition_by_range, with_preceding_sums
from cuadre.sources.scratch import materialize

# A node is keyed by the smallest conv_id among its members and its depth in turns.
NODE_KEY = ("conv_id", "depth")

_NODE_COLUMNS = (*NODE_KEY, "parent_conv_id", "n_convs", *SUBTREE_METRICS, "turn_id")
_SECTION_KEY = ["conv_id", "top"]
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, the conversations ending at each node, and the ``turns`` dictionary.

    A node represents a prefix of turns, and its ``n_convs`` members are the conversations with that
    prefix. It stores the ``turn_id`` of its last turn, its ``parent_conv_id`` and ``n_children``.
    Over its subtree, itself included, ``n_leaves`` counts the leaves and ``saved_tokens`` counts
    the tokens saved by computing each node once instead of once per member.

    ``ends`` lists the ``members`` that end at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the comma-separated ids ending at each.

        Partial SHA-256 digests cannot be merged, so a node's chunks are hashed incrementally.
        """
        members = F.col("members")
        members_csv = F.array_join(members.cast("array<string>"), ",").cast("binary")
        digests = (
            self.ends.select(
                *NODE_KEY, members[0].alias("first"), members_csv.alias("listed")
            )
            .repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "first")
            .mapInArrow(
                _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
            )
        )
        joined = self.nodes.join(digests, list(NODE_KEY), "left")
        return joined.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: Column | None = None,
    shard_turns: int = 100_000,
    section_turns: int = 1024,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Two turns are equal if their role and full text match, treating nulls as empty strings. ``size``
    is a turn's token count and defaults to the UTF-8 byte length of its text. Turns are ordered by
    ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns, and
    rows with a null ``conv_id`` are dropped. Ids found only in ``conversations`` belong to the root
    only. If there are no conversations, the trie is empty and has no root.

    Each task holds a tree of about ``shard_turns`` nodes, and each row at most ``section_turns``
    turns. Neither setting affects the result.
    """
    normalised_turns = _with_digests(turns.where(F.col("conv_id").isNotNull()), size)
    turn_digests = materialize(normalised_turns.drop("role", "text"))
    # Materialize so that the generated ids are stable across task retries.
    dictionary = materialize(
        turn_digests.groupBy("digest")
        .agg(F.max("size").alias("size"))
        .withColumn("turn_id", F.monotonically_increasing_id())
    )
    sort_cols = ["turn", "digest", "number"]
    partitioned = partition_by_range(turn_digests.drop("size"), "conv_id", *sort_cols)
    indexed = materialize(
        with_preceding_sums(partitioned, ["conv_id"], sort_cols, place=F.lit(1))
    )
    encoded = lookup(indexed, dictionary, ["digest"], ["number"])

    sections = materialize(_split_into_sections(encoded, conversations, section_turns))
    build_tries = partial(_build_subtries, span=section_turns, shard_turns=shard_turns)
    with_prefixes = _with_prefix_digests(sections, section_turns)
    with_zero_totals = with_prefixes.withColumns(
        dict.fromkeys(SUBTREE_METRICS, F.lit(0))
    )
    if sections.where(F.col("top") > 0).isEmpty():
        nodes, ends = build_tries(with_zero_totals)
    else:
        subtrie_nodes, _ = build_tries(with_zero_totals.where(F.col("top") > 0))
        nodes, ends = build_tries(
            with_prefixes.join(
                _aggregate_subtree_totals(sections, subtrie_nodes), _SECTION_KEY
            )
        )
    # Drop subtrie roots, which duplicate the last node of their parent section.
    nodes = nodes.where(F.col("turn_id").isNotNull() | (F.col("depth") == 0))
    texts = normalised_turns.select("digest", "role", "text").distinct()
    entries = dictionary.join(texts, "digest").select("turn_id", "role", "text", "size")
    return PrefixTrie(nodes, ends, entries)


def _with_digests(turns: DataFrame, size: Column | None) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    return turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
        F.zeroifnull(F.octet_length(text) if size is None else size)
        .cast("bigint")
        .alias("size"),
        F.monotonically_increasing_id().alias("number"),
    )


def _split_into_sections(
    encoded: DataFrame, conversations: DataFrame | None, span: int
) -> DataFrame:
    """Group up to ``span`` turns per row, from depth ``top``. A final section is never full."""
    position = F.col("place")
    turn = F.struct("place", "turn_id", "size").alias("turn")
    turn_rows = encoded.select(
        "conv_id", (position - position % span).alias("top"), turn
    )
    empty_sections = encoded.select("conv_id", (position + 1).alias("top")).where(
        F.col("top") % span == 0
    )
    if conversations is not None:
        root_sections = conversations.select(F.col("conv_id").cast("bigint"), F.lit(0))
        empty_sections = empty_sections.union(root_sections.dropna())
    return (
        turn_rows.unionByName(empty_sections, allowMissingColumns=True)
        .groupBy(_SECTION_KEY)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(*_SECTION_KEY, "turns.turn_id", "turns.size")
        .toDF(*_SECTION_KEY, "turn_ids", "sizes")
    )


def _with_prefix_digests(sections: DataFrame, span: int) -> DataFrame:
    """Add ``stem``, a 120-bit digest of all preceding sections (empty for the first section)."""
    digest = F.sha2(F.concat_ws(":", "top", F.col("turn_ids").cast("string")), 256)
    running_window = Window.partitionBy("conv_id").orderBy("top")
    halves = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    )
    prefix_digest = F.concat_ws(
        " ", *(F.bit_xor(half).over(running_window) for half in halves)
    )
    prefixes = (
        sections.where(F.size("turn_ids") == span)
        .select("conv_id", (F.col("top") + span).alias("top"), digest.alias("digest"))
        .select(*_SECTION_KEY, prefix_digest.alias("stem"))
    )
    return sections.join(materialize(prefixes), _SECTION_KEY, "left").fillna("", "stem")


def _aggregate_subtree_totals(
    sections: DataFrame, subtrie_nodes: DataFrame
) -> DataFrame:
    """For each section, aggregate the deeper subtries whose roots are keyed by its ``conv_id``."""
    subtrie_roots = subtrie_nodes.where(F.col("turn_id").isNull()).withColumnRenamed(
        "depth", "top"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    descendants_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sections.select(_SECTION_KEY)
        .join(subtrie_roots, _SECTION_KEY, "left")
        .select(
            *_SECTION_KEY,
            F.lag("n_children").over(bottom_up_window).alias("n_children"),
            F.sum("n_leaves").over(descendants_window).alias("n_leaves"),
            F.sum("saved_tokens").over(descendants_window).alias("saved_tokens"),
        )
        .fillna(0)
    )


def _build_subtries(
    sections: DataFrame, span: int, shard_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Build one subtrie per prefix digest (``stem``) and return their nodes and ends."""
    sort_cols = ("stem", "turn_ids", "conv_id")
    partial_nodes = materialize(
        sections.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("rank", F.monotonically_increasing_id())
        .mapInArrow(
            partial(shard_nodes, span, shard_turns), from_arrow_schema(NODE_SCHEMA)
        )
    )
    is_shard_local = F.col("boundary").isNull()
    merged = materialize(_merge_boundaries(partial_nodes.where(~is_shard_local)))

    def with_merged_id(
        df: DataFrame, boundary_col: str, id_col: str, row_key: str
    ) -> DataFrame:
        merged_ids = merged.select("boundary", "conv_id").toDF(boundary_col, id_col)
        unresolved = df.where(F.col(boundary_col).isNotNull()).drop(id_col)
        resolved = lookup(unresolved, merged_ids, [boundary_col], [row_key])
        return df.where(F.col(boundary_col).isNull()).unionByName(resolved)

    nodes = partial_nodes.where(is_shard_local).select(merged.columns).union(merged)
    nodes = with_merged_id(nodes, "parent_boundary", "parent_conv_id", "conv_id")
    ends = with_merged_id(
        partial_nodes.where(F.col("ends").isNotNull()), "boundary", "conv_id", "shard"
    )
    return nodes.select(*_NODE_COLUMNS), ends.select(
        *NODE_KEY, F.col("ends").alias("members")
    )


def _merge_boundaries(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from consecutive shards into one row per boundary node.

    A node continued from an earlier shard is not a new child, and its first member in this shard
    also saves the turn's tokens. A childless node that continues in a later shard is not counted as
    a leaf yet. Both corrections also apply to all of the node's ancestors in the shard.
    """
    is_leaf = F.col("ends").isNotNull() & (F.col("n_children") == 0)
    parts = parts.withColumn("is_leaf", is_leaf.cast("int")).drop("ends")
    shard_ranges = parts.groupBy("boundary").agg(
        F.min("shard").alias("low"), F.max("shard").alias("high")
    )
    in_earlier_shard = F.col("shard") > F.col("low")
    in_later_shard = F.col("shard") < F.col("high")
    # A shard has two paths of boundary nodes, so the window size is bounded by the section length.
    subtree_window = Window.partitionBy("shard").orderBy(F.desc("depth"))

    def sum_along_path(is_on_path: Column, value: Column) -> Column:
        return F.when(
            is_on_path, F.sum(F.when(is_on_path, value)).over(subtree_window)
        ).otherwise(0)

    corrected = lookup(
        parts, materialize(shard_ranges), ["boundary"], ["shard"]
    ).withColumns(
        {
            "n_children": F.col("n_children")
            - (sum_along_path(in_earlier_shard, F.lit(1)) > 1).cast("int"),
            "n_leaves": F.col("n_leaves")
            - sum_along_path(in_later_shard, F.col("is_leaf")),
            "saved_tokens": F.col("saved_tokens")
            + sum_along_path(in_earlier_shard, F.col("size")),
        }
    )
    return corrected.groupBy("boundary", "parent_boundary", "depth", "turn_id").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", *SUBTREE_METRICS)),
        F.min("parent_conv_id").alias("parent_conv_id"),
    )


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_key, chunks in groupby(rows, itemgetter(*NODE_KEY)):
            digest = hashlib.sha256(next(chunks)["listed"])
            for chunk in chunks:
                digest.update(b"," + chunk["listed"])
            yield {**dict(zip(NODE_KEY, node_key)), "ends_sha256": digest.hexdigest()}

    digest_rows = iter_digests()
    while batch_rows := list(islice(digest_rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
