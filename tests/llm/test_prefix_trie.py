"""Tests for prefix tries against a reference implementation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cuadre.llm.prefix_trie import build_prefix_trie
from cuadre.llm.ternary_tree import NO_NODE, TernaryTree
from cuadre.sources.scratch import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_trie import COLUMNS, reference_trie_nodes
from tests.support import rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_TURNS = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", "adiós"),
    ("use", "rhi"),
    ("", ""),
]


def make_branching_conversations(seed: int) -> dict[int, list]:
    """Generate chats that diverge at every depth, including duplicates, prefixes and empty chats."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 2000), 240)
    chats = {
        n: rng.choices(SAMPLE_TURNS, [12, 2, 1, 1, 1], k=rng.randint(0, 9))
        for n in ids[:160]
    }
    return chats | dict.fromkeys(ids[160:], SAMPLE_TURNS[:1] * 3 + SAMPLE_TURNS[2:])


def build_trie_from_chats(spark, chats: dict[int, list], **options):
    rows = [
        (conv_id, 2 * i - 3, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = literal_frame(spark, [(conv_id,) for conv_id in chats], "conv_id bigint")
    return build_prefix_trie(
        literal_frame(spark, rows, TURNS_SCHEMA).repartition(3), ids_df, **options
    )


def test_median_insertion_balances_tree_and_walk_visits_every_prefix():
    keys = [(n, n % 3, 0) for n in range(1023)]
    tree = TernaryTree()
    paths = tree.insert_sorted(keys)
    assert [tuple(tree.symbol[node] for node in path) for path in paths] == keys

    def height(node: int) -> int:
        return node != NO_NODE and 1 + max(
            height(tree.lower[node]), height(tree.higher[node])
        )

    assert height(0) == 10
    expected_edges = {
        (node, parent) for path in paths for parent, node in zip([NO_NODE, *path], path)
    }
    assert sorted(tree.walk()) == sorted(expected_edges)


def test_small_trie_has_expected_nodes_turns_and_ends(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = build_trie_from_chats(
        spark, {7: [hello, yes], 10: [hello, yes], 3: [hello, no], 5: [hello], 1: []}
    )
    nodes_with_text_df = trie.nodes.join(trie.turns, "turn_id", "left")
    assert rows_of(nodes_with_text_df, *COLUMNS[:-1], "text") == [
        (1, 0, None, 5, 1, 2, 21, None),
        (3, 1, 1, 4, 2, 2, 21, "héllo"),
        (3, 2, 3, 1, 0, 1, 0, "no"),
        (7, 2, 3, 2, 0, 1, 3, "yes"),
    ]
    ends_df = trie.ends.select(F.explode("members"), "conv_id", "depth")
    assert rows_of(ends_df) == [(1, 1, 0), (3, 3, 2), (5, 3, 1), (7, 7, 2), (10, 7, 2)]


@pytest.mark.parametrize(
    ("shard_turns", "section_turns"),
    [(100_000, 1024), (1, 1024), (23, 1024), (17, 3), (40, 1)],
)
def test_trie_matches_reference_across_shard_and_section_sizes(
    spark, shard_turns, section_turns
):
    chats = make_branching_conversations(shard_turns)
    trie = build_trie_from_chats(
        spark, chats, shard_turns=shard_turns, section_turns=section_turns
    )
    assert rows_of(trie.with_end_digests(), *COLUMNS) == reference_trie_nodes(chats)


def test_splits_heavily_duplicated_conversations_without_broadcast(spark, as_if_large):
    chats = make_branching_conversations(0) | dict.fromkeys(
        range(3000, 4000), SAMPLE_TURNS[:2]
    )
    trie = build_trie_from_chats(spark, chats, shard_turns=300)
    assert rows_of(trie.with_end_digests(), *COLUMNS) == reference_trie_nodes(chats)
    assert trie.ends.agg(F.max(F.size("members"))).first()[0] <= 100


def test_long_conversations_share_prefix_across_sections(spark):
    turns_df = spark.range(10_000).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'user' AS role",
        "if(id = 8193, 'b', 'a') AS text",
    )
    nodes = rows_of(build_prefix_trie(turns_df, size=F.lit(2)).nodes, *COLUMNS[:-1])
    shared_nodes = [
        (0, d, 0, 2, 1 + (d == 4096), 2, 2 * (4097 - d)) for d in range(1, 4097)
    ]
    branch_nodes = [
        (n, d, n * (d > 4097), 1, d < 5000, 1, 0)
        for n in (0, 1)
        for d in range(4097, 5001)
    ]
    assert nodes == [(0, 0, None, 2, 1, 2, 8192), *shared_nodes, *branch_nodes]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *((1, None, None, None), (1, 0, "user", long_text), (1, 0, "user", long_text)),
        *((2, -5, "", ""), (2, 7, "user", long_text), (2, 8, "user", long_text + "!")),
        *((None, 0, "user", "nobody's"), (3, 1, "user", "a"), (3, 1, "user", "b")),
        *((4, 9, "user", "b"), (4, 9, "user", "a")),
    ]
    chats = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text + "!")],
        **dict.fromkeys((3, 4), [("user", "a"), ("user", "b")]),
    }
    df = with_conflicting_columns(
        literal_frame(spark, rows, TURNS_SCHEMA), "size", "digest", "depth", "top"
    )
    trie = build_prefix_trie(df, df)
    assert rows_of(trie.with_end_digests(), *COLUMNS) == reference_trie_nodes(chats)
    assert build_prefix_trie(df.limit(0)).with_end_digests().isEmpty()
