"""Build the prefix trie nodes for one shard of sorted conversations.

Each row holds a conversation's ``turn_ids`` and their ``sizes``, starting at depth ``top``. Its
``stem`` identifies the preceding turns and is the first symbol of its key. A row with a full
``span`` of turns continues in another row, and carries the metrics of its last turn's subtree.

Keys are sorted, so only the prefixes of a shard's first and last key can occur in another shard.
These *boundary* nodes get a hash of their prefix, used as the key to merge them across shards.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm.arrays import runs, run_offsets
from cuadre.llm.ternary_tree import NO_NODE, TernaryTree

SUBTREE_METRICS = ("n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = ("conv_id", "depth", "size", "n_convs", *SUBTREE_METRICS)
NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (*_NUMERIC_COLUMNS, "parent_conv_id", "turn_id", "shard"), pa.int64()
        ),
        "ends": pa.list_(pa.int64()),
        "boundary": pa.binary(),
        "parent_boundary": pa.binary(),
    }
)


def shard_nodes(
    span: int, shard_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into shards of about ``shard_turns`` turns and yield their nodes."""
    for batch in batches:
        key_lengths = (
            pc.list_value_length(batch["turn_ids"]).to_numpy().astype(np.int64) + 1
        )
        _, shard_lengths = runs(run_offsets(key_lengths) // shard_turns)
        for start, length in zip(run_offsets(shard_lengths), shard_lengths):
            yield _TrieShard(batch.slice(start, length).to_pylist(), span).nodes()


class _TrieShard:
    def __init__(self, rows: list[dict], span: int) -> None:
        key_groups = [
            list(group) for _, group in groupby(rows, itemgetter("stem", "turn_ids"))
        ]
        self._tree = TernaryTree()
        paths = self._tree.insert_sorted(
            [[row["stem"], *row["turn_ids"]] for row, *_ in key_groups]
        )
        num_nodes = len(self._tree.symbol)
        self._of = {
            name: [0 if name in _NUMERIC_COLUMNS else None] * num_nodes
            for name in NODE_SCHEMA.names
        }
        self._of["shard"] = [rows[0]["rank"]] * num_nodes
        for path, group in zip(paths, key_groups):
            self._enter(path, group, goes_on=len(path) > span)
        self._mark_boundary(paths[0])
        self._mark_boundary(paths[-1])

    def nodes(self) -> pa.RecordBatch:
        """Roll up conversation, leaf and saved token counts to each parent and return the nodes."""
        min_conv_id, _, size, n_convs, n_children, n_leaves, saved_tokens = itemgetter(
            *_NUMERIC_COLUMNS
        )(self._of)
        ends = self._of["ends"]
        boundary = self._of["boundary"]
        top_down_order = list(self._tree.walk())
        for node, parent in reversed(top_down_order):
            saved_tokens[node] += (n_convs[node] - 1) * size[node]
            if ends[node] and not n_children[node]:
                n_leaves[node] = 1
            if parent != NO_NODE:
                if not n_convs[parent] or min_conv_id[node] < min_conv_id[parent]:
                    min_conv_id[parent] = min_conv_id[node]
                n_convs[parent] += n_convs[node]
                n_children[parent] += 1
                n_leaves[parent] += n_leaves[node]
                saved_tokens[parent] += saved_tokens[node]
        for node, parent in top_down_order:
            if parent != NO_NODE:
                self._of["turn_id"][node] = self._tree.symbol[node]
                self._of["parent_conv_id"][node] = min_conv_id[parent]
                self._of["parent_boundary"][node] = boundary[parent]
        return pa.record_batch(self._of, NODE_SCHEMA)

    def _enter(self, path: list[int], group: list[dict], goes_on: bool) -> None:
        """Set depth and size along a key's path, and record the key's rows on its last node."""
        first_row = group[0]
        last_node = path[-1]
        depth = self._of["depth"]
        size = self._of["size"]
        for level, (node, turn_size) in enumerate(
            zip(path, [0, *first_row["sizes"]]), first_row["top"]
        ):
            depth[node], size[node] = level, turn_size
        self._of["conv_id"][last_node], self._of["n_convs"][last_node] = first_row[
            "conv_id"
        ], len(group)
        if goes_on:
            for name in SUBTREE_METRICS:
                self._of[name][last_node] = sum(row[name] for row in group)
        else:
            self._of["ends"][last_node] = [row["conv_id"] for row in group]

    def _mark_boundary(self, path: list[int]) -> None:
        prefix_hash = hashlib.blake2b(digest_size=16)
        for node in path:
            prefix_hash.update(f"{self._tree.symbol[node]};".encode())
            self._of["boundary"][node] = prefix_hash.digest()
