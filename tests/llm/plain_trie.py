"""Brute-force reference implementation of the conversation prefix trie, for small inputs."""

import hashlib
from collections import defaultdict

COLUMNS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs"),
    *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
)


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return sorted rows of :data:`COLUMNS` for conversations given as (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    subtrees = defaultdict(list)
    for prefix in ids_by_prefix:
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = subtrees[prefix]
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(prefix)
        )
        rows.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
                sum(len(node) == len(prefix) + 1 for node in subtree),
                sum(len(subtrees[node]) == 1 for node in subtree),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                    for node in subtree
                    if node
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
