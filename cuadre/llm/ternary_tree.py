"""A non-recursive ternary search tree (Bentley and Sedgewick, 1997) backed by flat lists."""

from collections.abc import Iterator, Sequence

NO_NODE = -1


class TernaryTree:
    """A ternary search tree with one node per distinct key prefix.

    Each node stores the last ``symbol`` of its prefix. Its ``lower`` and ``higher`` links point to
    siblings, and its ``equal`` link to children. Only symbols at the same position are compared.
    """

    def __init__(self) -> None:
        self.symbol: list = []
        self.lower: list[int] = []
        self.equal: list[int] = []
        self.higher: list[int] = []
        self._top = [NO_NODE]

    def insert(self, key: Sequence) -> list[int]:
        """Insert a key, creating any missing nodes, and return the node of each of its prefixes."""
        symbols = self.symbol
        links = self._top
        link_index = 0
        path = []
        for symbol in key:
            node = links[link_index]
            while node != NO_NODE and symbols[node] != symbol:
                links = self.lower if symbol < symbols[node] else self.higher
                link_index = node
                node = links[link_index]
            if node == NO_NODE:
                node = links[link_index] = len(symbols)
                symbols.append(symbol)
                self.lower.append(NO_NODE)
                self.equal.append(NO_NODE)
                self.higher.append(NO_NODE)
            path.append(node)
            links, link_index = self.equal, node
        return path

    def insert_sorted(self, keys: Sequence[Sequence]) -> list[list[int]]:
        """:meth:`insert` sorted keys, starting with the median and repeating for each half.

        This balances the tree, so a search follows at most ``log2(len(keys))`` sibling links.
        """
        paths: list[list[int]] = [[]] * len(keys)
        ranges = [(0, len(keys))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                median = (low + high) // 2
                paths[median] = self.insert(keys[median])
                ranges += (low, median), (median + 1, high)
        return paths

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield each node with the node of its parent prefix, visiting parents before children."""
        stack = [(self._top[0], NO_NODE)]
        while stack:
            node, parent = stack.pop()
            if node != NO_NODE:
                yield node, parent
                stack.append((self.higher[node], parent))
                stack.append((self.equal[node], node))
                stack.append((self.lower[node], parent))
