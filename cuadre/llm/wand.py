"""Block-max WAND over the posting lists of one shard (Broder et al., 2003; Ding and Suel, 2011).

A query's longest posting lists form its *tail*, as long as their maximum scores sum to less than
the top-k *threshold*. No document can qualify on those lists alone, so they are never scanned. A
document in the remaining *lead* lists is a *pivot* if its lead score plus the tail's upper bound
reaches the threshold. It is fully scored only if that still holds with the tail's block-max scores
for that document, and the threshold rises as hits are found. Each check is vectorized over all of a
shard's pivots, whereas a compiled engine would advance one cursor at a time.
"""

from typing import NamedTuple

import numpy as np

from cuadre.llm.arrays import concat_ranges, run_offsets

_BLOCK_DOCUMENTS = 16
# A tail list must contain at least one in this many documents. Skipping shorter lists saves little.
_LONG_LIST_THRESHOLD = 24
# Cell budget for dense storage of long lists. If it runs out, the shortest always stay lead lists.
_LONG_LIST_CELLS = 1 << 23
# A tail upper bound close to the threshold would make nearly every document a pivot.
_TAIL_SHARE = 0.7
_PIVOT_BATCH_SIZE = 64


class ScoreThreshold(NamedTuple):
    """The lowest-ranked hit that still qualifies. Ties on score go to the smaller document id."""

    score: float
    doc_id: int


class PostingLists:
    """Concatenated posting lists, with ``sizes[t]`` (document, score) postings for term ``t``.

    Scores are positive integers, so their sums are exact regardless of summation order.
    ``visited`` counts the postings read across all searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        self.visited = 0
        self._doc_ids = doc_ids
        self._documents = documents
        self._scores = scores
        self._sizes = sizes
        self._starts = run_offsets(sizes)
        self._maxima = np.maximum.reduceat(scores, self._starts)

        num_blocks = -(-len(doc_ids) // _BLOCK_DOCUMENTS)
        max_long_lists = _LONG_LIST_CELLS // (num_blocks * _BLOCK_DOCUMENTS)
        long_lists = np.flatnonzero(sizes * _LONG_LIST_THRESHOLD >= len(doc_ids))
        long_lists = long_lists[np.argsort(-sizes[long_lists])[:max_long_lists]]
        self._row = np.full(len(sizes), -1)
        self._row[long_lists] = np.arange(len(long_lists))
        # Store long lists densely by document, so advancing to a pivot is a direct lookup.
        self._by_document = np.zeros(
            (len(long_lists), num_blocks * _BLOCK_DOCUMENTS), scores.dtype
        )
        for row, term in zip(self._by_document, long_lists):
            postings = slice(self._starts[term], self._starts[term] + sizes[term])
            row[documents[postings]] = scores[postings]
        self._block_maxima = self._by_document.reshape(
            -1, num_blocks, _BLOCK_DOCUMENTS
        ).max(axis=2)

    def search(
        self, terms: np.ndarray, count: int, threshold: ScoreThreshold
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``count`` documents that meet ``threshold``, best first.

        ``terms`` are the indices of the query's posting lists, most frequent first.
        """
        long_indices = np.flatnonzero(self._row[terms] >= 0)
        cumulative_bounds = np.cumsum(self._maxima[terms[long_indices]])
        tail_indices = long_indices[
            : np.searchsorted(cumulative_bounds, _TAIL_SHARE * threshold.score)
        ]
        tail_rows = self._row[terms[tail_indices]]
        lead_terms = np.delete(terms, tail_indices)
        tail_bound = cumulative_bounds[len(tail_rows) - 1] if len(tail_rows) else 0

        lead_postings = concat_ranges(self._starts[lead_terms], self._sizes[lead_terms])
        lead_scores = np.bincount(
            self._documents[lead_postings], self._scores[lead_postings]
        )
        pivots = np.flatnonzero(lead_scores >= max(threshold.score - tail_bound, 1))
        block_bounds = self._block_maxima[tail_rows].sum(axis=0)
        upper_bounds = lead_scores[pivots] + block_bounds[pivots // _BLOCK_DOCUMENTS]
        self.visited += len(lead_postings)

        ids, scores = self._doc_ids[:0], np.zeros(0)
        order = np.argsort(-upper_bounds)
        while len(order := order[upper_bounds[order] >= threshold.score]):
            batch = pivots[order[:_PIVOT_BATCH_SIZE]]
            order = order[_PIVOT_BATCH_SIZE:]
            full_scores = lead_scores[batch] + self._by_document[
                tail_rows[:, None], batch
            ].sum(axis=0)
            self.visited += len(tail_rows) * len(batch)
            ids = np.append(ids, self._doc_ids[batch])
            scores = np.append(scores, full_scores)
            meets_threshold = (scores > threshold.score) | (
                scores == threshold.score
            ) & (ids <= threshold.doc_id)
            top_k = np.lexsort((ids, -scores))[
                : min(count, np.count_nonzero(meets_threshold))
            ]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == count:
                threshold = ScoreThreshold(scores[-1], ids[-1])
        return ids, scores
