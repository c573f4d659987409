"""The final context-mixing stage, which adapts to each text while encoding it.

When a context has occurred earlier in the same text, a *match model* predicts the bits of the byte
that last followed it, up to the first mismatch. A gate on the last three bytes seen in that context
selects the weights for mixing this with the corpus prediction. Every text starts from the same
weights and updates them after each 512-byte step, using diagonal online Newton steps (Hazan,
Agarwal and Kale, 2007). Texts are processed in vectorized batches but share no state, so scores
are independent of batching and partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm.arrays import SortedIndex, run_indices, concat_ranges, runs, run_offsets
from cuadre.llm.context_counts import ORDERS, longest_grams
from cuadre.llm.texts import CHUNK_BYTES, ROW_BITS, chunk_bounds, utf8_bytes

# Log-odds are quantized to 16-bit integer multiples of this unit.
LOG_ODDS_UNIT = np.float32(2.0**-10)

# A line feed terminates a text, and five pad its initial context. Words never contain one.
_END_OF_TEXT = "\n"
_WINDOW_MASK = (1 << 8 * ORDERS) - 1
_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_STEP_BYTES = 512
_STEPS_AT_ONCE = 256
# A history packs the last three bytes seen in a context, each prefixed with a 1 bit.
# The most recent byte occupies the lowest bits.
_HISTORY_LENGTH = 3
_TAG_BITS = 9
_TAG_MASK = (1 << _TAG_BITS) - 1
_HISTORY_MASK = (1 << _HISTORY_LENGTH * _TAG_BITS) - 1
_NUM_GATES = _HISTORY_LENGTH * _HISTORY_LENGTH
# Indexed by actual XOR predicted byte: 1 per leading matching bit, -1 at the mismatch, then 0.
_BIT_AGREEMENT = np.array(
    [
        [{0: 1, 1: -1}.get(xor >> shift, 0) for shift in range(7, -1, -1)]
        for xor in range(256)
    ],
    np.int16,
)
# Pseudo-count of the corpus prediction, relative to the text's own observations in a context.
_CORPUS_WEIGHT = 16
# Skip the match when the corpus already gives the predicted bit at least these log-odds.
_CONFIDENT_LOG_ODDS = round(4 / LOG_ODDS_UNIT)
# Weights for the corpus log-odds, the history adjustment and the match bias.
_INITIAL_WEIGHTS = np.float32([[1], [1], [0]])
_FIRST_CURVATURE = 32.0
_MAX_WEIGHT = 8
_MAX_LOG_ODDS = 32


class TextWindows:
    """Sliding windows over a chunk of texts, one per modelled byte.

    ``lengths`` holds the window count of each text. Texts are ASCII-lowercased, have their
    whitespace collapsed to single spaces, and are padded with end-of-text markers on both sides.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        normalized = pc.replace_substring_regex(trimmed, r"[ \t-\r]{2,}|[\t-\r]", " ")
        self._framed = pc.binary_join_element_wise(
            _END_OF_TEXT * (ORDERS - 1), normalized, _END_OF_TEXT, ""
        )
        data, sizes = utf8_bytes(self._framed)
        self.lengths = sizes - (ORDERS - 1)
        self._starts = run_offsets(sizes)
        self._from_each_byte = np.ndarray(
            len(data), "<i8", np.pad(data, (0, 8)), strides=(1,)
        )
        self._is_whole = np.ones(len(data), bool)
        self._is_whole[
            concat_ranges(self._starts + self.lengths, sizes - self.lengths)
        ] = False

    def slices(self, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, window count per row, windows) in batches of at most ``size`` windows.

        A batch holds either whole texts or the next ``size`` windows of a single longer text.
        """
        for rows in chunk_bounds(self._framed, size):
            for offset in range(0, self.lengths[rows].max(), size):
                starts = self._starts[rows] + offset
                window_counts = np.minimum(self.lengths[rows] - offset, size)
                span = slice(starts[0], starts[-1] + window_counts[-1])
                windows = self._from_each_byte[span][self._is_whole[span]]
                windows &= _WINDOW_MASK
                yield rows, window_counts, windows

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted distinct windows and counts, in one batch unless a text is very long."""
        for _, _, windows in self.slices(CHUNK_BYTES):
            windows.sort()
            yield runs(windows)


def byte_costs(log_odds: np.ndarray) -> np.ndarray:
    """Return each byte's code length in bits, given the log-odds assigned to its eight bits."""
    return np.log2(1 + np.exp(log_odds * -LOG_ODDS_UNIT)).sum(axis=1, dtype=np.float64)


def compute_adaptive_bits(
    texts: TextWindows, windows: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the bits per text, given the corpus ``log_odds`` for all distinct ``windows``."""
    order = np.argsort(longest_grams(windows))
    gram_index = SortedIndex(longest_grams(windows[order]))
    log_odds = log_odds.take(order, axis=0)
    costs = byte_costs(log_odds)
    bits = np.zeros(len(texts.lengths))
    remaining = texts.lengths.copy()
    mixer = None
    for rows, window_counts, batch in texts.slices(_STEPS_AT_ONCE * _STEP_BYTES):
        grams = longest_grams(batch)
        positions = (
            np.sort(grams >> 8 << _POSITION_BITS | np.arange(len(batch)))
            & _POSITION_MASK
        )
        grams = grams.take(positions)
        text_idx = run_indices(window_counts).take(positions)
        run_grams, run_lengths = runs(grams)
        entries = np.repeat(gram_index.places_of(run_grams), run_lengths)

        remaining[rows] -= window_counts
        mixer = mixer or _AdaptiveMixer(len(window_counts))
        has_more = remaining[rows].any()
        histories = mixer.histories(grams, text_idx, has_more)
        match_idx = np.flatnonzero(histories > 0)
        steps = (
            (positions[match_idx] - run_offsets(window_counts)[text_idx[match_idx]])
            // _STEP_BYTES
        ).astype(np.uint16)
        step_order = np.argsort(steps, kind="stable")
        match_idx = match_idx[step_order]
        corpus_log_odds = log_odds.take(entries[match_idx], axis=0)
        bits_saved = mixer.code(
            text_idx[match_idx],
            steps[step_order],
            grams[match_idx],
            histories[match_idx],
            corpus_log_odds,
        )
        bits[rows] += np.bincount(text_idx, costs.take(entries)) - bits_saved
        mixer = mixer if has_more else None
    return bits


class _AdaptiveMixer:
    """Per-text mixing weights, plus the context histories carried across slices of a long text."""

    def __init__(self, num_texts: int) -> None:
        self._texts = num_texts
        self._weights = np.tile(_INITIAL_WEIGHTS, num_texts * _NUM_GATES)
        self._curvature = np.full(self._weights.shape, _FIRST_CURVATURE)
        self._contexts = np.array([np.iinfo(np.int64).max])
        self._past = np.zeros(1, np.int32)

    def histories(
        self, grams: np.ndarray, text_idx: np.ndarray, goes_on: bool
    ) -> np.ndarray:
        """Return each n-gram's prior history, or 0. Expects order by context, then position."""
        keys, lengths = runs(grams >> 8 << ROW_BITS | text_idx)
        tags = (grams & 255 | 256).astype(np.int32)
        filled_bits = (
            np.minimum(concat_ranges(0, lengths).astype(np.int32), _HISTORY_LENGTH)
            * _TAG_BITS
        )
        histories = sum(
            np.roll(tags, lag + 1) << lag * _TAG_BITS for lag in range(_HISTORY_LENGTH)
        )
        histories &= (1 << filled_bits) - 1
        if goes_on or len(self._past) > 1:
            slots = self._slots(keys >> ROW_BITS)
            last_idx = np.cumsum(lengths) - 1
            histories |= (
                np.repeat(self._past[slots], lengths) << filled_bits & _HISTORY_MASK
            )
            self._past[slots] = (
                histories[last_idx] << _TAG_BITS | tags[last_idx]
            ) & _HISTORY_MASK
        return histories

    def code(
        self,
        text_idx: np.ndarray,
        steps: np.ndarray,
        grams: np.ndarray,
        histories: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        """Predict and then update the weights at each step. Return the bits saved per text."""
        recent_tags = [
            histories >> lag * _TAG_BITS & _TAG_MASK for lag in range(_HISTORY_LENGTH)
        ]
        match_counts = sum(
            (tag == recent_tags[0]).view(np.uint8) for tag in recent_tags
        )
        gate = (
            _HISTORY_LENGTH * sum((tag == 0).view(np.uint8) for tag in recent_tags)
            + match_counts
            - 1
        )
        agreement = _BIT_AGREEMENT.take((grams ^ histories) & 255, axis=0)
        bit_idx = np.flatnonzero(
            (agreement != 0) & (agreement * log_odds < _CONFIDENT_LOG_ODDS)
        )

        byte_idx = bit_idx >> 3
        sign = agreement.take(bit_idx).astype(np.float32)
        corpus_log_odds = log_odds.take(bit_idx) * LOG_ODDS_UNIT
        adjustment = np.log(
            1
            + match_counts.take(byte_idx)
            * (1 + np.exp(-sign * corpus_log_odds))
            / _CORPUS_WEIGHT
        )
        inputs = np.stack([corpus_log_odds, sign * adjustment, sign])
        weight_idx = (text_idx * _NUM_GATES + gate).take(byte_idx)
        step_ends = np.searchsorted(byte_idx, np.cumsum(runs(steps)[1]))
        odds_against = np.empty_like(corpus_log_odds)
        for step in map(slice, [0, *step_ends], step_ends):
            odds_against[step] = self._step(weight_idx[step], inputs[:, step])
        bits_saved = np.log2((1 + np.exp(-corpus_log_odds)) / (1 + odds_against))
        return np.bincount(text_idx.take(byte_idx), bits_saved, self._texts)

    def _slots(self, contexts: np.ndarray) -> np.ndarray:
        """Return the history slots of sorted contexts, inserting empty histories for new ones."""
        slots = np.searchsorted(self._contexts, contexts)
        is_new = self._contexts[slots] != contexts
        self._contexts = np.insert(self._contexts, slots[is_new], contexts[is_new])
        self._past = np.insert(self._past, slots[is_new], 0)
        return slots + run_offsets(is_new)

    def _step(self, places: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the mixed odds against each observed bit and update the weights at ``places``."""
        mixed_log_odds = sum(self._weights.take(places, axis=1) * inputs)
        odds_against = np.exp(-mixed_log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        all_gradients = (inputs * (odds_against / (1 + odds_against))).astype(
            np.float64
        )
        for weights, curvature, gradients in zip(
            self._weights, self._curvature, all_gradients
        ):
            curvature += np.bincount(places, gradients**2, len(weights))
            weights += np.bincount(places, gradients, len(weights)) / curvature
        self._weights.clip(0, _MAX_WEIGHT, out=self._weights)
        return odds_against
