"""Utilities for splitting Arrow text batches into size-bounded chunks and into words."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm.arrays import mix64, concat_ranges, run_sums, runs

CHUNK_BYTES = 4 << 20
# Row numbers within a chunk always fit in this many bits.
ROW_BITS = 16
# Per-row overhead added to the text size, so that chunks of tiny texts are also bounded.
_ROW_BYTES = 512


def chunk_bounds(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a longer text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start, consumed_bytes = 0, 0
    while start < len(texts):
        num_rows = (
            int(np.searchsorted(cumulative_bytes, consumed_bytes + max_bytes, "right"))
            - start
        )
        stop = start + min(max(num_rows, 1), 1 << ROW_BITS)
        yield slice(start, stop)
        start = stop
        consumed_bytes = cumulative_bytes[stop - 1]


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def as_binary(records: np.ndarray) -> pa.Array:
    """Convert each row of a NumPy array to an Arrow binary value."""
    binary_type = pa.binary(records.itemsize * math.prod(records.shape[1:]))
    data = pa.py_buffer(records.ravel().view(np.uint8))
    return pa.Array.from_buffers(binary_type, len(records), [None, data]).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, lengths = utf8_bytes(strings)
    indexed_bytes = (concat_ranges(0, lengths) << 8 | data).view(np.uint64)
    return mix64(run_sums(mix64(indexed_bytes), lengths))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[entry[i]]`` in ``text[i]``."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, ignoring empty strings."""
        strings = word_lists.flatten()
        is_word = pc.greater(pc.binary_length(strings), 0)
        encoded = pc.dictionary_encode(strings.filter(is_word))
        text_idx = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        words_per_text = np.bincount(text_idx, minlength=len(word_lists))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_idx, words_per_text
        )

    @classmethod
    def made_of(cls, texts: pa.Array, char_class: str) -> "Words":
        """Tokenize lowercased texts into runs of ``char_class``, a regex class without brackets."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), f"[^{char_class} ]+", " "
        )
        return cls.of(pc.ascii_split_whitespace(normalized))

    def totals(self) -> np.ndarray:
        """Count the occurrences of each vocabulary entry across all texts."""
        return np.bincount(self.entry, minlength=len(self.vocabulary))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, vocabulary index, count), ordered by text."""
        pairs, counts = runs(np.sort(self.text << 32 | self.entry))
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def sum_per_text(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return run_sums(entry_values[self.entry], self.per_text)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
