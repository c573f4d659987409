"""Vectorised operations on compressed bitmaps over a block of documents.

A bitmap is stored without its zero bytes: ``bits`` holds the non-zero bytes, and ``mask`` has one
presence bit per byte. Its population count therefore equals that of ``bits``, which Spark can
compute without decompressing the bitmap.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cuadre.llm.arrays import runs, run_offsets
from cuadre.llm.texts import to_struct_array, utf8_bytes

# A block holds 2**10 documents. A document's *slot* is its position in the block.
SLOT_BITS = 10
BLOCK = 1 << SLOT_BITS
BITMAP = pa.struct({"mask": pa.binary(), "bits": pa.binary()})

_BYTE_INDEX_BITS = SLOT_BITS - 3
_BITMAP_BYTES = 1 << _BYTE_INDEX_BITS


@dataclass(frozen=True)
class Bitmaps:
    """A batch of bitmaps keyed by id, represented by their non-zero bytes.

    ``values`` holds the bytes. ``places`` holds their keys in ascending order, with the bitmap id
    in the high bits and the byte index in the low bits.
    """

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, slots: np.ndarray) -> Self:
        """Build bitmaps with one bit set for each (bitmap id, slot) pair."""
        bits = (1 << (slots & 7)).astype(np.uint8)
        return cls._merged(bitmap_ids << _BYTE_INDEX_BITS | slots >> 3, bits)

    @classmethod
    def union(cls, parts: list[Self]) -> Self:
        """Merge bitmaps that share an id with a bitwise OR."""
        keys, values = zip(*((part.places, part.values) for part in parts))
        return cls._merged(np.concatenate(keys), np.concatenate(values))

    @classmethod
    def from_arrow(cls, encoded: pa.StructArray) -> Self:
        """Decode bitmaps from Arrow, assigning sequential ids from 0."""
        masks, values = (utf8_bytes(field)[0] for field in encoded.flatten())
        return cls(
            np.flatnonzero(np.unpackbits(masks, bitorder="little").view(bool)), values
        )

    def folded(self, low_bits: int) -> Self:
        """Drop the lowest ``low_bits`` bits of each id and OR the bitmaps that then share an id."""
        bitmap_ids = self.places >> _BYTE_INDEX_BITS + low_bits
        return self._merged(
            bitmap_ids << _BYTE_INDEX_BITS | self.places & _BITMAP_BYTES - 1,
            self.values,
        )

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmap id and slot of every set bit."""
        bits = np.flatnonzero(np.unpackbits(self.values, bitorder="little").view(bool))
        keys = self.places[bits >> 3]
        return keys >> _BYTE_INDEX_BITS, (keys & _BITMAP_BYTES - 1) << 3 | bits & 7

    def to_arrow(self) -> tuple[np.ndarray, pa.StructArray]:
        """Return the ids of the non-empty bitmaps and their Arrow encoding."""
        bitmap_ids, lengths = runs(self.places >> _BYTE_INDEX_BITS)
        masks = np.zeros(len(bitmap_ids) * _BITMAP_BYTES // 8, np.uint8)
        positions = (
            np.repeat(np.arange(len(bitmap_ids)) * _BITMAP_BYTES, lengths)
            | self.places & _BITMAP_BYTES - 1
        )
        np.add.at(masks, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
        mask = _to_binary_array(masks, np.full(len(bitmap_ids), _BITMAP_BYTES // 8))
        return bitmap_ids, to_struct_array(
            mask=mask, bits=_to_binary_array(self.values, lengths)
        )

    @classmethod
    def _merged(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        packed = np.sort(keys << 8 | values)
        unique_keys, lengths = runs(packed >> 8)
        return cls(
            unique_keys,
            np.bitwise_or.reduceat(packed.astype(np.uint8), run_offsets(lengths)),
        )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
