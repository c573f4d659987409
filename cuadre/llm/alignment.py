"""Align two tokenizations of the same text by byte offset.

Tokenizer A is byte-level BPE and B is SentencePiece BPE. B prepends a space to the text, so A's
input gets the same prefix. Shared token boundaries split both sequences into *groups* that decode
to the same bytes. The pair of tokens that ends a group is a *link*.
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuadre.llm.arrays import run_sums
from cuadre.llm.byte_pairs import BytePairTokenizer
from cuadre.llm.frames import per_text, with_struct_fields
from cuadre.llm.piece_model import PieceModel
from cuadre.llm.sentence_pieces import Encoder
from cuadre.llm.texts import to_list_array, to_struct_array
from cuadre.llm.token_ids import TOKEN_ID_DTYPE

# Alignment uses about 100 times the text size in memory, so keep chunks small.
CHUNK_BYTES = 1 << 19

_ALIGNMENT_SCHEMA = (
    "ids_a array<int>, ids_b array<int>, "
    "groups array<struct<end_a: bigint, end_b: bigint, end_byte: bigint>>"
)
# Delimiters after each id in a serialized group: within a side, after A's ids, after B's ids.
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class AlignedTokens:
    """One tokenizer's flattened ``ids`` for a batch of texts, with ``linked`` token indices."""

    ids: np.ndarray
    per_text: np.ndarray
    linked: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch, with the number of ``groups`` per text and bytes per group."""

    a: AlignedTokens
    b: AlignedTokens
    groups: np.ndarray
    group_bytes: np.ndarray

    def rows(self) -> pa.StructArray:
        """Return one struct per text with its token ids and group end offsets."""

        def compute_end_offsets(lengths: np.ndarray) -> np.ndarray:
            totals = run_sums(lengths, self.groups)
            return np.cumsum(lengths) - np.repeat(
                np.cumsum(totals) - totals, self.groups
            )

        groups = to_struct_array(
            end_a=compute_end_offsets(np.diff(self.a.linked, prepend=-1)),
            end_b=compute_end_offsets(np.diff(self.b.linked, prepend=-1)),
            end_byte=compute_end_offsets(self.group_bytes),
        )
        return to_struct_array(
            ids_a=to_list_array(self.a.ids, self.a.per_text),
            ids_b=to_list_array(self.b.ids, self.b.per_text),
            groups=to_list_array(groups, self.groups),
        )


class Aligner:
    """A serializable pair of tokenizers. Special tokens in the input are treated as plain text."""

    def __init__(self, a: BytePairTokenizer, b: PieceModel) -> None:
        self._a, self._b = a, Encoder(b)

    def align(self, texts: pa.Array) -> Alignment:
        """Align a chunk of texts. Texts that are empty or fail either round trip get no tokens."""
        prefixed = pc.binary_join_element_wise(
            " " * self._b.model.adds_leading_space, texts, ""
        )
        encodings = (
            [self._a.encode(text) for text in prefixed.to_pylist()],
            [
                np.frombuffer(ids, TOKEN_ID_DTYPE)[1:-1]
                for ids in self._b.encode(texts).to_pylist()
            ],
        )
        is_valid = pc.binary_length(texts).to_numpy() > 0
        tokens = []
        for encoded, surfaces in zip(encodings, self._surfaces):
            ids, counts = np.concatenate(encoded).view(np.int32), np.array(
                [*map(len, encoded)]
            )
            pieces = surfaces.take(ids)
            decoded = pc.binary_join(to_list_array(pieces, counts), pa.scalar(b""))
            is_valid &= pc.equal(decoded, prefixed.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
            tokens.append((ids, counts, pc.binary_length(pieces).to_numpy()))

        text_bytes = pc.binary_length(prefixed).to_numpy().astype(np.int64) * is_valid
        boundary_counts = np.zeros(text_bytes.sum() + 1, np.uint8)
        valid_tokens = []
        for ids, counts, lengths in tokens:
            token_mask = np.repeat(is_valid, counts)
            ends = np.cumsum(lengths[token_mask])
            boundary_counts[ends] += 1
            valid_tokens.append((ids[token_mask], counts * is_valid, ends))
        a, b = (
            AlignedTokens(ids, counts, np.flatnonzero(boundary_counts[ends] == 2))
            for ids, counts, ends in valid_tokens
        )
        group_ends = np.flatnonzero(boundary_counts == 2)
        group_counts = np.diff(
            np.searchsorted(group_ends, np.cumsum(text_bytes), "right"), prepend=0
        )
        return Alignment(a, b, group_counts, np.diff(group_ends, prepend=0))

    def digests(self, alignment: Alignment) -> pa.Array:
        """Return the SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; empty if no tokens."""
        a, b = alignment.a, alignment.b
        run_lengths = np.stack(
            [np.diff(side.linked, prepend=-1) for side in (a, b)], axis=1
        )
        is_b = np.repeat(np.tile([False, True], len(run_lengths)), run_lengths.ravel())
        labels = np.empty(len(is_b), np.int32)
        for separator_index, (side, mask) in enumerate([(a, ~is_b), (b, is_b)], 1):
            side_labels = side.ids * len(_SEPARATORS)
            side_labels[side.linked] += separator_index
            labels[np.flatnonzero(mask)] = side_labels
        serialized = pc.binary_join(
            to_list_array(self._labels.take(labels), a.per_text + b.per_text),
            pa.scalar(b""),
        )
        hex_digests = (
            hashlib.sha256(payload[:-1]).hexdigest() if payload else ""
            for payload in serialized.to_pylist()
        )
        return pa.array(hex_digests, pa.string())

    @cached_property
    def _surfaces(self) -> list[pa.Array]:
        return [
            pa.array(vocab, pa.binary())
            for vocab in (self._a.surfaces(), self._b.model.surfaces)
        ]

    @cached_property
    def _labels(self) -> pa.Array:
        ids = range(max(map(len, self._surfaces)))
        return pa.array(
            (f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS), pa.binary()
        )


def align_documents(documents: DataFrame, aligner: Aligner) -> DataFrame:
    """Add or replace the ``ids_a``, ``ids_b`` and ``groups`` columns for the full ``text``.

    ``end_a`` and ``end_b`` are a group's exclusive end offsets in tokens, and ``end_byte`` in bytes,
    counting the leading space. Null and empty texts get no ids, nor do texts that fail to round-trip
    through a tokenizer, such as U+2581 with B. All rows are kept; empty input gives empty output.
    """
    aligned = per_text(
        lambda texts: aligner.align(texts).rows(),
        _ALIGNMENT_SCHEMA,
        chunk_bytes=CHUNK_BYTES,
    )
    return with_struct_fields(documents, aligned)
