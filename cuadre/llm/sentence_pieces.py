"""SentencePiece BPE encoding and decoding, using a prefix table to encode.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's concatenated text returns the same two pieces. Each prefix of a
word therefore has a unique last piece. An Aho-Corasick automaton finds the candidates ending at
that position, and the one compatible with the last piece of the preceding prefix is selected. The
token ids are then recovered by backtracking.

No piece extends past the next space or spans unrelated character classes, such as letters and
punctuation. Text can therefore be split into *words* that are encoded independently, and each task
caches its recent words. No shuffle is required.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Collection
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.arrays import component_labels
from cuadre.llm.frames import per_text, read_table, with_struct_fields
from cuadre.llm.piece_model import SPACE_MARK, PieceModel, read_piece_model
from cuadre.llm.texts import to_struct_array
from cuadre.llm.token_ids import TOKEN_ID_DTYPE, id_lists, resolve_tokenizer_path

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_WORD_CACHE_SIZE = 340_000
_PAIR_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_CHUNK_BYTES = 1 << 20


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``ids`` with the packed token ids of the full ``text``, between BOS and EOS.

    A null or empty text encodes to just BOS and EOS. Merges with equal scores are applied leftmost
    first, and control pieces such as ``<s>`` in the input are treated as plain text. All rows are
    preserved, and empty input produces empty output.
    """
    ids = per_text(Encoder(model).encode, "binary", chunk_bytes=_CHUNK_BYTES)
    return documents.withColumn("ids", ids)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from the packed ``ids``.

    Null ids and control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    decoder = Decoder(model)

    def decode(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in a single Python UDF."""
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return to_struct_array(ids=ids, decoded=decoder.decode(ids))

    result_col = per_text(
        encode_and_decode, "ids binary, decoded string", chunk_bytes=_CHUNK_BYTES
    )
    return with_struct_fields(documents, result_col)


def piece_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    model = read_piece_model(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return round_trip(read_table(spark, folder, "documents"), model).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class Encoder:
    """Encodes text as token ids. Only the model is serialized; each task builds the automaton."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text in a chunk."""
        bos = _pack_ids([self.model.begin_id])
        eos = _pack_ids([self.model.end_id])
        prefix = " " * self.model.adds_leading_space
        (split_words, word_cache), encoded = self._tools, []
        for text in texts.to_pylist():
            words = split_words(prefix + text.replace(SPACE_MARK, " ")) if text else []
            encoded.append(b"".join([bos, *map(word_cache.__getitem__, words), eos]))
        return pa.array(encoded, pa.binary())

    @cached_property
    def _tools(self) -> tuple[Callable[[str], list[str]], dict[str, bytes]]:
        return _build_word_pattern(self.model.ids).findall, _WordCache(
            _PrefixTable(self.model).ids
        )


class _WordCache(dict):
    """Memoizes a function for short words, evicting all entries when full."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, word: str) -> object:
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) == _WORD_CACHE_SIZE:
                self.clear()
            self[word] = result
        return result


class _PrefixTable:
    def __init__(self, model: PieceModel) -> None:
        self._scores = model.scores
        self._byte_ids = model.byte_ids
        self._packed = {
            piece: _pack_ids([token_id]) for piece, token_id in model.ids.items()
        }
        self._history = _WordCache(self._replay)
        # Cached compatibility results, keyed by right piece and then by left piece.
        self._answers: dict[str, dict[str, bool]] = {piece: {} for piece in model.ids}
        self._tests = 0
        self._automaton = ahocorasick.Automaton()
        for piece, pair_cache in self._answers.items():
            self._automaton.add_word(piece, (len(piece), piece, pair_cache))
        self._automaton.make_automaton()

    def ids(self, word: str) -> bytes:
        """Return the packed token ids of one word."""
        # If no piece ends at a position, its character is out of vocabulary and is encoded alone.
        # The empty string at index -1 is the start-of-word sentinel.
        last_pieces, resolved_end = [*word, ""], -1
        for end, match in self._automaton.iter(word):
            if end != resolved_end:
                length, piece, pair_cache = match
                compatible = pair_cache.get(last_pieces[end - length])
                if (
                    compatible
                    or compatible is None
                    and self._test(last_pieces[end - length], piece)
                ):
                    last_pieces[end], resolved_end = piece, end
        ids, end = [], len(word) - 1
        while piece := last_pieces[end]:
            ids.append(self._packed.get(piece) or self._spell(piece))
            end -= len(piece)
        return b"".join(ids[::-1])

    def _test(self, left: str, right: str) -> bool:
        self._tests += 1
        if self._tests % _PAIR_CACHE_SIZE == 0:
            for pair_cache in self._answers.values():
                pair_cache.clear()
        compatible = self._answers[right][left] = self._is_compatible(left, right)
        return compatible

    def _spell(self, character: str) -> bytes:
        return _pack_ids([self._byte_ids[byte] for byte in character.encode()])

    def _is_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE produces both pieces without merging across their boundary.

        ``left`` is empty at the start of a word, and is otherwise known to encode to itself.
        """
        right_steps = self._history[right]
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_iter = iter(self._history[left])
        right_iter = iter(right_steps)
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_iter
        ), next(right_iter)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_iter)
            else:
                right_symbol, _, right_score = next(right_iter)

    def _replay(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on a piece."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in model.surfaces])
        self._has_added_space = np.zeros(len(model.surfaces), bool)
        for piece, token_id in model.ids.items():
            self._has_added_space[token_id] = (
                model.adds_leading_space and piece.startswith(" ")
            )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids, stripping the leading space added during encoding."""
        token_ids = id_lists(packed_ids)
        surfaces = pa.ListArray.from_arrays(
            token_ids.offsets, self._surfaces.take(token_ids.values)
        )
        bytes_per_row = pc.binary_join(surfaces, pa.scalar(b"")).to_pylist()
        ids_per_row = np.split(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:-1]
        )
        return pa.array(map(self._text, bytes_per_row, ids_per_row), pa.string())

    def _text(self, data: bytes, ids: np.ndarray) -> str:
        if data and self._has_added_space[ids[self._is_silent[ids].argmin()]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex matching optional spaces followed by a run of characters from one class.

    Each class is a connected component of the characters that are adjacent within pieces.
    """
    edges = [pair for piece in pieces for pair in pairwise(map(ord, piece.lstrip(" ")))]
    code_points, endpoints = np.unique(
        np.array(edges, np.int64).reshape(-1, 2), return_inverse=True
    )
    labels = component_labels(len(code_points), *endpoints.reshape(-1, 2).T)
    label_counts = Counter(labels[endpoints].ravel().tolist()).most_common()
    classes = (
        re.escape("".join(map(chr, code_points[labels == label])))
        for label, _ in label_counts
    )
    return re.compile(
        " *(?:" + "".join(f"[{chars}]+|" for chars in classes) + "[^ ])| +"
    )


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()
