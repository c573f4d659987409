"""Read the vocabulary and settings from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from os import PathLike
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary whose pieces use plain spaces in place of ``SPACE_MARK``.

    Pieces with higher ``scores`` are merged first. ``surfaces`` holds the decoded bytes of each id,
    and ``byte_ids`` holds the byte fallback ids used for out-of-vocabulary characters.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    adds_leading_space: bool


def read_piece_model(path: str | PathLike) -> PieceModel:
    """Read a lossless BPE model: one with byte fallback and no input normalisation.

    Raises ``ValueError`` for any other model, since its token ids could not be reproduced.
    """
    fields = list(_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, piece in enumerate(pieces):
        text, piece_type = piece[_TEXT].decode().replace(SPACE_MARK, " "), piece.get(
            _KIND, _NORMAL
        )
        if piece_type == _NORMAL:
            ids[text], (scores[text],) = piece_id, struct.unpack(
                "<f", piece.get(_SCORE, bytes(4))
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece_type == _UNKNOWN:
            surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(f"{path} has the user-defined or unused piece {text!r}")
    error_conditions = {
        "is not a BPE model": trainer.get(_ALGORITHM) != _BPE,
        "has no byte fallback": len(byte_ids) != 256,
        "normalises text": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "has pieces of several words": any(re.search("[^ ] ", text) for text in ids),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"{path} {' and '.join(errors)}")
    return PieceModel(
        ids,
        scores,
        [byte_ids[byte] for byte in range(256)],
        surfaces,
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        adds_leading_space=bool(normalizer.get(_LEADING_SPACE, 1)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
