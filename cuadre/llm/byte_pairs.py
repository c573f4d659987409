"""The ids that a ``tokenizer.json`` gives to texts."""

import json
from functools import cached_property
from os import PathLike
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text into words, and the bytes that its files write as themselves.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


class BytePairTokenizer:
    """A tokenizer file that can be sent to tasks. Special tokens in a text are ordinary text.

    Plain byte-level BPE whose ids follow the order of its merges is run by ``tiktoken``, which
    gives the same ids several times faster. Everything else is run by ``tokenizers``.
    """

    def __init__(self, path: str | PathLike) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, with no special ones added."""
        if self._ranked is not None:
            try:
                return self._ranked.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # Its regular expressions run out of stack on a million spaces in a row.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def surfaces(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        definition = json.loads(self._definition)
        if (definition["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only the entries of a byte-level vocabulary stand for bytes"
            )
        added = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        entries = definition["model"]["vocab"].items()
        spelt = {
            number: _token_to_bytes(token)
            for token, number in entries
            if number not in added
        }
        spelt |= added
        return [spelt.get(number, b"") for number in range(max(spelt) + 1)]

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_bpe(definition):
            return None
        special = {token["content"] for token in definition["added_tokens"]}
        ranks = {
            _token_to_bytes(token): number
            for token, number in definition["model"]["vocab"].items()
            if token not in special
        }
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def _is_plain_bpe(definition: dict) -> bool:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged == sorted(set(merged))
