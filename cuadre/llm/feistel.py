"""A keyed permutation of digit strings as a Spark expression.

Implements a Feistel network with digit-wise addition, as in the FFX mode of format-preserving
encryption (Bellare, Rogaway and Spies, 2010). Each position has its own radix, so any value with
independent positions maps to another of the same format, without cycle walking. Each round shifts
the digits at even or odd positions by a SHA-256 of the key and the remaining digits.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.llm.expressions import bind_once

_ROUNDS = 10
_POSITION_SCHEMA = "struct<digit: int, radix: int, start: int, step: int>"


@dataclass(frozen=True)
class Feistel:
    """A permutation derived from ``key`` and ``purpose``. Set ``inverse`` to reverse it."""

    key: str = field(repr=False)
    purpose: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map a digit array to another. Keep ``radices`` cheap, as it is evaluated repeatedly."""
        derived_key = hashlib.sha256(f"{self.purpose}:{self.key}".encode()).hexdigest()
        rounds = list(range(_ROUNDS))
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                digest = F.sha2(F.concat_ws(":", seed, pos), 256)
                shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
                shifted = F.pmod(digit + sign * shift, radices[pos])
                return F.when(pos % 2 == round_index % 2, shifted).otherwise(digit)

            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_index % 2)
            parts = (
                F.lit(derived_key),
                round_index,
                radices.cast("string"),
                fixed_half.cast("string"),
            )
            return bind_once(
                F.sha2(F.concat_ws(":", *parts), 256),
                lambda seed: F.transform(
                    state, lambda digit, pos: shift_digit(seed, digit, pos)
                ),
            )

        return F.aggregate(
            F.lit(rounds[::sign]), digits.cast("array<bigint>"), apply_round
        )

    def permute_within(self, values: Column, ranges: Sequence[range]) -> Column:
        """Map an array of numbers to another, keeping each number within its original range.

        ``ranges`` must be in ascending order. Numbers outside all ranges are left unchanged.
        """
        starts, steps, sizes = map(
            _array_literal, zip(*((r.start, r.step, len(r)) for r in ranges))
        )

        def to_position(value: Column, range_index: Column) -> Column:
            start, step, size = (
                F.get(array, range_index) for array in (starts, steps, sizes)
            )
            is_in_range = ((value - start) % step == 0) & (value < start + step * size)
            encoded = F.struct((value - start) / step, size, start, step).cast(
                _POSITION_SCHEMA
            )
            passthrough = F.struct(F.lit(0), F.lit(1), value, F.lit(1)).cast(
                _POSITION_SCHEMA
            )
            return F.when(is_in_range, encoded).otherwise(passthrough)

        def find_position(value: Column) -> Column:
            insertion_point = F.size(F.filter(starts, lambda start: start <= value))
            return bind_once(
                insertion_point - 1, lambda range_index: to_position(value, range_index)
            )

        def permute_positions(positions: Column) -> Column:
            digits = bind_once(
                positions["radix"],
                lambda radices: self.permute(positions["digit"], radices),
            )
            return F.zip_with(
                digits, positions, lambda digit, pos: pos["start"] + digit * pos["step"]
            )

        return bind_once(F.transform(values, find_position), permute_positions)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from one string, avoiding a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
