"""Exact arithmetic on whole pesos. Amounts are never converted to floating point."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(7,4)"


def truncated_blocks(amount: Column, block_size: int) -> Column:
    """Divide ``amount`` by ``block_size``, rounding toward zero."""
    return F.call_function("div", amount, F.lit(block_size))


def floored_blocks(amount: Column, block_size: int) -> Column:
    """Floor-divide ``amount`` by ``block_size``, so any refund deducts at least one block."""
    return truncated_blocks(amount, block_size) - (amount % block_size < 0).cast(
        "bigint"
    )


def percent_of(amount: Column, percent: Column) -> Column:
    """Return a percentage of an amount in whole pesos, rounding half away from zero."""
    return F.round(amount * (percent * F.lit(Decimal("0.01")))).cast("bigint")


def apply_surcharge(amount: Column, rate: Column) -> Column:
    """Return ``amount * (1 + rate)`` in whole pesos, or null on bigint overflow."""
    return F.round(amount * (rate + 1)).try_cast("bigint")


def compound_surcharge(amount: Column, rate: Column, num_periods: Column) -> Column:
    """Apply :func:`apply_surcharge` ``num_periods`` times, rounding after each step.

    The amount either never changes or overflows a bigint within a number of steps that depends
    only on the rate, so the work per row is bounded regardless of ``num_periods``.
    """
    overflows = num_periods * F.log1p(rate / 2) > 63 * math.log(2)
    steps = F.sequence(F.lit(1).cast("bigint"), num_periods)
    return F.when(
        (num_periods == 0) | (apply_surcharge(amount, rate) == amount), amount
    ).when(
        ~overflows,
        F.aggregate(steps, amount, lambda acc, _: apply_surcharge(acc, rate)),
    )
