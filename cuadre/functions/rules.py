"""Business rules defined as data and compiled to ``CASE`` expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """An inclusive range from ``low`` to ``high`` mapped to ``value``; ``None`` means unbounded."""

    low: int | None = None
    high: int | None = None
    value: int = 0

    def contains(self, amount: Column) -> Column:
        """Check whether ``amount`` falls in this tier."""
        meets_lower_bound = (
            amount.isNotNull() if self.low is None else amount >= self.low
        )
        return (
            meets_lower_bound
            if self.high is None
            else meets_lower_bound & (amount <= self.high)
        )


def validate_tiers(tiers: Sequence[Tier], *, open_below: bool = False) -> None:
    """Raise ``ValueError`` on missing or inverted bounds. Only the last tier may omit ``high``."""
    for position, tier in enumerate(tiers, start=1):
        missing_lower_bound = tier.low is None and not (open_below and position == 1)
        if missing_lower_bound or (tier.high is None and position < len(tiers)):
            raise ValueError(f"tier {position} lacks a bound: {tier}")
        if tier.low is not None and tier.high is not None and tier.low > tier.high:
            raise ValueError(f"tier {position} is inverted: {tier}")


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching rule, treating null conditions as false."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def tier_value(amount: Column, tiers: Sequence[Tier]) -> Column:
    """Return the value of the first tier containing ``amount``, or 0 if none does."""
    return first_match(((tier.contains(amount), tier.value) for tier in tiers), 0)


def tier_number(amount: Column, tiers: Sequence[Tier]) -> Column:
    """Return the 1-based index of the first tier containing ``amount``, or 0 if none does."""
    return first_match(
        ((tier.contains(amount), n) for n, tier in enumerate(tiers, start=1)), 0
    )


def name_contains(name: Column | str, word: str) -> Column:
    """Check whether the uppercased name contains ``word``. Accent-sensitive; false for null."""
    return F.coalesce(F.upper(name).contains(word), F.lit(False))


def name_matches(name: Column | str, pattern: str) -> Column:
    """Check whether the uppercased name contains a regex match; false for null."""
    return F.coalesce(F.upper(name).rlike(pattern), F.lit(False))
