"""Unit tests for column functions. All RUNs and names are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.functions import dates, identifiers, money, periods, text
from cuadre.functions.rules import Tier, first_match, validate_tiers, tier_value
from cuadre.sources.scratch import literal_frame


@pytest.fixture
def evaluate(spark):
    def evaluate(schema, rows, *columns):
        return list(
            map(tuple, literal_frame(spark, rows, schema).select(*columns).collect())
        )

    return evaluate


def test_run_formatting(evaluate):
    formatters = (
        identifiers.run_by_length,
        identifiers.run_padded,
        identifiers.run_grouped,
    )
    rows = [(1_234_567, "k"), (123_456, None), (123_456_789, "0")]
    assert evaluate(
        "n bigint, c string", rows, *(fmt("n", "c") for fmt in formatters)
    ) == [
        ("1.234.567-K", "01.234.567-k", "1.234.567-k"),
        ("123456-", "00.123.456-", "123.456-"),
        ("123.456.789-0", "12.345.678-0", "123.456.789-0"),
    ]


def test_raw_run_parsing(evaluate):
    expected = {
        " 1.234.567 - k ": (1_234_567, "K"),
        "0070": (7, "0"),
        "12\n": (12, "\n"),
        "1-2\n": (12, "\n"),
        "1-K\n": (None, None),
        "12345678901-2": (None, None),
        "1\t2-3": (None, None),
        "+12-3": (None, None),
        "7": (None, None),
        None: (None, None),
    }
    parsed = evaluate(
        "t string", [(t,) for t in expected], *identifiers.parse_raw_run("t")
    )
    assert parsed == list(expected.values())


def test_name_formatting(evaluate):
    formatters = (text.upper_name, text.trimmed_parts_name, text.compact_name)
    rows = [
        ("Ana", None, "Soto", None),
        (" Ana ", " ", "Soto", "Li"),
        (None, "", None, None),
    ]
    schema = "a string, b string, c string, d string"
    assert evaluate(schema, rows, *(fmt(*"abcd") for fmt in formatters)) == [
        ("ANA  SOTO", "Ana  Soto ", "Ana Soto"),
        ("ANA    SOTO LI", "Ana  Soto Li", "Ana    Soto Li"),
        (None, "   ", None),
    ]


def test_match_key_and_substring_from_end(evaluate):
    columns = (
        text.match_key("t", "short"),
        text.match_key("t"),
        text.substring_from_end("t", 2, length=2),
    )
    assert evaluate("t string", [(" Àñé\t",), ("L",)], *columns) == [
        ("ÀNE\t", "ANE\t", "é\t"),
        ("L", "L", None),
    ]


def test_shift_due_date_preserves_month_end_and_clamps_other_days(evaluate):
    rows = [
        (date(2025, 2, 28), 1),
        (date(2024, 2, 28), 1),
        (date(2025, 1, 30), 1),
        (None, 1),
    ]
    shifted = evaluate(
        "d date, n int", rows, dates.shift_due_date(F.col("d"), F.col("n"))
    )
    assert shifted == [
        (date(2025, 3, 31),),
        (date(2024, 3, 28),),
        (date(2025, 2, 28),),
        (None,),
    ]


def test_completed_years(evaluate):
    birth_dates = [(date(2000, 2, 29),), (date(2000, 3, 1),), (date(2026, 3, 1),)]
    ages = evaluate(
        "d date", birth_dates, dates.completed_years("d", date(2026, 2, 28))
    )
    assert ages == [(26,), (25,), (-1,)]


def test_in_year_uses_half_open_interval(evaluate):
    timestamps = [
        datetime(2025, 1, 1),
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
    ]
    actual = evaluate(
        "t timestamp_ntz", [(t,) for t in timestamps], dates.in_year("t", 2025)
    )
    assert actual == [(True,), (True,), (False,)]


def test_periods(evaluate):
    period = F.col("p")
    label = periods.format_period_label(period)
    columns = periods.shift_period(period, -2), label, periods.parse_period_label(label)
    assert evaluate("p bigint", [(202601,)], *columns) == [(202511, "012026", 202601)]
    invalid = [(202613,), (202600,), (2605,), (-202605,)]
    assert set(evaluate("p bigint", invalid, periods.is_valid_period(period))) == {
        (False,)
    }
    assert periods.trailing_periods(202602, 3) == [202512, 202601, 202602]


def test_truncated_and_floored_blocks_differ_for_negative_amounts(evaluate):
    columns = money.truncated_blocks(F.col("a"), 100), money.floored_blocks(
        F.col("a"), 100
    )
    rows = [(199,), (-1,), (-100,), (2**63 - 1,)]
    assert evaluate("a bigint", rows, *columns) == [
        (1, 1),
        (0, -1),
        (-1, -1),
        (2**63 // 100,) * 2,
    ]


def test_rounds_half_away_from_zero(evaluate):
    levy = money.percent_of(F.col("a"), F.lit(Decimal(2)))
    surcharged = money.apply_surcharge(F.col("a"), F.lit(Decimal("0.005")))
    assert evaluate(
        "a bigint", [(150_025,), (-150_025,), (100,)], levy, surcharged
    ) == [
        (3_001, 150_775),
        (-3_001, -150_775),
        (2, 101),
    ]


def test_compound_surcharge_matches_iterative_reference(evaluate):
    def compound_iteratively(amount, rate, steps):
        for _ in range(steps):
            amount = int((amount * (1 + rate)).quantize(1, ROUND_HALF_UP))
            if abs(amount) >= 2**63:
                return None
        return amount

    rows = [
        (amount, Decimal(rate), steps)
        for amount in (-100_100, 0, 49, 50, 149, 100_100)
        for rate in ("0", "0.005", "0.01")
        for steps in (0, 1, 7, 3_000, 5_000, 20_000)
    ]
    compounded = money.compound_surcharge(F.col("a"), F.col("r"), F.col("n"))
    actual = evaluate("a bigint, r decimal(7,4), n bigint", rows, compounded)
    assert actual == [(compound_iteratively(*row),) for row in rows]


def test_tiers_and_rules(evaluate):
    tiers = [Tier(None, 10, 1), Tier(20, 30, 2), Tier(30, None, 3)]
    rows = [(-5,), (15,), (30,), (31,), (None,)]
    columns = tier_value(F.col("a"), tiers), first_match([], "none")
    assert evaluate("a bigint", rows, *columns) == [
        (n, "none") for n in (1, 0, 2, 3, 0)
    ]


@pytest.mark.parametrize(
    "tiers",
    [[Tier(None, 5)], [Tier(1, None), Tier(5, None)], [Tier(9, 5), Tier(10, None)]],
)
def test_validate_tiers_rejects_missing_and_inverted_bounds(tiers):
    with pytest.raises(ValueError, match="tier 1"):
        validate_tiers(tiers)
