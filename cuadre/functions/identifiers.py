"""Formatting and parsing of the RUN, a national ID number with a check character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.text import concat_non_null

_PADDED_DIGITS = 8
_PADDED_WIDTH = len("NN.NNN.NNN")
_RUN_SEPARATORS = ".- "
_RAW_RUN_PATTERN = r"(?s)\A([0-9]{1,10}).\z"


def run_grouped(number: str, check: str) -> Column:
    """Format as ``1.234.567-k``, with thousands separators for numbers of any length."""
    return concat_non_null(_format_thousands(number), F.lit("-"), check)


def run_by_length(number: str, check: str) -> Column:
    """Format as ``1.234.567-K``: dots only for 7 to 9 digits, and an uppercase check character."""
    digits = F.col(number).cast("string")
    body = F.when(F.length(digits).between(7, 9), _format_thousands(number)).otherwise(
        digits
    )
    return concat_non_null(body, F.lit("-"), F.upper(check))


def run_padded(number: str, check: str) -> Column:
    """``01.234.567-k``: exactly eight digits, so a longer number loses its last ones."""
    digits = F.lpad(F.col(number).cast("string"), _PADDED_DIGITS, "0")
    return concat_non_null(
        F.regexp_replace(digits, "(..)(...)(...)", "$1.$2.$3-"), check
    )


def parse_padded_run(formatted: Column | str) -> Column:
    """Extract the number from a RUN formatted by :func:`run_padded`."""
    return F.translate(F.substring(formatted, 1, _PADDED_WIDTH), ".", "").try_cast(
        "bigint"
    )


def normalise_run(raw_run: Column | str) -> Column:
    """Uppercase a raw RUN and remove dots, dashes and spaces."""
    return F.translate(F.upper(raw_run), _RUN_SEPARATORS, "")


def parse_raw_run(raw_run: Column | str) -> tuple[Column, Column]:
    """Parse a raw RUN into its number and uppercase check character; both null if malformed."""
    normalised = normalise_run(raw_run)
    number = F.regexp_extract(normalised, _RAW_RUN_PATTERN, 1).try_cast("bigint")
    return number, F.when(number.isNotNull(), F.substring(normalised, -1, 1))


def _format_thousands(number: str) -> Column:
    return F.translate(F.format_number(number, 0), ",", ".")
