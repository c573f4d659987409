"""String expressions for building names, match keys and other text from nullable columns."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FFFD, which replaces an accented letter when decoding fails.
REPLACEMENT_CHARACTER = "\ufffd"

# Accented uppercase letters and their ASCII replacements.
ACCENT_FOLDS = {
    "short": ("ÁÉÍÓÚÜÑ", "AEIOUUN"),
    "full": ("ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ", "AAAAEEEEIIIIOOOOUUUUN"),
}


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def concat_non_null(*cols: Column | str) -> Column:
    """Concatenate columns as strings, skipping nulls."""
    return F.concat_ws("", *cols)


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate text to fit a column of ``width`` characters."""
    return F.substring(text, 1, width)


def substring_from_end(text: Column | str, offset: int, length: int = 1) -> Column:
    """Return ``length`` characters starting ``offset`` from the end; null if text is too short."""
    return F.when(F.length(text) >= offset, F.substring(text, -offset, length))


def match_key(text: Column | str, accents: Literal["short", "full"] = "full") -> Column:
    """Trim, uppercase and strip accents so that variants of a label compare equal."""
    return F.translate(F.upper(F.trim(text)), *ACCENT_FOLDS[accents])


def upper_name(*parts: str) -> Column:
    """Build an uppercase full name; null parts keep their separator, except at either end."""
    return empty_as_null(F.upper(F.trim(_join_with_spaces(*parts))))


def trimmed_parts_name(*parts: str) -> Column:
    """Build a full name from trimmed parts; null parts always keep their separator."""
    return _join_with_spaces(*map(F.trim, parts))


def compact_name(first: str, middle: str, paternal: str, maternal: str) -> Column:
    """Build a trimmed full name with no extra space for a missing middle name."""
    given_names = F.concat_ws(" ", F.coalesce(first, F.lit("")), empty_as_null(middle))
    return empty_as_null(F.trim(_join_with_spaces(given_names, paternal, maternal)))


def _join_with_spaces(*parts: Column | str) -> Column:
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))
