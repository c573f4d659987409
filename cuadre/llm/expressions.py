"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark does not reuse subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each regex match with the corresponding element of the ``replacements`` array."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")
