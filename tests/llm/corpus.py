"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.sources.scratch import literal_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "nu", "re", "so", "pa"),
    "bb": ("zy", "würf", "sch", "ächt", "qua", "vex", "dj", "ög"),
    "cc": ("да", "нет", "мо", "ру", "ски", "ло", "ва", "ть"),
}
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "of",
    "word",
    "bit",
    "bits",
    "count",
    "number",
    "found",
    "place",
    "a.b",
    "x y",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "a",
    "1234 !?",
    "  Two  SPACES\tand\na line ",
    "no\u00a0break é İ ß 😀 漢字 \x00 � ▁mark <s> <|endoftext|>",
    "z" * 30_000,
    generate_text(0, 40_000),
)
# All edge-case texts, plus a duplicate row, a duplicate text with a different id and a null id.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS),
    (3, "a"),
    (20, "a"),
    (None, "no id here"),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of id, text and optional language."""
    full_rows = [
        (*row[:2], *(row[2:] or [None]), None, len(row[1] or "")) for row in rows
    ]
    return literal_frame(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
