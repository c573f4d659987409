"""Fuzzy matching of codes within an edit distance of one, using an equi-join.

Each reference code is indexed by its full value and by its *deletion variants*: the code with one
character removed, plus that character's position. Each input code probes all entries reachable by
one edit, so there are no false positives, false negatives or pairwise comparisons.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup
from cuadre.operators.sieves import prefilter_by_keys
from cuadre.sources.scratch import materialize

# In order of precedence, since identical codes also match as a character replaced by itself.
EDIT_TYPES = ("none", "extra", "missing", "replaced", "swapped")

_WHOLE_CODE_POSITION = -1
_MAX_ENTRY_LENGTH = 64


def match_within_one_edit(inputs: DataFrame, reference: DataFrame) -> DataFrame:
    """Return id pairs of input and reference codes within one edit, and the edit type (``slip``).

    Both DataFrames have two columns: an id, named differently in each, then ``code``. Characters
    are code points, and null codes never match. Input codes are deduplicated before matching.
    """
    input_id = inputs.columns[0]
    reference_id = reference.columns[0]
    code = F.col("code")
    length = F.length(code)
    lengths = reference.select(
        F.explode(F.array(length - 1, length, length + 1)).alias("length")
    )
    distinct_codes = inputs.groupBy(code, length.alias("length")).agg(
        F.min(input_id).alias("first")
    )
    codes = materialize(
        lookup(
            distinct_codes,
            materialize(lengths.distinct()),
            ["length"],
            ["first"],
            "semi",
        )
    )
    probe_entries = F.concat(
        _edit_variants("none", F.lit(1), lambda _: (_WHOLE_CODE_POSITION, code)),
        _edit_variants(
            "extra", length, lambda pos: (_WHOLE_CODE_POSITION, _delete_char(code, pos))
        ),
        _edit_variants("missing", length + 1, lambda pos: (pos, code)),
        _edit_variants("replaced", length, lambda pos: (pos, _delete_char(code, pos))),
        _edit_variants(
            "swapped",
            length - 1,
            lambda pos: (_WHOLE_CODE_POSITION, _transpose_chars(code, pos)),
        ),
    )
    index_entries = F.concat(
        _edit_variants("none", F.lit(1), lambda _: (_WHOLE_CODE_POSITION, code)),
        _edit_variants("none", length, lambda pos: (pos, _delete_char(code, pos))),
    )
    probes = materialize(codes.select("first", F.inline(probe_entries)))
    index = reference.select(
        reference_id, F.explode(index_entries["entry"]).alias("entry")
    )
    pairs = (
        probes.join(materialize(prefilter_by_keys(index, probes, ["entry"])), "entry")
        .groupBy("first", reference_id)
        .agg(F.lit(list(EDIT_TYPES))[F.min("slip")].alias("slip"))
    )
    matches = materialize(pairs.join(codes, "first"))
    return lookup(inputs, matches, ["code"], [input_id]).select(
        input_id, reference_id, "slip"
    )


def _edit_variants(
    edit_type: str, count: Column, variant_fn: Callable[[Column], tuple]
) -> Column:
    """Build an array of entries for positions 0 to ``count - 1``, hashing long variants."""

    def build_entry(pos: Column) -> Column:
        deleted_pos, variant = variant_fn(pos)
        token = F.when(F.length(variant) < _MAX_ENTRY_LENGTH, variant).otherwise(
            F.sha2(variant, 256)
        )
        join_key = F.concat(F.lit(deleted_pos).cast("string"), F.lit(":"), token)
        return F.struct(
            F.lit(EDIT_TYPES.index(edit_type)).alias("slip"), join_key.alias("entry")
        )

    return F.transform(F.array_repeat(F.lit(0), count), lambda _, pos: build_entry(pos))


def _delete_char(code: Column, pos: Column) -> Column:
    return F.overlay(code, F.lit(""), pos + 1, 1)


def _transpose_chars(code: Column, pos: Column) -> Column:
    return F.overlay(code, F.reverse(F.substring(code, pos + 1, 2)), pos + 1, 2)
