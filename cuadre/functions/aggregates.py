"""Aggregate functions: sums that default to zero, and mergeable approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets give a HyperLogLog sketch a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``; return 0 if there are no values."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def distinct_sketch(value: Column | str) -> Column:
    """Build a HyperLogLog sketch of a group's distinct non-null values."""
    return F.hll_sketch_agg(value, _SKETCH_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
