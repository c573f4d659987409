"""Grouped summaries: last rows, zero-filled grids, and pivoted, dense or sparse monthly totals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.periods import parse_period_label, format_period_label, period_of
from cuadre.operators.joins import aggregate_lookup
from cuadre.operators.ordering import sort_for_report


def last_row_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's row with the highest ``order_by``, which must be unique in the group."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_by).alias(name) for name in value_cols)
    )


def filter_near_group_max(
    df: DataFrame, maxima: DataFrame, column: str, tolerance: int
) -> DataFrame:
    """Keep rows whose integer ``column`` is at most ``tolerance`` below their group's maximum.

    ``maxima`` holds the keys of the groups to keep and their maximum, also named ``column``. The
    few qualifying values are equi-joined, so a large group is not shuffled into a single task.
    """
    values = F.explode(F.sequence(F.col(column) - tolerance, F.col(column)))
    filter_keys = maxima.withColumn(column, values)
    return df.join(filter_keys, filter_keys.columns, "semi").select(df.columns)


def explode_values(df: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Repeat each row for a small set of literal values, adding the value as column ``name``."""
    return df.withColumn(name, F.explode(F.lit(list(values))))


def active_months(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct non-null ``year_month`` periods of ``date_col``."""
    return df.select(period_of(date_col).alias("year_month")).dropna().distinct()


def monthly_pivot(
    months: DataFrame,
    facts: DataFrame,
    category: Column,
    categories: Iterable[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Return one row per month, with a zero-filled ``<measure>_<category>`` sum for each pair."""
    sums = {
        f"{measure}_{value}": total(column, where=category == value)
        for value in categories
        for measure, column in measures.items()
    }
    return with_month_label(aggregate_lookup(months, facts, ["year_month"], **sums))


def monthly_dense(
    months: DataFrame,
    facts: DataFrame,
    category: str,
    categories: Iterable[str],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per month and category, with zeros where there are no facts."""
    grid = explode_values(months, category, categories)
    return with_month_label(
        aggregate_lookup(grid, facts, ["year_month", category], **aggregates)
    )


def monthly_sparse(
    facts: DataFrame, category: str, positive: str, **aggregates: Column
) -> DataFrame:
    """Return one row per month and category whose aggregate named by ``positive`` is above zero."""
    totals = facts.groupBy("year_month", category).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return with_month_label(totals.filter(F.col(positive) > 0))


def with_month_label(df: DataFrame) -> DataFrame:
    """Replace ``year_month`` with the output label ``mes_anno``, preserving column order."""
    labelled = df.withColumn("year_month", format_period_label(F.col("year_month")))
    return labelled.withColumnRenamed("year_month", "mes_anno")


def sort_by_month(summary: DataFrame, *secondary_keys: str) -> DataFrame:
    """Sort a summary chronologically by its ``mes_anno`` label, then by ``secondary_keys``."""
    return sort_for_report(summary, parse_period_label("mes_anno"), *secondary_keys)
