"""Range joins against band tables that may contain overlaps, gaps or invalid bounds.

A band table has ``codigo``, the inclusive bounds ``desde`` and ``hasta``, and ``porcentaje``. A
band with null or inverted bounds matches no values. No nested-loop join is used.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cuadre.functions.money import RATE_TYPE
from cuadre.functions.rules import first_match
from cuadre.operators.joins import lookup
from cuadre.operators.ordering import with_line_numbers
from cuadre.sources.scratch import literal_frame

LOWEST_VALUE, HIGHEST_VALUE = -(2**63), 2**63 - 1
# Maximum number of bands to inline as a CASE expression; larger tables are joined.
MAX_INLINE_BANDS = 64
_CELLS_PER_LOG_UNIT = 16


def with_bands(df: DataFrame, value: Column, bands: DataFrame) -> DataFrame:
    """Add columns summarizing the bands that match each row's value, preserving the row count.

    Adds ``band_count``; ``first_band`` and ``first_percent``, from the first matching band ordered
    by ``desde``, then ``codigo``; and ``max_percent``. The last three are null if no band matches.
    A first-match rule uses ``first_percent``, and a strict rule also requires exactly one match.
    """
    valid_bands = _filter_valid_bands(bands)
    band_rows = valid_bands.take(MAX_INLINE_BANDS + 1)
    if len(band_rows) > MAX_INLINE_BANDS:
        return _with_bands_via_join(df, value, valid_bands)
    return df.withColumns(_inline_band_columns(value, band_rows))


def join_matching_bands(df: DataFrame, value: Column, bands: DataFrame) -> DataFrame:
    """Inner join each row to every band that contains its value.

    Uses an equi-join on a logarithmic grid, where any band covers at most 1,400 cells.
    """
    cells = F.sequence(_cell(F.col("desde")), _cell(F.col("hasta")))
    return (
        df.withColumn("_cell", _cell(value))
        .join(_filter_valid_bands(bands).withColumn("_cell", F.explode(cells)), "_cell")
        .filter(value.between(F.col("desde"), F.col("hasta")))
        .drop("_cell")
    )


def classify_bands(bands: DataFrame) -> DataFrame:
    """Return each band's ``status``: ``null_bound``, ``inverted``, ``overlapping`` or ``ok``.

    Two bands overlap if and only if one contains the lower bound of the other.
    """
    starts = _filter_valid_bands(bands).select(
        F.col("codigo").alias("other"), F.col("desde").alias("start")
    )
    overlapping = (
        join_matching_bands(starts, F.col("start"), bands)
        .filter(F.col("other") != F.col("codigo"))
        .select(
            F.explode(F.array("codigo", "other")).alias("codigo"),
            F.lit(True).alias("shared"),
        )
        .distinct()
    )
    lower_bound = F.col("desde")
    upper_bound = F.col("hasta")
    status_rules = [
        (lower_bound.isNull() | upper_bound.isNull(), "null_bound"),
        (lower_bound > upper_bound, "inverted"),
        (F.col("shared"), "overlapping"),
    ]
    status = first_match(status_rules, "ok").alias("status")
    return bands.join(overlapping, "codigo", "left").select("codigo", status)


def find_band_gaps(bands: DataFrame) -> DataFrame:
    """Return the maximal bigint ranges not covered by any band, as bands numbered from 1.

    A gap starts just above a band or at the minimum bigint, and ends just below a band or at the
    maximum. Once sorted, the uncovered candidate boundaries alternate between starts and ends.
    """
    valid_bands = _filter_valid_bands(bands)
    boundary = F.col("edge")
    is_end = F.col("is_end")
    bigint_bounds = [(LOWEST_VALUE, False), (HIGHEST_VALUE, True)]
    candidates = (
        literal_frame(bands.sparkSession, bigint_bounds, "edge bigint, is_end boolean")
        .union(valid_bands.select(F.try_add("hasta", F.lit(1)), F.lit(False)))
        .union(valid_bands.select(F.try_subtract("desde", F.lit(1)), F.lit(True)))
        .dropna()
    )
    gap_bounds = candidates.subtract(
        join_matching_bands(candidates, boundary, bands).select(candidates.columns)
    )
    return (
        with_line_numbers(gap_bounds, boundary, is_end)
        .groupBy(F.ceil(F.col("line_no") / 2).alias("codigo"))
        .agg(F.min(boundary).alias("desde"), F.max(boundary).alias("hasta"))
        .withColumn("porcentaje", F.lit(None).cast(RATE_TYPE))
    )


def _inline_band_columns(value: Column, bands: list[Row]) -> dict[str, Column]:
    sorted_bands = sorted(bands, key=lambda band: (band.desde, band.codigo))
    band_conditions = [
        (value.between(band.desde, band.hasta), band) for band in sorted_bands
    ]
    code_cases = [(condition, band.codigo) for condition, band in band_conditions]
    percent_cases = [
        (condition, band.porcentaje) for condition, band in band_conditions
    ]
    percent_cases_desc = sorted(
        (p for p in percent_cases if p[1] is not None), key=lambda p: -p[1]
    )
    count = F.zeroifnull(
        sum((condition.cast("int") for condition, _ in band_conditions), F.lit(0))
    )
    return {
        "band_count": count.cast("bigint"),
        "first_band": first_match(code_cases).cast("bigint"),
        "first_percent": first_match(percent_cases).cast(RATE_TYPE),
        "max_percent": first_match(percent_cases_desc).cast(RATE_TYPE),
    }


def _with_bands_via_join(df: DataFrame, value: Column, bands: DataFrame) -> DataFrame:
    keyed = df.withColumn("_value", value)
    first_band = F.min(F.struct("desde", "codigo", "porcentaje"))
    band_stats = (
        join_matching_bands(keyed.select("_value").distinct(), F.col("_value"), bands)
        .groupBy("_value")
        .agg(
            F.count("*").alias("band_count"),
            first_band["codigo"].alias("first_band"),
            first_band["porcentaje"].alias("first_percent"),
            F.max("porcentaje").alias("max_percent"),
        )
    )
    joined = lookup(keyed, band_stats, ["_value"], df.columns, "left")
    return joined.withColumn("band_count", F.zeroifnull("band_count")).drop("_value")


def _filter_valid_bands(bands: DataFrame) -> DataFrame:
    return bands.filter(F.col("desde") <= F.col("hasta"))


def _cell(value: Column) -> Column:
    log_magnitude = F.log1p(F.abs(value.cast("double")))
    return F.floor(F.signum(value) * log_magnitude * _CELLS_PER_LOG_UNIT)
