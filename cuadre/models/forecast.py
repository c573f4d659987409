"""Forecast cash advance volume, so the levy can be budgeted before year end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.models.fitting import fit_poisson_regression
from cuadre.plans.cards.transactions import all_advances, deduplicate_transactions
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

_DAYS_PER_YEAR = 365.25


def advance_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2026, 10, 1),
    last_day: date = date(2026, 12, 31),
    half_life_years: float = 1.0,
) -> DataFrame:
    """Return forecast and actual daily advance volume, training on the days before ``first_day``.

    The advance count is modelled with a trend plus month and weekday seasonality. It is multiplied
    by the median of the monthly mean amounts, so a single outlier cannot distort the forecast.

    All history is used, with weights that decay exponentially with a half-life of
    ``half_life_years``. Months with no advances are treated as missing data rather than zeros.
    """
    day = F.col("forecast_day")
    month = F.trunc("forecast_day", "month").alias("month")
    advances = all_advances(Tables.open(spark, source)).withColumn(
        "forecast_day", F.to_date("fecha_transaccion")
    )
    daily_totals = materialize(
        deduplicate_transactions(advances.filter(day <= F.lit(last_day)))
        .groupBy(day)
        .agg(
            F.count("*").alias("advances"),
            total("monto_total_transaccion").alias("actual"),
        )
    )
    monthly_stats = (
        daily_totals.filter(day < F.lit(first_day))
        .groupBy(month)
        .agg(
            F.min(day).alias("opens"),
            (F.sum("actual") / F.sum("advances")).alias("mean_amount"),
        )
    )
    history_start, latest_month, median_amount = monthly_stats.agg(
        F.min("opens"), F.max("month"), F.median("mean_amount")
    ).first()

    def with_volumes(days: DataFrame) -> DataFrame:
        return (
            days.toDF("forecast_day")
            .join(daily_totals, "forecast_day", "left")
            .fillna(0)
        )

    history = with_volumes(
        monthly_stats.select(F.explode(F.sequence("month", F.last_day("month"))))
    )
    history = materialize(
        history.filter((day >= F.lit(history_start)) & (day < F.lit(first_day)))
    )
    # Resume the trend from the end of the history instead of extrapolating it across any gap.
    history_end = F.least(F.add_months(F.lit(latest_month), 1), F.lit(first_day))
    trend_origin = F.when(day < F.lit(first_day), history_end).otherwise(
        F.lit(first_day)
    )
    trend_years = F.datediff(day, trend_origin) / _DAYS_PER_YEAR
    features = [
        trend_years,
        *(F.month(day) == month_number for month_number in range(1, 13)),
        *(F.weekday(day) == weekday for weekday in range(7)),
    ]
    expected_count = fit_poisson_regression(
        history, "advances", features, F.pow(2.0, trend_years / half_life_years)
    )
    forecast = expected_count * max(median_amount or 0.0, 0.0)
    forecast_days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    return with_volumes(forecast_days).select(day, "actual", forecast.alias("forecast"))
