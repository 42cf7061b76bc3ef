"""Forecast daily impressions from a linear trend and weekly seasonality, for capacity planning."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
    when,
)

from tallybook.functions.basics import sum_or_zero
from tallybook.reports.traffic import count_impressions_per_day
from tallybook.scratch import materialize_with_metrics
from tallybook.sources.tables import read_table

_MIN_TRAINING_DAYS = 14
_NEGLIGIBLE_THRESHOLD = 0.001


def forecast(
    totals_df: DataFrame,
    series_cols: Sequence[str] = ("region", "platform"),
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast each series from a least-squares fit with one intercept per weekday and a linear trend.

    The first and last days of the data may be partial and are excluded. All series share the same date range, so
    the fit reduces to a few sums per series, and days without impressions contribute zero.
    """
    epoch_day = unix_date("day")
    daily_df, bounds = materialize_with_metrics(
        count_impressions_per_day(totals_df, *series_cols),
        first=F.min(epoch_day),
        last=F.max(epoch_day),
    )
    training_days = (
        range(0)
        if bounds["first"] is None
        else range(bounds["first"] + 1, bounds["last"])
    )
    if len(training_days) < _MIN_TRAINING_DAYS:
        return daily_df.select(*series_cols, "day", lit(0.0).alias("forecast")).limit(0)

    days_by_weekday = [training_days[offset::7] for offset in range(7)]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days)
        for day in days
    )
    weekday = (epoch_day - training_days.start) % 7
    centred_day = epoch_day - lit(mean_days)[weekday]
    intercepts = [
        sum_or_zero(when(weekday == i, col("impressions"))) / len(days)
        for i, days in enumerate(days_by_weekday)
    ]
    coefficients_df = (
        daily_df.filter(epoch_day.between(training_days[0], training_days[-1]))
        .groupBy(*series_cols)
        .agg(
            array(*intercepts).alias("levels"),
            (F.sum(centred_day * col("impressions")) / sum_of_squares).alias("slope"),
        )
    )
    forecast_dates = array(
        *(
            date_from_unix_date(lit(training_days.stop + offset))
            for offset in range(horizon_days)
        )
    )
    prediction = col("levels")[weekday] + col("slope") * centred_day
    return coefficients_df.withColumn("day", explode(forecast_dates)).select(
        *series_cols,
        "day",
        when(prediction < _NEGLIGIBLE_THRESHOLD, 0.0)
        .otherwise(prediction)
        .alias("forecast")
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week's daily impressions per region and platform."""
    return forecast(read_table(spark, data_dir, "stored_totals"))
