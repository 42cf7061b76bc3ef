"""Dashboard reports over the running totals.

Window functions run over daily aggregates, so partition size is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tallybook.functions.basics import empty_to_null, sum_or_zero
from tallybook.functions.times import to_local_date
from tallybook.operators.rollup import combine, measure_merge_exprs
from tallybook.scratch import materialize_with_metrics
from tallybook.sources.tables import read_table


def count_impressions_per_day(totals: DataFrame, *series_cols: str) -> DataFrame:
    """Sum ``impressions`` per series and local ``day``. Days without rows are omitted."""
    grouped = totals.dropna(subset="date").groupBy(
        *series_cols, to_local_date("date").alias("day")
    )
    return grouped.agg(sum_or_zero("count_event").alias("impressions"))


def _fill_missing_days(
    daily: DataFrame,
    series_col: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Zero-fill missing days from ``first`` to ``last``, which default to each series' own date range."""
    window = Window.partitionBy(series_col).orderBy("day")
    start = when(lag("day").over(window).isNull(), lit(first))
    end = coalesce(date_sub(lead("day").over(window), 1), lit(last))
    date_ranges = daily.withColumns(
        {"start": coalesce(start, "day"), "end": coalesce(end, "day")}
    )
    return date_ranges.withColumn(
        "filled", explode(sequence(unix_date("start"), unix_date("end")))
    ).select(
        series_col,
        date_from_unix_date("filled").alias("day"),
        when(col("filled") == unix_date("day"), col("impressions"))
        .otherwise(0)
        .alias("impressions"),
    )


def build_totals_cube(totals: DataFrame) -> DataFrame:
    """Aggregate totals over all 16 grouping sets of day, region, platform and page.

    ``level`` is the grouping ID, with one bit set for each rolled-up dimension.
    """
    dimensions = ["day", "region", "platform", "page_id"]
    # Pre-aggregate per visitor, since the cube expands every input row 16 times.
    visitor_totals = (
        totals.withColumns(
            {"day": to_local_date("date"), "track_id": empty_to_null("track_id")}
        )
        .groupBy(*dimensions, "track_id")
        .agg(*measure_merge_exprs())
    )
    cube = visitor_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        sum_or_zero("count_event").alias("impressions"),
        count_distinct("track_id").alias("tracks"),
        F.max("max_position").alias("max_position"),
    )
    return cube.select("level", *dimensions, "impressions", "tracks", "max_position")


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, visitors and max position for every combination of day, region, platform and page."""
    return build_totals_cube(read_table(spark, data_dir, "stored_totals"))


def compute_depth_funnel(
    totals: DataFrame, depths: Sequence[int] = (1, 2, 3, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Count the lists scrolled to at least each of ``depths``, per page, block and platform."""
    placement_cols = ["page_id", "block_id", "platform"]
    steps = [
        struct(
            lit(depth).alias("depth"),
            count_if(col("max_position") >= depth).alias("reached"),
        )
        for depth in depths
    ]
    list_totals = combine(totals.filter(col("max_position") >= 1))
    funnels = list_totals.groupBy(*placement_cols).agg(
        count("*").alias("lists"), array(*steps).alias("steps")
    )
    return funnels.select("*", inline("steps")).select(
        *placement_cols,
        "depth",
        "lists",
        "reached",
        (col("reached") / col("lists")).alias("share")
    )


def scroll_depth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far visitors scroll in each block."""
    return compute_depth_funnel(read_table(spark, data_dir, "stored_totals"))


def compute_daily_trend(totals: DataFrame, series_col: str = "platform") -> DataFrame:
    """Compute zero-filled daily impressions with a 7-day moving average and a week-over-week ratio."""
    window = Window.partitionBy(series_col).orderBy("day")
    moving_avg = when(
        row_number().over(window) >= 7,
        avg("impressions").over(window.rowsBetween(-6, 0)),
    )
    week_ratio = try_divide("impressions", lag("impressions", 7).over(window))
    return _fill_missing_days(
        count_impressions_per_day(totals, series_col), series_col
    ).withColumns({"mean_7d": moving_avg, "week_ratio": week_ratio})


def platform_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's daily impressions with a moving average and a week-over-week ratio."""
    return compute_daily_trend(read_table(spark, data_dir, "stored_totals"))


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def flag_anomalous_days(
    totals: DataFrame,
    series_col: str = "region",
    lookback_days: int = 14,
    mad_threshold: float = 4.0,
) -> DataFrame:
    """Flag days more than ``mad_threshold`` median absolute deviations (MAD) from the median of the preceding days."""
    daily, date_bounds = materialize_with_metrics(
        count_impressions_per_day(totals, series_col),
        first=F.min("day"),
        last=F.max("day"),
    )
    lookback_window = (
        Window.partitionBy(series_col).orderBy("day").rowsBetween(-lookback_days, -1)
    )
    deviation = col("impressions") - col("baseline")
    max_deviation = mad_threshold * greatest("spread", lit(1.0))
    return (
        _fill_missing_days(daily, series_col, **date_bounds)
        .withColumn("history", collect_list("impressions").over(lookback_window))
        .filter(F.size("history") == lookback_days)
        .withColumn("baseline", _median(col("history"), lookback_days))
        .withColumn(
            "spread",
            _median(
                transform("history", lambda x: F.abs(x - col("baseline"))),
                lookback_days,
            ),
        )
        .withColumn(
            "flag",
            when(deviation > max_deviation, "high")
            .when(-deviation > max_deviation, "low")
            .otherwise("normal"),
        )
        .drop("history")
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes and drops in each region's impressions, such as after a duplicate or failed load."""
    return flag_anomalous_days(read_table(spark, data_dir, "stored_totals"))
