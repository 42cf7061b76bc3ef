"""Time-based train/holdout split for training and evaluating the predictive models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallybook.functions.times import DAY_SECONDS, LOCAL_OFFSET

HOLDOUT_START_DATE = date(2025, 4, 7)


def split_by_day(
    totals_df: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the local date ``holdout_start`` and those on or after it. Null dates are dropped."""
    epoch_day = (holdout_start - date(1970, 1, 1)).days
    cutoff = timestamp_seconds(
        lit(epoch_day * DAY_SECONDS - int(LOCAL_OFFSET.total_seconds()))
    )
    return totals_df.filter(col("date") < cutoff), totals_df.filter(
        col("date") >= cutoff
    )
