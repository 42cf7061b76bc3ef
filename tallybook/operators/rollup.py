"""Build and merge daily rollups.

Both measures merge associatively, so Spark partially aggregates them before the shuffle and a hot key
shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallybook.functions.basics import parse_integer
from tallybook.operators.joins import null_safe_join
from tallybook.schema import ROLLUP_KEY


def roll_up(impressions: DataFrame, *within: str) -> DataFrame:
    """Compute the maximum position and impression count, grouped by the ``within`` columns and the rollup key."""
    return impressions.groupBy(*within, *ROLLUP_KEY).agg(
        F.max("position").alias("max_position"), count("*").alias("count_event")
    )


def measure_merge_exprs() -> list[Column]:
    """Return the aggregates that merge rollups: max position and summed count. Each is null only if all inputs are."""
    return [
        F.max("max_position").alias("max_position"),
        F.sum("count_event").alias("count_event"),
    ]


def combine(rollups: DataFrame, *within: str) -> DataFrame:
    """Merge rows that share the ``within`` columns and the rollup key. Null key values are treated as equal."""
    return rollups.groupBy(*within, *ROLLUP_KEY).agg(*measure_merge_exprs())


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def zero_bad_measures(df: DataFrame) -> DataFrame:
    """Parse both measures as integers, replacing missing or invalid values with 0."""
    return df.withColumns(
        {
            name: coalesce(
                parse_integer(col(name).cast("string"), dtype), lit(0).cast(dtype)
            )
            for name, dtype in (("max_position", "int"), ("count_event", "bigint"))
        }
    )


def select_first_attempts(batches: DataFrame) -> DataFrame:
    """Return the lowest ``attempt`` for each ``batch_id``. Later attempts are replays."""
    return batches.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def select_delivered_rows(batches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter to the given ``(batch_id, attempt)`` deliveries, with lower-case column names and an integer position."""
    delivered_df = null_safe_join(
        lower_case_columns(batches), deliveries, ["batch_id", "attempt"], "left_semi"
    )
    return delivered_df.withColumn(
        "max_position", parse_integer(col("max_position").cast("string"))
    ).drop("attempt")
