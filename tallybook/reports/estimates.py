"""Approximate reports that use small mergeable sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from tallybook.functions.basics import (
    empty_to_null,
    is_non_empty,
    parse_integer,
    sum_or_zero,
)
from tallybook.functions.times import event_day, to_local_date
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.similarity import find_similar_sets
from tallybook.reports.dishes import get_search_impressions
from tallybook.scratch import materialize_with_metrics, new_scratch_path
from tallybook.sinks.store import Store, Table
from tallybook.sources.tables import read_records, read_table

VISITOR_SKETCHES = Table(
    "visitor_sketches", "platform string, day date, visitors binary"
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_GROUPS = 256


def _distinct_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def estimate_daily_reach(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct visitors, terms and dishes per day and region."""
    sketch_cols = {
        "tracks": empty_to_null("track_id"),
        "terms": canonical_tones(empty_to_null("search_term")),
        "dishes": col("parent_dish_id"),
    }
    normalized = records.withColumns(
        {
            "day": event_day("fluentd_time"),
            "region": parse_integer("region"),
            **sketch_cols,
        }
    )
    return normalized.groupBy("day", "region").agg(
        count("*").alias("records"),
        *(
            hll_sketch_estimate(_distinct_sketch(name)).alias(name)
            for name in sketch_cols
        ),
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of visitors, search terms and dishes per day and region."""
    return estimate_daily_reach(read_records(spark, data_dir))


def visitor_sketches(totals: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of visitors per platform and local day."""
    tracked = totals.filter(col("date").isNotNull() & is_non_empty("track_id"))
    grouped = tracked.groupBy("platform", to_local_date("date").alias("day"))
    return grouped.agg(_distinct_sketch("track_id").alias("visitors"))


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors over rolling windows ending on each day with a sketch."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    reach_exprs = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("visitors")))
        ).alias(f"tracks_{days}d")
        for days in window_days
    ]
    reach = exploded.groupBy("platform", date_add("day", "age").alias("day")).agg(
        *reach_exprs, F.min("age").alias("age")
    )
    return reach.filter(col("age") == 0).drop("age")


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a table of daily sketches and use it to estimate 1-, 7- and 28-day active visitors."""
    store = Store(spark, target or new_scratch_path(spark, "visitor-sketches"))
    with store.transaction() as txn:
        txn.replace(
            VISITOR_SKETCHES,
            visitor_sketches(read_table(spark, data_dir, "stored_totals")),
        )
    return estimate_rolling_reach(store.read(VISITOR_SKETCHES))


def estimate_depth_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``max_position`` percentiles per page, block and platform, with at most 0.01% rank error."""
    quantiles = percentile_approx(
        "max_position", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    grouped = totals.dropna(subset="max_position").groupBy(
        "page_id", "block_id", "platform"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 scroll depth per page, block and platform."""
    return estimate_depth_quantiles(read_table(spark, data_dir, "stored_totals"))


def estimate_frequent_terms(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every canonical term with at least ``min_share`` of searches, and none with less than half of that.

    Each task builds a frequent-items sketch. Sketches are merged in groups so that no single task receives all
    of them, then the group counts are summed. The error stays below a quarter of ``min_share``.
    """
    terms = records.filter(is_non_empty("search_term")).select(
        canonical_tones("search_term").alias("term")
    )
    sketch_size = math.ceil(30 / min_share)
    partial_counts, metrics = materialize_with_metrics(
        terms.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
            expr(f"approx_top_k(term, {sketch_size}, {sketch_size})").alias("top"),
            count("*").alias("searches"),
        ),
        searches=sum_or_zero("searches"),
    )
    term_counts = (
        partial_counts.select(inline("top"))
        .groupBy(col("item").alias("term"))
        .agg(F.sum("count").alias("records"))
    )
    return term_counts.filter(col("records") >= 0.75 * min_share * metrics["searches"])


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent search terms (heavy hitters) without counting the long tail."""
    return estimate_frequent_terms(read_table(spark, data_dir, "impressions"))


def find_synonyms(records: DataFrame, min_dishes: int = 5) -> DataFrame:
    """For each term with at least ``min_dishes`` dishes, find another with dish set similarity >= 0.5, if any."""
    term_dishes = get_search_impressions(records).toDF("name", "item").distinct()
    return find_similar_sets(term_dishes, min_dishes).toDF(
        "term", "other_term", "similarity"
    )


def approx_similar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms from search terms that return similar sets of dishes."""
    return find_synonyms(read_table(spark, data_dir, "impressions"))
