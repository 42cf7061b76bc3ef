"""Reports on search term popularity and query refinements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    unix_date,
)

from tallybook.functions.basics import empty_to_null, is_non_empty, sum_or_zero
from tallybook.functions.times import to_local_date, to_local_week_start
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.graph import find_nearest_goal, page_rank
from tallybook.operators.ranking import top_per_group
from tallybook.operators.timeline import select_tracked_events, with_previous_event
from tallybook.scratch import materialize
from tallybook.sources.tables import read_table


def get_top_terms(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` canonical terms by impressions per local day and region."""
    searches = totals.filter(col("date").isNotNull() & is_non_empty("search_term"))
    term_stats = (
        searches.withColumns(
            {"day": to_local_date("date"), "term": canonical_tones("search_term")}
        )
        .groupBy("day", "region", "term")
        .agg(
            sum_or_zero("count_event").alias("impressions"),
            count_distinct(empty_to_null("track_id")).alias("tracks"),
            F.max("max_position").alias("max_position"),
        )
    )
    top_terms = top_per_group(
        term_stats, ["day", "region"], [desc("impressions"), "term"], k, "term_rank"
    )
    return top_terms.select(
        "day", "region", "term_rank", "term", "impressions", "tracks", "max_position"
    )


def top_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten search terms by impressions per day and region."""
    return get_top_terms(read_table(spark, data_dir, "stored_totals"))


def get_trending_terms(totals: DataFrame, k: int = 20, smoothing: int = 5) -> DataFrame:
    """Return the top ``k`` terms by week-over-week visitor growth for each week after the first.

    ``smoothing`` is added to both weeks' counts to dampen the growth ratio of low-volume terms.
    """
    searches = totals.filter(
        col("date").isNotNull() & is_non_empty("track_id") & is_non_empty("search_term")
    )
    weekly = searches.groupBy(
        to_local_week_start("date").alias("week"), "search_term"
    ).agg(count_distinct("track_id").alias("tracks"))
    previous_week_window = (
        Window.partitionBy("search_term")
        .orderBy(unix_date("week"))
        .rangeBetween(-7, -7)
    )
    first_week = searches.agg(to_local_week_start(F.min("date"))).scalar()
    growing_terms = (
        weekly.withColumn(
            "previous_tracks",
            coalesce(F.sum("tracks").over(previous_week_window), lit(0)),
        )
        .filter((col("tracks") > col("previous_tracks")) & (col("week") > first_week))
        .withColumn(
            "growth", (col("tracks") + smoothing) / (col("previous_tracks") + smoothing)
        )
    )
    top_terms = top_per_group(
        growing_terms, ["week"], [desc("growth"), "search_term"], k, "trend_rank"
    )
    return top_terms.select(
        "week", "trend_rank", "search_term", "tracks", "previous_tracks", "growth"
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top twenty search terms by week-over-week visitor growth."""
    return get_trending_terms(read_table(spark, data_dir, "stored_totals"))


def refinements(records: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Compute the count, distinct visitors and mean time gap of each transition between consecutive canonical terms."""
    searches = select_tracked_events(
        records.filter(is_non_empty("search_term")), "record_id", "search_term"
    )
    searches = searches.withColumn("search_term", canonical_tones("search_term"))
    gap_seconds = col("second") - col("previous.second")
    is_refinement = (col("search_term") != col("previous.search_term")) & (
        gap_seconds <= max_gap_seconds
    )
    return (
        with_previous_event(searches, "search_term", keep=is_refinement)
        .filter(is_refinement)
        .groupBy(
            col("previous.search_term").alias("from_term"),
            col("search_term").alias("to_term"),
        )
        .agg(
            count("*").alias("refinements"),
            count_distinct("track_id").alias("tracks"),
            avg(gap_seconds).alias("mean_seconds"),
        )
    )


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query refinements, which reveal misspellings and poor search results."""
    return refinements(read_table(spark, data_dir, "impressions"))


def _build_refinement_edges(records: DataFrame) -> DataFrame:
    return refinements(records).selectExpr(
        "from_term AS source", "to_term AS target", "refinements AS weight"
    )


def rank_terms(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each term in the refinement graph."""
    return page_rank(_build_refinement_edges(records), iterations, damping).toDF(
        "term", "score"
    )


def term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each term by how strongly refinements lead to it, directly or through other terms."""
    return rank_terms(read_table(spark, data_dir, "impressions"))


def find_fallback_terms(records: DataFrame, num_popular: int = 20) -> DataFrame:
    """Find each term's nearest popular term in the refinement graph, with the distance in hops.

    Popular terms are the top ``num_popular`` by incoming refinement count.
    """
    edges = materialize(_build_refinement_edges(records))
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return find_nearest_goal(
        edges, in_weights.orderBy(desc("weight"), "node").limit(num_popular)
    ).toDF("term", "hops", "target")


def nearest_popular_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fallback for each search term: the popular term reachable in the fewest refinements."""
    return find_fallback_terms(read_table(spark, data_dir, "impressions"))
