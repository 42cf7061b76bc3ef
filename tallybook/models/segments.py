"""Segment visitors by the distribution of their impressions across pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallybook.functions.basics import is_non_empty
from tallybook.models.kmeans import assign_clusters, sparse_vector
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.ranking import add_global_row_number
from tallybook.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import read_table

_ITERATIONS = 50


def segment_visitors(totals: DataFrame, k: int = 5) -> DataFrame:
    """Cluster visitors by impression share per page, returning each one's segment and distance to its centroid."""
    valid_df = totals.filter(is_non_empty("track_id") & (col("count_event") > 0))
    views = materialize(
        valid_df.groupBy("track_id", "page_id").agg(F.sum("count_event").alias("views"))
    )
    return _with_centroid_distance(
        assign_clusters(_build_visitor_profiles(views), k, _ITERATIONS, "segment"),
        views,
        k,
    )


def _build_visitor_profiles(views: DataFrame) -> DataFrame:
    """Return each visitor's total ``impressions`` and a sparse feature vector ``point`` of per-page shares."""
    pages = add_global_row_number(
        views.select("page_id").distinct(), "page_id", "number"
    )
    pages = broadcast_if_small(
        pages.select("page_id", (col("number") - 1).cast("int").alias("dimension"))
    )
    entries = sort_array(collect_list(struct("dimension", "views"))).alias("seen")
    visitors = (
        null_safe_join(views, pages, ["page_id"])
        .groupBy("track_id")
        .agg(F.sum("views").alias("impressions"), entries)
    )
    shares = transform("seen.views", lambda count: count / col("impressions"))
    features = sparse_vector(pages.count(), col("seen.dimension"), shares)
    return visitors.select("track_id", "impressions", features.alias("point"))


def _with_centroid_distance(visitors: DataFrame, views: DataFrame, k: int) -> DataFrame:
    """Add the exact Euclidean distance to the centroid. Each unvisited page contributes its squared segment mean."""
    segment_sizes = array(
        *(count_if(col("segment") == segment) for segment in range(k))
    )
    visitors, metrics = materialize_with_metrics(visitors, sizes=segment_sizes)
    shares = null_safe_join(views, visitors, ["track_id"]).withColumn(
        "share", col("views") / col("impressions")
    )
    mean_share = F.sum("share") / lit(metrics["sizes"])[col("segment")]
    centroids = broadcast_if_small(
        shares.groupBy("segment", "page_id").agg(mean_share.alias("mean"))
    )

    summary = struct(
        F.count("*").alias("pages"), F.sum(col("mean") ** 2).alias("squares")
    )
    visitor_stats = (
        null_safe_join(shares, centroids, ["segment", "page_id"])
        .groupBy(*visitors.columns)
        .agg(
            F.sum((col("share") - col("mean")) ** 2).alias("on_seen_pages"),
            summary.alias("seen"),
        )
    )
    segment_stats = centroids.groupBy("segment").agg(
        summary.alias("all")
    )  # At most k rows, so safe to broadcast.
    visitor_stats = visitor_stats.join(broadcast(segment_stats), "segment")
    unvisited_sum_sq = when(
        col("seen.pages") < col("all.pages"), col("all.squares") - col("seen.squares")
    )
    distance = sqrt(col("on_seen_pages") + greatest(unvisited_sum_sq, lit(0.0)))
    return visitor_stats.select(*visitors.columns, distance.alias("distance"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by the distribution of their impressions across pages."""
    return segment_visitors(read_table(spark, data_dir, "stored_totals"))
