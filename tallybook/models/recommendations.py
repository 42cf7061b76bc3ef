"""Recommend search terms that a visitor has not searched for yet.

Visitors favour a few food categories, and Vietnamese phrases put the category first: phở bò, phở gà. A
visitor's preferences are therefore modelled as syllable weights, with earlier syllables weighted highest, and each
syllable maps to the most popular terms containing it. Globally popular terms fill the list when the preference
signal is weak.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    split,
    struct,
)

from tallybook.functions.basics import is_non_empty, sum_or_zero
from tallybook.functions.vietnamese import folded
from tallybook.models.holdout import HOLDOUT_START_DATE, split_by_day
from tallybook.operators.joins import null_safe_join
from tallybook.operators.ranking import add_global_row_number, top_per_group
from tallybook.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import read_table

# Weight of a syllable relative to the previous one.
_DECAY = 0.25
# Added to each syllable's weighted visitor count to down-weight rare syllables.
_SHRINKAGE = 20
# Global popularity carries the same weight as this many of the visitor's own searches.
_POPULARITY_WEIGHT = 3.0


def recommend(searches_df: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` unseen terms per track from ``(track_id, search_term)`` rows, or all if there are fewer."""
    history_df = materialize(searches_df.select("track_id", "search_term").distinct())
    terms_df, metrics = materialize_with_metrics(
        history_df.groupBy("search_term")
        .agg(count("*").alias("tracks"))
        .withColumn("syllables", array_distinct(split(folded("search_term"), " "))),
        tracks=sum_or_zero("tracks"),
    )
    syllables_df = terms_df.select(
        "search_term", "tracks", posexplode("syllables").alias("place", "syllable")
    )
    syllables_df = syllables_df.withColumn("weight", F.pow(lit(_DECAY), "place"))
    weighted_tracks = col("weight") * col("tracks")
    top_terms_df = top_per_group(
        syllables_df, ["syllable"], [weighted_tracks.desc(), "search_term"], k, "rank"
    ).join(
        syllables_df.groupBy("syllable").agg(F.sum(weighted_tracks).alias("audience")),
        "syllable",
    )
    top_terms_df = top_terms_df.select(
        "syllable",
        "search_term",
        (weighted_tracks / (col("audience") + _SHRINKAGE)).alias("fit"),
    )
    preferences_df = (
        null_safe_join(history_df, syllables_df, ["search_term"])
        .groupBy("track_id", "syllable")
        .agg(F.sum("weight").alias("taste"))
    )
    preference_scores_df = null_safe_join(
        preferences_df, top_terms_df, ["syllable"]
    ).selectExpr("track_id", "search_term", "taste * fit AS score")

    # A track that searched for n terms has at least k unseen terms among the n + k most popular.
    popular_df = add_global_row_number(
        terms_df.withColumn("key", struct(-col("tracks"), "search_term")), "key", "rank"
    )
    popularity_scores_df = null_safe_join(
        _explode_ranks(history_df.groupBy("track_id").count(), k), popular_df, ["rank"]
    ).select(
        "track_id",
        "search_term",
        _POPULARITY_WEIGHT * col("tracks") / metrics["tracks"],
    )
    candidates_df = preference_scores_df.union(popularity_scores_df).unionByName(
        history_df, allowMissingColumns=True
    )
    unseen_df = (
        candidates_df.groupBy("track_id", "search_term")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            bool_or(isnull("score")).alias("was_tried"),
        )
        .filter(~col("was_tried"))
    )
    top_k_df = top_per_group(
        unseen_df, ["track_id"], [desc("score"), "search_term"], k, "term_rank"
    )
    return top_k_df.select("track_id", "term_rank", "search_term")


def _explode_ranks(
    track_counts_df: DataFrame, extra_ranks: int, chunk_size: int = 10_000
) -> DataFrame:
    """Emit one row per track and ``rank`` from 1 to ``count + extra_ranks``. Long ranges are split across tasks."""
    max_rank = col("count") + extra_ranks
    chunks_df = track_counts_df.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(chunk_size)))
    ).hint("rebalance")
    return chunks_df.select(
        "track_id",
        explode(
            sequence("start", least(col("start") + chunk_size - 1, max_rank))
        ).alias("rank"),
    )


def term_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten new search terms per visitor, based on the searches before ``holdout_start``."""
    train_df, _ = split_by_day(
        read_table(spark, data_dir, "stored_totals"), holdout_start
    )
    return recommend(
        train_df.filter(is_non_empty("track_id") & is_non_empty("search_term"))
    )
