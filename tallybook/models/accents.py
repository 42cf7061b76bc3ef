"""Restore accents (diacritics) on search terms that were typed without them.

Each syllable's spelling is chosen by a weighted vote over its contexts in the training data: the whole term, the
previous syllable, the next syllable, and the syllable alone. A known term therefore gets the spelling that visitors
use, and an unseen term is restored from its syllables.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.basics import evaluate_once, is_non_empty, sum_or_zero
from tallybook.functions.vietnamese import canonical_tones, folded, normalize_text
from tallybook.models.holdout import HOLDOUT_START_DATE, split_by_day
from tallybook.operators.joins import null_safe_join
from tallybook.scratch import materialize_with_metrics
from tallybook.sources.tables import read_table

_CONTEXT_WEIGHTS = {"term": 16.0, "before": 2.0, "after": 2.0, "alone": 1.0}
# Added to each context's count to down-weight contexts seen only once.
_SMOOTHING = 0.5
_SYLLABLES_PER_TASK = 25_000


def _repartition_terms(terms_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``term_id`` to the ``folded`` terms and repartition by it. Return the DataFrame and its partition count.

    A short term explodes into dozens of rows, so Spark's size-based partitioning would give one task far more terms
    than it can hold.
    """
    terms_df, metrics = materialize_with_metrics(
        terms_df.withColumn("term_id", monotonically_increasing_id()),
        syllables=sum_or_zero(size(split("folded", " "))),
    )
    num_partitions = max(
        metrics["syllables"] // _SYLLABLES_PER_TASK + 1,
        terms_df.sparkSession.sparkContext.defaultParallelism,
    )
    return terms_df.repartition(num_partitions, "term_id"), num_partitions


def _explode_syllable_contexts(terms_df: DataFrame) -> DataFrame:
    """Explode each ``folded`` term into one row per ``syllable`` (at index ``place``) and ``kind`` of ``context``."""
    syllables = col("syllables")
    position = col("place")
    contexts = {
        "term": col("whole"),
        "before": xxhash64(get(syllables, position - 1)),
        "after": xxhash64(get(syllables, position + 1)),
        "alone": lit(0),
    }
    context_structs = [
        struct(lit(kind).alias("kind"), value.alias("context"))
        for kind, value in contexts.items()
    ]
    return (
        terms_df.withColumns(
            {"syllables": split("folded", " "), "whole": xxhash64("folded")}
        )
        .select("*", posexplode(syllables).alias("place", "syllable"))
        .select("*", inline(array(*context_structs)))
    )


@dataclass(frozen=True)
class AccentModel:
    """Accent restoration model. ``votes`` holds the weight of each spelling per syllable and context."""

    votes: DataFrame

    @classmethod
    def fit(cls, searches_df: DataFrame) -> "AccentModel":
        """Fit the model on the accented values of the ``search_term`` column."""
        term_forms = struct(
            folded("search_term").alias("folded"),
            normalize_text(canonical_tones("search_term")).alias("text"),
        )
        terms_df, _ = _repartition_terms(
            searches_df.filter(is_non_empty("search_term"))
            .groupBy("search_term")
            .agg(count("*").alias("rows"))
            .select("rows", inline(array(term_forms)))
            .withColumn("spellings", split("text", " "))
            .filter(
                (col("text") != col("folded"))
                & (size("spellings") == size(split("folded", " ")))
            )
        )
        # Unseen terms resemble rare ones, so outside the whole-term context each term counts once regardless of frequency.
        frequency = when(col("kind") == "term", col("rows")).otherwise(1)
        context_cols = ["syllable", "kind", "context"]
        by_spelling = _explode_syllable_contexts(terms_df).groupBy(
            *context_cols, col("spellings")[col("place")].alias("spelling")
        )
        weight = create_map(
            *(lit(item) for pair in _CONTEXT_WEIGHTS.items() for item in pair)
        )[col("kind")]
        vote = (
            weight
            * col("uses")
            / (F.sum("uses").over(Window.partitionBy(*context_cols)) + _SMOOTHING)
        )
        return cls(
            by_spelling.agg(F.sum(frequency).alias("uses")).select(
                *context_cols, "spelling", vote.alias("vote")
            )
        )

    def restore(self, terms_df: DataFrame) -> DataFrame:
        """Add a ``restored`` column to distinct ``folded`` terms. Syllables unseen in training stay unaccented."""
        terms_df, num_partitions = _repartition_terms(terms_df)
        # Force a sort-merge join: Spark estimates the votes to be no larger than their source terms and would broadcast them.
        votes_df = null_safe_join(
            _explode_syllable_contexts(terms_df),
            self.votes.hint("merge"),
            ["syllable", "kind", "context"],
            "left",
        )
        votes_df = votes_df.select(
            "term_id",
            "place",
            coalesce("spelling", "syllable").alias("spelling"),
            "vote",
        )
        by_spelling = votes_df.repartition(num_partitions, "term_id").groupBy(
            "term_id", "place", "spelling"
        )
        best_spellings_df = (
            by_spelling.agg(F.sum("vote").alias("votes"))
            .groupBy("term_id", "place")
            .agg(
                F.max(struct(F.round("votes", 9), "spelling"))["spelling"].alias(
                    "spelling"
                )
            )
        )
        ordered_spellings = sort_array(collect_list(struct("place", "spelling")))[
            "spelling"
        ]
        restored_df = best_spellings_df.groupBy("term_id").agg(
            array_join(ordered_spellings, " ").alias("restored")
        )
        return terms_df.join(restored_df, "term_id").drop("term_id")


def accent_restoration_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on searches before ``holdout_start`` and restore accents for each distinct folded term in the holdout."""
    train_df, holdout_df = split_by_day(
        read_table(spark, data_dir, "stored_totals"), holdout_start
    )
    terms_df = (
        holdout_df.select(evaluate_once(folded("search_term")).alias("folded"))
        .filter(is_non_empty("folded"))
        .distinct()
    )
    return AccentModel.fit(train_df).restore(terms_df)
