"""Exact deduplication that avoids shuffling the duplicates of the most frequent texts.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and selects the row to
keep for each. These winners are broadcast so that each task resolves their duplicates locally. Every other digest
has at most ``rows / (counters + 1)`` rows and goes through a regular shuffle.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The text with the most
characters is kept, with ties broken by the smallest ``doc_id``, nulls last. Identical rows are reduced to one.
Texts of any length are compared in full, extra columns may have any names, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    length,
    lit,
    lower,
    replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from tallybook.llm.frames import unique_column_name, text_or_empty
from tallybook.operators.ranking import top_per_group
from tallybook.scratch import write_table

MAX_COUNTERS = 8192
_WHITESPACE = " \t\n\v\f\r"


def label_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row. Other columns are ignored."""
    fingerprints_df = _compute_fingerprints(docs)
    joined_df = fingerprints_df.join(
        broadcast(find_frequent_digests(fingerprints_df, counters)), "digest", "left"
    )
    is_known_duplicate = coalesce(col("claim") > col("winner"), lit(False))
    known_duplicates_df = joined_df.filter(is_known_duplicate).withColumn(
        "kept", lit(False)
    )

    priority_window = Window.partitionBy("digest").orderBy("claim")
    group_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = joined_df.filter(~is_known_duplicate).withColumns(
        {
            "winner": first("claim").over(group_window),
            "copies": coalesce("copies", count("*").over(group_window)),
            "kept": row_number().over(priority_window) == 1,
        }
    )
    return known_duplicates_df.unionByName(ranked_df).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    digest_col, priority_col, winner_col, rank_col = (
        unique_column_name(docs, name)
        for name in ("digest", "claim", "winner", "place")
    )
    winners_df = (
        find_frequent_digests(_compute_fingerprints(docs), counters)
        .select("digest", "winner")
        .toDF(digest_col, winner_col)
    )
    joined_df = docs.withColumns(
        {digest_col: _text_digest(), priority_col: _dedup_priority()}
    ).join(broadcast(winners_df), digest_col, "left")
    candidates_df = joined_df.filter(
        col(winner_col).isNull() | (col(priority_col) == col(winner_col))
    )
    return top_per_group(candidates_df, [digest_col], [priority_col], 1, rank_col).drop(
        digest_col, priority_col, winner_col, rank_col
    )


def find_frequent_digests(fingerprints_df: DataFrame, counters: int) -> DataFrame:
    """Return ``(digest, winner, copies)`` for each duplicated digest with over ``1 / (counters + 1)`` of the rows.

    The result has at most ``counters`` rows. Summing the per-task summaries and keeping the largest counters follows
    the merge in Agarwal et al., "Mergeable Summaries" (2012), which guarantees that no such digest is missed.
    """
    summaries_df = fingerprints_df.select("digest").mapInArrow(
        partial(_misra_gries, counters), "digest binary, weight bigint"
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates_df = (
        merged_df.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    counts_df = (
        fingerprints_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("copies"))
    )
    return write_table(
        counts_df.filter(
            col("copies") > max(1, fingerprints_df.count() // (counters + 1))
        )
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    return write_table(
        docs.select(_text_digest().alias("digest"), _dedup_priority().alias("claim"))
    )


def _text_digest() -> Column:
    normalised_text = reduce(
        lambda text, char: replace(text, lit(char)), _WHITESPACE, text_or_empty()
    )
    return unhex(sha2(normalised_text, 256))


def _dedup_priority() -> Column:
    """Return the sort key for ranking duplicates. The row with the smallest key is kept."""
    negative_length = -length(text_or_empty())
    return struct(
        negative_length.alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
    )


def _misra_gries(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's Misra-Gries summary, decrementing counts after each batch so at most ``counters`` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        combined = pa.concat_tables([summary, incoming])
        aggregated = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = aggregated["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table(
            [aggregated["digest"], weights], schema=summary.schema
        ).filter(weights > 0)
    yield from summary.to_batches()
