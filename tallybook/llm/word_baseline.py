"""A smoothed word-level unigram model, used as a baseline for a neural language model's scores.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-sequence (EOS) token.
Null texts are treated as empty, and duplicate rows count each time. Texts are never truncated, empty input produces
empty output, and other columns pass through unless their names collide with an output column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tallybook.llm.frames import map_column, unique_column_name
from tallybook.llm.words import (
    to_list_array,
    iter_chunks,
    sizes_to_offsets,
    split_words,
    segment_sum,
)
from tallybook.scratch import write_table

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the EOS token.
_EOS_TOKEN = ""
_MAX_COMMON_WORD_BYTES = 48
_CHUNKS_PER_COUNT = 8


@dataclass(frozen=True)
class WordCounts:
    table: DataFrame  # (word, count) for every token
    common: pa.Table  # (word, count) for a bounded number of the most frequent tokens
    tokens: int
    distinct: int


def count_words(docs: DataFrame, max_common: int = 1 << 19) -> WordCounts:
    """Compute exact token counts for the corpus. At most ``max_common`` short words are collected to the driver."""
    partial_counts_df = docs.select("text").mapInArrow(
        _count_partition_words, "word string, count bigint"
    )
    counts_df = write_table(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    by_magnitude = counts_df.groupBy(floor(4 * log2("count")).alias("magnitude"))
    bins = by_magnitude.agg(
        F.min("count").alias("least"),
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    bins = sorted(bins.collect(), reverse=True)
    cumulative_words = accumulate(bin_.words for bin_ in bins)
    thresholds = [
        bin_.least
        for bin_, num_words in zip(bins, cumulative_words)
        if num_words <= max_common
    ]
    is_frequent = col("count") >= min(thresholds) if thresholds else lit(False)
    common_counts = (
        counts_df.filter(is_frequent & (octet_length("word") <= _MAX_COMMON_WORD_BYTES))
        .toArrow()
        .combine_chunks()
    )
    return WordCounts(
        counts_df,
        common_counts,
        sum(bin_.tokens for bin_ in bins),
        sum(bin_.words for bin_ in bins),
    )


def score(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).

    Common words are looked up in a broadcast table during the scan. Only rare words are joined, which avoids hot keys.
    """
    row_id_col, rare_col, rare_stats_col = (
        unique_column_name(docs, name) for name in ("row", "rare", "found")
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(counts.common)
    schema = (
        f"n_tokens bigint, n_known bigint, base_score double, {rare_col} array<string>"
    )
    partial_df = map_column(
        docs,
        "text",
        lambda texts: _score_common_words(texts, common_broadcast.value),
        schema,
    )
    partial_df = write_table(
        partial_df.withColumn(row_id_col, monotonically_increasing_id())
    )

    gain = F.log10(1 + col("count") / SMOOTHING)
    rare_counts_df = partial_df.select(
        row_id_col, explode(rare_col).alias("word")
    ).join(counts.table, "word")
    rare_stats_df = rare_counts_df.groupBy(row_id_col).agg(
        struct(count("*").alias("known"), F.sum(gain).alias("gain")).alias(
            rare_stats_col
        )
    )
    oov_log_prob = log10(
        SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct + 1))
    )
    final_columns = {
        "n_known": col("n_known") + coalesce(f"{rare_stats_col}.known", lit(0)),
        "base_score": col("base_score")
        + coalesce(f"{rare_stats_col}.gain", lit(0.0))
        + col("n_tokens") * oov_log_prob,
    }
    return (
        partial_df.drop(rare_col)
        .join(rare_stats_df, row_id_col, "left")
        .withColumns(final_columns)
        .drop(row_id_col, rare_stats_col)
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunks in batched(iter_chunks(batches), _CHUNKS_PER_COUNT):
        words = [split_words(pc.ascii_lower(chunk["text"])).values for chunk in chunks]
        eos_tokens = pa.repeat(_EOS_TOKEN, sum(map(len, chunks)))
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array([*words, eos_tokens])).flatten(),
            ["word", "count"],
        )


def _score_common_words(texts: pa.Array, common_counts: pa.Table) -> tuple:
    """Return each text's token count, common-token count, gain and remaining (rare) tokens.

    The gain is the log10 probability of the common tokens relative to out-of-vocabulary tokens.
    """
    words = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words.values, pa.array([_EOS_TOKEN])])
    token_idx = np.insert(
        np.arange(len(words.values)), words.offsets.to_numpy()[1:], len(words.values)
    )
    offsets = words.offsets.to_numpy() + np.arange(len(words) + 1)

    counts = (
        common_counts["count"]
        .take(pc.index_in(tokens, common_counts["word"]))
        .fill_null(0)
        .to_numpy()[token_idx]
    )
    rare_offsets = sizes_to_offsets(counts == 0)[offsets]
    gain = segment_sum(offsets, np.log10(1 + counts / SMOOTHING))
    rare_tokens = to_list_array(rare_offsets, tokens.take(token_idx[counts == 0]))
    return np.diff(offsets), np.diff(offsets - rare_offsets), gain, rare_tokens
