"""SimHash near-duplicate detection using covering locality-sensitive hashing (LSH), which has no false negatives.

Following Pagh's "Locality-sensitive Hashing without False Negatives" (2016), each hash table keys a fingerprint by
the bits of one mask. For any pair within the Hamming radius, some mask excludes all differing bits, so the pair
collides in that table.

Null texts and texts without words have fingerprint 0 and are matched like any other. Only distinct fingerprints are
searched, so duplicate texts and rows add no search cost. Texts are never truncated, and empty input produces empty
output.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit, struct
from xxhash import xxh64_intdigest

from tallybook.llm.frames import row_key, unique_column_name, text_or_empty
from tallybook.operators.graph import connected_components
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.ranking import top_per_group
from tallybook.scratch import write_table

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
BUCKET_SIZE = 1024
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_ENTRIES_PER_TASK = 1 << 22


def label_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row. Other columns are ignored.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of the component's ids are null.
    """
    components_df = _assign_components(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")), radius
    )
    min_ids_df = components_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return null_safe_join(components_df, min_ids_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component, preserving all columns."""
    row_key_col = unique_column_name(docs, "name")
    rank_col = unique_column_name(docs, "place")
    keyed_df = docs.withColumn(row_key_col, row_key())
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        col(row_key_col).alias("name"),
    )
    components_df = _assign_components(
        keyed_df.select(
            sort_key.alias("claim"), fingerprint(shingle_words).alias("fingerprint")
        ),
        radius,
    )
    canonical_keys_df = (
        components_df.groupBy("group")
        .agg(F.min("claim")["name"].alias(row_key_col))
        .select(row_key_col)
    )
    # Duplicate rows are reduced to one per task before the shuffle, and the join reuses that shuffle.
    return (
        top_per_group(keyed_df, [row_key_col], [row_key_col], 1, rank_col)
        .join(canonical_keys_df, row_key_col, "left_semi")
        .drop(row_key_col, rank_col)
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty().cast("binary"))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` bigint masks such that any ``radius`` bits outside ``base_mask`` are unset in one.

    Each bit outside ``base_mask`` is assigned a non-zero binary vector of length ``radius + 1``, and is set in the mask
    of every vector that is not orthogonal to its own. Any ``radius`` vectors share an orthogonal vector. Unit vectors
    are assigned first, so that every mask is a strict superset of ``base_mask``.
    """
    vectors = sorted(
        range(1, 2 << radius),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = list(zip((bit for bit in bits if not bit & base_mask), cycle(vectors)))
    return [
        base_mask
        + sum(
            bit
            for bit, bit_vector in free_bits
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, root)`` edges between distinct ``fingerprint`` values that connect all near-duplicates.

    The edges yield the same connected components as the full set of pairs within ``radius``. Pairwise comparison is
    limited to buckets of at most ``bucket_size`` fingerprints. Fingerprints in an oversized bucket agree on its mask,
    so covering the remaining bits splits the bucket further without missing any pair.
    """
    spark, edge_dfs = fingerprints.sparkSession, []
    pending_df = fingerprints.withColumn(
        "family", lit(build_covering_masks(radius)).cast("array<bigint>")
    )
    while True:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            (pending_df.count() << radius + 1) // _BUCKET_ENTRIES_PER_TASK,
        )
        bucketed_df = (
            pending_df.repartition(num_partitions, "fingerprint")
            .select("fingerprint", explode("family").alias("mask"))
            .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes_df = bucketed_df.groupBy("mask", "key").count()
        hot_keys_df = broadcast_if_small(
            bucket_sizes_df.filter(col("count") > max(bucket_size, 1 << radius)).drop(
                "count"
            )
        )
        small_buckets_df = null_safe_join(
            bucketed_df, hot_keys_df, ["mask", "key"], "left_anti"
        ).repartition("key", "mask")
        sorted_df = small_buckets_df.sortWithinPartitions("key", "mask")
        edge_dfs.append(
            sorted_df.mapInArrow(
                partial(_link_buckets, radius), "node bigint, root bigint"
            )
        )

        masks = [row.mask for row in hot_keys_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, edge_dfs).distinct()
        mask_families = pa.table(
            {
                "mask": masks,
                "family": [build_covering_masks(radius, mask) for mask in masks],
            }
        )
        oversized_df = null_safe_join(
            bucketed_df, hot_keys_df, ["mask", "key"], "left_semi"
        )
        oversized_df = oversized_df.join(
            broadcast_if_small(spark.createDataFrame(mask_families)), "mask"
        )
        pending_df = write_table(oversized_df.select("fingerprint", "family"))


def _assign_components(df: DataFrame, radius: int) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component."""
    df = write_table(df)
    distinct_df = write_table(df.select("fingerprint").distinct())
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    return null_safe_join(df, roots_df, ["fingerprint"], "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, root)`` edges from rows sorted by bucket. Each batch's last bucket carries over to the next."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("fingerprint", "mask", "key")],
            ]
        )
        bucket_ids = np.concatenate(
            [[0], np.cumsum((rows[1:, 1:] != rows[1:, :-1]).any(axis=0))]
        )
        carryover = rows[:, bucket_ids == bucket_ids[-1]]
        roots = _find_component_roots(rows[0].view(np.uint64), bucket_ids, radius)
        is_child = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"node": rows[0, is_child], "root": rows[0, roots[is_child]]}
        )


def _find_component_roots(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest row index in each row's component, using union-find on same-bucket pairs within ``radius``."""
    roots = np.arange(len(fingerprints))
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            root_pairs = roots[[matches, matches + offset]]
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        offset += 1
    return roots
