"""Set similarity search that finds a match for each set without an all-pairs comparison.

MinHash LSH assigns sets to buckets. Each bucket is sorted, each set is paired with its next few neighbours, and the
candidate pairs are verified against the full sets. This work is linear regardless of bucket size. Two measures keep
frequent items from causing missed matches in large buckets: identical sets are paired and deduplicated up front, and
buckets are sorted by one of each set's rarer items, so that sets which share it are adjacent.

Sets that remain unmatched go through an exact prefix filter, which always finds a match if one exists. The filter
can produce many candidates, so a small bitmap sketch of each set prunes most of them in the task that generates them.
Pairs are verified in tiles, each of which receives a set only once, however many of its pairs reference that set.
"""

import math
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.basics import wide_hash_columns
from tallybook.operators.joins import null_safe_join
from tallybook.operators.ranking import add_global_row_number
from tallybook.scratch import materialize, write_table

# Two sets with a Jaccard similarity of 0.5 collide in at least one band with a probability of 95%.
MIN_SIMILARITY = 0.5
_BANDS, _HASHES_PER_BAND = 48, 4
_NEIGHBOURS = 4
_SETS_PER_BLOCK = 256
_SKETCH_WORDS = 8
_ITEMS_PER_TILE = 2_000_000
_PAIRS_PER_TILE = 250_000
_LOOKUPS_AT_ONCE = 500_000


def find_similar_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return one ``(name, other, similarity)`` match per set, where one with Jaccard similarity >= 0.5 exists.

    ``members`` must hold distinct ``(name, item)`` rows. Sets smaller than ``min_size`` are ignored.
    """
    members = write_table(members.hint("rebalance", "name"))
    matches, unique_sets = _pair_equal_sets(members, min_size)
    bucketed = write_table(
        _compute_minhash_buckets(members.join(unique_sets, "name", "left_semi"))
    )
    shared_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    lsh_pairs = _verify_candidate_pairs(
        _neighbours(null_safe_join(bucketed, shared_buckets, ["bucket"], "left_semi")),
        members,
    )
    matches = write_table(
        matches.union(
            lsh_pairs.selectExpr("stack(2, name, other, other, name)", "similarity")
        )
    )
    prefixes = write_table(
        _build_prefix_index(members.join(unique_sets, "name", "left_semi"))
    )
    unmatched = prefixes.join(matches, "name", "left_anti")
    matches = matches.union(
        _verify_candidate_pairs(_generate_candidate_pairs(unmatched, prefixes), members)
    )
    best_matches = matches.groupBy("name").agg(
        F.max(struct("similarity", "other")).alias("best")
    )
    return best_matches.select("name", "best.other", "best.similarity")


def _pair_equal_sets(members: DataFrame, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Pair and deduplicate identical sets of at least ``min_size`` items.

    Returns a match for each set that has a duplicate, and one representative ``name`` per distinct set.
    """
    content_hash = struct(*(bit_xor(half) for half in wide_hash_columns("item"))).alias(
        "content"
    )
    sets = (
        members.groupBy("name")
        .agg(count("*").alias("size"), content_hash)
        .filter(col("size") >= min_size)
    )
    content_groups = sets.groupBy("content").agg(
        F.min("name").alias("first"), F.max("name").alias("last")
    )
    sets = materialize(null_safe_join(sets, content_groups, ["content"]))
    is_first = col("name") == col("first")
    duplicate_pairs = sets.filter(col("first") != col("last")).select(
        "name",
        when(is_first, col("last")).otherwise(col("first")).alias("other"),
        lit(1.0).alias("similarity"),
    )
    return duplicate_pairs, sets.filter(is_first).select("name")


def _compute_minhash_buckets(members: DataFrame) -> DataFrame:
    """Return ``(name, size, bucket, rare)`` per set and band, skipping bands whose hashes all come from one item.

    The high 32 bits of each hash permute the items, and the low 32 bits identify the minimum item. ``rare`` is a sort
    key representing an item shared with another set, sampled with a strong bias towards low-frequency items.
    """
    low_mask = (1 << 32) - 1
    minhashes = [
        f"min(xxhash64(item, {seed}) << 32 | item & {low_mask})"
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = ", ".join(
        f"struct(array({', '.join(band)}) AS band, min(abs(double(xxhash64(item, {~band_idx}))) * commonness) AS rare)"
        for band_idx, band in enumerate(batched(minhashes, _HASHES_PER_BAND))
    )
    signatures = (
        null_safe_join(members, members.groupBy("item").count(), ["item"])
        .withColumns(
            {
                "item": xxhash64("item"),
                "commonness": when(col("count") > 1, col("count") ** 2),
            }
        )
        .groupBy("name")
        .agg(count("*").alias("size"), expr(f"array({bands})").alias("bands"))
    )
    band = col("band")
    items_differ = (
        greatest(
            *(
                band[0].bitwiseXOR(band[i]).bitwiseAND(low_mask)
                for i in range(_HASHES_PER_BAND)
            )
        )
        > 0
    )
    multi_item_bands = signatures.select("name", "size", inline_outer("bands")).filter(
        items_differ
    )
    return multi_item_bands.select(
        "name", "size", xxhash64(band).alias("bucket"), "rare"
    )


def _neighbours(bucketed: DataFrame) -> DataFrame:
    """Pair each set with the next ``_NEIGHBOURS`` sets in its sorted bucket. Large buckets span multiple tasks."""
    sort_key = struct("bucket", "rare", xxhash64("name", "bucket"))
    ranked = add_global_row_number(
        bucketed.withColumn("order", sort_key), "order", "place"
    )
    next_positions = explode(sequence(col("place") + 1, col("place") + _NEIGHBOURS))
    candidates = ranked.selectExpr(
        "bucket", "place", "name AS other", "size AS other_size"
    )
    return ranked.withColumn("place", next_positions).join(
        candidates, ["bucket", "place"]
    )


def _build_prefix_index(members: DataFrame) -> DataFrame:
    """Return ``(name, size, sketch, item, rest)`` for each item that could be the rarest shared by two similar sets.

    ``rest`` counts the item and the set's more frequent items, so it is an upper bound on such a pair's overlap. Each
    item flips one bit of ``sketch``, so the Hamming distance between two sketches is a lower bound on the size of the
    sets' symmetric difference.
    """
    set_window = Window.partitionBy("name")
    bit_masks = [
        expr(
            f"if(pmod(hash(item) >> 6, {_SKETCH_WORDS}) = {word}, 1L << (hash(item) & 63), 0L)"
        )
        for word in range(_SKETCH_WORDS)
    ]
    ranked = null_safe_join(members, members.groupBy("item").count(), ["item"]).select(
        "*",
        count("*").over(set_window).alias("size"),
        array(*(bit_xor(mask).over(set_window) for mask in bit_masks)).alias("sketch"),
        row_number().over(set_window.orderBy(desc("count"), "item")).alias("rest"),
    )
    return ranked.filter(
        (col("count") > 1) & (col("rest") >= MIN_SIMILARITY * col("size"))
    ).drop("count")


def _generate_candidate_pairs(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join the prefixes in ``probes`` to those of every other set that could meet the similarity threshold.

    To handle skew, each item's sets are salted into blocks on both sides, and each block pair is a separate join key.
    """
    keys = ["item", "seeker_is_smaller"]

    def assign_size_roles(sets: DataFrame, is_probe: bool) -> DataFrame:
        # The smaller set of a pair must share more of its items, which prunes large groups that only partly overlap.
        as_smaller = sets.filter(
            (1 + MIN_SIMILARITY) * col("rest") >= 2 * MIN_SIMILARITY * col("size")
        )
        return as_smaller.withColumn(keys[1], lit(is_probe)).union(
            sets.withColumn(keys[1], lit(not is_probe))
        )

    def add_salt(sets: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = null_safe_join(sets, block_counts, keys).withColumn(
            salt_col, pmod(xxhash64("name"), col(salt_col))
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )

    probes = assign_size_roles(probes, True)
    candidates = assign_size_roles(prefixes, False)
    num_blocks = ceil(count("*") / _SETS_PER_BLOCK)
    probe_blocks = probes.groupBy(keys).agg(num_blocks.alias("across"))
    candidate_blocks = candidates.groupBy(keys).agg(num_blocks.alias("down"))
    block_counts = write_table(probe_blocks.join(candidate_blocks, keys))
    column_mapping = {
        "name": "other",
        "size": "other_size",
        "sketch": "other_sketch",
        "rest": "other_rest",
    }
    candidates = add_salt(candidates, "down", "across").withColumnsRenamed(
        column_mapping
    )
    # Force a sort-merge join: a broadcast join would leave the blocks in the few tasks that read them.
    pairs = add_salt(probes, "across", "down").join(
        candidates.hint("merge"), [*keys, "across", "down"]
    )
    max_overlap = least("rest", "other_rest")
    passes_overlap = max_overlap >= MIN_SIMILARITY * (
        col("size") + col("other_size") - max_overlap
    )
    distance = sum(
        expr(f"bit_count(sketch[{word}] ^ other_sketch[{word}])")
        for word in range(_SKETCH_WORDS)
    )
    passes_sketch = (1 + MIN_SIMILARITY) * distance <= (1 - MIN_SIMILARITY) * (
        col("size") + col("other_size")
    )
    return pairs.filter(passes_overlap & passes_sketch & (col("name") != col("other")))


def _verify_candidate_pairs(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard similarity.

    Sets are hash-partitioned into groups, and each tile holds the pairs between two groups.
    """
    sizes_compatible = least("size", "other_size") >= MIN_SIMILARITY * greatest(
        "size", "other_size"
    )
    pairs = write_table(
        candidates.select("name", "size", "other", "other_size")
        .filter(sizes_compatible)
        .distinct()
    )
    num_tiles = max(
        pairs.count() / _PAIRS_PER_TILE,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    num_groups = math.ceil(
        max(math.sqrt(2 * num_tiles), 2 * members.count() / _ITEMS_PER_TILE)
    )
    group_ids = [pmod(xxhash64(side), lit(num_groups)) for side in ("name", "other")]
    tile = (least(*group_ids) * num_groups + greatest(*group_ids)).alias("tile")

    names_by_tile = pairs.select(
        tile, explode(array("name", "other")).alias("name")
    ).distinct()
    sets = names_by_tile.join(
        members.groupBy("name").agg(collect_list("item").alias("items")), "name"
    )
    schema = pairs.select(
        "name", "other", lit(None).cast("double").alias("similarity")
    ).schema
    return (
        pairs.select("*", tile)
        .groupBy("tile")
        .cogroup(sets.groupBy("tile"))
        .applyInArrow(_verify_tile, schema)
    )


def _verify_tile(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    names = sets["name"].combine_chunks()
    item_lists = sets["items"].combine_chunks()
    items = item_lists.flatten().dictionary_encode()
    # Encode each (set, item) pair as one integer, so that membership can be tested with a binary search.
    num_items = len(items.dictionary)
    member_keys = np.sort(
        item_lists.value_parent_indices().to_numpy() * num_items
        + items.indices.to_numpy()
    )
    sizes = item_lists.value_lengths().to_numpy().astype(np.int64)
    left, right = (
        pc.index_in(pairs[side], names).to_numpy().astype(np.int64)
        for side in ("name", "other")
    )
    smaller, larger = np.where(
        sizes[left] <= sizes[right], (left, right), (right, left)
    )

    overlap = np.zeros(len(pairs))
    end_offsets = sizes.cumsum()
    split_points = (
        np.flatnonzero(np.diff(sizes[smaller].cumsum() // _LOOKUPS_AT_ONCE)) + 1
    )
    for batch in np.split(np.arange(len(pairs)), split_points):
        lengths = sizes[smaller[batch]]
        key_indices = np.arange(lengths.sum()) + np.repeat(
            end_offsets[smaller[batch]] - lengths.cumsum(), lengths
        )
        lookup_keys = member_keys[key_indices] + np.repeat(
            (larger[batch] - smaller[batch]) * num_items, lengths
        )
        is_member = (
            member_keys.take(np.searchsorted(member_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlap[batch] = np.bincount(
            np.repeat(np.arange(len(batch)), lengths), is_member, len(batch)
        )

    similarity = overlap / (
        pairs["size"].to_numpy() + pairs["other_size"].to_numpy() - overlap
    )
    scored = pairs.select(["name", "other"]).append_column(
        "similarity", pa.array(similarity)
    )
    return scored.filter(similarity >= MIN_SIMILARITY)
