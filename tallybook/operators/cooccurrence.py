"""Compute each item's exact top-k co-occurring items (partners) without materializing all pairs.

The counts are a sparse matrix product, computed in tiles. A basket's item list is shuffled once to each tile that
owns one of its items; the tile counts the pairs and emits only its items' top partners. Hot items are salted
across tiles. Three optimizations, valid for any basket size, reduce the work without changing the result:

- identical baskets are deduplicated and counted once, with a weight;
- among items that occur in exactly the same baskets, only the ``k + 1`` lowest IDs are candidate partners;
- a candidate is pruned if its basket count is below a lower bound on the item's k-th highest co-occurrence count.

The last one needs extra shuffles, so it is applied only when the input's baskets are large enough to justify them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallybook.functions.basics import wide_hash_columns
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.ranking import top_per_group
from tallybook.scratch import materialize

TALLIES_PER_TILE = 1_000_000
BASKETS_PER_SHARE = 20_000
ITEMS_PER_SLICE = 50_000
# Counting one pair for a lower bound costs at least as much as counting this many pairs in a tile.
_TALLIES_PER_PAIR = 4


def top_cooccurring_items(members: DataFrame, k: int, min_support: int) -> DataFrame:
    """Return each item's ``k`` most frequent partners, given ``(basket, item)`` rows with bigint items.

    The output has ``item``, ``partner_rank``, ``partner``, ``together`` (the co-occurrence count) and ``jaccard``.
    Ties are broken by lowest partner ID, and duplicate input rows count once.
    """
    members = materialize(_build_weighted_members(materialize(members)))
    item_stats = materialize(_compute_item_stats(members, k, min_support))
    members = materialize(null_safe_join(members, item_stats, ["item"]))

    tiles = _build_tiles(members, k, min_support)
    partial_counts = tiles.groupBy("block", "slice").applyInArrow(
        lambda tile: _count_tile_pairs(tile, k, min_support),
        "item bigint, partner bigint, together bigint",
    )
    counts = partial_counts.groupBy("item", "partner").agg(
        F.sum("together").alias("together")
    )
    frequent_pairs = counts.filter(col("together") >= min_support)
    top_pairs = top_per_group(
        frequent_pairs, ["item"], [desc("together"), "partner"], k, "partner_rank"
    )

    partner_stats = item_stats.selectExpr(
        "item AS partner", "baskets AS partner_baskets"
    )
    union_size = col("baskets") + col("partner_baskets") - col("together")
    return null_safe_join(
        top_pairs.join(item_stats, "item"), partner_stats, ["partner"]
    ).select(
        "item",
        "partner_rank",
        "partner",
        "together",
        (col("together") / union_size).alias("jaccard"),
    )


def _set_digest(element_col: str) -> Column:
    return struct(
        *(bit_xor(hash_col) for hash_col in wide_hash_columns(element_col))
    ).alias("digest")


def _build_weighted_members(members: DataFrame) -> DataFrame:
    """Deduplicate baskets into distinct ``(basket, item, weight)`` rows, where ``weight`` counts identical baskets.

    Baskets get numeric IDs and are shuffled as arrays, so the original key is sent only once. The few that are too
    large for an array stay as rows and get negative IDs.
    """
    sizes = members.groupBy("basket").count()
    oversized = broadcast_if_small(
        sizes.filter(col("count") > ITEMS_PER_SLICE).select("basket")
    )
    large_baskets = _deduplicate_baskets(
        materialize(
            null_safe_join(members, oversized, ["basket"], "left_semi").distinct()
        )
    )
    small_baskets = (
        null_safe_join(members, oversized, ["basket"], "left_anti")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
        .withColumn("basket", monotonically_increasing_id())
        .select("basket", explode("items").alias("item"), "weight")
    )
    return small_baskets.unionByName(
        large_baskets.withColumn("basket", -1 - col("basket"))
    )


def _deduplicate_baskets(members: DataFrame) -> DataFrame:
    """Keep one ``basket`` per item set, with a ``weight`` and a numeric ID that is cheaper to shuffle than its key."""
    digests = members.groupBy("basket").agg(_set_digest("item"))
    weights = digests.groupBy("digest").agg(
        F.min("basket").alias("basket"), count("*").alias("weight")
    )
    basket_ids = materialize(
        weights.select(
            "basket", "weight", monotonically_increasing_id().alias("number")
        )
    )
    return null_safe_join(members, basket_ids, ["basket"]).selectExpr(
        "number AS basket", "item", "weight"
    )


def _compute_item_stats(members: DataFrame, k: int, min_support: int) -> DataFrame:
    """For each item meeting ``min_support``, return its ``baskets`` count and whether it is an ``eligible`` partner."""
    items = members.groupBy("item").agg(
        F.sum("weight").alias("baskets"), _set_digest("basket")
    )
    items = items.filter(col("baskets") >= min_support)
    candidates = top_per_group(items, ["digest"], ["item"], k + 1, "place").select(
        "item", "place"
    )
    return items.join(candidates, "item", "left").select(
        "item", "baskets", col("place").isNotNull().alias("eligible")
    )


def _compute_count_lower_bounds(members: DataFrame, k: int) -> DataFrame:
    """Return a lower bound (``floor``) on each item's k-th highest count, using each basket's most frequent items."""
    top_items = top_per_group(
        members, ["basket"], [desc("baskets"), "item"], k + 1, "place"
    )
    pairs = null_safe_join(
        members, top_items.selectExpr("basket", "item AS partner"), ["basket"]
    ).filter("item <> partner")
    counts = pairs.groupBy("item", "partner").agg(F.sum("weight").alias("floor"))
    top_pairs = top_per_group(counts, ["item"], [desc("floor")], k, "place")
    return top_pairs.filter(col("place") == k).select("item", "floor")


def _build_tiles(members: DataFrame, k: int, min_support: int) -> DataFrame:
    """Return one row per basket and ``(block, slice)`` tile, with its ``owned`` items and candidate ``partners``."""
    sizes = members.groupBy("basket").agg(
        count("*").alias("size"), count_if("eligible").alias("listed")
    )
    pair_count = col("size") * col("listed").cast("double")
    stats = sizes.agg(
        F.sum(pair_count), F.sum("size"), F.max("size"), F.max("listed")
    ).first()
    total_pairs, total_rows, max_basket_size, max_candidates = (
        value or 0 for value in stats
    )
    num_slices = max_candidates // ITEMS_PER_SLICE + 1
    num_blocks = int(total_pairs / num_slices / TALLIES_PER_TILE) + 1

    if total_pairs > _TALLIES_PER_PAIR * (k + 1) * total_rows:
        with_bounds = null_safe_join(
            members, _compute_count_lower_bounds(members, k), ["item"], "left"
        )
    else:
        with_bounds = members.withColumn("floor", lit(min_support).cast("bigint"))
    # If every basket fits in one task, repartition each side once so the aggregation and the join share a shuffle.
    if fits_in_task := max_basket_size <= ITEMS_PER_SLICE:
        with_bounds = with_bounds.repartition("basket")
        members = members.repartition("basket")

    num_salts = ceil(col("baskets") / BASKETS_PER_SHARE)
    block = pmod(xxhash64("item", pmod(xxhash64("basket"), num_salts)), lit(num_blocks))
    owned_items = (
        with_bounds.withColumns(
            {"floor": greatest("floor", lit(min_support)), "shared": num_salts > 1}
        )
        .groupBy("basket", "weight", block.alias("block"))
        .agg(
            collect_list(struct("item", "floor", "shared")).alias("owned"),
            F.min("floor").alias("lowest"),
            F.max("floor").alias("highest"),
        )
    )
    candidates = (
        members.filter("eligible")
        .groupBy("basket", pmod(F.hash("item"), lit(num_slices)).alias("slice"))
        .agg(sort_array(collect_list(struct("baskets", "item"))).alias("partners"))
    )
    joined = (
        owned_items.join(candidates.hint("merge"), "basket")
        if fits_in_task
        else null_safe_join(owned_items, candidates, ["basket"])
    )
    frequent_partners = F.filter(
        "partners", lambda partner: partner["baskets"] >= col("lowest")
    )
    # Tiles only compare basket counts with lower bounds, so send just those below the highest bound (usually none).
    supports = F.filter(
        "partners.baskets", lambda support: support < col("highest")
    ).alias("reach")
    return joined.withColumn("partners", frequent_partners).select(
        "block",
        "slice",
        "weight",
        "owned",
        col("partners.item").alias("partners"),
        supports,
    )


def _flatten_struct_lists(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs, returning each element's parent row index and one array per struct field."""
    lists = lists.combine_chunks()
    fields = {
        field.name: np.asarray(lists.flatten().field(field.name))
        for field in lists.type.value_type
    }
    return lists.value_parent_indices().to_numpy(), fields


def _count_tile_pairs(tile: pa.Table, k: int, min_support: int) -> pa.Table:
    basket, owned = _flatten_struct_lists(tile["owned"])
    list_cols = [tile[name].combine_chunks() for name in ("partners", "reach")]
    partner_basket, support_basket = (
        column.value_parent_indices().to_numpy() for column in list_cols
    )
    partners, supports = (column.flatten().to_numpy() for column in list_cols)
    # Partners are sorted by ascending basket count, so those meeting an item's lower bound form a suffix of the list.
    stride = owned["floor"].max() + 1
    cutoffs = np.searchsorted(
        support_basket * stride + supports, basket * stride + owned["floor"]
    )
    starts = (
        np.searchsorted(partner_basket, basket)
        + cutoffs
        - np.searchsorted(support_basket, basket)
    )
    lengths = np.searchsorted(partner_basket, basket, "right") - starts
    partner_indices = np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )
    pairs = {
        "item": np.repeat(owned["item"], lengths),
        "partner": partners[partner_indices],
        "weight": np.repeat(tile["weight"].to_numpy()[basket], lengths),
    }
    counts = (
        pa.table(pairs)
        .group_by(["item", "partner"], use_threads=False)
        .aggregate([("weight", "sum")])
    )
    item, partner, pair_count = (
        counts[name].to_numpy() for name in ("item", "partner", "weight_sum")
    )

    # Counts for salted items are partial, so emit all of them for the final aggregation.
    is_salted = np.isin(item, owned["item"][owned["shared"]])
    indices = np.flatnonzero(
        (item != partner) & (is_salted | (pair_count >= min_support))
    )
    indices = indices[
        np.lexsort((partner[indices], -pair_count[indices], item[indices]))
    ]
    indices = indices[
        (np.arange(len(indices)) - np.searchsorted(item[indices], item[indices]) < k)
        | is_salted[indices]
    ]
    return pa.table(
        {
            "item": item[indices],
            "partner": partner[indices],
            "together": pair_count[indices],
        }
    )
