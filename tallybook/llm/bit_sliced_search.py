"""Exact top-k inner product search using a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each block of rows stores one bitmap per bit position per dimension. A query sums these slices with bitmap
arithmetic, 64 rows per machine word, and selects the top rows by scanning the sum from its most significant slice.

Vectors are read from ``vec_id`` and an integer array column ``vector``; shorter vectors are zero-padded.
Duplicate index rows are separate candidates, while duplicate queries are deduplicated. Other columns are ignored,
and an empty index or query table returns no rows.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallybook.operators.ranking import top_per_group
from tallybook.scratch import write_table

_INDEX_SCHEMA = (
    "block int, ids array<bigint>, floors array<bigint>, depth int, slices binary"
)
_QUERY_BATCH_SIZE = 8
_TILES_PER_TASK = 32


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each component x of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = embeddings.filter(col("vec_id").isNotNull() & all_finite)
    vector = transform(components, lambda x: floor(x * scale))
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialise the index, with one row of bit slices per block of about ``block_rows`` vectors."""
    num_blocks = max(1, ceil(vectors.count() / block_rows))
    blocked_df = vectors.select(
        "vec_id", "vector", _block_id(num_blocks).alias("block")
    )
    return write_table(
        blocked_df.groupBy("block").applyInArrow(_bit_slice_block, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` rows, excluding rows with its own id.

    Ties are broken by the smaller id. Each query block is paired with each index block in a tile of bounded size,
    which emits ``k`` candidates per query. Raises an error if scores could overflow a bigint.
    """
    queries = write_table(queries.select("vec_id", "vector").distinct())
    num_batches = max(1, ceil(queries.count() / block_queries))
    query_batches_df = queries.groupBy(_block_id(num_batches).alias("batch")).agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_tasks = max(
        index.sparkSession.sparkContext.defaultParallelism,
        ceil(num_blocks * num_batches / _TILES_PER_TASK),
    )

    def replicate(rows: DataFrame, key_col: str, num_copies: int) -> DataFrame:
        replicated_df = rows.withColumn(
            key_col, explode(sequence(lit(0), lit(num_copies - 1)))
        )
        return replicated_df.repartition(num_tasks, "block", "batch")

    tiles_df = replicate(index, "batch", num_batches).join(
        replicate(query_batches_df, "block", num_blocks).hint("merge"),
        ["block", "batch"],
    )
    candidates_df = tiles_df.mapInArrow(
        partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _to_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    """Sort the rows by id, subtract each dimension's minimum and bit-slice the result."""
    rows = rows.sort_by("vec_id")
    values = _to_matrix(rows["vector"].combine_chunks())
    min_values = values.min(axis=0)
    deltas = (values - min_values).view(np.uint64).T
    bit_depth = max(1, int(deltas.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps(deltas >> bit & 1 == 1) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "floors": [min_values],
            "depth": pa.array([bit_depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids = tile["ids"].values.to_numpy()
        min_values = tile["floors"].values.to_numpy()
        bit_depth = tile["depth"].as_py()
        slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(
            bit_depth, len(min_values), -1
        )
        # Negative weights use a dimension's bitwise complement; an all-zero dimension pads sums with fewer terms.
        operands = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )
        query_ids = tile["queries"].values.field("vec_id").to_numpy()
        weights = _to_matrix(tile["queries"].values.field("vector"), len(min_values))[
            :, : len(min_values)
        ]
        if (
            np.abs(weights.astype(float))
            @ (np.abs(min_values.astype(float)) + 2.0**bit_depth)
        ).max() >= 2.0**63:
            raise OverflowError(
                "The inner products might not fit 64 bits. Quantise with a smaller scale."
            )
        offsets = weights @ min_values + np.minimum(weights, 0).sum(axis=1) * (
            (1 << bit_depth) - 1
        )

        for start in range(0, len(weights), _QUERY_BATCH_SIZE):
            query_range = slice(start, start + _QUERY_BATCH_SIZE)
            sums = _weighted_sums(operands, weights[query_range])
            query_idx, row_idx = _select_top_k_rows(
                sums, _pack_bitmaps(ids != query_ids[query_range, None]), k
            )
            score_bits = (
                sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
                & 1
            ).astype(np.int64)
            scores = (1 << np.arange(len(sums))) @ score_bits + offsets[query_range][
                query_idx
            ]
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_range][query_idx],
                    "vec_id": ids[row_idx],
                    "score": scores,
                }
            )


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum as slices ``[bit, query, word]`` from operands ``[bit, dimension, word]``.

    Uses shift-and-add: each set bit of a weight adds its dimension's slices, shifted by that bit's position.
    """
    bit_depth = len(operands)
    num_dims = weights.shape[1]
    operand_idx = np.arange(num_dims) + num_dims * (weights < 0)
    magnitudes = np.abs(weights)
    terms_by_shift = []
    for shift in range(int(magnitudes.max()).bit_length()):
        is_set = magnitudes >> shift & 1 == 1
        terms_by_shift.append(
            np.sort(np.where(is_set, operand_idx, 2 * num_dims))[
                :, : is_set.sum(axis=1).max()
            ].T
        )

    max_sum = int(magnitudes.sum(axis=1).max()) * ((1 << bit_depth) - 1)
    sums = np.zeros((max_sum.bit_length(), len(weights), operands.shape[2]), np.uint64)
    carries = []
    for bit in range(len(sums)):
        addends = [
            operands[bit - shift][terms]
            for shift, terms in enumerate(terms_by_shift)
            if 0 <= bit - shift < bit_depth
        ]
        sums[bit], carries = _add_bitmaps(
            np.concatenate([sums[bit : bit + 1], *addends, *carries])
        )
    return sums


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps at one bit position with full adders, returning the sum slice and the carries into the next."""
    carries = []
    while len(addends) > 2:
        third = len(addends) // 3
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        addends = addends[2 * third :]
    if len(addends) == 2:
        return addends[0] ^ addends[1], [*carries, addends[:1] & addends[1:]]
    return addends[0], carries


def _select_top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(query, row)`` indices of each query's ``k`` largest sums among its ``candidates``.

    Scanning from the most significant slice, ``confirmed`` accumulates rows known to be in the top k, and ``tied``
    narrows to the rows tied at the cutoff. The first tied rows, which have the smallest ids, fill the remaining slots.
    """
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = confirmed | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    selected = _unpack_bitmaps(confirmed)
    for selected_mask, tied_mask in zip(selected, _unpack_bitmaps(tied)):
        selected_mask[
            np.flatnonzero(tied_mask)[: k - np.count_nonzero(selected_mask)]
        ] = True
    return np.nonzero(selected)
