"""Split documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes and rows below a set of candidate key boundaries, scanning a table of keys and
sizes only. Splitters that are still outside the tolerance are refined with finer probes in the next pass. The
documents themselves are shuffled once, after all splitters are known.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import ceil
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    substring,
    when,
    xxhash64,
)

from tallybook.llm.frames import unique_column_name, text_or_empty
from tallybook.scratch import write_table

_PROBES_PER_PASS = 1 << 16
# Splitters within a shard only balance the tasks, so they may be off by this fraction of a task's size.
_TASK_TOLERANCE = 0.25
_MAX_KEY_SENTINEL = "G"


@dataclass(frozen=True, order=True)
class _HistogramBin:
    """Key range, byte size and row count of the rows between two adjacent probes."""

    least: str
    greatest: str
    size: int
    rows: int


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous ``slot`` within it, both ordered by a string or binary key.

    Each boundary deviates from its ideal position by at most ``tolerance`` of a shard, or by half the bytes of the
    rows sharing one key, whichever is larger. A shard larger than ``task_bytes`` (default: the session's file split
    size) is sorted by several tasks, whose slot offsets come from the histogram.

    The default key is a hash of the text followed by ``doc_id``. It shuffles the corpus and keeps identical texts
    adjacent; a boundary separates them only if the tolerance requires it. Null keys and ids sort first, duplicate
    rows each get a slot, shards may be empty, and existing ``shard`` or ``slot`` columns are overwritten. Texts are
    never split or truncated, and empty input produces empty output.
    """
    sort_key_col = unique_column_name(docs, "order")
    partition_col = unique_column_name(docs, "task")
    keyed_df = docs.withColumn(
        sort_key_col, _shuffle_key() if key is None else coalesce(F.hex(key), lit(""))
    )
    sizes_df = write_table(
        keyed_df.select(col(sort_key_col).alias("key"), document_size().alias("size"))
    )

    bins = _build_histogram(sizes_df, [""])
    shard_bytes = sum(bin_.size for bin_ in bins) / shards
    task_bytes = (
        task_bytes
        or docs.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    tasks_per_shard = max(1, ceil(shard_bytes / task_bytes))
    targets = [
        (
            i * shard_bytes / tasks_per_shard,
            shard_bytes
            * (_TASK_TOLERANCE / tasks_per_shard if i % tasks_per_shard else tolerance),
        )
        for i in range(1, shards * tasks_per_shard)
    ]
    splitters, row_offsets = zip(("", 0), *_find_splitters(sizes_df, bins, targets))
    slot_offsets = [
        offset - row_offsets[i - i % tasks_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    shuffled_df = keyed_df.withColumn(
        partition_col, _binary_search_splitters(splitters, col(sort_key_col))
    ).repartitionById(len(splitters), partition_col)
    row_index = (
        row_number().over(
            Window.partitionBy(partition_col).orderBy(sort_key_col, "doc_id")
        )
        - 1
    )
    slot = (
        _array_literal(slot_offsets).cast("array<bigint>")[col(partition_col)]
        + row_index
    )
    return shuffled_df.withColumns(
        {"shard": (col(partition_col) / tasks_per_shard).cast("int"), "slot": slot}
    ).drop(sort_key_col, partition_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _shuffle_key() -> Column:
    def to_padded_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    return concat_ws(
        "", to_padded_hex(xxhash64(text_or_empty())), to_padded_hex(col("doc_id"))
    )


def _build_histogram(
    sizes_df: DataFrame, prefixes: Sequence[str]
) -> list[_HistogramBin]:
    """Bin the keys that start with one of ``prefixes`` by their next one to three hex digits."""
    num_digits = max(
        (n for n in (2, 3) if len(prefixes) * 16**n <= _PROBES_PER_PASS), default=1
    )
    probes = [
        when(
            substring("key", 1, length).isin(*prefix_group),
            substring("key", 1, length + num_digits),
        )
        for length, prefix_group in groupby(sorted(prefixes, key=len), len)
    ]
    probed_df = sizes_df.withColumn("probe", coalesce(*probes)).filter(
        col("probe").isNotNull()
    )
    bins_df = (
        probed_df.groupBy("probe")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
        .drop("probe")
    )
    return sorted(_HistogramBin(*row) for row in bins_df.collect())


def _find_splitters(
    sizes_df: DataFrame, bins: list[_HistogramBin], targets: list[tuple[float, float]]
) -> list[tuple[str, int]]:
    """Return the key and row offset of the boundary nearest to each ``(byte offset, max error)`` target."""
    while True:
        byte_offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
        boundaries, bins_to_refine = [], set()
        for target, max_error in targets:
            bin_idx = bisect_right(byte_offsets, target) - 1
            error, nearest = min(
                (abs(byte_offsets[i] - target), i)
                for i in (bin_idx, bin_idx + 1)
                if i < len(byte_offsets)
            )
            boundaries.append(nearest)
            if error > max_error and bins[bin_idx].least != bins[bin_idx].greatest:
                bins_to_refine.add(bins[bin_idx])
        if not bins_to_refine:
            keys = [*(bin_.least for bin_ in bins), _MAX_KEY_SENTINEL]
            row_offsets = list(accumulate((bin_.rows for bin_ in bins), initial=0))
            return [(keys[i], row_offsets[i]) for i in boundaries]
        refined_bins = _build_histogram(
            sizes_df,
            [commonprefix([bin_.least, bin_.greatest]) for bin_ in bins_to_refine],
        )
        bins = sorted(
            [*(bin_ for bin_ in bins if bin_ not in bins_to_refine), *refined_bins]
        )


def _array_literal(values: Sequence) -> Column:
    return split(lit(",".join(map(str, values))), ",")


def _binary_search_splitters(splitters: Sequence[str], key: Column) -> Column:
    """Return the index of the last splitter <= ``key``. Splitters must be sorted, with the first <= every key."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_array_literal(splitters), index + step) <= key, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))]),
        lit(0),
        advance,
    )
