"""Ranking helpers that avoid shuffling an entire group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tallybook.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the window group limit before the shuffle, so a skewed group
    shuffles only ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def add_global_row_number(df: DataFrame, sort_key: str, rank_col: str) -> DataFrame:
    """Add a 1-based global row number, ordered by a unique ``sort_key``.

    Each range partition is sorted and numbered independently, then offset by the sizes of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(sort_key).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = expr(f"array({','.join(f'{value}L' for value in offsets)})")[partition_id]
    return sorted_df.withColumn(rank_col, offset + col(rank_col) % (1 << _ROW_BITS))
