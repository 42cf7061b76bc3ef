"""Join helpers for null keys, skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from tallybook.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame expected to be small and add a broadcast hint if its JSON size is within the limit.

    Spark overestimates the size of an aggregate and would shuffle the other side before learning the actual size.
    """
    df, metrics = materialize_with_metrics(
        df, bytes=F.sum(octet_length(to_json(struct("*"))))
    )
    return broadcast(df) if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES else df


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns of ``left_df``.

    Use this instead of a window to join a group's aggregate back to its rows when groups may be skewed. A
    null-safe join never reuses the partitioning of an upstream aggregate. Each side gets its own shuffle,
    which is the only plan shape in which adaptive query execution splits a skewed key across tasks.
    """
    aliases = {key: f"_looked_up_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
