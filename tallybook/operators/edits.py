"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
)

from tallybook.functions.basics import wide_hash_columns

_BLOCK_SIZE = 64


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return ``(node, root)`` edges connecting distinct ``(node, text)`` rows at edit distance 1.

    Each string gets a hashed (prefix, suffix) key for every split position and every single-character deletion.
    Two strings share a key exactly when they differ by one insertion, deletion or substitution at that position.
    A key therefore matches at most one string per character, and each is linked only to the key's minimum node.

    Text outside each 64-position block is hashed once per block, which keeps long strings cheap.
    """
    num_deleted = col("cut")
    start = col("start")
    offset = col("offset")
    last_position = length("text") - num_deleted
    blocks = (
        texts.withColumn("cut", explode(lit([0, 1])))
        .filter(last_position >= 0)
        .withColumn("start", explode(sequence(lit(0), last_position, lit(_BLOCK_SIZE))))
        .select(
            "node",
            "cut",
            *wide_hash_columns(
                left("text", start),
                substr("text", start + _BLOCK_SIZE + num_deleted + 1),
            ),
            substr("text", start + 1, num_deleted + _BLOCK_SIZE).alias("block"),
            sequence(lit(0), least(last_position - start, lit(_BLOCK_SIZE - 1))).alias(
                "offsets"
            ),
        )
    )
    keys = blocks.withColumn("offset", explode("offsets")).select(
        "node",
        *wide_hash_columns(
            "hash0",
            "hash1",
            left("block", offset),
            substr("block", offset + num_deleted + 1),
        ),
    )
    edges = keys.select(
        "node", F.min("node").over(Window.partitionBy("hash0", "hash1")).alias("root")
    )
    return edges.filter(col("node") != col("root"))
