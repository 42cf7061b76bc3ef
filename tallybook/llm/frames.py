"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.llm.words import iter_chunks

RecordBatches = Iterator[pa.RecordBatch]

_ROWS_PER_STRATUM = 50


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a compact, non-null document key. The text hash distinguishes rows with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64(text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, because Spark's Arrow functions parse a dot in a name as nested field access."""
    return df.toDF(*(f"column{position}" for position in range(len(df.columns))))


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: bool = False,
) -> DataFrame:
    """Apply ``func`` to ``column`` in chunks of a few megabytes, adding the columns of the schema ``result_ddl``.

    Existing columns with the same names are replaced. The input column is dropped unless ``keep`` is true.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*result_schema.names)
    passthrough_fields = {
        position: field
        for position, field in enumerate(df.schema)
        if keep or field.name != column
    }
    renamed_df = rename_columns_by_position(df)
    input_col = renamed_df.columns[df.columns.index(column)]

    def map_batches(batches: RecordBatches) -> RecordBatches:
        for chunk in iter_chunks(batches, input_col):
            columns = {
                field.name: chunk[position]
                for position, field in passthrough_fields.items()
            }
            yield pa.record_batch(
                columns
                | dict(zip(result_schema.names, func(chunk[input_col]), strict=True))
            )

    return renamed_df.mapInArrow(
        map_batches, StructType([*passthrough_fields.values(), *result_schema])
    )


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *inputs
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*inputs)`` once per Python worker.

    The inputs are broadcast, so they must be plain values of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_create


def sample_per_class(examples: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per non-null label by hashing ``doc_id``. Small classes are kept in full.

    Large classes are downsampled during the scan, so little more than the sample is shuffled. The limit is then
    enforced across many small strata, so no single task processes an entire class.
    """
    class_sizes_df = (
        examples.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias("class_size"))
    )
    uniform_hash = pmod(xxhash64("doc_id", label_col), lit(1 << 52)) / (1 << 52)
    rate_entries = [
        lit(value)
        for label, size in class_sizes_df.collect()
        for value in (label, limit / size)
    ]
    if not rate_entries:
        return examples.limit(0)
    sample_rate = create_map(*rate_entries)[col(label_col)]
    sampled_df = examples.filter(uniform_hash < sample_rate)
    num_strata = max(1, limit // _ROWS_PER_STRATUM)
    rank = row_number().over(
        Window.partitionBy(label_col, pmod(F.hash("doc_id"), lit(num_strata))).orderBy(
            uniform_hash
        )
    )
    return (
        sampled_df.withColumn(
            "drawn", (rank <= limit // num_strata) | (sample_rate >= 1)
        )
        .filter("drawn")
        .drop("drawn")
    )
