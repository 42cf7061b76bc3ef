"""Read the Parquet input tables from a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftright

from tallybook.schema import INPUT_TABLES

# Adjacent records usually share a rollup key, so repartition in contiguous runs to keep partial aggregation effective.
_RUN_BITS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``log_lines`` table, repartitioning if needed to parallelize line parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "log_lines"),
        "file_name",
        shiftright("line_no", _RUN_BITS),
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``impressions`` table, repartitioning if needed to parallelize timestamp parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "impressions"), shiftright("record_id", _RUN_BITS)
    )


def repartition_small_scan(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, using evenly distributed keys. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *partition_keys)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. Catalyst prunes the joins and unions that use it."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
