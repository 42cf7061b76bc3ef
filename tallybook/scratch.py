"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallybook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage. Use for results read multiple times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return them with the named aggregates, computed in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


def write_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives Spark accurate size statistics for planning iterative joins."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``write_table``, but delete the directory on exit. Use for large intermediate results."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "temporary")
    try:
        yield _write_and_read_back(rows, path)
    finally:
        _delete_folder(spark, path)


@contextmanager
def temporary_checkpoint(
    rows: DataFrame, /, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``materialize_with_metrics``, but delete the checkpoint on exit. Use for streaming micro-batches."""
    checkpointed, metrics = materialize_with_metrics(rows, **aggregates)
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed, metrics
    finally:
        _delete_folder(rows.sparkSession, path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
