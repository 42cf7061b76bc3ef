"""Partitioned Parquet writer for high-cardinality columns where most partitions have few rows.

On a mounted file system, Spark's writer may spawn a process to set permissions on every directory, file and checksum,
and the driver then moves the directories into place one by one. That costs far more than writing a small log's rows.
Instead, tasks write the files in place with Arrow, using the same layout as Spark's writer.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallybook.sources.folders import use_small_arrow_batches

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_ROW_GROUP_BYTES = 32 << 20
# Without buffering, every page and page header of every column is a separate write.
_BUFFER_BYTES = 64 << 10
# Below this row count, setting up dictionary encoding for each column takes longer than writing the rows.
_DICTIONARY_ROWS = 256


def write_partitioned(rows: DataFrame, column: str, folder_uri: str) -> int:
    """Write one file per task and value of the string ``column`` under a new directory, and return the row count.

    A retried task overwrites its own files. A failed job leaves partial output, so its directory must not be read.
    """
    write_fn = partial(_write_task, column, folder_uri, rows.drop(column).schema.json())
    with use_small_arrow_batches(rows.sparkSession):
        return sum(
            result.rows
            for result in rows.sortWithinPartitions(column)
            .mapInArrow(write_fn, "rows bigint")
            .collect()
        )


def _write_task(
    column: str, folder_uri: str, spark_schema: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, root), task_context, row_count = (
        FileSystem.from_uri(folder_uri),
        TaskContext.get(),
        0,
    )
    for partition_dir, runs in groupby(
        _iter_partition_runs(column, batches), itemgetter(0)
    ):
        fs.create_dir(f"{root}/{partition_dir}")
        temp_path = f"{root}/{partition_dir}/_draft-{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            row_count += _write_file(
                stream, _iter_row_groups(run for _, run in runs), spark_schema
            )
        fs.move(
            temp_path,
            f"{root}/{partition_dir}/part-{task_context.partitionId():05d}.parquet",
        )
    yield pa.record_batch({"rows": [row_count]})


def _iter_partition_runs(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the partition directory name and data columns for each run of rows with the same partition value."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data = batch.drop_columns(column)
        for value, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            escaped = _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
            )
            yield f"{column}={escaped}", data[start:end]


def _iter_row_groups(runs: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for run in runs:
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(run)
        buffered_bytes += run.nbytes
    yield pa.Table.from_batches(buffer)


def _write_file(
    stream: pa.NativeFile, row_groups: Iterator[pa.Table], spark_schema: str
) -> int:
    row_group, row_count = next(row_groups), 0
    options = {
        "use_dictionary": len(row_group) >= _DICTIONARY_ROWS,
        "store_schema": False,
        "write_page_checksum": True,
    }
    with pq.ParquetWriter(stream, row_group.schema, **options) as writer:
        writer.add_key_value_metadata({_SPARK_SCHEMA_KEY: spark_schema})
        while row_group is not None:
            writer.write_table(row_group)
            row_count += len(row_group)
            row_group = next(row_groups, None)
    return row_count
