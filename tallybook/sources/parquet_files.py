"""Read Parquet files whose schemas differ from file to file, as written by single-node tools.

Spark's reader requires one schema per scan, fails when a column changes type, and skips names that start with ``_`` or
``.``. Tasks therefore read the files with Arrow, and only the distinct fields are collected to the driver.
"""

import json
import logging
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallybook.sources.folders import open_in_task

log = logging.getLogger(__name__)

_BATCH_ROWS = 10_000
_VOID_TYPE_PATTERN = re.compile('("type"|"elementType"|"valueType"):"void"')


def read_with_schema_drift(
    files_df: DataFrame, folder_uri: str
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Return the rows of each ``file_name``, plus a ``(name, column)`` pair per distinct field name and type.

    Files without a Parquet footer are incomplete writes. They are skipped with a warning, or silently if empty.
    """
    files_df = files_df.select("file_name").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    fields_df = files_df.mapInArrow(
        partial(_read_schema_batches, folder_uri), "field string"
    )
    field_counts = dict(fields_df.groupBy("field").count().collect())
    if invalid_file_count := field_counts.pop(None, 0):
        log.warning(
            "Passing over %d files in %s that are no Parquet.",
            invalid_file_count,
            folder_uri,
        )

    fields = {
        field_json: StructField.fromJson(json.loads(field_json))
        for field_json in sorted(field_counts)
    }
    schema = StructType().add("file_name", "string")
    for index, field in enumerate(fields.values()):
        schema.add(f"column{index}", field.dataType)
    rows_df = files_df.mapInArrow(
        partial(_read_row_batches, folder_uri, list(fields), to_arrow_schema(schema)),
        schema,
    )
    return rows_df, [
        (field.name, col(name))
        for field, name in zip(fields.values(), schema.names[1:])
    ]


def _iter_parquet_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pq.ParquetFile | None]]:
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with open_in_task(folder_uri, name) as source:
            if not source.size():
                continue
            try:
                file = pq.ParquetFile(source)
            except pa.ArrowInvalid:
                file = None
            yield name, file


def _get_field_jsons(file: pq.ParquetFile) -> list[str]:
    """Return each column's name and Spark type as JSON. Void (all-null) types default to string."""
    schema = from_arrow_schema(
        file.schema_arrow, prefer_timestamp_ntz=True
    ).toNullable()
    return [_VOID_TYPE_PATTERN.sub(r'\1:"string"', field.json()) for field in schema]


def _read_schema_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, file in _iter_parquet_files(folder_uri, batches):
        yield pa.record_batch(
            {"field": pa.array(_get_field_jsons(file) if file else [None], pa.string())}
        )


def _read_row_batches(
    folder_uri: str,
    fields: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for name, file in _iter_parquet_files(folder_uri, batches):
        for batch in file.iter_batches(_BATCH_ROWS, use_threads=False) if file else ():
            file_columns = dict(zip(_get_field_jsons(file), batch.columns))
            columns = [
                pa.repeat(name, len(batch)),
                *(file_columns.get(field, pa.nulls(len(batch))) for field in fields),
            ]
            yield pa.record_batch(
                [column.cast(dtype) for column, dtype in zip(columns, schema.types)],
                schema=schema,
            )
