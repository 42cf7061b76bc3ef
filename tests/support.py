"""Helpers for building small inputs and comparing results."""

import gzip
import io
import json
import math
import os
import time
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.schema import INPUT_TABLES
from tallybook.sql import render_sql

LOCAL_TZ = timezone(timedelta(hours=7))
BASE_TIME = datetime(2025, 3, 10, 8, tzinfo=LOCAL_TZ)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def local_midnight(day: int, month: int = 3) -> datetime:
    """Return local midnight on the given day in 2025."""
    return datetime(2025, month, day, tzinfo=LOCAL_TZ)


def format_log_time(offset_seconds: int) -> str:
    """Format ``BASE_TIME`` plus ``offset_seconds`` as a log timestamp."""
    return (BASE_TIME + timedelta(seconds=offset_seconds)).strftime(
        "%Y-%m-%d %H:%M:%S %z"
    )


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table for a DDL schema or an input table name. Columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_record_defaults(records: Iterable[dict]) -> list[dict]:
    """Add a default ``record_id`` and ``received_at`` to extracted records that lack them."""
    return [
        {"record_id": record_id, "received_at": BASE_TIME, **record}
        for record_id, record in enumerate(records, 1)
    ]


def to_log_line(value: str | dict) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def make_log_lines_df(spark: SparkSession, *values: str | dict) -> DataFrame:
    return make_df(
        spark,
        "log_lines",
        [
            ("a.json.gz", line_no, to_log_line(value))
            for line_no, value in enumerate(values, 1)
        ],
    )


def write_log(folder: Path, name: str, *values: str | dict) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        gzip.compress("".join(f"{to_log_line(value)}\n" for value in values).encode())
    )


def decode_gzip_json(content: bytes) -> list | None:
    """Decode all JSON values in a gzip file in memory. Return ``None`` if the file is corrupt."""
    try:
        text, values = gzip.decompress(content).decode(), []
        while text := text.lstrip(" \t\r\n"):
            value, end = json.JSONDecoder().raw_decode(text)
            text, values = text[end:], [*values, value]
        return values
    except (OSError, EOFError, ValueError, zlib.error):
        return None


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet and return the path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, regardless of the session and system time zones."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _nulls_first_key(value) -> tuple:
    if isinstance(value, (dict, list, tuple)):
        return 1, tuple(
            map(_nulls_first_key, value.values() if isinstance(value, dict) else value)
        )
    return (0, 0) if value is None else (1, value)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in collect_dicts(result)),
        key=_nulls_first_key,
    )


def evaluate_column_function(
    spark: SparkSession, func: Callable, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result for _, result in rows(df.select("place", func("value").alias("result")))
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is filled on exit with metrics for each stage run in the block, including streaming stages."""
    sc, stages = spark.sparkContext, []

    def run_marker_stage() -> int:
        sc.addJobTag(tag := uuid.uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.removeJobTag(tag)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        [job_id] = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
        return sc.statusTracker().getJobInfo(job_id).stageIds[0]

    start_stage_id = run_marker_stage()
    yield stages
    stage_ids = filter(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, run_marker_stage())
    )
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 60) -> bool:
    """Poll a condition set by another thread and return whether it was met before the timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not (is_met := condition()) and time.monotonic() < deadline:
        time.sleep(0.1)
    return is_met


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    assert_same_table(
        job(spark, data_dir).toArrow(), run_sql(render_sql(job), data_dir)
    )
