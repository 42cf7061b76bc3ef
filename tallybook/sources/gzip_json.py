"""Split gzip files into top-level JSON values, regardless of line breaks.

Gzip is not splittable and Spark's readers keep only the first of several values on a line, so each file is
streamed through a task in bounded chunks. The task only finds value boundaries; fields are parsed
downstream with native column expressions.
"""

import gzip
import io
import json
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.sources.folders import open_in_task

UNREADABLE = "unreadable"
VALUES_SCHEMA = "file_name string, value_no bigint, kind string, payload string"
LINES_SCHEMA = "file_name string, payload string"

_Opener = Callable[[], BinaryIO]

_KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_CORRUPT_FILE_ERRORS = (
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
    RecursionError,
)
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_PIECE_CHARACTERS = 1 << 20
# A token truncated by a chunk boundary either fails to parse or ends within this many characters of the boundary.
_TOKEN_MARGIN = 16
_BATCH_ROWS = 10_000
_HELD_VALUES = 100_000


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _iter_json_texts(open_file: _Opener) -> Iterator[str]:
    """Yield the raw text of each top-level value. Raises one of ``_CORRUPT_FILE_ERRORS`` on the first error."""
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    )
    with open_file() as compressed, gzip.open(
        compressed, "rt", encoding="utf-8", newline=""
    ) as stream:
        buffer, at_eof = "", False
        while not at_eof:
            chunk = stream.read(max(_PIECE_CHARACTERS, len(buffer)))
            buffer, at_eof = buffer + chunk, not chunk
            safe_end = len(buffer) if at_eof else len(buffer) - _TOKEN_MARGIN
            start = _WHITESPACE_PATTERN.match(buffer).end()
            while start < safe_end:
                try:
                    end = decoder.raw_decode(buffer, start)[1]
                except json.JSONDecodeError as error:
                    if at_eof or (
                        error.pos < safe_end
                        and not error.msg.startswith("Unterminated string")
                    ):
                        raise
                    break
                if end > safe_end:
                    break
                yield buffer[start:end]
                start = _WHITESPACE_PATTERN.match(buffer, end).end()
            buffer = buffer[start:]


def _read_value_rows(name: str, open_file: _Opener) -> Iterable[tuple]:
    """Validate the whole file, then return one row per value. A file too large to buffer is read twice."""
    try:
        remaining = _iter_json_texts(open_file)
        texts = list(islice(remaining, _HELD_VALUES))
        if deque(remaining, maxlen=1):
            texts = _iter_json_texts(open_file)
    except _CORRUPT_FILE_ERRORS:
        return [(name, 0, UNREADABLE, None)]
    return (
        (name, value_no, _KIND_BY_FIRST_CHAR.get(text[0], "number"), text)
        for value_no, text in enumerate(texts, 1)
    )


def _read_line_rows(name: str, open_file: _Opener) -> Iterable[tuple]:
    with open_file() as compressed, gzip.open(compressed) as stream:
        for line in stream:
            yield name, line.removesuffix(b"\n").decode(errors="replace")


def _decompress_files(
    files_df: DataFrame, read_rows: Callable, schema: str, folder_uri: str | None
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if content.is_valid:
                    yield from read_rows(name, partial(io.BytesIO, content.as_py()))
                else:
                    yield from read_rows(name, partial(open_in_task, folder_uri, name))

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_rows(batches), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return files_df.select("file_name", "content").mapInArrow(
        decompress_partition, schema
    )


def extract_values(files_df: DataFrame, folder_uri: str | None = None) -> DataFrame:
    """Return one row per top-level JSON value in each ``(file_name, content)`` row, numbered from 1 per file.

    A corrupt file produces a single row of kind ``unreadable`` and does not fail the job. A file with
    null content is streamed from ``folder_uri`` instead.
    """
    return _decompress_files(files_df, _read_value_rows, VALUES_SCHEMA, folder_uri)


def extract_lines(files_df: DataFrame, folder_uri: str | None = None) -> DataFrame:
    """Return one row per line of each file. As with Spark's text reader, a corrupt file fails the job."""
    return _decompress_files(files_df, _read_line_rows, LINES_SCHEMA, folder_uri)
