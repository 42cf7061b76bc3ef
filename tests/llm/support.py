"""Helpers for building small test corpora."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, data_folder, make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

LONG_TEXT = " ".join(f"word{n % 977}" for n in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 !?",
    "A\x0bB\xa0c É  phở 🍜\r\n\x00",
    "x" * 20_000,
    LONG_TEXT,
    "twice",
    "twice",
]
# Includes null IDs and one fully duplicated row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "nameless"),
    (None, "twice"),
    (50, "same row"),
    (50, "same row"),
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "digest claim winner place name fingerprint group root order task key size count word words row rare found term "
    "confirmed identified original features kind mask block batch drawn"
).split() + ["a.b"]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def read_sample_rows(table: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
