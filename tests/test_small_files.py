"""Test writes to tables partitioned by a high-cardinality column."""

import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from tallybook.sinks.store import Store, Table
from tests.support import make_df, rows, session_settings

STEM_PARTITIONED_TABLE = Table(
    "rows", "stem string, id bigint, further map<string,variant>", folder_column="stem"
)


def _write(spark, path, records: list[tuple]) -> Store:
    store = Store(spark, str(path))
    df = make_df(spark, "stem string, id bigint", records).repartition(2, "stem")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ), store.transaction() as txn:
        assert txn.append(
            STEM_PARTITIONED_TABLE,
            df.withColumn("further", expr("map('k', id::variant)")),
        ) == len(records)
    return store


def test_partition_values_round_trip_with_one_file_each(spark, tmp_path):
    stems = [
        "007",
        "_a",
        ".b",
        "../c",
        "d=e",
        "50%41",
        "f g+h",
        "i:*?[j]{k}\\",
        "phở\n",
        None,
    ]
    records = [(stem, i) for stem in stems for i in range(3)]
    store = _write(spark, tmp_path / "a store", records)
    assert [file.suffix for file in tmp_path.glob("*/rows/**/*") if file.is_file()] == [
        ".parquet"
    ] * len(stems)
    expected = rows(make_df(spark, "stem string, id bigint", records))
    for written_df in (
        store.read(STEM_PARTITIONED_TABLE),
        spark.read.parquet(*store.snapshot().folders(STEM_PARTITIONED_TABLE)),
    ):
        assert rows(written_df.selectExpr("stem", "bigint(further.k)")) == expected


def test_large_partition_is_split_into_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallybook.sinks.small_files._ROW_GROUP_BYTES", 1)
    records = [("a", i) for i in range(10)]
    assert (
        rows(
            _write(spark, tmp_path, records).read(STEM_PARTITIONED_TABLE), "stem", "id"
        )
        == records
    )
    assert [
        pq.read_metadata(file).num_row_groups for file in tmp_path.rglob("*.parquet")
    ] == [3]


def test_wide_rows_are_written_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallybook.sinks.small_files._ROW_GROUP_BYTES", 1)
    wide_df = spark.range(200, numPartitions=1).selectExpr(
        "'a' AS stem", "lpad(id, 100000, 'x') AS note"
    )
    with Store(spark, str(tmp_path)).transaction() as txn:
        assert (
            txn.append(
                Table("rows", "stem string, note string", folder_column="stem"), wide_df
            )
            == 200
        )
    [metadata] = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)) < 50
    )
