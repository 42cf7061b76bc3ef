"""Tests for the overhead of processing many small files. The logs and corrupt files are synthetic."""

import random
from unittest.mock import patch

from pyspark.sql.functions import col, spark_partition_id

from tallybook.plans.ingest import roll_up_slots
from tallybook.sinks.store import Store, Table
from tallybook.sources.folders import Folder
from tallybook.sources.landing import LandingFolder, name_table
from tests.support import (
    make_df,
    get_query_plan,
    rows,
    session_settings,
    stages_run,
    write_log,
)


def _write_small_logs(spark, folder, files_per_core: int) -> list[str]:
    names = [
        f"{i}.20250310_0840.json.gz"
        for i in range(files_per_core * spark.sparkContext.defaultParallelism)
    ]
    for name in names:
        write_log(folder, name, {})
    return names


def test_corrupt_file_does_not_cause_shuffle_of_valid_payloads(site):
    rng = random.Random(1)
    write_log(
        site.landing,
        "a.json.gz",
        *({"utm_term": rng.randbytes(500).hex()} for _ in range(500)),
    )
    (site.landing / "damaged.json.gz").write_bytes(b"not gzip")
    with session_settings(
        site.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stages_run(site.spark) as stages:
        report = site.run(free_framing=True)
    assert (report.rows_archived, report.lines_rejected, report.files_unreadable) == (
        500,
        0,
        1,
    )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 100_000


def test_direct_read_of_mounted_logs_matches_file_scan(spark, tmp_path, monkeypatch):
    names = ["a.json.gz", "_b.json.gz", "damaged.json.gz", "empty.json.gz"]
    for name in names[:2]:
        write_log(tmp_path, name, "{} [", "1]")
    (tmp_path / "damaged.json.gz").write_bytes(b"not gzip")
    (tmp_path / "empty.json.gz").touch()
    landing = LandingFolder(spark, str(tmp_path))
    direct_read_df = landing.read_values(names)
    assert "FileScan" not in get_query_plan(direct_read_df)
    monkeypatch.setattr(Folder, "is_mounted", False)
    scanned_rows = rows(landing.read_values(names))
    assert len(scanned_rows) == 5 and rows(direct_read_df) == scanned_rows


def test_large_file_list_is_not_inlined_in_query_plan(spark):
    names = [f"{i:05}.json.gz" for i in range(20_000)]
    assert "LocalTableScan" not in get_query_plan(name_table(spark, names))
    assert rows(name_table(spark, names).filter(col("file_name") >= "1")) == list(
        zip(names[10_000:])
    )


def test_arrival_stream_task_count_is_bounded_with_many_files(spark, tmp_path):
    names = _write_small_logs(spark, tmp_path / "landing", 100)
    actual = []
    arrivals_df = LandingFolder(spark, str(tmp_path / "landing")).arrivals(len(names))
    file_partitions_df = arrivals_df.select("file_name", spark_partition_id())
    writer = file_partitions_df.writeStream.foreachBatch(
        lambda batch_df, _: actual.extend(rows(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert [name for name, _ in actual] == sorted(names)
    assert (
        len({partition_id for _, partition_id in actual})
        <= 2 * spark.sparkContext.defaultParallelism
    )


def test_read_lines_sends_all_paths_in_one_jvm_call(spark, tmp_path):
    names = _write_small_logs(spark, tmp_path, 200)
    landing = LandingFolder(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        landing.read_lines(names)
    assert (
        sum(".json.gz" in call.args[0] for call in send_command_spy.call_args_list) == 1
    )


def test_table_read_task_count_is_bounded_with_many_partition_folders(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    store = Store(spark, str(tmp_path))
    table = Table("rows", "stem string, id bigint", folder_column="stem")
    with store.transaction() as txn:
        txn.append(
            table, spark.range(100 * cores).selectExpr("'0' || id AS stem", "id")
        )
    stored_df = store.read(table)
    actual = rows(stored_df.select("id", "stem", spark_partition_id()))
    assert [row[:2] for row in actual] == [(i, f"0{i}") for i in range(100 * cores)]
    assert len({partition_id for *_, partition_id in actual}) <= 2 * cores
    assert (
        stored_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    )


def test_slot_rollup_task_count_is_bounded_with_many_files(spark, tmp_path):
    names = _write_small_logs(spark, tmp_path, 240)
    rollup_df = roll_up_slots(
        spark, str(tmp_path), make_df(spark, "ts_nodash string", [("20250310T014000",)])
    )
    with stages_run(spark) as stages:
        assert rows(rollup_df, "slot", "count_event") == [("20250310_0840", len(names))]
    assert sum(stage.inputRecords() for stage in stages) == len(names)
    assert (
        max(stage.numTasks() for stage in stages)
        <= 6 * spark.sparkContext.defaultParallelism
    )
