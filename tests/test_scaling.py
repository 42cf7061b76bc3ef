"""Test the physical plan properties that let jobs scale to large and skewed data."""

import random
import re
import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallybook.functions import vietnamese
from tallybook.operators.cleaning import clean_lines
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.rollup import roll_up
from tallybook.plans.extract import strict_file_check
from tallybook.reports.delivery import compute_arrival_curve
from tallybook.reports.searches import top_terms_daily
from tallybook.scratch import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_checkpoint,
)
from tallybook.sinks.store import Store, Table
from tallybook.sources.folders import Folder, parsing_in_even_tasks
from tallybook.sources.landing import LandingFolder
from tallybook.sources.tables import read_table, repartition_small_scan
from tests.support import get_query_plan, rows, session_settings, write_log


def test_rollup_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, odd_folder
):
    plan = get_query_plan(
        roll_up(clean_lines(read_table(spark, odd_folder, "log_lines")))
    )
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("BatchEvalPython"),
    ) == (1, 1, 0)
    assert "partial_count" in plan
    assert "ReadSchema: struct<payload:string>" in plan


def test_report_prunes_columns_and_parses_timestamps_once(spark, odd_folder):
    plan = get_query_plan(
        compute_arrival_curve(read_table(spark, odd_folder, "impressions"))
    )
    assert "ReadSchema: struct<received_at:timestamp,fluentd_time:string>" in plan
    assert plan.count("RLIKE") == 1


def test_strict_check_parses_only_pending_files(spark, odd_folder):
    plan = get_query_plan(strict_file_check(spark, odd_folder))
    assert "LeftSemi" in plan[plan.rindex("from_json") : plan.index("payload:string>")]


def test_top_terms_pushes_down_filter_and_limits_before_shuffle(spark, odd_folder):
    plan = get_query_plan(top_terms_daily(spark, odd_folder))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(date\)", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_join_with_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "hash(id) AS load"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(("limit", "broadcasts"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr("tallybook.operators.joins.MAX_BROADCAST_BYTES", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = null_safe_join(
            spark.range(1000), broadcast_if_small(spark.range(50)), ["id"]
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == broadcasts
        assert joined_df.count() == 50


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(scan_df, "id") is scan_df


def test_largest_logs_are_balanced_across_tasks(spark, tmp_path):
    rng = random.Random(3)
    names = [f"{i}.json.gz" for i in range(24)]
    for i, name in enumerate(names):
        write_log(
            tmp_path,
            name,
            *(
                {"track_id": rng.randbytes(100).hex()}
                for _ in range(2000 if i < 4 else 1)
            ),
        )
    with parsing_in_even_tasks(spark):
        lines_df = LandingFolder(spark, str(tmp_path)).read_lines(names)
        rows_per_task = [
            count
            for (count,) in rows(
                lines_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(rows_per_task) == 8020
    assert max(rows_per_task) <= 2020 + 8000 / spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_small_partitions_are_written_in_parallel_as_one_file_each(spark, tmp_path):
    table = Table(
        "days", "id bigint", partition=lambda: (col("id") % 12).cast("string")
    )
    with Store(spark, str(tmp_path)).transaction() as txn:
        assert txn.append(table, spark.range(600)) == 600
    files = list(tmp_path.rglob("part-*.parquet"))
    assert len(files) == len({file.parent for file in files}) == 12
    assert len({file.name.split("-")[1] for file in files}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_worker_code_runs_without_package_installed(spark, tmp_path):
    pickled_func = cloudpickle.dumps(partial(vietnamese._fold, "Bún Đậu"))
    program = "import pickle, sys; sys.modules['tallybook'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", program], input=pickled_func, cwd=tmp_path
        )
        == b"bun dau\n"
    )


def test_temporary_checkpoint_removes_only_its_own_files_on_failure(spark):
    other_df = materialize(spark.range(2))
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    names_before = set(checkpoint_dir.names())
    with pytest.raises(InterruptedError), temporary_checkpoint(
        spark.range(3), last=F.max("id")
    ) as (checkpointed_df, metrics):
        assert (rows(checkpointed_df), metrics) == ([(0,), (1,), (2,)], {"last": 2})
        assert set(checkpoint_dir.names()) > names_before
        raise InterruptedError
    assert set(checkpoint_dir.names()) == names_before
    assert rows(other_df) == [(0,), (1,)]


def _fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir_for_scratch_data():
    configured_session = _fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_cluster_session({}))
