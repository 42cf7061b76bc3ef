"""Test I/O volume, shuffle volume and task sizes using Spark's own metrics."""

import random
import re

from pyspark.sql.functions import size, spark_partition_id

from tallybook.models.accents import AccentModel
from tallybook.operators.archiving import external_to_archive_rows
from tallybook.operators.cooccurrence import _build_tiles, top_cooccurring_items
from tallybook.operators.similarity import find_similar_sets
from tallybook.plans.ingest import run_incremental_load
from tallybook.plans.purge import purge_tracks
from tallybook.sinks.store import Store
from tallybook.sources.folders import parsing_in_even_tasks
from tallybook.sources.landing import LandingFolder
from tallybook.streaming.records import DEDUPLICATED_RECORDS, drop_resent
from tests.support import (
    BASE_TIME,
    make_df,
    with_record_defaults,
    get_query_plan,
    rows,
    session_settings,
    stages_run,
    write_log,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_loading_archived_logs_does_not_rewrite_payloads(site):
    rng = random.Random(1)
    write_log(
        site.landing,
        "a.json.gz",
        *({"note": rng.randbytes(500).hex()} for _ in range(500)),
    )
    run_incremental_load(site.spark, str(site.landing), site.archive, None)
    with stages_run(site.spark) as stages:
        site.run()
    assert site.counts() == [("", None, 500)]
    assert 0 < sum(stage.outputBytes() for stage in stages) < 100_000


def test_similar_sets_are_not_shuffled_per_pair(spark, monkeypatch):
    monkeypatch.setattr(
        "tallybook.operators.similarity._LOOKUPS_AT_ONCE", 1000, raising=False
    )
    rng = random.Random(2)
    sets = {f"set{n}": rng.sample(range(400), 100) for n in range(300)}
    sets["part"] = sets["set0"][:50]
    members = [(name, item) for name, items in sets.items() for item in items]
    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        similar_pairs = rows(
            find_similar_sets(make_df(spark, "name string, item bigint", members), 5)
        )
    assert similar_pairs == [("part", "set0", 0.5), ("set0", "part", 0.5)]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 30 * len(members)


def test_log_parsing_creates_multiple_tasks_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    names = [f"{i}.json.gz" for i in range(16 * num_cores)]
    for name in names:
        write_log(tmp_path, name, {})
    with parsing_in_even_tasks(spark):
        num_tasks = (
            LandingFolder(spark, str(tmp_path))
            .read_lines(names)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    assert num_tasks >= 3 * num_cores


def test_archive_import_converts_only_columns_with_mismatched_types(spark):
    external_df = spark.range(1).selectExpr(
        "'a' AS source_stem",
        "string(id) AS track_id",
        "id AS shop_id",
        "id AS position",
    )
    assert rows(
        external_to_archive_rows(external_df).select(
            "track_id", "shop_id", "position", size("further")
        )
    ) == [("0", 0, "0", 0)]
    assert "to_variant_object" in get_query_plan(external_to_archive_rows(external_df))
    assert "to_variant_object" not in get_query_plan(
        external_to_archive_rows(external_df.drop("position"))
    )


def test_purge_scans_unaffected_partitions_once(site):
    write_log(site.landing, "people.json.gz", *[{"track_id": "t"}] * 1000)
    write_log(site.landing, ".json.gz", {"track_id": "bot"}, {"track_id": "t"})
    site.run()
    with stages_run(site.spark) as stages:
        assert purge_tracks(
            make_df(site.spark, "track_id string", [("bot",)]),
            site.totals,
            site.archive,
        ) == (1, 1)
    remaining_counts_df = site.archive.rows().groupBy("source_stem", "track_id").count()
    assert rows(remaining_counts_df) == [("", "t", 1), ("people", "t", 1000)]
    assert 1000 < sum(stage.inputRecords() for stage in stages) < 1500


def test_accent_model_limits_syllables_per_task(spark, monkeypatch):
    monkeypatch.setattr(
        "tallybook.models.accents._SYLLABLES_PER_TASK", 200, raising=False
    )
    terms_df = spark.range(2000, numPartitions=1).selectExpr(
        "'phở ' || id AS search_term", "'pho ' || id AS folded"
    )
    with stages_run(spark) as stages:
        restored = rows(AccentModel.fit(terms_df).restore(terms_df.select("folded")))
    assert restored == sorted((f"pho {n}", f"phở {n}") for n in range(2000))
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages)
    assert sum(stage.numCompleteTasks() > 4000 // 200 for stage in stages) >= 3


def test_deduplication_does_not_shuffle_unique_records(spark, tmp_path):
    rng = random.Random(3)
    source_dir = str(tmp_path / "inbox")
    target_dir = str(tmp_path / "target")
    unique_rows = [
        {"record_id": n, "received_at": BASE_TIME, "utm_term": rng.randbytes(500).hex()}
        for n in range(1000)
    ]
    records_df = make_df(
        spark,
        "impressions",
        [
            *unique_rows,
            unique_rows[0],
            unique_rows[1] | {"record_id": 1000},
            unique_rows[2] | {"page_id": ""},
        ],
    )
    records_df.write.parquet(source_dir)
    with stages_run(spark) as stages:
        drop_resent(
            spark.readStream.schema(records_df.schema).parquet(source_dir), target_dir
        ).awaitTermination()
    assert rows(
        Store(spark, target_dir).read(DEDUPLICATED_RECORDS), "record_id"
    ) == sorted(zip([*range(1000), 2]))
    assert (
        0 < sum(stage.shuffleWriteBytes() for stage in stages) < 200 * len(unique_rows)
    )


def test_deduplication_reads_each_batch_once(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    target_dir = str(tmp_path / "target")
    records_df = make_df(
        spark,
        "impressions",
        with_record_defaults({"parent_dish_id": n % 900} for n in range(1000)),
    )
    records_df.write.parquet(source_dir)
    with stages_run(spark) as stages:
        drop_resent(
            spark.readStream.schema(records_df.schema).parquet(source_dir), target_dir
        ).awaitTermination()
    assert rows(
        Store(spark, target_dir).read(DEDUPLICATED_RECORDS), "record_id"
    ) == list(zip(range(1, 901)))
    assert sum(stage.inputRecords() for stage in stages) == 1000


def test_shuffle_volume_is_bounded_for_small_baskets(spark):
    rng = random.Random(4)
    members = [
        (basket, item) for basket in range(1000) for item in rng.sample(range(500), 8)
    ]
    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        assert rows(
            top_cooccurring_items(
                make_df(spark, "basket int, item bigint", members), 5, 2
            )
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 9 * len(members)


def test_basket_key_is_not_shuffled_per_item(spark):
    rng = random.Random(5)
    members = [
        (basket_key, item)
        for basket_key in map(rng.randbytes, [2000] * 300)
        for item in rng.sample(range(100), 8)
    ]
    with session_settings(spark, NO_BROADCAST_CONF), stages_run(spark) as stages:
        assert rows(
            top_cooccurring_items(
                make_df(spark, "basket binary, item bigint", members), 5, 2
            )
        )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 4 * 2000 * 300


def test_tiles_omit_basket_counts_when_all_thresholds_are_equal(spark):
    members = [(basket, item, 1, 3, True) for basket in range(3) for item in range(4)]
    members_df = make_df(
        spark,
        "basket bigint, item bigint, weight bigint, baskets bigint, eligible boolean",
        members,
    )
    assert (
        rows(_build_tiles(members_df, 5, 2), "partners", "reach")
        == [([0, 1, 2, 3], [])] * 3
    )
