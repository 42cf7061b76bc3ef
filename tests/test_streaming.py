import logging
import os
from datetime import timedelta
from pathlib import Path

import pytest

from tallybook.plans.ingest import run_incremental_load
from tallybook.sinks.store import Store
from tallybook.sinks.totals import TOTALS, ParquetTotals
from tallybook.streaming import aggregates, files, records
from tests.support import (
    BASE_TIME,
    wait_until,
    make_df,
    format_log_time,
    rows,
    write_log,
)


class StreamHarness:
    """Writes batches to a streaming source directory and restarts the query on the same target after each one."""

    def __init__(self, spark, root, start, table="impressions"):
        self.spark = spark
        self.start = start
        self.table = table
        self.inbox = str(root / "inbox")
        self.store = Store(spark, str(root / "target"))

    def deliver(self, *input_rows):
        batch_df = make_df(self.spark, self.table, input_rows)
        batch_df.write.parquet(self.inbox, mode="append")
        self.start(
            self.spark.readStream.schema(batch_df.schema).parquet(self.inbox),
            self.store.path,
        ).awaitTermination()

    def rows_written_for(self, table, *input_rows):
        """Process a batch, assert that existing data directories are retained, and count the rows in new ones."""
        paths_before = set(self.store.snapshot().folders(table))
        self.deliver(*input_rows)
        paths_after = set(self.store.snapshot().folders(table))
        assert paths_before < paths_after
        return sum(
            self.spark.read.parquet(path).count() for path in paths_after - paths_before
        )

    def forget_last_batch(self):
        """Simulate a crash between the store commit and the checkpoint commit, so Spark replays the micro-batch."""
        commits_dir = Path(self.store.path, "_progress", "commits")
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def make_record(record_id, at=0, received=0, **fields):
    """Build a record with event time ``at`` and arrival time ``received``, in seconds after ``BASE_TIME``."""
    timestamps = {
        "fluentd_time": format_log_time(at),
        "received_at": BASE_TIME + timedelta(seconds=received),
    }
    return {"record_id": record_id, "track_id": "t", **timestamps, **fields}


def after(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def test_totals_update_after_each_batch_and_ignore_replays(spark, tmp_path):
    def make_line(line_number, at):
        return (
            "f",
            line_number,
            f'{{"fluentd_time": "{format_log_time(at)}", "position": {line_number}}}',
        )

    harness = StreamHarness(spark, tmp_path, aggregates.keep_totals, "log_lines")
    harness.deliver(make_line(1, 0), make_line(2, 400 * 86_400), ("f", 3, "{"))
    assert rows(harness.store.read(TOTALS), "max_position", "count_event") == [
        (1, 1),
        (2, 1),
    ]
    harness.forget_last_batch()
    harness.deliver(make_line(4, 0))
    assert rows(harness.store.read(TOTALS), "max_position", "count_event") == [
        (2, 1),
        (4, 2),
    ]


def test_late_rows_do_not_rewrite_daily_or_undated_totals(spark, tmp_path):
    def make_line(line_number, track_id, event_time):
        return (
            "f",
            line_number,
            f'{{"fluentd_time": "{event_time}", "track_id": {track_id}}}',
        )

    harness = StreamHarness(spark, tmp_path, aggregates.keep_totals, "log_lines")
    harness.deliver(
        *(make_line(n, n, format_log_time(0) if n % 2 else "") for n in range(500))
    )
    assert (
        harness.rows_written_for(
            TOTALS, make_line(500, 1, format_log_time(0)), make_line(501, 2, "")
        )
        == 2
    )
    assert rows(harness.store.read(TOTALS).groupBy("count_event").count()) == [
        (1, 498),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("start", "table", "written"),
    [
        (aggregates.keep_visits, aggregates.VISITS, 1),
        (aggregates.keep_term_windows, aggregates.TERM_WINDOWS, 4),
    ],
)
def test_batch_writes_only_changed_rows(spark, tmp_path, start, table, written):
    harness = StreamHarness(spark, tmp_path, start)
    harness.deliver(
        *(make_record(n, track_id=str(n), search_term=str(n)) for n in range(300))
    )
    assert (
        harness.rows_written_for(
            table, make_record(300, at=5, track_id="1", search_term="1")
        )
        == written
    )
    assert harness.store.read(table).count() == 300 * written


def test_late_records_merge_and_extend_visits_of_any_length(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, aggregates.keep_visits)
    crawler_records = [
        make_record(100 + n, at=1800 * n, track_id="crawler") for n in range(200)
    ]
    harness.deliver(
        make_record(1, at=-4600),
        make_record(2, at=-1000),
        make_record(3, at=801),
        *crawler_records,
    )
    assert harness.store.read(aggregates.VISITS).count() == 4
    harness.deliver(make_record(4, at=-2800))
    harness.deliver(make_record(5, at=1800 * 200, track_id="crawler"))
    assert rows(harness.store.read(aggregates.VISITS)) == [
        ("crawler", after(0), after(1800 * 200), 201),
        ("t", after(-4600), after(-1000), 3),
        ("t", after(801), after(801), 1),
    ]


def test_dropped_duplicate_resets_deduplication_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, records.drop_resent)
    day = 86_400
    harness.deliver(make_record(2), make_record(1), make_record(3, page_id=""))
    harness.deliver(make_record(4), make_record(5, received=day))
    harness.forget_last_batch()
    harness.deliver(
        make_record(6, received=2 * day),
        make_record(7, received=3 * day + 1),
        make_record(8, received=2 * day, page_id=""),
    )
    assert rows(harness.store.read(records.DEDUPLICATED_RECORDS), "record_id") == [
        (1,),
        (3,),
        (7,),
        (8,),
    ]


def test_deduplication_handles_null_or_duplicate_ids_and_null_arrival_times(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, records.drop_resent)
    day = 86_400
    harness.deliver()
    harness.deliver({"record_id": 1})
    harness.deliver(
        *[make_record(2, page_id="twice")] * 2,
        make_record(2, page_id="same id"),
        make_record(None, page_id="no id"),
        make_record(3, received=1, page_id="no id"),
        *({"record_id": record_id, "page_id": "no arrival"} for record_id in (4, 5)),
        make_record(6),
    )
    harness.deliver(
        make_record(7, received=day),
        make_record(8, received=day, page_id=""),
        make_record(9, received=day + 1, page_id="twice"),
        make_record(10, received=9 * day, page_id="same id"),
        {"record_id": 11, "page_id": "no arrival"},
    )
    assert rows(harness.store.read(records.DEDUPLICATED_RECORDS), "record_id") == list(
        zip([2, 2, 4, 6, 8, 9, 10, 11])
    )


def test_each_record_is_archived_or_rejected_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, records.archive_records)
    harness.deliver(make_record(1), make_record(2, region="128"))
    harness.forget_last_batch()
    harness.deliver(make_record(3, fluentd_time=None), make_record(4, fluentd_time=""))
    assert rows(harness.store.read(records.ARCHIVED_RECORDS), "record_id") == [
        (1,),
        (3,),
    ]
    assert rows(
        harness.store.read(records.ARCHIVED_RECORDS, ["2025-03-10"]), "record_id"
    ) == [(1,)]
    assert rows(
        harness.store.read(records.REJECTED_RECORDS), "record_id", "reason"
    ) == [(2, "bad_region"), (4, "bad_time")]


def test_new_term_is_emitted_once(spark, tmp_path):
    totals_df = make_df(spark, "stored_totals", [{"search_term": "hoà"}])
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream_df, target_dir: records.detect_new_terms(
            stream_df, totals_df, target_dir
        ),
    )
    harness.deliver(
        make_record(1, search_term="hòa"),
        make_record(3, search_term="chaó"),
        make_record(2, received=1, search_term="cháo"),
    )
    harness.deliver(
        make_record(4, received=2, search_term="cháo"),
        make_record(5, received=2, search_term="Cháo"),
    )
    new_terms = rows(
        harness.store.read(records.NEW_TERMS), "record_id", "term", "spelling"
    )
    assert new_terms == [(3, "cháo", "chaó"), (5, "Cháo", "Cháo")]


def test_future_event_time_does_not_make_other_records_late(spark, tmp_path, caplog):
    harness = StreamHarness(spark, tmp_path, aggregates.keep_term_windows)
    harness.deliver(make_record(1, at=10**7, search_term="early"))
    with caplog.at_level(logging.INFO, "tallybook"):
        harness.deliver(
            make_record(2, received=7200, search_term="phở"),
            make_record(3, received=7201, search_term="phở"),
        )
    windows = rows(
        harness.store.read(aggregates.TERM_WINDOWS).filter("term = 'phở'"),
        "window_start",
        "impressions",
    )
    assert windows == [(after(-900 * slide_offset), 1) for slide_offset in (3, 2, 1, 0)]
    assert "Left out 1 records that came too late." in caplog.messages


def test_quality_counts_accumulate_correctly_after_batch_replay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, aggregates.monitor_quality)
    harness.deliver(make_record(1, position="x"), make_record(2, at=-3601))
    harness.forget_last_batch()
    harness.deliver(
        make_record(3, received=5, fluentd_time="junk"), make_record(4, received=3600)
    )
    assert rows(harness.store.read(aggregates.QUALITY)) == [
        (after(0), None, 3, 0, 1, 1, 0, 1),
        (after(3600), None, 1, 0, 0, 0, 0, 0),
    ]


@pytest.fixture
def folders(tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    write_log(landing_dir, "a b.json.gz", {}, {}, "[]")
    write_log(landing_dir, "_hidden.json.gz", {})
    # Deliberately corrupt, so the stream fails if it reads this already archived log.
    (landing_dir / "done.json.gz").write_bytes(b"not gzip")
    archive_dir.mkdir()
    (archive_dir / "done.parquet").touch()
    return landing_dir, archive_dir


def _write_backdated_log(landing_dir):
    write_log(landing_dir, "late.json.gz", {})
    os.utime(landing_dir / "late.json.gz", (1e9, 1e9))


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path, folders):
    def run_ingestion():
        files.ingest_raw_objects(
            spark, *map(str, folders), str(tmp_path / "raw")
        ).awaitTermination()
        return [
            name
            for (name,) in rows(
                Store(spark, str(tmp_path / "raw")).read(files.RAW_OBJECTS), "file_name"
            )
        ]

    assert (
        run_ingestion()
        == run_ingestion()
        == ["_hidden.json.gz", "a b.json.gz", "a b.json.gz"]
    )
    write_log(folders[0], "archived.json.gz", {})
    run_incremental_load(
        spark, *map(str, folders), totals=None, names=["archived.json.gz"]
    )
    _write_backdated_log(folders[0])
    assert run_ingestion() == [
        "_hidden.json.gz",
        "a b.json.gz",
        "a b.json.gz",
        "late.json.gz",
    ]


def test_running_stream_ingests_new_files(spark, tmp_path, folders):
    query = files.ingest_raw_objects(
        spark, *map(str, folders), str(tmp_path / "raw"), every="200 milliseconds"
    )
    try:
        assert spark.streams.get(query.id) is not None
        query.processAllAvailable()
        write_log(folders[0], "new.json.gz.tmp", {})
        (folders[0] / "new.json.gz.tmp").rename(folders[0] / "new.json.gz")
        # The first call may return based on a directory listing that started before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert Store(spark, str(tmp_path / "raw")).read(files.RAW_OBJECTS).count() == 4


def test_hidden_log_alone_triggers_load_in_running_stream(spark, tmp_path, folders):
    totals = ParquetTotals(spark, str(tmp_path / "totals"))
    query = files.watch_landing_folder(
        spark,
        *map(str, folders),
        totals,
        str(tmp_path / "progress"),
        "200 milliseconds",
    )
    try:
        query.processAllAvailable()
        version_before = totals.store.snapshot().version
        write_log(folders[0], "_x.json.gz.tmp", {})
        (folders[0] / "_x.json.gz.tmp").rename(folders[0] / "_x.json.gz")
        assert wait_until(lambda: totals.store.snapshot().version > version_before)
    finally:
        query.stop()
    assert rows(totals.read(), "count_event") == [(4,)]


def test_watcher_loads_each_file_once_even_after_checkpoint_loss(
    spark, tmp_path, folders
):
    def run_watcher(checkpoint_name):
        files.watch_landing_folder(
            spark, *map(str, folders), totals, str(tmp_path / checkpoint_name)
        ).awaitTermination()
        return rows(totals.read(), "count_event")

    totals = ParquetTotals(spark, str(tmp_path / "totals"))
    assert run_watcher("progress") == [(3,)]
    _write_backdated_log(folders[0])
    assert run_watcher("progress") == run_watcher("new progress") == [(4,)]
