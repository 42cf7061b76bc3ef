"""Tests for legacy archive reads, repair and purge. The malformed lines and corrupt files are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook import cli
from tallybook.plans.ingest import RunReport
from tallybook.plans.maintain_archive import repair_archive
from tallybook.plans.purge import purge_tracks
from tallybook.sinks.archive import Archive
from tallybook.sinks.store import Table
from tests.support import make_df, format_log_time, rows, write_log

BLANK_FIELDS = dict.fromkeys(
    ["page_id", "block_id", "search_term", "position", "platform"], ""
)


def _write_legacy_archive_file(site, stem, *records):
    site.archive_folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records)), site.archive_folder / f"{stem}.parquet"
    )


def _read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_reads_legacy_files_of_any_schema_alongside_new_rows(site):
    _write_legacy_archive_file(
        site,
        "numeric",
        *[{"date": datetime(2025, 3, 9), "position": 7, "tags": [], "ab_group": 1}] * 2,
    )
    _write_legacy_archive_file(
        site,
        "_text",
        {
            "position": "n/a",
            "distance_km": Decimal("1.5"),
            "device": {"model": "m"},
            "note": "x",
        },
    )
    _write_legacy_archive_file(site, "unfitting", {"shop_id": "none", "track_id": None})
    _write_legacy_archive_file(site, "empty")
    for ignored_name in ("failed.parquet.tmp", ".numeric.parquet.crc"):
        (site.archive_folder / ignored_name).write_bytes(b"junk")
    legacy_files = _read_folder_contents(site.archive_folder)
    for stem in ("numeric", "failed"):
        write_log(site.landing, f"{stem}.json.gz", {"ab_group": "b"})

    assert [site.run().rows_archived, site.run().rows_archived] == [1, 0]
    archived = site.archive.read().toArrow()
    assert rows(
        archived, "source_stem", "position", "tags", "ab_group", "note", "shop_id_"
    ) == [
        ("_text", "n/a", None, None, "x", None),
        ("failed", "", None, "b", "", ""),
        *[("numeric", "7", [], "1", None, None)] * 2,
        ("unfitting", None, None, None, None, "none"),
    ]
    assert rows(archived, "distance_km", "device")[-1] == (
        Decimal("1.50"),
        {"platform": None, "model": "m"},
    )
    assert rows(archived, "date")[-1] == (datetime(2025, 3, 9),)
    assert legacy_files.items() <= _read_folder_contents(site.archive_folder).items()


def test_reads_rows_stored_as_plain_columns(site):
    table = Table(
        "rows-0a1b",
        "source_stem string, track_id string, ab_group bigint",
        folder_column="source_stem",
    )
    with site.archive.store.transaction() as txn:
        txn.append(table, make_df(site.spark, table.schema, [("007", "t", 2)]))
    assert rows(site.archive.read(), "source_stem", "track_id", "ab_group") == [
        ("007", "t", 2)
    ]


def test_repair_rebuilds_only_stems_with_row_count_mismatches(site):
    def run_repair():
        return rows(
            repair_archive(site.spark, str(site.landing), str(site.archive_folder))
        )

    for stem, row_count in {
        "sound": 2,
        "short": 1,
        "doubled": 4,
        "empty": 0,
        "refused": 1,
        "gone": 3,
    }.items():
        _write_legacy_archive_file(
            site, stem, *[BLANK_FIELDS | {"track_id": "t"}] * row_count
        )
    for stem in ("sound", "short", "doubled", "empty"):
        write_log(site.landing, f"{stem}.json.gz", {"track_id": "t"}, {"track_id": "t"})
    write_log(site.landing, "refused.json.gz", "{bad")
    (site.landing / "pending.json.gz").write_bytes(b"not gzip")
    legacy_files = _read_folder_contents(site.archive_folder)

    assert run_repair() == [
        ("doubled", 4, 2),
        ("empty", 0, 2),
        ("refused", 1, 0),
        ("short", 1, 2),
    ]
    row_counts = rows(site.archive.rows().groupBy("source_stem", "cleaned").count())
    assert row_counts == [
        ("doubled", True, 2),
        ("empty", True, 2),
        ("gone", False, 3),
        ("short", True, 2),
        ("sound", False, 2),
    ]
    assert rows(site.archive.rejects()) == [("refused.json.gz", "{bad", "malformed")]
    files_after_repair = _read_folder_contents(site.archive_folder)
    assert legacy_files.items() <= files_after_repair.items()
    assert (run_repair(), _read_folder_contents(site.archive_folder)) == (
        [],
        files_after_repair,
    )


def test_repair_skips_corrupt_logs(site):
    _write_legacy_archive_file(site, "a", {"track_id": "t"})
    (site.landing / "a.json.gz").write_bytes(b"not gzip")
    assert repair_archive(
        site.spark, str(site.landing), str(site.archive_folder), free_framing=True
    ).isEmpty()


def test_purge_retry_completes_after_partial_failure(site, monkeypatch, tmp_path):
    _write_legacy_archive_file(
        site,
        "old",
        {"track_id": "bot", "note": None},
        {"track_id": "t", "note": "kept"},
    )
    write_log(
        site.landing,
        "mixed.json.gz",
        *({"track_id": track} for track in ("bot", "Bot", "", None, "t", "t")),
    )
    write_log(
        site.landing,
        "bots.json.gz",
        {"track_id": "bot", "fluentd_time": format_log_time(0)},
    )
    write_log(site.landing, "people.json.gz", {"track_id": "t"})
    site.run()
    ids_df = make_df(site.spark, "track_id string", [("bot",), ("",), (None,)])
    assert purge_tracks(ids_df.limit(0), site.totals, site.archive) == (0, 0)
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(Archive, "replace", None)
        purge_tracks(ids_df, site.totals, site.archive)
    assert rows(site.totals.read(), "track_id", "count_event") == [
        (None, 1),
        ("", 1),
        ("Bot", 1),
        ("t", 3),
    ]

    assert purge_tracks(ids_df, site.totals, site.archive) == (0, 3)
    assert rows(site.archive.read(), "source_stem", "track_id", "note") == [
        *(("mixed", track, "") for track in ("", "", "Bot", "t", "t")),
        ("old", "t", "kept"),
        ("people", "t", ""),
    ]
    assert site.run() == RunReport()

    files_after_purge = _read_folder_contents(site.archive_folder)
    output_path = str(tmp_path / "listed")
    ids_path = str(tmp_path / "ids")
    ids_df.write.parquet(ids_path)
    store_args = [
        "--totals",
        site.totals.store.path,
        "--archive",
        str(site.archive_folder),
    ]
    cli.main(["purge", "--ids", ids_path, *store_args, "--output", output_path])
    assert _read_folder_contents(site.archive_folder) == files_after_purge
    superseded_paths = tuple(
        "/" + path.removeprefix("file:").lstrip("/")
        for (path,) in rows(site.spark.read.parquet(output_path))
    )
    files = [
        file
        for store in ("archive", "totals")
        for file in (tmp_path / store).rglob("*.parquet")
    ]
    tracks_by_file = {
        str(file): pq.ParquetFile(file).read(["track_id"]).to_pydict().get("track_id")
        for file in files
    }
    tracks_by_file = {
        file: track_ids for file, track_ids in tracks_by_file.items() if track_ids
    }
    assert {file for file in tracks_by_file if "bot" in tracks_by_file[file]} == {
        file for file in tracks_by_file if file.startswith(superseded_paths)
    }
