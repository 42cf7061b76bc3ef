"""Jobs that purge visitors from the running totals and the archive, e.g. for crawlers or erasure requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tallybook.functions.basics import is_non_empty
from tallybook.operators.joins import broadcast_if_small
from tallybook.sinks.archive import Archive
from tallybook.sinks.totals import TOTALS, ParquetTotals
from tallybook.sources.landing import name_table

log = logging.getLogger(__name__)


def purge_tracks(
    ids: DataFrame, totals: ParquetTotals, archive: Archive
) -> tuple[int, int]:
    """Delete the rows for each non-empty ``track_id``. Returns the counts of days and stems rewritten.

    Each store is updated in one commit that rewrites only the affected partitions. The purge is idempotent: a rerun
    completes an interrupted purge and is otherwise a no-op. A stem left without rows still counts as archived.

    Purged rows are no longer visible to readers, but no files are physically deleted. For an erasure, also remove the
    paths from ``list_superseded_paths``, and review the landing folder and the archive's rejected lines, which are
    raw text.
    """
    ids = broadcast_if_small(
        ids.select("track_id").filter(is_non_empty("track_id")).distinct()
    )
    with totals.store.transaction() as txn:
        matched_rows = txn.read(TOTALS).join(ids, "track_id", "left_semi")
        if days := matched_rows.agg(collect_set(TOTALS.partition())).first()[0]:
            txn.replace(
                TOTALS, txn.read(TOTALS, days).join(ids, "track_id", "left_anti"), days
            )

    archived = archive.rows()
    match_counts = broadcast_if_small(
        archived.join(ids, "track_id", "left_semi").groupBy("source_stem").count()
    )
    # Dynamic partition pruning only skips the other stems' folders if the joined table has a filter.
    stems = match_counts.filter(col("count") > 0).select("source_stem")
    if stem_count := stems.count():
        archive.replace(
            stems,
            archived.join(stems, "source_stem", "left_semi").join(
                ids, "track_id", "left_anti"
            ),
        )
    log.info(
        "Rewrote %d days of the totals and %d stems of the archive.",
        len(days),
        stem_count,
    )
    return len(days), stem_count


def list_superseded_paths(totals: ParquetTotals, archive: Archive) -> DataFrame:
    """Return the ``path`` of each file or folder that is no longer read and may still contain purged rows.

    An inherited ``STEM.parquet`` file in the result also marks its log as archived, so empty it instead of deleting it.
    """
    folders = totals.store.unused_folders() + archive.store.unused_folders()
    return archive.superseded_files().union(name_table(archive.spark, folders))
