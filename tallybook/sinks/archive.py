"""Parquet archive of the logs, in which each log file is archived exactly once."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, input_file_name, lit, when

from tallybook.functions.basics import quote_identifier
from tallybook.functions.file_names import archive_stem
from tallybook.operators.archiving import STORED_SCHEMA, external_to_archive_rows
from tallybook.operators.discovery import find_pending_files
from tallybook.operators.inference import expand_fields
from tallybook.sinks.store import Snapshot, Store, Table, Transaction
from tallybook.sources.folders import Folder
from tallybook.sources.gzip_json import UNREADABLE
from tallybook.sources.parquet_files import read_with_schema_drift

FILES = Table("files", "file_name string")
REJECTS = Table("rejects", "file_name string, payload string, reason string")
# A revision is a commit version. Replacing a stem soft-deletes its rows from earlier revisions without rewriting files.
ROWS = Table(
    "rows",
    f"{STORED_SCHEMA}, revision bigint",
    folder_column="source_stem",
    max_folders=None,
)
_REPLACED = Table("replaced", "stem string, replaced_in bigint")
_QUARANTINE = Table("quarantine", "file_name string")

_STORE_FOLDER = "_archive"
# Earlier releases stored one table per log schema, with fields as ordinary columns.
_LEGACY_ROWS_PREFIX = "rows-"


class Archive:
    """Archived rows partitioned by source stem, plus the rejected lines and the list of processed files.

    The directory may also contain inherited ``STEM.parquet`` files that predate this library. They are never
    modified, their rows are part of the archive, and their logs count as both archived and loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.store = Store(spark, f"{path}/{_STORE_FOLDER}")

    @cached_property
    def inherited_files(self) -> DataFrame:
        """The ``file_name`` of each entry not written by this library. The listing is cached."""
        return self._folder.name_table().filter(col("file_name") != _STORE_FOLDER)

    def files(self) -> DataFrame:
        """Return the ``file_name`` of each log archived by this library, including logs that produced no rows."""
        return self.store.read(FILES)

    def unarchived(self, listing: DataFrame) -> DataFrame:
        """Return the logs in a landing listing that have not been archived yet."""
        return find_pending_files(listing, self.inherited_files).join(
            self.files(), "file_name", "left_anti"
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines, plus a null-payload row for each corrupt file with no valid copy archived."""
        snapshot = self.store.snapshot()
        corrupt_files = snapshot.read(_QUARANTINE).join(
            snapshot.read(FILES), "file_name", "left_anti"
        )
        return snapshot.read(REJECTS).union(
            corrupt_files.select("file_name", lit(None), lit(UNREADABLE))
        )

    def rows(self, *, inherited: bool = True) -> DataFrame:
        """Return the archived rows in the storage schema, with all extra fields in one column."""
        return self._versions(self.store.snapshot(), "left_anti", inherited).drop(
            "revision", "path"
        )

    def read(self) -> DataFrame:
        """Return the archived rows with a typed column for every field. Schema inference takes an extra pass."""
        stored = self.rows()
        expanded = expand_fields(stored, "further", reserved=["write"])
        extra_string_cols = [
            name
            for name, dtype in expanded.dtypes[len(stored.columns) - 1 :]
            if dtype == "string"
        ]
        fill_value = when(col("cleaned"), "")
        return expanded.withColumns(
            {
                name: coalesce(quote_identifier(name), fill_value)
                for name in extra_string_cols
            }
        ).drop("cleaned")

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` of each file whose rows have been replaced."""
        return (
            self._versions(self.store.snapshot(), "left_semi", inherited=True)
            .select("path")
            .distinct()
        )

    def add(
        self, files: DataFrame, rows: DataFrame, rejects: DataFrame
    ) -> tuple[int, int]:
        """Archive new files atomically and return the row count and reject count."""
        with self.store.transaction() as txn:
            if txn.holds_any(FILES, files):
                raise FileExistsError(
                    f"{self.store.path} already holds some of these files."
                )
            txn.append(FILES, files.hint("rebalance"))
            return _append_rows(txn, rows), txn.append(
                REJECTS, rejects.hint("rebalance")
            )

    def replace(
        self, stems: DataFrame, rows: DataFrame, rejects: DataFrame | None = None
    ) -> int:
        """Atomically overwrite each ``source_stem`` in ``stems`` with ``rows`` and return the number written.

        ``rejects`` are appended only for logs that have none recorded yet.
        """
        with self.store.transaction() as txn:
            txn.append(
                _REPLACED,
                stems.select("source_stem", lit(txn.version + 1)).toDF(
                    "stem", "replaced_in"
                ),
            )
            if rejects is not None:
                txn.append(
                    REJECTS,
                    rejects.join(txn.read(REJECTS), "file_name", "left_anti").hint(
                        "rebalance"
                    ),
                )
            return _append_rows(txn, rows)

    def quarantine(self, files: DataFrame) -> None:
        """Record corrupt files, skipping those already quarantined. They do not count as archived."""
        with self.store.transaction() as txn:
            new_files = files.join(txn.read(_QUARANTINE), "file_name", "left_anti")
            if not new_files.isEmpty():
                txn.append(_QUARANTINE, new_files.hint("rebalance"))

    def _versions(self, snapshot: Snapshot, how: str, inherited: bool) -> DataFrame:
        """Join all row versions, with their ``revision`` and ``path``, to the replacements that supersede them."""
        dfs = [snapshot.read(ROWS).withColumn("path", input_file_name())]
        for name, schema in snapshot.schemas().items():
            if name.startswith(_LEGACY_ROWS_PREFIX):
                raw_rows = snapshot.read(
                    Table(name, schema, folder_column="source_stem")
                )
                dfs.append(
                    external_to_archive_rows(raw_rows).select(
                        "*", lit(0), input_file_name()
                    )
                )
        external_files = (
            self.inherited_files.filter(col("file_name").endswith(".parquet"))
            if inherited
            else None
        )
        if external_files is not None and not external_files.isEmpty():
            raw_rows, columns = read_with_schema_drift(external_files, self._folder.uri)
            converted = external_to_archive_rows(
                raw_rows.withColumn("source_stem", archive_stem("file_name")), columns
            )
            path = concat(lit(f"{self._folder.uri}/"), "source_stem", lit(".parquet"))
            dfs.append(converted.select("*", lit(0), path))
        # Partition directory names do not distinguish an empty stem from null.
        rows = reduce(DataFrame.union, dfs).fillna({"source_stem": ""})
        is_superseded = (col("source_stem") == col("stem")) & (
            col("revision") < col("replaced_in")
        )
        return rows.join(snapshot.read(_REPLACED), is_superseded, how)


def _append_rows(txn: Transaction, rows: DataFrame) -> int:
    """Append rows, rebalanced so each stem gets one file (a few if large) however many tasks parsed its log."""
    by_stem = rows.withColumn("revision", lit(txn.version + 1)).hint(
        "rebalance", "source_stem"
    )
    return txn.append(ROWS, by_stem)
