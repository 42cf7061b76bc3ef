"""Parquet tables with atomic multi-table transactions.

Adding counts is not idempotent and plain Parquet has no transactions. Every change is therefore written to new
directories, and a small commit file then lists the directories that make up each table::

    STORE/_commits/0000000007.json
    STORE/totals/write=7-1f3a.../store_part=2025-03-10/part-00000.parquet

Readers use the latest commit. Output from a failed run is not referenced by any commit and is never read, and
nothing is overwritten or deleted. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from copy import deepcopy
from dataclasses import dataclass
from itertools import count as count_up

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tallybook.functions.basics import quote_identifier
from tallybook.sinks.small_files import write_partitioned
from tallybook.sources.folders import (
    Folder,
    limit_listing_parallelism,
    open_scan,
    scanning_many_folders,
    use_parallel_writes,
)
from tallybook.sources.tables import create_empty_df

UNDATED = "undated"

_PARTITION_COLUMN = "store_part"
_UNPARTITIONED_LABEL = "all"
_COMPACTED_SUFFIX = "-folded"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``partition`` builds the string partition label for each row; partitions can be read and replaced
    individually. Alternatively, ``folder_column`` names a column with too many distinct values to list in a
    commit, and only controls the directory layout.

    A table with a ``merge`` function is merge-on-read: changes are appended as deltas, so write cost depends only on
    the new data, and ``merge`` is applied when reading a partition with multiple directories. Compaction is tiered:
    once a partition has ``max_folders`` directories at the same level, they are compacted into one at the next, so
    each row is rewritten less often as the table grows.
    """

    name: str
    schema: str
    partition: Callable[[], Column] | None = None
    folder_column: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int | None = 16


def day_label(day: Column) -> Column:
    """Return the partition label for a date."""
    return coalesce(day.cast("string"), lit(UNDATED))


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, path: str, version: int, state: dict):
        self.spark = spark
        self.path = path
        self.version = version
        self.state = state

    def schemas(self) -> dict[str, str]:
        """Return the DDL schema of each table, keyed by table name."""
        return {name: entry["schema"] for name, entry in self.state["tables"].items()}

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Map each non-empty partition's label to its directories, relative to the table root."""
        return self.state["tables"].get(table.name, {}).get("parts", {})

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data directories of a table or the given partitions, for use with any Parquet reader."""
        partition_dirs = self.partitions(table)
        labels = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        return [
            f"{self.path}/{table.name}/{folder}"
            for label in sorted(labels)
            for folder in partition_dirs[label]
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. Returns an empty DataFrame if the table does not exist."""
        partition_dirs = self.partitions(table)
        labels = partition_dirs.keys() & set(
            partition_dirs if partitions is None else partitions
        )
        labels_to_merge = {
            label for label in labels if table.merge and len(partition_dirs[label]) > 1
        }
        passthrough_rows = self._scan(
            table, self.folders(table, labels - labels_to_merge)
        )
        if not labels_to_merge:
            return passthrough_rows
        return passthrough_rows.unionByName(
            table.merge(self._scan(table, self.folders(table, labels_to_merge)))
        )

    def holds_any(self, table: Table, keys: DataFrame) -> bool:
        """Return whether any row of the table matches a row of ``keys`` on all of its columns."""
        return (
            bool(self.folders(table))
            and not self.read(table).join(keys, keys.columns, "left_semi").isEmpty()
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table.schema)

        def read_partitioned(session: SparkSession) -> DataFrame:
            rows = (
                session.read.schema(table.schema)
                .option("basePath", f"{self.path}/{table.name}")
                .parquet(*paths)
            )
            return rows.select(
                *(
                    quote_identifier(name)
                    for name in StructType.fromDDL(table.schema).names
                )
            )

        with limit_listing_parallelism(self.spark):
            if table.folder_column is None:
                return self.spark.read.schema(table.schema).parquet(*paths)
            with scanning_many_folders(self.spark):
                return open_scan(self.spark, read_partitioned)


class Transaction(Snapshot):
    """Changes staged on top of a snapshot, visible only to this transaction until it commits."""

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table keeps its rows and must have the same schema."""
        entry = self.state["tables"].setdefault(
            table.name, {"schema": table.schema, "parts": {}}
        )
        if entry["schema"] != table.schema and StructType.fromDDL(
            entry["schema"]
        ) != StructType.fromDDL(table.schema):
            raise ValueError(
                f"Table {table.name} in {self.path} has other columns: {entry['schema']}"
            )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows and return the number written."""
        return self.replace(table, rows, partitions=())

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> int:
        """Overwrite the given partitions, or the whole table and its schema. Returns the number of rows written."""
        if partitions is None:
            self.state["tables"].pop(table.name, None)
        self.create(table)
        written_dirs, row_count = self._write(table, rows)
        partition_dirs = self.partitions(table)
        for label in partitions or ():
            partition_dirs.pop(label, None)
        for label, folder in written_dirs.items():
            partition_dirs.setdefault(label, []).append(folder)
        if table.max_folders:
            self._fold(table)
        return row_count

    def compact(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Compact the small directories left by appends in a table or the given partitions."""
        self.replace(table, self.read(table, partitions).hint("rebalance"), partitions)

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Mark a stream's micro-batch as applied by this transaction. Returns False if it was already applied."""
        if batch_id <= self.state["streams"].get(stream_id, -1):
            return False
        self.state["streams"][stream_id] = batch_id
        return True

    def _fold(self, table: Table) -> None:
        partition_dirs = self.partitions(table)
        for level in count_up():
            level_dirs = {
                label: [
                    name for name in names if name.count(_COMPACTED_SUFFIX) == level
                ]
                for label, names in partition_dirs.items()
            }
            to_compact = {
                label: names
                for label, names in level_dirs.items()
                if len(names) >= table.max_folders
            }
            if not to_compact:
                return
            rows = self._scan(
                table,
                [
                    f"{self.path}/{table.name}/{name}"
                    for names in to_compact.values()
                    for name in names
                ],
            )
            written_dirs, _ = self._write(
                table,
                (table.merge(rows) if table.merge else rows).hint("rebalance"),
                level + 1,
            )
            for label, names in to_compact.items():
                partition_dirs[label] = [
                    *(name for name in partition_dirs[label] if name not in names),
                    written_dirs[label],
                ]

    def _write(
        self, table: Table, rows: DataFrame, compaction_level: int = 0
    ) -> tuple[dict[str, str], int]:
        write_dir = f"write={self.version + 1}-{uuid.uuid4().hex}{_COMPACTED_SUFFIX * compaction_level}"
        path = f"{self.path}/{table.name}/{write_dir}"
        rows = rows.to(StructType.fromDDL(table.schema))
        partition_cols = [table.folder_column] if table.folder_column else []
        if table.partition:
            # Rebalance so that each partition gets evenly sized files regardless of its row count.
            rows = rows.withColumn(_PARTITION_COLUMN, table.partition()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partition_cols = [_PARTITION_COLUMN]
        with (
            use_parallel_writes(rows.sparkSession) if partition_cols else nullcontext()
        ):
            if (
                partition_cols == [table.folder_column]
                and (target := Folder(self.spark, path)).is_mounted
            ):
                row_count = write_partitioned(rows, table.folder_column, target.uri)
            else:
                observation = Observation()
                rows.observe(observation, F.count("*").alias("rows")).write.parquet(
                    path, partitionBy=partition_cols
                )
                row_count = observation.get["rows"]
        if table.partition is None:
            return {_UNPARTITIONED_LABEL: write_dir} if row_count else {}, row_count
        names = [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.partition("=")[2]: f"{write_dir}/{name}" for name in names
        }, row_count


class Store:
    """A directory of tables that share a commit log. The store is created by its first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")

    def snapshot(self) -> Snapshot:
        latest_commit = max(
            (name for name in self._commits.names() if name.endswith(".json")),
            default=None,
        )
        if latest_commit is None:
            return Snapshot(self.spark, self.path, 0, {"tables": {}, "streams": {}})
        state = json.loads(self._commits.read_text(latest_commit))
        return Snapshot(
            self.spark, self.path, int(latest_commit.removesuffix(".json")), state
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def create(self, *tables: Table) -> None:
        with self.transaction() as txn:
            for table in tables:
                txn.create(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on success. Raises ``FileExistsError`` on a commit conflict."""
        base = self.snapshot()
        txn = Transaction(self.spark, self.path, base.version, deepcopy(base.state))
        yield txn
        if txn.state != base.state:
            self._commits.publish_text(
                f"{base.version + 1:010d}.json", json.dumps(txn.state)
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which are safe to delete while no job is using the store."""
        unused = []
        for name, entry in self.snapshot().state["tables"].items():
            root = f"{self.path}/{name}"
            live_dirs = {
                folder for folders in entry["parts"].values() for folder in folders
            }
            live_write_dirs = {folder.partition("/")[0] for folder in live_dirs}
            for write_dir in Folder(self.spark, root).names():
                if write_dir not in live_write_dirs:
                    unused.append(f"{root}/{write_dir}")
                elif write_dir not in live_dirs:
                    subdirs = (
                        f"{write_dir}/{subdir}"
                        for subdir in Folder(self.spark, f"{root}/{write_dir}").names()
                        if "=" in subdir
                    )
                    unused += [
                        f"{root}/{subdir}"
                        for subdir in subdirs
                        if subdir not in live_dirs
                    ]
        return unused
