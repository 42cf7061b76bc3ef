"""Running totals stored as a Parquet table, with a ledger of the sources already loaded."""

from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.times import to_local_date
from tallybook.operators.rollup import combine
from tallybook.schema import TOTALS_SCHEMA
from tallybook.sinks.store import Store, Table, day_label

TOTALS = Table(
    "totals",
    TOTALS_SCHEMA,
    partition=lambda: day_label(to_local_date("date")),
    merge=combine,
)
# ``source`` identifies a file or a batch; ``run`` is a free-form label for the run that loaded it.
LEDGER = Table("ledger", "source string, run string")


class AlreadyLoadedError(RuntimeError):
    """Raised when a load includes a source that is already in the totals. The entire load is rejected."""


class TotalsTarget(Protocol):
    """Interface for running totals stored in Parquet or a database."""

    def create(self) -> None:
        """Create the totals if they do not exist. Existing totals are left unchanged."""

    def read(self) -> DataFrame:
        """Return the current totals."""

    def ledger(self) -> DataFrame:
        """Return ``(source, run)`` for every loaded source."""

    def add(self, rollup: DataFrame, sources: DataFrame) -> int:
        """Atomically merge a rollup and record its ``(source, run)`` rows. Returns the rollup's row count.

        The rollup must have one row per key.
        """


class ParquetTotals:
    """A Parquet-backed ``TotalsTarget``, partitioned by local date. Each load appends only its own rollup."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def create(self) -> None:
        self.store.create(TOTALS, LEDGER)

    def read(self) -> DataFrame:
        return self.store.read(TOTALS)

    def ledger(self) -> DataFrame:
        return self.store.read(LEDGER)

    def start_from(self, existing: DataFrame, *, merge_keys: bool = True) -> int:
        """Seed an empty table from existing totals, merging duplicate keys unless ``merge_keys`` is False."""
        with self.store.transaction() as txn:
            if txn.folders(TOTALS):
                raise AlreadyLoadedError(f"{self.store.path} already holds totals.")
            txn.create(LEDGER)
            return txn.append(TOTALS, combine(existing) if merge_keys else existing)

    def add(self, rollup: DataFrame, sources: DataFrame) -> int:
        with self.store.transaction() as txn:
            if txn.holds_any(LEDGER, sources.select("source")):
                raise AlreadyLoadedError(
                    f"{self.store.path} already holds some of these sources."
                )
            txn.append(LEDGER, sources.hint("rebalance"))
            previous_dirs = {
                day: list(folders) for day, folders in txn.partitions(TOTALS).items()
            }
            row_count = txn.append(TOTALS, rollup)
            # Check for count overflow before committing, so it fails this load instead of every later read.
            if updated_days := [
                day
                for day, folders in previous_dirs.items()
                if txn.partitions(TOTALS)[day] != folders
            ]:
                txn.read(replace(TOTALS, merge=None), updated_days).agg(
                    F.sum(F.abs("count_event"))
                ).collect()
            return row_count
