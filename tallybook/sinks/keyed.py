"""A Parquet table that enforces a primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallybook.operators.joins import null_safe_join
from tallybook.scratch import materialize
from tallybook.sinks.store import Store, Table


class KeyedTable:
    """A table with a unique, non-null primary key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._store = Store(spark, path)
        self._table = Table("rows", schema)
        self._key = list(key)

    def create(self, initial_rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeded from another table with the same key."""
        with self._store.transaction() as txn:
            if initial_rows is not None and self._table.name not in txn.schemas():
                txn.append(self._table, initial_rows)
            txn.create(self._table)

    def read(self) -> DataFrame:
        return self._store.read(self._table)

    def offer(self, rows: DataFrame, order_col: str) -> DataFrame:
        """Insert the rows that satisfy the primary key, as if one at a time in order of the unique ``order_col``.

        Returns every input row with a ``status``: ``invalid`` if the key contains a null, ``exists`` if the key is
        already in the table, ``repeated`` if it duplicates an earlier row's key, otherwise ``inserted``.
        """
        with self._store.transaction() as txn:
            existing_keys = txn.read(self._table).select(
                *self._key, lit(True).alias("_held")
            )
            incoming_keys = (
                rows.dropna(subset=self._key)
                .groupBy(*self._key)
                .agg(F.min(order_col).alias("_first"))
            )
            status = (
                when(col("_first").isNull(), "invalid")
                .when(col("_held"), "exists")
                .when(col("_first") < col(order_col), "repeated")
                .otherwise("inserted")
            )
            classified = null_safe_join(
                rows,
                incoming_keys.join(existing_keys, self._key, "left"),
                self._key,
                "left",
            )
            classified = materialize(
                classified.select(*rows.columns, status.alias("status"))
            )
            txn.append(
                self._table,
                classified.filter(col("status") == "inserted").hint("rebalance"),
            )
        return classified
