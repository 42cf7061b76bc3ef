"""Streaming jobs that write extracted records to append-only tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.basics import fingerprint, is_non_empty
from tallybook.functions.times import utc_day
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.archiving import core_columns
from tallybook.operators.cleaning import record_rejection_reason
from tallybook.operators.joins import broadcast_if_small
from tallybook.schema import IMPRESSIONS_SCHEMA
from tallybook.scratch import materialize, temporary_checkpoint, temporary_table
from tallybook.sinks.store import UNDATED, Table, Transaction, day_label
from tallybook.streaming.sink import write_to_store

ARCHIVED_RECORDS = Table(
    "archived_records",
    "record_id bigint, date timestamp_ntz, track_id string, page_id string, block_id string, "
    "search_term string, position string, region tinyint, platform string",
    partition=lambda: day_label(col("date").cast("date")),
)
REJECTED_RECORDS = Table("refused_records", f"{IMPRESSIONS_SCHEMA}, reason string")

DEDUPLICATED_RECORDS = Table("first_sendings", IMPRESSIONS_SCHEMA)
_DEDUP_STATE = Table(
    "last_sendings",
    "content binary, last_received timestamp",
    partition=lambda: day_label(utc_day("last_received")),
)

NEW_TERMS = Table(
    "new_terms", "term string, record_id bigint, received_at timestamp, spelling string"
)
_KNOWN_TERMS = Table("known_terms", "term string")


def archive_records(
    records: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Write cleaned valid records to ``ARCHIVED_RECORDS`` and invalid ones, with a reason, to ``REJECTED_RECORDS``."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        valid_df = batch_df.filter(col("reason").isNull())
        txn.append(
            ARCHIVED_RECORDS,
            valid_df.select("record_id", *core_columns(struct(*records.columns))),
        )
        txn.append(REJECTED_RECORDS, batch_df.dropna(subset="reason").hint("rebalance"))

    validated_df = records.withColumn(
        "reason", record_rejection_reason(col("fluentd_time"), col("region"))
    )
    return write_to_store(validated_df, target, process_batch, every)


def drop_resent(
    records: DataFrame,
    target: str,
    within: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Append each record to ``DEDUPLICATED_RECORDS`` unless a duplicate arrived in the preceding ``within`` interval.

    Records must be in arrival order. Unlike in Spark's built-in streaming deduplication, every duplicate resets
    the window even if it is dropped, so recent arrival times are kept in a state table.

    Each batch is read and fingerprinted once, then checkpointed until it has been processed. Duplicates are rare,
    so 64-bit content hashes identify the candidates and only those are shuffled as full rows.
    """
    window_micros = within // timedelta(microseconds=1)
    content_columns = records.drop("record_id", "received_at").columns
    arrival_micros = unix_micros("received_at")
    lookback_day = utc_day(timestamp_micros(arrival_micros - window_micros))
    digest = unhex(fingerprint(*content_columns)).alias("content")
    short_hash = xxhash64("content").alias("mark")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        first_day = F.min(lookback_day).cast("string")
        with temporary_checkpoint(
            batch_df.select("*", digest), first_day=first_day
        ) as (checkpointed_df, metrics):
            if metrics["first_day"] is not None:
                deduplicate_batch(
                    checkpointed_df.select("*", short_hash), metrics["first_day"], txn
                )

    def deduplicate_batch(
        batch_df: DataFrame, first_day: str, txn: Transaction
    ) -> None:
        state_days = set(txn.partitions(_DEDUP_STATE))
        expired_days = {day for day in state_days if day < first_day}
        state_df = txn.read(_DEDUP_STATE, state_days - expired_days).select(
            "*", short_hash
        )
        # Only records whose lookback window reaches a state partition can have duplicates in earlier batches.
        overlapping_df = batch_df.filter(
            lookback_day.cast("string") <= max(state_days - {UNDATED}, default=None)
        )
        with temporary_table(overlapping_df.select("mark").distinct()) as hashes_df:
            seen_hashes_df = state_df.join(hashes_df, "mark", "left_semi").select(
                "mark"
            )
            hash_counts_df = (
                batch_df.select("mark").union(seen_hashes_df).groupBy("mark").count()
            )
            duplicate_hashes_df = broadcast_if_small(
                hash_counts_df.filter(col("count") > 1).select("mark")
            )
        unique_df = batch_df.join(duplicate_hashes_df, "mark", "left_anti").withColumn(
            "last_received", col("received_at")
        )
        candidates_df, state_df = (
            df.join(duplicate_hashes_df, "mark", "left_semi")
            for df in (batch_df, state_df)
        )

        # Pre-aggregate duplicates into window-sized time buckets, since only the first in each bucket can be kept.
        buckets_df = candidates_df.groupBy(
            *content_columns, arrival_micros - pmod(arrival_micros, lit(window_micros))
        ).agg(
            F.min(struct("received_at", "record_id")).alias("first"),
            F.max("received_at").alias("last_received"),
        )
        earliest_df = materialize(
            buckets_df.select("first.*", *content_columns, "last_received", digest)
        )
        previous_arrival_micros = lag(unix_micros("last_received")).over(
            Window.partitionBy("content").orderBy("last_received", "record_id")
        )
        gaps_df = earliest_df.unionByName(
            state_df, allowMissingColumns=True
        ).withColumn("pause", arrival_micros - previous_arrival_micros)
        is_first = col("record_id").isNotNull() & (
            col("pause").isNull() | (col("pause") > window_micros)
        )
        txn.append(
            DEDUPLICATED_RECORDS,
            unique_df.unionByName(gaps_df, allowMissingColumns=True).filter(is_first),
        )
        txn.replace(
            _DEDUP_STATE,
            unique_df.unionByName(earliest_df, allowMissingColumns=True),
            expired_days,
        )

    return write_to_store(records, target, process_batch, every)


def detect_new_terms(
    records: DataFrame, totals: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append to ``NEW_TERMS`` the first record of each canonical term not in ``totals`` when the stream first started."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        if _KNOWN_TERMS.name not in txn.schemas():
            known_terms_df = totals.filter(is_non_empty("search_term")).select(
                canonical_tones("search_term").alias("term")
            )
            txn.append(_KNOWN_TERMS, known_terms_df.distinct())
        first_record = F.min(
            struct("received_at", "record_id", col("search_term").alias("spelling"))
        ).alias("first")
        terms_df = (
            batch_df.withColumn("term", canonical_tones("search_term"))
            .groupBy("term")
            .agg(first_record)
        )
        seen_terms_df = txn.read(_KNOWN_TERMS).union(txn.read(NEW_TERMS).select("term"))
        txn.append(
            NEW_TERMS,
            terms_df.join(seen_terms_df, "term", "left_anti").select("term", "first.*"),
        )

    searches_df = records.filter(is_non_empty("search_term")).select(
        "record_id", "received_at", "search_term"
    )
    return write_to_store(searches_df, target, process_batch, every)
