"""Visitor behavior reports: sessions, page transitions, retention, campaign attribution and crawler detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from tallybook.functions.basics import empty_to_null, is_non_empty, parse_integer
from tallybook.functions.times import (
    DAY_SECONDS,
    to_local_week_start,
    extract_date_part,
)
from tallybook.functions.vietnamese import canonical_tones
from tallybook.operators.joins import null_safe_join
from tallybook.operators.timeline import (
    VISIT_GAP_SECONDS,
    assign_visits,
    aggregate_event_spans,
    period,
    select_tracked_events,
    with_previous_event,
)
from tallybook.scratch import materialize
from tallybook.sources.tables import read_records, read_table


def visits(records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each track's records into one row per visit, splitting on gaps longer than ``gap_seconds``."""
    events = select_tracked_events(
        records, "record_id", "page_id", "search_term", "position"
    )
    event = struct("second", "record_id", "page_id")
    searches = materialize(
        events.groupBy(
            "track_id", period(gap_seconds).alias("period"), "search_term"
        ).agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("impressions"),
            F.max(parse_integer("position")).alias("max_position"),
        )
    )
    spans = searches.groupBy("track_id", "period").agg(
        F.min("first.second").alias("start"), F.max("last.second").alias("end")
    )
    sessionized = null_safe_join(
        searches, assign_visits(spans, gap_seconds), ["track_id", "period"]
    )
    return (
        sessionized.withColumn("term", canonical_tones(empty_to_null("search_term")))
        .groupBy("track_id", timestamp_seconds("visit").alias("visit_start"))
        .agg(
            timestamp_seconds(F.max("end")).alias("visit_end"),
            F.sum("impressions").alias("impressions"),
            count_distinct("term").alias("terms"),
            F.max("max_position").alias("max_position"),
            F.min("first")["page_id"].alias("entry_page"),
            F.max("last")["page_id"].alias("exit_page"),
        )
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visit's time span, search count, maximum position, and entry and exit pages."""
    return visits(read_records(spark, data_dir))


def _count_page_steps(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the ``count`` of steps from the previous page (``before``) to a track's next ``page_id``.

    ``left_between`` flags steps that cross a visit boundary, and ``is_last`` flags the end of the track.
    """
    page_events = select_tracked_events(
        records.filter(is_non_empty("page_id")), "record_id", "page_id"
    )
    exceeds_gap = col("second") - col("previous.second") > gap_seconds
    steps = with_previous_event(
        page_events,
        "page_id",
        keep=exceeds_gap | (col("page_id") != col("previous.page_id")),
    )
    # Records without a page can keep a visit active, so steps across a gap retain their track and time for the join.
    gap_key = when(
        exceeds_gap,
        struct("track_id", period(gap_seconds).alias("period"), "previous.second"),
    )
    steps = steps.groupBy(
        col("previous.page_id").alias("before"),
        "page_id",
        "is_last",
        gap_key.alias("pause"),
    ).count()
    spans = assign_visits(
        aggregate_event_spans(select_tracked_events(records), gap_seconds), gap_seconds
    )
    sessionized = null_safe_join(
        steps.select("*", "pause.*"), spans, ["track_id", "period"], "left"
    )
    return sessionized.withColumn(
        "left_between", coalesce(col("visit") > col("second"), lit(False))
    )


def count_page_transitions(
    records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count transitions between different pages within visits. A null page marks a visit's start or end."""

    def build_transition(
        from_page: Column, to_page: Column, occurred: Column
    ) -> Column:
        return struct(
            from_page.alias("from_page"),
            to_page.alias("to_page"),
            occurred.alias("made"),
        )

    previous_page = col("before")
    page = col("page_id")
    is_new_visit = col("left_between")
    null_page = lit(None).cast("string")
    candidates = array(
        build_transition(
            previous_page,
            page,
            occurred=~is_new_visit & ~previous_page.eqNullSafe(page),
        ),
        build_transition(previous_page, null_page, occurred=is_new_visit),
        build_transition(null_page, page, occurred=is_new_visit),
        build_transition(page, null_page, occurred=col("is_last")),
    )
    transitions = (
        _count_page_steps(records, gap_seconds)
        .select(inline(candidates), "count")
        .filter("made")
    )
    counts = transitions.groupBy("from_page", "to_page").agg(
        F.sum("count").alias("moves")
    )
    return counts.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page transitions, including visit entries and exits."""
    return count_page_transitions(read_table(spark, data_dir, "impressions"))


def retention(totals: DataFrame) -> DataFrame:
    """Compute weekly retention, with visitors grouped into cohorts by the week they were first seen."""
    tracked = totals.filter(col("date").isNotNull() & is_non_empty("track_id"))
    active_weeks = tracked.select(
        "track_id", to_local_week_start("date").alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("track_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_tracks"))
        .withColumn(
            "cohort_size",
            F.max("active_tracks").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_tracks") / col("cohort_size"))
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each week's new visitors who return in later weeks."""
    return retention(read_table(spark, data_dir, "stored_totals"))


def compute_peak_rates(
    records: DataFrame, window_seconds: int = 60, crawler_threshold: int = 120
) -> DataFrame:
    """Return each track's peak record count over a sliding window, and the earliest window with that count."""
    per_second = (
        select_tracked_events(records)
        .groupBy("track_id", "second")
        .agg(count("*").alias("records"))
    )
    # Partition the window by time bucket. Each bucket gets a copy of the next bucket's rows that its windows overlap.
    bucket_seconds = 60 * window_seconds
    first_bucket = floor((col("second") - window_seconds + 1) / bucket_seconds)
    forward_window = (
        Window.partitionBy("track_id", "stretch")
        .orderBy("second")
        .rangeBetween(0, window_seconds - 1)
    )
    rates = (
        per_second.withColumn(
            "stretch", explode(sequence(first_bucket, period(bucket_seconds)))
        )
        .withColumn("rate", F.sum("records").over(forward_window))
        .filter(col("stretch") == period(bucket_seconds))
    )
    return rates.groupBy("track_id").agg(
        F.sum("records").alias("records"),
        F.max("rate").alias("peak_records"),
        timestamp_seconds(F.min(struct(-col("rate"), "second"))["second"]).alias(
            "peak_start"
        ),
        (F.max("rate") > crawler_threshold).alias("suspect"),
    )


def crawler_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracking id's peak impression rate and flag suspected crawlers, which distort the totals."""
    return compute_peak_rates(read_records(spark, data_dir))


def attribute_impressions_to_campaigns(
    records: DataFrame, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Count impressions per day and ad keyword, using last-touch attribution within the lookback window.

    Events are grouped into time buckets as long as the lookback, with one row per second. Each bucket's last
    touch is carried into the next bucket as a row with a null ``second``, which sorts first.
    """
    touch = when(
        is_non_empty("utm_term"), struct("second", "record_id", "utm_term")
    ).alias("touch")
    events = select_tracked_events(
        records, "record_id", "utm_term", extract_date_part("fluentd_time").alias("day")
    )
    current_key = struct(period(lookback_seconds).alias("stretch"), "second", "day")
    carryover_key = struct(
        (period(lookback_seconds) + 1).alias("stretch"),
        lit(None).alias("second"),
        lit(None).alias("day"),
    )
    bucket_keys = when(
        is_non_empty("utm_term"), array(current_key, carryover_key)
    ).otherwise(array(current_key))
    per_second = (
        events.select("track_id", touch, explode(bucket_keys).alias("place"))
        .groupBy("track_id", "place.stretch", "place.second", "place.day")
        .agg(F.max("touch").alias("touch"), count("*").alias("records"))
    )
    last_touch = F.max("touch").over(
        Window.partitionBy("track_id", "stretch").orderBy("second")
    )
    campaign = when(
        col("second") - col("touch.second") <= lookback_seconds, col("touch.utm_term")
    )
    attributed = per_second.withColumn("touch", last_touch).dropna(subset="second")
    return attributed.groupBy("day", campaign.alias("campaign")).agg(
        F.sum("records").alias("impressions"),
        count_distinct("track_id").alias("tracks"),
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions attributed to the visitor's most recent ad keyword, with a one-day lookback."""
    return attribute_impressions_to_campaigns(read_records(spark, data_dir))
