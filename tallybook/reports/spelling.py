"""Reports on search term spelling: tone placement, missing accents, typos and syllable collocations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallybook.functions.basics import (
    empty_to_null,
    evaluate_once,
    is_non_empty,
    sum_or_zero,
)
from tallybook.functions.vietnamese import (
    collation_key,
    canonical_tones,
    composed,
    folded,
    has_accents,
)
from tallybook.operators.edits import find_single_edit_edges
from tallybook.operators.graph import connected_components
from tallybook.operators.joins import null_safe_join
from tallybook.operators.ranking import top_per_group
from tallybook.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import read_table


def _spellings(records: DataFrame) -> DataFrame:
    """Count ``records`` per raw search term, so downstream text functions run once per distinct spelling."""
    searches = records.filter(is_non_empty("search_term"))
    return searches.groupBy(col("search_term").alias("spelling")).agg(
        count("*").alias("records")
    )


def _get_folded_spellings(records: DataFrame) -> DataFrame:
    return (
        _spellings(records)
        .withColumn("folded", evaluate_once(folded("spelling")))
        .filter(is_non_empty("folded"))
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """For each canonical term with multiple spellings, rank them by frequency and classify how each differs from it."""
    variant_kind = (
        when(col("spelling") == col("term"), "canonical")
        .when(col("composed") == col("term"), "encoding")
        .otherwise("tone_placement")
    )
    # Window partitions stay small: one row per tone placement and encoding variant, not one per record.
    term_window = Window.partitionBy("term")
    return (
        _spellings(records)
        .withColumns(
            {"term": canonical_tones("spelling"), "composed": composed("spelling")}
        )
        .select(
            "spelling",
            "term",
            "records",
            (col("records") / F.sum("records").over(term_window)).alias("share"),
            row_number()
            .over(term_window.orderBy(desc("records"), "spelling"))
            .alias("spelling_rank"),
            variant_kind.alias("kind"),
        )
        .filter(col("share") < 1)
    )


def term_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw spellings that normalize to each canonical search term, with their frequencies."""
    return find_spelling_variants(read_table(spark, data_dir, "impressions"))


def build_accent_map(records: DataFrame) -> DataFrame:
    """Return total and unaccented record counts and the most frequent accented term for each folded form."""
    accented_term = when(has_accents("spelling"), canonical_tones("spelling"))
    spellings = _get_folded_spellings(records).withColumn("term", accented_term)
    term_counts = spellings.groupBy("folded", "term").agg(
        F.sum("records").alias("uses")
    )
    is_unaccented = col("term").isNull()
    top_term = F.min(when(~is_unaccented, struct(-col("uses"), "term", "uses")))
    return term_counts.groupBy("folded").agg(
        F.sum("uses").alias("records"),
        sum_or_zero(when(is_unaccented, col("uses"))).alias("bare_records"),
        top_term["term"].alias("best_term"),
        coalesce(top_term["uses"], lit(0)).alias("best_records"),
    )


def unaccented_term_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unaccented search term to its most frequent accented form."""
    return build_accent_map(read_table(spark, data_dir, "impressions"))


def build_prefix_suggestions(
    records: DataFrame, k: int = 5, max_prefix_length: int = 10, min_visitors: int = 2
) -> DataFrame:
    """Return the top ``k`` terms by distinct visitors for each folded prefix, breaking ties alphabetically."""
    searches = records.filter(is_non_empty("search_term")).select(
        canonical_tones("search_term").alias("term"), "track_id"
    )
    terms = searches.groupBy("term").agg(
        count_distinct(empty_to_null("track_id")).alias("tracks")
    )
    prefix_lengths = F.slice(
        sequence(lit(1), lit(max_prefix_length)), 1, F.length("folded")
    )
    term_prefixes = (
        terms.filter(col("tracks") >= min_visitors)
        .withColumns({"folded": folded("term"), "key": collation_key("term")})
        .withColumn(
            "prefix",
            explode(transform(prefix_lengths, lambda length: left("folded", length))),
        )
    )
    suggestions = top_per_group(
        term_prefixes, ["prefix"], [desc("tracks"), "key"], k, "suggestion_rank"
    )
    return suggestions.select("prefix", "suggestion_rank", "term", "tracks")


def autocomplete_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an accent-insensitive autocomplete index with up to five suggestions per short prefix."""
    return build_prefix_suggestions(read_table(spark, data_dir, "impressions"))


def find_collocations(records: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Score syllable bigrams by pointwise mutual information (PMI), counting each search term once per visitor."""
    searches = records.filter(is_non_empty("track_id") & is_non_empty("search_term"))
    terms = searches.select(
        "track_id", lower(canonical_tones("search_term")).alias("text")
    )
    terms = terms.groupBy("text").agg(count_distinct("track_id").alias("searches"))
    num_bigrams = greatest(size("syllables") - 1, lit(0))
    bigrams = arrays_zip(
        F.slice("syllables", 1, num_bigrams).alias("first_syllable"),
        F.slice("syllables", 2, num_bigrams).alias("second_syllable"),
    )
    bigram_counts, metrics = materialize_with_metrics(
        terms.withColumn("syllables", regexp_extract_all("text", lit(r"(\S+)")))
        .select(inline(bigrams), "searches")
        .groupBy("first_syllable", "second_syllable")
        .agg(F.sum("searches").alias("occurrences")),
        occurrences=sum_or_zero("occurrences"),
    )
    scored = bigram_counts.filter(col("occurrences") >= min_occurrences)
    for side in ("first_syllable", "second_syllable"):
        scored = null_safe_join(
            scored,
            bigram_counts.groupBy(side).agg(F.sum("occurrences").alias(f"with_{side}")),
            [side],
        )
    expected_count = (
        col("with_first_syllable")
        / metrics["occurrences"]
        * col("with_second_syllable")
    )
    return scored.select(
        *bigram_counts.columns, log2(col("occurrences") / expected_count).alias("pmi")
    )


def syllable_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report syllable pairs likely to form a word, since Vietnamese separates a word's syllables with spaces."""
    return find_collocations(read_table(spark, data_dir, "impressions"))


def group_typos(records: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster folded forms into connected components of single edits, each labeled with its most frequent form.

    Forms shorter than ``min_length`` remain singletons, because one edit can turn them into a different word.
    """
    forms = (
        _get_folded_spellings(records)
        .groupBy("folded")
        .agg(F.sum("records").alias("records"))
    )
    forms = materialize(forms.withColumn("node", monotonically_increasing_id()))
    candidates = forms.filter(F.length("folded") >= min_length).select(
        "node", col("folded").alias("text")
    )
    clustered = forms.join(
        connected_components(find_single_edit_edges(candidates)), "node", "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    cluster_stats = clustered.groupBy("root").agg(
        F.min(struct(-col("records"), "folded"))["folded"].alias("leader"),
        count("*").alias("group_size"),
        F.sum("records").alias("group_records"),
    )
    return null_safe_join(clustered, cluster_stats, ["root"]).select(
        "folded", "leader", "group_size", "group_records"
    )


def typo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group search terms linked by single-character typos under their most frequent form."""
    return group_typos(read_table(spark, data_dir, "impressions"))
