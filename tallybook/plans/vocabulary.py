"""Jobs that normalize and sort Vietnamese search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tallybook.functions.vietnamese import collation_key, canonical_tones, composed
from tallybook.operators.ranking import add_global_row_number
from tallybook.scratch import materialize
from tallybook.sources.tables import read_table


def tones_old_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's search term to old-style tone marks (``hòa``), as stored in the totals."""
    return read_table(spark, data_dir, "impressions").select(
        "record_id", canonical_tones("search_term").alias("term")
    )


def tones_new_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's search term to new-style tone marks (``hoà``)."""
    term = canonical_tones("search_term", new_style=True)
    return read_table(spark, data_dir, "impressions").select(
        "record_id", term.alias("term")
    )


def tones_decomposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's search term as NFD in both tone styles, for indexes that store decomposed text."""
    return read_table(spark, data_dir, "impressions").select(
        "record_id",
        canonical_tones("search_term", decomposed=True).alias("old_style"),
        canonical_tones("search_term", new_style=True, decomposed=True).alias(
            "new_style"
        ),
    )


def build_sorted_vocabulary(
    records: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Return each distinct NFC search term with its record count and rank in Vietnamese collation order."""
    spelling_counts = (
        records.dropna(subset="search_term").groupBy("search_term").count()
    )
    terms = spelling_counts.groupBy(composed("search_term").alias("term")).agg(
        F.sum("count").alias("records")
    )
    terms = terms.withColumn(
        "key", collation_key(lower("term") if ignore_case else "term")
    )
    if not ignore_case:
        return add_global_row_number(terms, "key", "sort_rank").drop("key")
    terms = materialize(terms)
    return terms.join(
        add_global_row_number(terms.select("key").distinct(), "key", "sort_rank"), "key"
    ).drop("key")


def vietnamese_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank search terms in Vietnamese collation order, uppercase first."""
    return build_sorted_vocabulary(read_table(spark, data_dir, "impressions"))


def vietnamese_order_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank search terms in Vietnamese collation order; terms that differ only in case share a rank."""
    return build_sorted_vocabulary(
        read_table(spark, data_dir, "impressions"), ignore_case=True
    )
