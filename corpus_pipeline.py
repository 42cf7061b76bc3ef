"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns, regardless of
column names. No stage truncates long texts, and empty input produces empty output. The two deduplication stages
collapse duplicate rows into one; the other stages process each row separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallybook.llm import exact_dedup, language_id, pii, simhash
from tallybook.llm.frames import unique_column_name
from tallybook.llm.queries import build_packing_plan, read_corpus_table, spread
from tallybook.scratch import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and keep the texts it classifies with high confidence.

    Drops texts that are null, have no letters or use an unseen script. A null or wrong ``lang`` alone does not drop a row.
    """
    docs = spread(docs)
    return language_id.filter_by_confidence(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest id. Null is treated as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and update ``n_chars`` for modified texts. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = pii.redact(
        docs.withColumn(original_col, col("text")), pii.train(docs)
    )
    if "n_chars" in docs.columns:
        is_changed = col("text") != col(original_col)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return redacted_df.drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens. A null or empty text counts as a single end-of-text token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs
