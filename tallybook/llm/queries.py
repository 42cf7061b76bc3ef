"""Jobs that run the corpus operators on a data directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallybook.llm import (
    bit_sliced_search,
    exact_dedup,
    language_id,
    lm_scoring,
    packing,
    piece_codec,
    pii,
    sharding,
    simhash,
    toxicity,
    word_baseline,
)
from tallybook.llm.frames import row_key, text_or_empty
from tallybook.llm.pii_labelers import BASE_KINDS
from tallybook.operators.joins import broadcast_if_small, null_safe_join

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def spread(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if the partition count is below the default parallelism; otherwise skip the shuffle."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under word-count and self-attention models trained on a 90% split."""
    docs = _read_repartitioned_documents(spark, data_dir)
    docs = docs.select(
        row_key().alias("key"), "doc_id", in_fold(0, 10).alias("held_out"), "text"
    )
    word_counts = word_baseline.count_words(docs.filter("NOT held_out"))
    tokenized_df = lm_scoring.tokenize(docs)
    model = lm_scoring.train(tokenized_df.filter("NOT held_out"))
    scores = lm_scoring.score(
        tokenized_df.select("key", "subwords"), model
    ).dropDuplicates(["key"])
    joined_df = null_safe_join(word_baseline.score(docs, word_counts), scores, ["key"])
    return joined_df.withColumn(
        "train_tokens", lit(word_counts.tokens).cast("bigint")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using positive-unlabeled learning on a 75% training split.

    Training documents labeled toxic are the positives, and the entire training split is the unlabeled set. The
    remaining training labels are used only to estimate the class prior.
    """
    docs = _read_repartitioned_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "text"
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    class_prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    unlabeled_df = docs.filter("NOT held_out")
    toxic_df = unlabeled_df.join(
        broadcast_if_small(labels.filter("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    scored_df = toxicity.score(
        docs, toxicity.train(toxic_df, unlabeled_df, class_prior)
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = _read_repartitioned_documents(spark, data_dir)
    model = language_id.train(docs.filter(~in_fold(2, 4)))
    predictions = language_id.identify_language(
        docs.select("doc_id", in_fold(2, 4).alias("held_out"), "text"), model
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.label_duplicates(read_corpus_table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = bit_sliced_search.quantise(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return bit_sliced_search.search(
        bit_sliced_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    encoded_df = piece_codec.encode_and_verify(
        _read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_ids"), "ids", "round_trip"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum for the base spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_spans(docs, pii.train(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate cluster."""
    docs = _read_repartitioned_documents(spark, data_dir)
    labeled_df = simhash.label_near_duplicates(docs, shingle_words=4, radius=4)
    return labeled_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, with a checksum of each text after sharding."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to positions in 4,096-token sequences, replacing their token ids with a checksum."""
    pieces = packing.chunk_documents(spread(docs))
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for the ``documents`` table."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))
