"""Cluster search terms into topics by the dishes they return.

Each dish is initialized with a random embedding whose norm grows with its number of terms. Averaging from dishes to
terms, back, and to terms again gives similar embeddings to terms that share dishes. These are clustered by direction.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from tallybook.models.kmeans import assign_clusters
from tallybook.operators.joins import null_safe_join
from tallybook.reports.dishes import get_search_impressions
from tallybook.scratch import materialize, materialize_with_metrics
from tallybook.sources.tables import read_table

_EMBEDDING_COLUMNS = [f"x{dim}" for dim in range(24)]
_ITERATIONS = 10


def cluster_terms_by_dishes(records: DataFrame, k: int = 20) -> DataFrame:
    """Return the number of ``dishes`` and the assigned ``topic`` for each canonical search term."""
    edges = materialize(get_search_impressions(records).toDF("term", "dish").distinct())
    return assign_clusters(
        _center_and_normalize(_embed_terms(edges)), k, _ITERATIONS, "topic"
    ).withColumnRenamed("links", "dishes")


def _embed_terms(edges: DataFrame) -> DataFrame:
    init_exprs = [
        f"sign(xxhash64(dish, '{dim}')) * sqrt(count) AS {dim}"
        for dim in _EMBEDDING_COLUMNS
    ]
    embeddings = edges.groupBy("dish").count().selectExpr("dish", *init_exprs)
    agg_exprs = [
        count("*").alias("links"),
        *(expr(f"avg({dim}) AS {dim}") for dim in _EMBEDDING_COLUMNS),
    ]
    for source, target in (("dish", "term"), ("term", "dish"), ("dish", "term")):
        embeddings = (
            null_safe_join(edges, embeddings, [source]).groupBy(target).agg(*agg_exprs)
        )
    return embeddings


def _center_and_normalize(embeddings: DataFrame) -> DataFrame:
    """Mean-center and L2-normalize the embeddings. Centering removes the bias from dishes shown for every term."""
    embeddings, means = materialize_with_metrics(
        embeddings, **{dim: expr(f"nvl(avg({dim}), 0)") for dim in _EMBEDDING_COLUMNS}
    )
    centered = embeddings.selectExpr(
        "term",
        "links",
        *(f"{dim} - {means[dim]:e} AS {dim}" for dim in _EMBEDDING_COLUMNS),
    )
    norm = expr(
        f"greatest(sqrt({' + '.join(f'{dim} * {dim}' for dim in _EMBEDDING_COLUMNS)}), 1e-9)"
    )
    unit_vector = array_to_vector(
        array(*(expr(f"{dim} / length") for dim in _EMBEDDING_COLUMNS))
    )
    return centered.withColumn("length", norm).select(
        "term", "links", unit_vector.alias("point")
    )


def term_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search terms into twenty topics by the dishes they return."""
    return cluster_terms_by_dishes(read_table(spark, data_dir, "impressions"))
