"""K-means clustering over a vector column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from tallybook.scratch import materialize_with_metrics

_SEED = 7


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values. Parsing JSON is the only way to do so in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def assign_clusters(
    points_df: DataFrame, k: int, max_iter: int, prediction_col: str
) -> DataFrame:
    """Fit k-means and replace the ``point`` vector column with its cluster id in ``prediction_col``."""
    points_df, metrics = materialize_with_metrics(points_df, rows=count("*"))
    if not metrics["rows"]:
        return points_df.withColumn(prediction_col, lit(0)).drop("point")
    kmeans = KMeans(
        featuresCol="point",
        predictionCol=prediction_col,
        k=k,
        maxIter=max_iter,
        tol=1e-3,
        seed=_SEED,
    )
    return kmeans.fit(points_df).transform(points_df).drop("point")
