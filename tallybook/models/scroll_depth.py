"""Predict the scroll depth of a list, to decide how many items to prefetch.

Log depth is modelled as a sum of effects, each fitted to the residuals of the previous ones. An effect
is a DataFrame of regularized group means, since it may have one row per visitor.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, lit, log

from tallybook.models.holdout import HOLDOUT_START_DATE, split_by_day
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.rollup import combine
from tallybook.schema import ROLLUP_KEY
from tallybook.scratch import materialize_with_metrics
from tallybook.sources.tables import read_table

_EFFECTS = (("page_id", "block_id"), ("platform",), ("track_id",))
# Pseudo-count added to each group's size to shrink its effect towards zero.
_SHRINKAGE = 3


def _add_effect(df: DataFrame, effect_df: DataFrame) -> DataFrame:
    joined = null_safe_join(df, effect_df, effect_df.drop("effect").columns, "left")
    return joined.withColumn(
        "estimate", col("estimate") + coalesce("effect", lit(0.0))
    ).drop("effect")


@dataclass(frozen=True)
class ScrollDepthModel:
    level: float
    effects: list[DataFrame]

    @classmethod
    def fit(cls, df: DataFrame) -> "ScrollDepthModel":
        """Fit the model to rollup rows, which must be unique per key and have ``max_position`` >= 1."""
        features = [name for group_cols in _EFFECTS for name in group_cols]
        group_stats, metrics = materialize_with_metrics(
            df.groupBy(*features).agg(
                count("*").alias("lists"), F.sum(log("max_position")).alias("depth")
            ),
            level=F.sum("depth") / F.sum("lists"),
        )
        model = cls(metrics["level"] or 0.0, [])
        group_stats = group_stats.withColumn("estimate", lit(model.level))
        mean_residual = F.sum(col("depth") - col("lists") * col("estimate")) / (
            F.sum("lists") + _SHRINKAGE
        )
        for group_cols in _EFFECTS:
            model.effects.append(
                broadcast_if_small(
                    group_stats.groupBy(*group_cols).agg(mean_residual.alias("effect"))
                )
            )
            group_stats = _add_effect(group_stats, model.effects[-1])
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` depth, clamped to at least 1. Feature values unseen in training have no effect."""
        df = df.withColumn("estimate", lit(self.level))
        for effect_df in self.effects:
            df = _add_effect(df, effect_df)
        return df.withColumn("predicted", greatest(exp("estimate"), lit(1.0))).drop(
            "estimate"
        )


def scroll_depth_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on the days before the holdout and return each holdout list's ``actual`` and ``predicted`` depth."""
    rollups = combine(
        read_table(spark, data_dir, "stored_totals").filter(col("max_position") >= 1)
    )
    train_df, holdout_df = split_by_day(rollups, holdout_start)
    return ScrollDepthModel.fit(train_df).predict(
        holdout_df.select(*ROLLUP_KEY, col("max_position").alias("actual"))
    )
