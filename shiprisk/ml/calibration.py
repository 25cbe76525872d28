"""Calibrate model scores into probabilities that match observed shipment delay rates."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.concurrency import map_concurrently
from shiprisk.functions.outcomes import late_count
from shiprisk.operators.forecasts import filter_evaluable
from shiprisk.sources.scratch import stage


def calibrate_scores(forecasts: DataFrame) -> DataFrame:
    """Return the shipment count, delayed count and exact isotonic regression estimate per model and distinct score.

    Equal scores are aggregated into one weighted point. MLlib pools adjacent violators within each range partition in
    parallel, then merges only the pool endpoints, whose number grows far more slowly than the row count.
    """
    count_exprs = F.count("*").alias("shipments"), late_count().alias("delayed")
    score_counts = stage(
        filter_evaluable(forecasts).groupBy("model", "score").agg(*count_exprs),
        "score-counts",
    )
    isotonic = IsotonicRegression(
        featuresCol="score",
        weightCol="shipments",
        predictionCol="calibrated_probability",
    )

    def calibrate(model: str) -> DataFrame:
        scores = score_counts.filter(F.col("model") == model)
        return (
            isotonic.copy()
            .fit(scores.withColumn("label", F.col("delayed") / F.col("shipments")))
            .transform(scores)
        )

    models = [model for (model,) in score_counts.select("model").distinct().collect()]
    empty_df = score_counts.limit(0).withColumn("calibrated_probability", F.lit(0.0))
    return reduce(
        DataFrame.union,
        map_concurrently(forecasts.sparkSession, calibrate, models).values(),
        empty_df,
    )
