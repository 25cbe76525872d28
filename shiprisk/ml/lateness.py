"""Predict a shipment's delay in days before dispatch, as the basis for its expected cost."""

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.ml.encoding import CODEBOOK_SCHEMA, Codebook
from shiprisk.ml.ensembles import sum_of_trees
from shiprisk.ml.forest import fit_regression_forest
from shiprisk.ml.settings import DEFAULT_SETTINGS, ModelSettings
from shiprisk.sources.tables import create_local_df

# Clip delays at this quantile during training so that a few outliers don't dominate every split.
_CLIP_QUANTILE = 0.995


def late_days() -> Column:
    """Return 0 for on-time shipments and ``delay_days`` for late ones, or null if that value is missing or negative."""
    return F.when(F.col("is_delayed") == 0, 0).when(
        F.col("delay_days") >= 0, F.col("delay_days")
    )


@dataclass(frozen=True)
class LatenessModel:
    """A regression forest for delay days. ``scale`` corrects the clipping bias; ``mean_days`` is the training mean."""

    codebook: Codebook
    forest: RandomForestRegressionModel
    scale: float
    mean_days: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        codebook: Codebook,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> "LatenessModel":
        """Fit on the staged ``train_df``, which must be non-empty, with features and non-null ``late_days``."""
        days = F.col("late_days")
        num_rows, mean_days, cap = train_df.agg(
            F.count("*"), F.avg(days), F.percentile(days, _CLIP_QUANTILE)
        ).first()
        clipped_days = F.least(days.cast("double"), F.lit(max(cap, 1.0)))
        (clipped_mean,) = train_df.agg(F.avg(clipped_days)).first()
        forest = fit_regression_forest(
            train_df,
            num_rows,
            clipped_days,
            max(cap, 1.0),
            min_rows=5,
            settings=settings,
        )
        return cls(
            codebook,
            forest,
            mean_days / clipped_mean if clipped_mean else 1.0,
            mean_days,
        )

    def save(self, path: str) -> None:
        """Save the model and its category codes, overwriting any existing model."""
        spark = self.codebook.codes.sparkSession
        self.forest.write().overwrite().save(f"{path}/forest")
        self.codebook.codes.write.parquet(f"{path}/codes", mode="overwrite")
        stats_df = create_local_df(
            spark, [(self.scale, self.mean_days)], "scale double, mean_days double"
        )
        stats_df.write.parquet(f"{path}/figures", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LatenessModel":
        """Load a saved model."""
        codebook = Codebook.from_codes(
            spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/codes")
        )
        forest = (
            RandomForestRegressionModel.read().session(spark).load(f"{path}/forest")
        )
        return cls(codebook, forest, *spark.read.parquet(f"{path}/figures").first())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_days`` column. Requires the feature columns."""
        unscaled_days = (
            sum_of_trees(df.sparkSession, self.forest) / self.forest.getNumTrees
        )
        return df.withColumn("predicted_days", unscaled_days * self.scale)

    def errors(self, predictions_df: DataFrame) -> DataFrame:
        """Return one row with the MAE and RMSE, in days, of the model and of a training-mean baseline."""
        metrics = [F.count("late_days").alias("shipments")]
        for name, prediction in {
            "model": F.col("predicted_days"),
            "baseline": F.lit(self.mean_days),
        }.items():
            error = prediction - F.col("late_days")
            metrics += [
                F.avg(F.abs(error)).alias(f"{name}_mae"),
                F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"),
            ]
        return predictions_df.agg(*metrics)
