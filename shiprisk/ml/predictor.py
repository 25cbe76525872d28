"""The production model for scoring bookings: a random forest fitted on all history, saved with its category codes."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.bands import risk_level
from shiprisk.ml.encoding import CODEBOOK_SCHEMA, Codebook
from shiprisk.ml.features import with_features
from shiprisk.ml.models import TreeModel
from shiprisk.ml.settings import DEFAULT_SETTINGS, RANDOM_FOREST, ModelSettings
from shiprisk.ml.training import TrainingSet, fit_random_forest, prepare_examples
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.network import LANE
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.filesystem import exists
from shiprisk.sources.scratch import scratch_scope
from shiprisk.sources.tables import SUCCESS_MARKER_OPTIONS, FreightTables


@dataclass(frozen=True)
class Predictor:
    """The codebook and fitted model needed to score enriched shipments."""

    codebook: Codebook
    model: TreeModel

    @classmethod
    def fit(
        cls, tables: FreightTables, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> "Predictor":
        """Fit the codebook and the forest on all labelled shipments, then clean up the staged examples."""
        codebook = Codebook.learn(tables)
        with scratch_scope(tables.spark):
            return cls(
                codebook,
                fit_random_forest(
                    TrainingSet(prepare_examples(tables, codebook)), settings
                ),
            )

    def save(self, path: str) -> None:
        """Save the predictor. The codes are written last, so their ``_SUCCESS`` marker indicates a complete save.

        A complete predictor is never overwritten: an interrupted write could pair the new forest with the old codes.
        """
        if self.is_stored(self.codebook.codes.sparkSession, path):
            raise FileExistsError(
                f"{path} already holds a predictor. Store a retrained one in a new folder."
            )
        self.model.ensemble.write().overwrite().save(f"{path}/forest")
        self.codebook.codes.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{path}/codes", mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load a saved predictor."""
        codebook = Codebook.from_codes(
            spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/codes")
        )
        forest = (
            RandomForestClassificationModel.read().session(spark).load(f"{path}/forest")
        )
        return cls(codebook, TreeModel(RANDOM_FOREST, forest))

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a complete predictor exists at ``path``."""
        return exists(spark, f"{path}/codes/_SUCCESS")

    def score(
        self, enriched_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
    ) -> DataFrame:
        """Add ``delay_probability``, ``predicted_delay`` and ``risk_level``. Each row is scored independently."""
        scored_df = self.model.predict(with_features(enriched_df, self.codebook))
        level = risk_level(F.col("delay_probability"), rules.risk_edges).alias(
            "risk_level"
        )
        return scored_df.select(
            *enriched_df.columns, "delay_probability", "predicted_delay", level
        )


def reroute(
    predictor: Predictor, bookings_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Find the route with the lowest predicted risk on each booking's lane. Bookings must be enriched and deduplicated.

    Each candidate route overrides only the booking's distance, transport mode and average transit days. Ties go to the
    booked route, then to the lowest route id.

    Booking rows are small but expensive to score on lanes with many routes, so they are repartitioned by id first.
    Candidates are scored and aggregated in the task that generates them, and are never shuffled.
    """
    bookings_df = bookings_df.repartition(
        get_shuffle_partitions(bookings_df.sparkSession), "shipment_id"
    )
    route_features = ("distance_km", "transport_mode", "avg_days")
    option_id = F.col("option_id")
    is_booked = F.col("option_id") == F.col("route_id")
    bookings_with_lane_df = lookup_join(
        bookings_df, routes_df.select("route_id", *LANE), "route_id"
    )
    lane_routes_df = routes_df.select(
        *LANE, F.struct("route_id", *route_features).alias("route")
    )
    # A route with a missing city has a null join key, so its bookings are unmatched and keep only the booked route.
    candidates_df = (
        lookup_join(bookings_with_lane_df, lane_routes_df, LANE, "left")
        .withColumn("option_id", F.coalesce("route.route_id", "route_id"))
        .withColumns(
            {
                name: F.when(is_booked, F.col(name)).otherwise(F.col("route")[name])
                for name in route_features
            }
        )
    )
    best_candidate = F.min(
        F.struct("delay_probability", (~is_booked).alias("is_move"), option_id)
    )
    return (
        predictor.score(candidates_df)
        .groupBy("shipment_id", "route_id")
        .agg(
            F.count_if(~is_booked).cast("int").alias("alternatives"),
            F.max(F.when(is_booked, F.col("delay_probability"))).alias(
                "delay_probability"
            ),
            best_candidate["option_id"].alias("best_route_id"),
            best_candidate["delay_probability"].alias("best_probability"),
        )
    )
