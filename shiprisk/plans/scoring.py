"""Score booked shipments before they are dispatched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.ml.encoding import Codebook
from shiprisk.ml.explanation import explain_bookings, factor_effects
from shiprisk.ml.features import with_features
from shiprisk.ml.lateness import LatenessModel, late_days
from shiprisk.ml.predictor import Predictor, reroute
from shiprisk.ml.settings import DEFAULT_SETTINGS, ModelSettings
from shiprisk.ml.splitting import TEST, TRAIN, stratified_split
from shiprisk.ml.training import prepare_examples
from shiprisk.operators.enrichment import enrich_shipments
from shiprisk.operators.repeats import derive_deduplicated
from shiprisk.plans.features import enrich_bookings
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import SHIPMENT_DETAIL_COLUMNS
from shiprisk.sources.scratch import resolve_output_dir, stage
from shiprisk.sources.tables import (
    create_local_df,
    read_freight_tables,
    read_table,
    write_table,
    write_tables,
)

_EXPECTED_COSTS_SCHEMA = "source string, shipment_id bigint, split string, late_days int, predicted_days double, expected_cost double"


def _read_distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`enrich_bookings`, deduplicated."""
    bookings = read_table(spark, data_dir, "planned_shipments")
    return derive_deduplicated(
        read_freight_tables(spark, data_dir, bookings), enrich_shipments
    )


def stored_predictor(
    spark: SparkSession, data_dir: str, model_dir: str, settings: ModelSettings
) -> Predictor:
    """Load the predictor from ``model_dir``, fitting and saving one if missing. To retrain, use a new directory."""
    if not Predictor.is_stored(spark, model_dir):
        Predictor.fit(read_freight_tables(spark, data_dir), settings).save(model_dir)
    return Predictor.load(spark, model_dir)


def predict_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each booking's delay probability and risk level, write to ``output_dir/predictions`` and return the rows.

    Uses the model in ``model_dir`` (default ``output_dir/model``), fitting it only if it does not exist.
    """
    output_dir = resolve_output_dir(spark, output_dir, "predict_delays")
    predictor = stored_predictor(
        spark, data_dir, model_dir or f"{output_dir}/model", settings
    )
    scored = predictor.score(_read_distinct_bookings(spark, data_dir), rules)
    predictions = scored.select(
        *SHIPMENT_DETAIL_COLUMNS, "delay_probability", "predicted_delay", "risk_level"
    )
    return write_table(predictions, output_dir, "predictions")


def reroute_planned_shipments(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each booking, find the route on the same lane with the lowest predicted delay probability.

    If ``model_dir`` is set, shares the saved model with :func:`predict_delays`; otherwise fits a new one.
    """
    if model_dir:
        predictor = stored_predictor(spark, data_dir, model_dir, settings)
    else:
        predictor = Predictor.fit(read_freight_tables(spark, data_dir), settings)
    return reroute(
        predictor,
        _read_distinct_bookings(spark, data_dir),
        read_table(spark, data_dir, "routes"),
    )


def explain_booking_risk(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Decompose each booking's delay probability into a baseline and the contribution of each risk factor.

    If ``model_dir`` is set, explains the saved model used by :func:`predict_delays`; otherwise fits a new one.
    """
    bookings = _read_distinct_bookings(spark, data_dir)
    if model_dir:
        return factor_effects(
            stored_predictor(spark, data_dir, model_dir, settings), bookings
        )
    return explain_bookings(read_freight_tables(spark, data_dir), bookings, settings)


def forecast_holding_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a model to predict days late, and estimate the holding cost of every historical and booked shipment.

    Overwrites ``model``, ``test_errors`` and ``booking_costs`` in ``output_dir``; bookings are scored with the reloaded
    model. If no training row has a non-null ``late_days``, writes nothing and returns an empty DataFrame.
    """
    output_dir = resolve_output_dir(spark, output_dir, "forecast_holding_cost")
    tables = read_freight_tables(spark, data_dir)
    codebook = Codebook.learn(tables)
    examples = stratified_split(
        prepare_examples(tables, codebook), settings
    ).withColumn("late_days", late_days())
    train_df = examples.filter(
        (F.col("split") == TRAIN) & F.col("late_days").isNotNull()
    )
    empty_df = create_local_df(spark, [], _EXPECTED_COSTS_SCHEMA)
    if train_df.isEmpty():
        return empty_df
    LatenessModel.fit(train_df, codebook, settings).save(f"{output_dir}/model")
    model = LatenessModel.load(spark, f"{output_dir}/model")

    def estimate_costs(source: str, df: DataFrame) -> DataFrame:
        cost_cols = {
            "source": F.lit(source),
            "expected_cost": F.col("predicted_days") * rules.cost_per_day,
        }
        estimates = empty_df.unionByName(
            model.predict(df).withColumns(cost_cols), allowMissingColumns=True
        )
        return estimates.select(*empty_df.columns)

    historical_costs = stage(estimate_costs("history", examples), "expected-costs")
    booking_costs = estimate_costs(
        "planned",
        with_features(enrich_bookings(spark, data_dir).distinct(), model.codebook),
    )
    reports = {
        "test_errors": model.errors(historical_costs.filter(F.col("split") == TEST)),
        "booking_costs": booking_costs,
    }
    return historical_costs.union(
        write_tables(spark, reports, output_dir)["booking_costs"]
    )
