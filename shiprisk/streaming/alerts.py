"""Score incoming bookings and emit an alert for each high-risk one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from shiprisk.ml.settings import DEFAULT_SETTINGS, ModelSettings
from shiprisk.operators.enrichment import enrich_shipments
from shiprisk.plans.scoring import stored_predictor
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import PLANNED_SHIPMENTS_SCHEMA, build_schema
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import read_freight_tables
from shiprisk.stores.batches import BatchTable
from shiprisk.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    run_deduplicated_stream,
    read_table_stream,
)

_BOOKING_FIELDS = [
    PLANNED_SHIPMENTS_SCHEMA[name]
    for name in ("shipment_id", "supplier_id", "route_id", "order_value")
]
_SCORED_BOOKINGS_SCHEMA = StructType(
    [
        *_BOOKING_FIELDS,
        *build_schema(delay_probability=DoubleType(), alert=BooleanType()),
    ]
)


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    pacing: Pacing = AVAILABLE_NOW,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each new booking once, append the high-risk ones to ``output_dir/alerts``, and return all scores so far.

    A model is trained only if none exists in ``model_dir`` (default: ``output_dir/model``), so a restarted stream
    reuses the same model and its scores match batch scoring.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_high_risk_alerts")
    predictor = stored_predictor(
        spark, data_dir, model_dir or f"{output_dir}/model", settings
    )
    scores_table, alerts_table = (
        BatchTable(spark, f"{output_dir}/{name}", _SCORED_BOOKINGS_SCHEMA)
        for name in ("scores", "alerts")
    )

    def score_batch(bookings: DataFrame, batch_id: int) -> None:
        scored_df = predictor.score(
            enrich_shipments(read_freight_tables(spark, data_dir, bookings))
        )
        written_df = scores_table.append(
            scored_df.withColumn("alert", F.col("delay_probability") > rules.high_risk),
            batch_id,
        )
        alerts_table.append(written_df.filter("alert"), batch_id)

    run_deduplicated_stream(
        read_table_stream(spark, data_dir, "planned_shipments", pacing),
        score_batch,
        output_dir,
        pacing,
    )
    return scores_table.read()
