"""The 19 model features. All are known before dispatch; actual days and delay days are excluded to avoid leakage."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.cargo import days_buffer, value_per_kg
from shiprisk.functions.dates import calendar_features, is_peak_season
from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.ml.encoding import CODED_FEATURES, Codebook
from shiprisk.operators.enrichment import enrich_labelled
from shiprisk.sources.tables import FreightTables

# The model inputs, in the order of the feature vector.
FEATURES = (
    "reliability_score",
    "country_enc",
    "tier_enc",
    "distance_km",
    "transport_enc",
    "category_enc",
    "weight_kg",
    "order_value",
    "value_per_kg",
    "expected_days",
    "days_buffer",
    "weather_risk",
    "port_congestion",
    "supplier_issue",
    "demand_spike",
    "month",
    "quarter",
    "day_of_week",
    "is_peak_season",
)


def _derived_columns() -> dict[str, Column]:
    return {
        **calendar_features(),
        "is_peak_season": is_peak_season(),
        "value_per_kg": value_per_kg(F.col("order_value"), F.col("weight_kg")),
        "days_buffer": days_buffer(F.col("expected_days"), F.col("avg_days")),
    }


def derived_features(shipments_df: DataFrame, *names: str) -> DataFrame:
    """Return the named derived features (all by default) for each shipment, deduplicated and with nulls preserved."""
    derived = _derived_columns()
    return shipments_df.select(
        "shipment_id", *(derived[name].alias(name) for name in names or derived)
    ).distinct()


def with_features(enriched_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Add the encoded and derived features, preserving column types and nulls."""
    return codebook.apply(enriched_df).withColumns(_derived_columns())


def feature_values() -> dict[str, Column]:
    """Return the feature columns cast to double, with missing values filled with 0."""
    return {
        name: coalesce_zero(F.col(name).cast("double")).alias(name) for name in FEATURES
    }


def feature_vector(columns: Sequence[Column] | None = None) -> Column:
    """Assemble MLlib's ``features`` vector from scaled ``columns``, or from :func:`feature_values` by default.

    No attribute is marked as nominal, so category codes are treated as numeric.
    """
    vector = array_to_vector(F.array(*(columns or feature_values().values())))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(FEATURES)}})


def labelled_examples(
    tables: FreightTables, codebook: Codebook, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the id, label, features and ``extra_cols`` of the deduplicated labelled shipments.

    String columns are encoded before deduplication to reduce the shuffle size.
    """
    return as_examples(
        encode_shipments(tables, codebook, extra_cols).distinct(), extra_cols
    )


def encode_shipments(
    tables: FreightTables, codebook: Codebook, extra_cols: Sequence[str]
) -> DataFrame:
    """Encode labelled shipments and drop columns not needed for the features or ``extra_cols``. Keeps duplicates."""
    unused_cols = {
        "supplier_id",
        "route_id",
        "actual_days",
        "delay_days",
        "category",
        *CODED_FEATURES.values(),
    }
    return codebook.apply(enrich_labelled(tables)).drop(
        *unused_cols.difference(extra_cols)
    )


def as_examples(encoded_df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Add derived features to :func:`encode_shipments` output and select the id, label, features and ``extra_cols``."""
    examples_df = encoded_df.withColumns(_derived_columns())
    return examples_df.select(
        *dict.fromkeys(["shipment_id", "is_delayed", *FEATURES, *extra_cols])
    )


def feature_matrix(tables: FreightTables, codebook: Codebook) -> DataFrame:
    """Return the id, numeric features and label of every labelled shipment."""
    return labelled_examples(tables, codebook).select(
        "shipment_id", *feature_values().values(), "is_delayed"
    )
