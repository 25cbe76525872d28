"""Ordinal encoding for the four categorical features.

The codes are stored in a lookup table that is joined to the shipments, so free-text categories can have any
cardinality. The models treat the codes as numeric features, as if the values were ordered.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from shiprisk.operators.enrichment import enriched_totals
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.ordering import running_totals
from shiprisk.operators.reshape import explode_records
from shiprisk.schemas import build_schema
from shiprisk.sources.scratch import stage
from shiprisk.sources.tables import FreightTables, create_local_df

# Maps each encoded feature to its source column in the enriched shipments.
CODED_FEATURES = {
    "country_enc": "country",
    "tier_enc": "tier",
    "transport_enc": "transport_mode",
    "category_enc": "product_category",
}

CODEBOOK_SCHEMA = build_schema(
    feature=StringType(), value=StringType(), code=IntegerType()
)

# Up to this many category values may be collected or broadcast.
_LOW_CARDINALITY_THRESHOLD = 1000


def _count_values(tables: FreightTables) -> DataFrame:
    """Count the shipment rows with a known supplier and route, per encoded feature and value."""
    combinations = enriched_totals(
        tables, list(CODED_FEATURES.values()), {"rows": F.count("*")}
    )
    values = explode_records(
        {"feature": name, "value": F.col(source)}
        for name, source in CODED_FEATURES.items()
    )
    return (
        combinations.select(values, "rows")
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("shipments"))
    )


def _with_codes(values: DataFrame) -> DataFrame:
    nulls_last = [F.col("value").isNull(), "value"]
    ranked = running_totals(
        values.withColumn("values", F.lit(1)), nulls_last, ["values"], by=["feature"]
    )
    return ranked.withColumn("code", F.col("values_before").cast("int"))


def encode_categories(tables: FreightTables) -> DataFrame:
    """Return each encoded feature's values with their ``code`` and count of distinct ``shipments``.

    The k non-null values get 0 to k - 1 in Unicode code-point order, and null, if present, gets k.
    """
    required_cols = (
        "shipment_id",
        "supplier_id",
        "route_id",
        "transport_mode",
        "product_category",
    )
    value_counts = _count_values(
        tables._replace(shipments=tables.shipments.select(*required_cols).distinct())
    )
    return _with_codes(value_counts).select(*CODEBOOK_SCHEMA.names, "shipments")


@dataclass(frozen=True)
class Codebook:
    """The fitted codes for non-null category values, and each feature's cardinality."""

    codes: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(
        cls, tables: FreightTables, local_limit: int = _LOW_CARDINALITY_THRESHOLD
    ) -> "Codebook":
        """Fit the same codes as :func:`encode_categories`. Duplicate rows do not affect them and need not be removed.

        Up to ``local_limit`` values are indexed on the driver, which saves several jobs; more are ranked by Spark.
        """
        values = (
            _count_values(tables)
            .filter(F.col("value").isNotNull())
            .select("feature", "value")
        )
        local_rows = values.limit(local_limit + 1).collect()
        if len(local_rows) > local_limit:
            return cls.from_codes(
                stage(
                    _with_codes(values).select(*CODEBOOK_SCHEMA.names), "category-codes"
                )
            )
        by_feature = groupby(sorted(local_rows), key=attrgetter("feature"))
        codes = [
            (*row, code) for _, rows in by_feature for code, row in enumerate(rows)
        ]
        return cls(
            create_local_df(tables.spark, codes, CODEBOOK_SCHEMA),
            Counter(row.feature for row in local_rows),
        )

    @classmethod
    def from_codes(cls, codes: DataFrame) -> "Codebook":
        """Restore a codebook from its lookup table."""
        return cls(codes, dict(codes.groupBy("feature").count().collect()))

    def apply(self, enriched: DataFrame) -> DataFrame:
        """Add the encoded feature columns. A null or unseen value gets the first unused code."""
        for feature, source in CODED_FEATURES.items():
            codes = (
                self.codes.filter(F.col("feature") == feature)
                .select("value", "code")
                .toDF(source, feature)
            )
            if self.sizes.get(feature, 0) <= _LOW_CARDINALITY_THRESHOLD:
                enriched = enriched.join(F.broadcast(codes), source, "left")
            else:
                enriched = lookup_join(enriched, codes, source, "left")
        return enriched.fillna(
            {feature: self.sizes.get(feature, 0) for feature in CODED_FEATURES}
        )
