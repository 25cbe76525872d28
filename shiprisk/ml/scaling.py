"""Standardization using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.ml.encoding import Codebook
from shiprisk.ml.features import (
    FEATURES,
    feature_matrix,
    feature_values,
    feature_vector,
    with_features,
)
from shiprisk.sources.scratch import checkpoint
from shiprisk.sources.tables import FreightTables


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, holding each feature's mean and scale and the training row count."""

    moments: Mapping[str, tuple[float, float]]
    rows: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaler":
        """Compute each feature's mean and standard deviation in one pass.

        Constant features get a scale of 1. They are detected by min == max, since rounding can make their std nonzero.
        """
        summary_col = Summarizer.metrics("count", "mean", "std", "min", "max").summary(
            feature_vector()
        )
        # Group by a constant so that empty input returns no rows; an ungrouped Summarizer would fail.
        summary = (
            train_df.groupBy(F.lit("all"))
            .agg(summary_col.alias("summary"))
            .select("summary.*")
            .first()
        )
        if summary is None:
            return cls(dict.fromkeys(FEATURES, (0.0, 1.0)), rows=0)
        num_rows, *statistics = summary
        moments = [
            (
                (float(min_val), 1.0)
                if min_val == max_val
                else (float(mean), float(std) * math.sqrt(1 - 1 / num_rows))
            )
            for mean, std, min_val, max_val in zip(*statistics, strict=True)
        ]
        return cls(dict(zip(FEATURES, moments, strict=True)), num_rows)

    def scaled_values(self) -> list[Column]:
        """Return the standardized feature columns, aliased to their original names."""
        values = feature_values()
        return [
            ((values[name] - mean) / scale).alias(name)
            for name, (mean, scale) in self.moments.items()
        ]


def standardize(tables: FreightTables, enriched_bookings_df: DataFrame) -> DataFrame:
    """Return the scaled features of historical (``source`` 'train') and booked ('planned') shipments.

    The codebook and scaler are fitted on historical shipments only. If there are none, the result is empty.
    """
    codebook = Codebook.learn(tables)
    train_df = checkpoint(feature_matrix(tables, codebook))
    bookings_df = with_features(enriched_bookings_df.distinct(), codebook)
    scaler = Scaler.fit(train_df)
    columns = ["shipment_id", *scaler.scaled_values()]
    scaled_df = train_df.select(F.lit("train").alias("source"), *columns)
    return (
        scaled_df.union(bookings_df.select(F.lit("planned"), *columns))
        if scaler.rows
        else scaled_df
    )
