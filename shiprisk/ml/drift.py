"""Measure feature drift between the training data and new bookings, before any of their outcomes are known."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.ml.encoding import CODED_FEATURES, Codebook
from shiprisk.ml.features import feature_values, labelled_examples, with_features
from shiprisk.operators.ordering import running_totals
from shiprisk.operators.reshape import explode_records
from shiprisk.sources.tables import FreightTables

# Lower bound on a bin's share of rows, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 0.0001


def feature_drift(
    tables: FreightTables, enriched_bookings: DataFrame, quantiles: int = 10
) -> DataFrame:
    """Compute each feature's population stability index, ``psi``. Above 0.25 is commonly considered significant drift.

    Categorical features get one bin per code. Other features are binned at the exact ``quantiles`` of the training
    rows, and a value on a bin edge falls in the lower bin. The result is empty if either dataset is empty.
    """
    codebook = Codebook.learn(tables)
    values = explode_records(
        {"feature": name, "value": value} for name, value in feature_values().items()
    )
    train_df = labelled_examples(tables, codebook).select(
        values, F.lit(True).alias("is_past")
    )
    planned_df = with_features(enriched_bookings.distinct(), codebook).select(
        values, F.lit(False)
    )
    count_exprs = F.count_if("is_past").alias("train"), F.count_if(
        ~F.col("is_past")
    ).alias("planned")
    counts = train_df.union(planned_df).groupBy("feature", "value").agg(*count_exprs)

    def get_quantile_bin(rank: Column) -> Column:
        return F.least(
            F.call_function("div", quantiles * rank, F.col("train_total")),
            F.lit(quantiles - 1),
        )

    lower = get_quantile_bin(F.col("train_before"))
    upper = get_quantile_bin(F.col("train_before") + F.col("train"))
    is_categorical = F.col("feature").isin(*CODED_FEATURES)
    shares = F.col("train") / F.col("train_rows"), F.col("planned") / F.col(
        "planned_rows"
    )
    train_share, planned_share = (
        F.greatest(share, F.lit(_MIN_SHARE)) for share in shares
    )
    total_cols = F.col("train_total").alias("train_rows"), F.col("planned_total").alias(
        "planned_rows"
    )
    return (
        running_totals(counts, ["value"], ["train", "planned"], by=["feature"])
        .filter("train_total > 0 AND planned_total > 0")
        .groupBy(
            "feature",
            *total_cols,
            F.when(is_categorical, F.col("value")).otherwise(lower).alias("bin")
        )
        .agg(
            F.sum("train").alias("train"),
            F.sum("planned").alias("planned"),
            F.count_if(upper > lower).alias("cuts"),
        )
        .groupBy("feature", "train_rows", "planned_rows")
        .agg(
            F.when(is_categorical, F.count("*"))
            .otherwise(F.sum("cuts") + 1)
            .cast("int")
            .alias("bins"),
            F.sum(
                (planned_share - train_share) * F.ln(planned_share / train_share)
            ).alias("psi"),
        )
    )
