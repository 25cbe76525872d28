"""Ranking metrics for the delay models: ROC curves, AUC and score deciles.

Rows are first aggregated per distinct score, which removes skew from tied scores. The scores are then range-partitioned
into slices (see :mod:`shiprisk.operators.ordering`), so results are exact without one task holding all a model's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.dates import month_label, month_start
from shiprisk.functions.outcomes import is_late, is_predicted_late, late_count
from shiprisk.operators.forecasts import filter_evaluable, outcome_counts
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.ordering import (
    SLICE_COLUMN,
    running_totals,
    slice_number,
    sum_before,
)
from shiprisk.sources.scratch import stage


def _pair_count(late: Column | str, on_time: Column | str) -> Column:
    """Multiply two row counts as decimals, since the product overflows 64 bits at a few billion rows."""
    late, on_time = (
        F.col(count) if isinstance(count, str) else count for count in (late, on_time)
    )
    return late.cast("decimal(18,0)") * on_time.cast("decimal(18,0)")


def _merge_runs(score_ranges: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Merge the partial AUC aggregates of consecutive score ranges into one row per ``by`` group.

    Each range has ``delayed`` and ``on_time`` counts and ``half_wins``, which is twice its Mann-Whitney U statistic:
    two for each (late, on-time) pair whose late row scores higher, one for each tie. Merging adds the concordant pairs
    between each range's late rows and the on-time rows of all lower ranges.
    """
    on_time_below = sum_before("on_time", Window.partitionBy(*by).orderBy(order_by))
    return (
        score_ranges.withColumn(
            "half_wins", F.col("half_wins") + _pair_count("delayed", 2 * on_time_below)
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("delayed", "on_time", "half_wins")))
    )


def _auc_from_half_wins(half_wins: Column) -> Column:
    return F.try_divide(
        half_wins.cast("double") / 2, _pair_count("delayed", "on_time").cast("double")
    )


def area_under_roc(forecasts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the exact AUC per group: the share of (late, on-time) pairs in which the late row scores higher.

    Ties count as half. Returns the ``by`` columns, ``delayed``, ``on_time`` and ``auc``, which is null unless both
    classes are present.
    """
    score_counts = (
        filter_evaluable(forecasts).groupBy(*by, "score").agg(*outcome_counts())
    )
    sliced = score_counts.withColumns(
        {
            SLICE_COLUMN: slice_number(forecasts, [*by, "score"]),
            "half_wins": _pair_count("delayed", "on_time"),
        }
    )
    merged = _merge_runs(
        _merge_runs(sliced, [*by, SLICE_COLUMN], "score"), by, SLICE_COLUMN
    )
    return merged.select(
        *by, "delayed", "on_time", _auc_from_half_wins(F.col("half_wins")).alias("auc")
    )


def _model_rank_order(tie_break: str) -> list[Column]:
    return [F.desc_nulls_last("auc"), F.asc(tie_break)]


def select_best_model(metrics: DataFrame, tie_break: str = "model") -> DataFrame:
    """Return the row with the highest ``auc``, breaking ties by the lowest value of the ``tie_break`` column."""
    return metrics.orderBy(*_model_rank_order(tie_break)).limit(1)


def mark_best_model(metrics: DataFrame, tie_break: str = "model") -> DataFrame:
    """Add ``is_best`` to a table with one row per model, true for the row that :func:`select_best_model` returns."""
    return metrics.withColumn(
        "is_best",
        F.row_number().over(Window.orderBy(*_model_rank_order(tie_break))) == 1,
    )


def roc_auc(forecasts: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and flag the best model."""
    return mark_best_model(area_under_roc(forecasts))


def approx_roc_auc(
    forecasts: DataFrame, relative_error: float = 0.005, bins: int = 4096
) -> DataFrame:
    """Estimate each model's AUC to within ``relative_error``, usually in one scan that shuffles only bin counts.

    Pairs in the same bin count as ties. Only bins with several distinct scores can introduce error, which gives an
    error bound. A model whose scores are so clustered that the bound exceeds the tolerance falls back to the exact AUC.
    """
    binned = (
        filter_evaluable(forecasts)
        .groupBy("model", F.floor(F.col("score") * bins).alias("bin"))
        .agg(*outcome_counts(), (F.min("score") < F.max("score")).alias("is_mixed"))
        .withColumn("half_wins", _pair_count("delayed", "on_time"))
    )
    error_bound = F.sum(
        F.when(F.col("is_mixed"), F.col("half_wins")).otherwise(0)
    ).over(Window.partitionBy("model"))
    merged = _merge_runs(
        binned.withColumn("in_doubt", error_bound), ["model", "in_doubt"], "bin"
    )
    estimates = stage(
        merged.withColumn("auc", _auc_from_half_wins(F.col("half_wins"))),
        "auc-estimates",
    )
    exceeds_tolerance = F.col("in_doubt") > relative_error * (
        F.col("half_wins") - F.col("in_doubt")
    )
    accurate_estimates = estimates.filter(~exceeds_tolerance).select(
        "model", "delayed", "on_time", "auc"
    )
    fallback_models = estimates.filter(exceeds_tolerance).select("model")
    if fallback_models.isEmpty():
        return accurate_estimates
    return accurate_estimates.union(
        area_under_roc(lookup_join(forecasts, fallback_models, "model", "left_semi"))
    )


def roc_curve(forecasts: DataFrame) -> DataFrame:
    """Return the points of each model's exact ROC curve, from the origin (with a null threshold) to (1, 1).

    Each distinct score is a threshold. An intermediate point is dropped when the steps before and after it are equal,
    since it is collinear with its neighbours.
    """
    score_counts = (
        filter_evaluable(forecasts).groupBy("model", "score").agg(*outcome_counts())
    )
    score_counts = running_totals(
        score_counts, [-F.col("score")], ["on_time", "delayed"], by=["model"]
    )
    is_first = F.col("on_time_before") + F.col("delayed_before") == 0
    is_collinear = (F.col("on_time") == F.col("on_time_next")) & (
        F.col("delayed") == F.col("delayed_next")
    )
    point = F.struct(
        F.col("score").alias("threshold"),
        (F.col("on_time_before") + F.col("on_time")).alias("false_positives"),
        (F.col("delayed_before") + F.col("delayed")).alias("true_positives"),
    )
    origin = F.expr(
        "struct(NULL AS threshold, 0 AS false_positives, 0 AS true_positives)"
    )
    points = (
        F.when(is_first, F.array(origin, point))
        .when(is_collinear, None)
        .otherwise(F.array(point))
    )
    return score_counts.select(
        "model", F.inline(points), "on_time_total", "delayed_total"
    ).select(
        "model",
        "threshold",
        "false_positives",
        "true_positives",
        F.try_divide("false_positives", "on_time_total").alias("fpr"),
        F.try_divide("true_positives", "delayed_total").alias("tpr"),
    )


def monthly_model_quality(forecasts: DataFrame) -> DataFrame:
    """Compute each model's AUC, recall and bias (mean score vs. delay rate) per order month, to monitor drift."""
    by = ["model", "month"]
    dated_forecasts = (
        filter_evaluable(forecasts)
        .filter(F.col("order_date").isNotNull())
        .withColumn("month", month_start())
    )
    monthly_metrics = dated_forecasts.groupBy(*by).agg(
        F.count("*").alias("shipments"),
        F.avg("is_delayed").alias("delay_rate"),
        F.avg("score").alias("avg_prob"),
        F.try_divide(
            F.count_if(is_late() & is_predicted_late(F.col("score"))), late_count()
        ).alias("recall"),
    )
    return monthly_metrics.join(area_under_roc(dated_forecasts, by), by).select(
        "model",
        month_label("month").alias("month"),
        "shipments",
        "delay_rate",
        "avg_prob",
        "auc",
        "recall",
    )


def score_deciles(forecasts: DataFrame) -> DataFrame:
    """Compare predicted and actual delay rates per model and score decile, highest risk first.

    Rows are ordered by descending score and then by shipment id. Duplicates are collapsed into one weighted row, whose
    weight is split between deciles if it spans a boundary.
    """
    weighted_rows = (
        filter_evaluable(forecasts)
        .groupBy("model", "score", "shipment_id", "is_delayed")
        .agg(F.count("*").alias("rows"))
    )
    weighted_rows = running_totals(
        weighted_rows,
        [-F.col("score"), "shipment_id", "is_delayed"],
        ["rows"],
        by=["model"],
    )
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("rows")
    total = F.col("rows_total")
    decile, weight = F.col("decile"), F.col("weight")

    def get_decile(position: Column) -> Column:
        return (1 + F.call_function("div", 10 * position, total)).cast("int")

    def get_decile_end(decile_number: Column) -> Column:
        return F.call_function("div", decile_number * total + 9, F.lit(10))

    window = Window.partitionBy("model")
    cumulative_gain = F.try_divide(
        F.sum("delayed").over(window.orderBy("decile")), F.sum("delayed").over(window)
    )
    return (
        weighted_rows.withColumn(
            "decile", F.explode(F.sequence(get_decile(start), get_decile(end - 1)))
        )
        .withColumn(
            "weight",
            F.least(end, get_decile_end(decile))
            - F.greatest(start, get_decile_end(decile - 1)),
        )
        .groupBy("model", "decile")
        .agg(
            F.sum(weight).alias("shipments"),
            F.sum(weight * F.col("is_delayed")).alias("delayed"),
            F.min("score").alias("min_score"),
            (F.sum(weight * F.col("score")) / F.sum(weight)).alias("avg_prob"),
        )
        .withColumns(
            {
                "delay_rate": F.col("delayed") / F.col("shipments"),
                "captured_share": cumulative_gain,
            }
        )
    )
