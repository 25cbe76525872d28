"""Estimate supplier and route effects on the delay rate, each controlling for the other.

The model is ``is_delayed = mean + supplier effect + route effect``, fitted by ridge regression. Given the route
effects, each supplier's effect has a closed form; substituting it leaves a positive definite linear system in the route
effects. That system is solved with the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients,
which needs a single pass per iteration. The solver is matrix-free and all vectors are DataFrames, so only three scalars
per iteration are collected to the driver.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_labelled, late_count, coalesce_zero
from shiprisk.operators.joins import lookup_join
from shiprisk.sources.scratch import release_staged, stage

logger = logging.getLogger(__name__)


def adjusted_delay_rates(
    enriched: DataFrame,
    penalty: float = 20.0,
    tolerance: float = 1e-5,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return raw and adjusted delay rates per supplier (controlling for route) and route (controlling for supplier).

    ``penalty`` is the L2 regularization strength: it shrinks a rate towards the mean as if that many average shipments
    were added. Every adjusted rate is within ``tolerance`` of the exact optimum. Shipments are deduplicated first.
    """
    pair_totals = stage(
        enriched.filter(is_labelled())
        .select("shipment_id", "supplier_id", "route_id", "is_delayed")
        .distinct()
        .groupBy("supplier_id", "route_id")
        .agg(F.count("*").alias("shipments"), late_count().alias("delayed")),
        "supplier-route-cells",
    )
    (mean,) = pair_totals.agg(
        coalesce_zero(F.sum("delayed") / F.sum("shipments"))
    ).first()
    pair_totals = pair_totals.withColumn(
        "excess", F.col("delayed") - mean * F.col("shipments")
    )
    by_supplier = _with_supplier_share(pair_totals, penalty).persist()
    try:
        route_effects = _solve_route_effects(
            by_supplier, penalty, tolerance, max_iterations
        )
    finally:
        by_supplier.unpersist()
    fitted = lookup_join(pair_totals, route_effects, "route_id")
    residual_sum = F.sum(F.col("excess") - F.col("shipments") * F.col("effect"))
    return _aggregate_rates(
        fitted, "supplier", mean + residual_sum / (F.sum("shipments") + penalty)
    ).union(_aggregate_rates(fitted, "route", mean + F.first("effect")))


def _aggregate_rates(
    pair_totals: DataFrame, kind: str, adjusted_rate: Column
) -> DataFrame:
    return pair_totals.groupBy(
        F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")
    ).agg(
        F.sum("shipments").alias("shipments"),
        (F.sum("delayed") / F.sum("shipments")).alias("delay_rate"),
        adjusted_rate.alias("adjusted_rate"),
    )


def _with_supplier_share(pair_totals: DataFrame, penalty: float) -> DataFrame:
    """Add ``share``, the weight of each supplier-route pair in its supplier's effect.

    Each window partition holds one row per route that the supplier uses. Caching the result with this partitioning
    avoids reshuffling it in each iteration, as long as the routes can be broadcast.
    """
    supplier_weight = (
        F.sum("shipments").over(Window.partitionBy("supplier_id")) + penalty
    )
    return pair_totals.withColumn("share", F.col("shipments") / supplier_weight)


def _remove_supplier_effects(pair_totals: DataFrame, value: Column) -> DataFrame:
    """Add ``net``, the residual of each pair's ``value`` after subtracting the fitted supplier effect."""
    return pair_totals.withColumn(
        "net",
        value - F.col("share") * F.sum(value).over(Window.partitionBy("supplier_id")),
    )


def _solve_route_effects(
    pair_totals: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the optimal ``effect`` of each ``route_id`` using preconditioned conjugate gradients."""
    state = checkpoint = stage(
        _remove_supplier_effects(pair_totals, F.col("excess"))
        .groupBy("route_id")
        .agg(
            F.sum("net").alias("residual"),
            (F.sum(F.col("shipments") * (1 - F.col("share"))) + penalty).alias(
                "diagonal"
            ),
            *(
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        ),
        "route-effects",
    )
    # z (column "probe") is the preconditioned residual. Each "*_image" column is the system matrix times that vector.
    z = F.col("residual") / F.col("diagonal")
    previous_norm_sq = alpha = float("inf")
    for iteration in range(max_iterations):
        joined = lookup_join(
            pair_totals, state.select("route_id", z.alias("probe")), "route_id"
        )
        matvec = (
            _remove_supplier_effects(joined, F.col("shipments") * F.col("probe"))
            .groupBy("route_id")
            .agg((F.sum("net") + penalty * F.first("probe")).alias("probe_image"))
        )
        state = stage(matvec.join(state, "route_id"), "route-effects")
        release_staged(checkpoint)
        checkpoint = state
        norm_sq, curvature, max_residual = state.agg(
            F.sum(F.col("residual") * z),
            F.sum(F.col("probe_image") * z),
            coalesce_zero(F.max(F.abs("residual"))),
        ).first()
        # The matrix is diagonally dominant by at least the penalty, so this bounds the error of every effect.
        error_bound = max_residual / penalty
        logger.debug(
            "Route effects after %d iterations: error at most %.3g",
            iteration,
            error_bound,
        )
        if error_bound <= tolerance:
            return state.select("route_id", "effect")

        beta = norm_sq / previous_norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        previous_norm_sq = norm_sq
        direction = z + beta * F.col("direction")
        direction_matvec = F.col("probe_image") + beta * F.col("direction_image")
        state = state.select(
            "route_id",
            (F.col("residual") - alpha * direction_matvec).alias("residual"),
            "diagonal",
            (F.col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
    raise RuntimeError(
        f"The route effects did not converge to {tolerance} within {max_iterations} iterations."
    )
