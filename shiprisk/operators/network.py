"""Route network analysis: alternative routes on the same lane, and shortest paths between cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_labelled, late_count
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.suppliers import MIN_SHIPMENTS
from shiprisk.sources.scratch import release_staged, stage

# A lane is an ordered pair of cities, which any number of routes may serve.
LANE = ("origin_city", "dest_city")


def find_lane_alternatives(
    shipments: DataFrame, routes: DataFrame, min_shipments: int = MIN_SHIPMENTS
) -> DataFrame:
    """For each used route, find the route with the lowest delay rate on the same lane, if that rate is strictly lower.

    An alternative needs at least ``min_shipments`` labelled shipments. The best alternative for any route is the best
    route on its lane, so no pairwise self-join is needed.
    """
    route_stats = (
        shipments.filter(is_labelled())
        .groupBy("route_id")
        .agg(
            F.count("*").alias("shipments"),
            (late_count() / F.count("*")).alias("delay_rate"),
        )
        .join(routes.select("route_id", *LANE, "toll_cost"), "route_id")
    )
    best_per_lane = (
        route_stats.filter(F.col("shipments") >= min_shipments)
        .groupBy(*LANE)
        .agg(F.min(F.struct("delay_rate", "route_id", "toll_cost")).alias("best"))
    )
    better_route = F.when(F.col("best.delay_rate") < F.col("delay_rate"), F.col("best"))
    return route_stats.join(best_per_lane, list(LANE), "left").select(
        "route_id",
        *LANE,
        "shipments",
        "delay_rate",
        better_route["route_id"].alias("better_route_id"),
        better_route["delay_rate"].alias("better_delay_rate"),
        (better_route["toll_cost"].cast("bigint") - F.col("toll_cost")).alias(
            "extra_toll"
        ),
    )


def direct_legs(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Return ``direct_days``, the transit time of the fastest route, for each lane between two different cities.

    A route's transit time is the mean of its shipments' positive transit days, rounded up, with the route's scheduled
    ``avg_days`` as the fallback.
    """
    observed_days = (
        shipments.filter(F.col("actual_days") > 0)
        .groupBy("route_id")
        .agg(
            F.expr("(sum(actual_days) + count(*) - 1) div count(*)").alias(
                "observed_days"
            )
        )
    )
    return (
        routes.filter(F.col("origin_city") != F.col("dest_city"))
        .join(observed_days, "route_id", "left")
        .withColumn("days", F.coalesce("observed_days", "avg_days"))
        .filter(F.col("days") > 0)
        .groupBy(*LANE)
        .agg(F.min("days").alias("direct_days"))
    )


def find_fastest_connections(
    shipments: DataFrame, routes: DataFrame, doubling_limit: int = 100_000
) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum total days, the fewest legs that achieve it, and the direct days.

    Every subpath of a shortest path is a shortest path. So once all shortest paths of up to ``depth`` legs are known,
    extending those of exactly ``depth`` legs by those of up to ``stride`` legs finds all of up to ``depth + stride``
    legs. The search ends when no path has exactly ``depth`` legs. While there are at most ``doubling_limit`` paths, the
    depth doubles each iteration, so long paths need few iterations. After that the stride stays fixed, which keeps each
    join's fan-out small. The limit affects performance only, never the result.
    """
    edges = stage(direct_legs(shipments, routes), "legs")
    paths = extensions = edges.select(
        *LANE, F.col("direct_days").alias("total_days"), F.lit(1).alias("legs")
    )
    depth = stride = 1
    while True:
        is_frontier = F.col("legs") == depth
        path_count, frontier_count = paths.agg(
            F.count("*"), F.count_if(is_frontier)
        ).first()
        if not frontier_count:
            break
        previous_dfs = {paths, extensions}
        if path_count <= doubling_limit:
            extensions, stride = paths, depth
        candidates = paths.union(_extend_paths(paths.filter(is_frontier), extensions))
        shortest_paths = candidates.groupBy(*LANE).agg(
            F.min(F.struct("total_days", "legs")).alias("best")
        )
        paths = stage(shortest_paths.select(*LANE, "best.*"), "chains")
        release_staged(*previous_dfs - {extensions})
        depth += stride
    return paths.join(edges, list(LANE), "left")


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to every extension that starts at its destination and does not return to its origin."""
    next_segments = extensions.toDF("via", "dest_city", "step_days", "step_legs")
    return (
        lookup_join(paths.withColumnRenamed("dest_city", "via"), next_segments, "via")
        .filter(F.col("origin_city") != F.col("dest_city"))
        .select(
            *LANE,
            F.col("total_days") + F.col("step_days"),
            F.col("legs") + F.col("step_legs"),
        )
    )
