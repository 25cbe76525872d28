"""In-transit shipments: daily totals, and estimated arrival dates for open shipments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.functions.search import search_sorted
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.reshape import explode_records
from shiprisk.schemas import MONEY_TOTAL_TYPE, OUTCOME_COLUMNS
from shiprisk.sources.scratch import stage


def _is_open_shipment() -> Column:
    return F.coalesce(*OUTCOME_COLUMNS).isNull()


def _get_dated_shipments(shipments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated shipments that have an order date."""
    columns = (
        "shipment_id",
        "order_date",
        "expected_days",
        "actual_days",
        _is_open_shipment().alias("is_open"),
        *extra_columns,
    )
    return shipments.filter(F.col("order_date").isNotNull()).select(*columns).distinct()


def goods_in_transit(shipments: DataFrame) -> DataFrame:
    """Compute the daily count and value of in-transit and overdue shipments per category, up to the last order date.

    A shipment is in transit from its order date until the day before it arrives, or indefinitely if it has no outcome.
    It is overdue from its due date onwards. Instead of being exploded into one row per day, each shipment emits three
    delta events, and only the running sums of those deltas are expanded to daily rows.
    """
    (horizon,) = shipments.agg(
        coalesce_zero(F.unix_date(F.max("order_date"))) + 1
    ).first()
    start = F.unix_date("order_date").cast("long")
    end = F.when(F.col("is_open"), horizon).otherwise(
        F.least(start + coalesce_zero("actual_days"), F.lit(horizon))
    )
    due = F.greatest(F.least(start + F.col("expected_days"), end), start)
    events = [(start, 1, 0), (due, 0, 1), (end, -1, -1)]
    order_value = coalesce_zero("order_value")
    deltas = {
        "in_transit": F.sum("moving"),
        "overdue": F.sum("late"),
        "value_in_transit": F.sum(order_value * F.col("moving")),
        "value_overdue": F.sum(order_value * F.col("late")),
    }
    window = Window.partitionBy("product_category").orderBy("since")
    return (
        _get_dated_shipments(shipments, "product_category", "order_value")
        .filter(end > start)
        .select(
            "*",
            explode_records(
                {
                    "since": day.cast("int"),
                    "moving": transit_delta,
                    "late": overdue_delta,
                }
                for day, transit_delta, overdue_delta in events
            ),
        )
        .groupBy("product_category", "since")
        .agg(*(delta.alias(name) for name, delta in deltas.items()))
        .withColumns(
            {name: F.sum(name).over(window) for name in deltas}
            | {"until": F.lead("since").over(window)}
        )
        .filter(F.col("in_transit") > 0)
        .withColumn("day", F.explode(F.sequence("since", F.col("until") - 1)))
        .select(F.date_from_unix_date("day").alias("day"), "product_category", *deltas)
        .withColumns(
            {
                name: F.col(name).cast(MONEY_TOTAL_TYPE)
                for name in ("value_in_transit", "value_overdue")
            }
        )
    )


def open_shipment_eta(shipments: DataFrame, report_date: date) -> DataFrame:
    """Estimate each open shipment's arrival date and probability of being late, given its elapsed transit time.

    Its ``peers`` are the shipments on the same route that arrived by ``report_date`` and took longer than its elapsed
    time. The ETA uses their lower median transit time. To avoid joining shipments to their peers, all figures come from
    binary searches in a per-route cumulative histogram of transit days, whose size is bounded by the date range.
    """
    dated_shipments = _get_dated_shipments(shipments, "route_id").withColumn(
        "elapsed_days", F.datediff(F.lit(report_date), "order_date")
    )
    histograms = (
        dated_shipments.filter(F.col("actual_days").between(1, F.col("elapsed_days")))
        .groupBy("route_id", "actual_days")
        .count()
        .withColumn(
            "within",
            F.sum("count").over(Window.partitionBy("route_id").orderBy("actual_days")),
        )
        .groupBy("route_id")
        .agg(
            F.sort_array(F.collect_list("actual_days")),
            F.sort_array(F.collect_list("within")),
            F.sum("count"),
        )
        .toDF("route_id", "durations", "within", "arrivals")
    )
    durations, cum_counts, arrivals, peers = (
        F.col(name) for name in ("durations", "within", "arrivals", "peers")
    )
    max_array_size = report_date.toordinal()

    def count_slower_than(days: Column) -> Column:
        return coalesce_zero(
            arrivals
            - coalesce_zero(
                F.get(cum_counts, search_sorted(days, durations, max_array_size) - 1)
            )
        )

    median_days = F.get(
        durations,
        search_sorted(arrivals - F.floor(peers / 2) - 1, cum_counts, max_array_size),
    )
    late_peers = F.when(
        F.col("expected_days").isNotNull(),
        count_slower_than(F.greatest("elapsed_days", "expected_days")),
    )
    return (
        lookup_join(
            dated_shipments.filter("is_open AND elapsed_days >= 0"),
            stage(histograms, "transit-times"),
            "route_id",
            "left",
        )
        .withColumn("peers", count_slower_than(F.col("elapsed_days")))
        .select(
            "shipment_id",
            "route_id",
            "elapsed_days",
            "peers",
            F.when(peers > 0, F.date_add("order_date", median_days)).alias("eta"),
            F.try_divide(late_peers, peers).alias("late_probability"),
        )
    )
