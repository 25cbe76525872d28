"""Reports from mergeable sketches. Each task summarises its rows in bounded memory, and only summaries are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.dates import month_label, month_start
from shiprisk.functions.outcomes import is_late
from shiprisk.operators.reshape import explode_records
from shiprisk.sources.tables import create_local_df

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_route_percentiles(shipments: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of transit days and of late order values per route.

    Each estimate is a value observed on the route, with a rank error of at most ``n / accuracy``.
    """
    measures = {
        "actual_days": F.col("actual_days"),
        "late_order_value": F.when(is_late(), F.col("order_value")),
    }
    agg_exprs = []
    for name, value in measures.items():
        quantiles = F.percentile_approx(
            value.cast("double"), list(_QUANTILES.values()), accuracy
        )
        agg_exprs += [
            F.count(value).alias(f"{name}_n"),
            quantiles.alias(f"{name}_quantiles"),
        ]
    unpivoted_measures = explode_records(
        {
            "measure": name,
            "n": F.col(f"{name}_n"),
            "quantiles": F.col(f"{name}_quantiles"),
        }
        for name in measures
    )
    return (
        shipments.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(*agg_exprs)
        .select("route_id", unpivoted_measures)
        .filter(F.col("n") > 0)
        .select(
            "route_id",
            "measure",
            "n",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_active_suppliers(shipments: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimate distinct active and late suppliers per month and transport mode, plus a monthly rollup (null mode).

    A theta sketch keeps the ``2 ** lg_entries`` smallest hashes, so row order and duplicates do not affect it. It is
    exact up to that many suppliers, and above that has a standard error of 0.8% at the default size. The monthly rollup
    merges the per-mode sketches.
    """
    supplier = F.col("supplier_id")
    sketch_inputs = {
        "active_suppliers": supplier,
        "late_suppliers": F.when(is_late(), supplier),
    }
    return (
        shipments.filter(
            F.col("order_date").isNotNull()
            & F.col("transport_mode").isNotNull()
            & supplier.isNotNull()
        )
        .groupBy(month_start().alias("month"), "transport_mode")
        .agg(
            F.count("*").alias("shipments"),
            *(
                F.theta_sketch_agg(ids, lg_entries).alias(name)
                for name, ids in sketch_inputs.items()
            ),
        )
        .withColumn("month", month_label("month"))
        .groupingSets(
            [["month", "transport_mode"], ["month"]], "month", "transport_mode"
        )
        .agg(
            F.sum("shipments").alias("shipments"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, lg_entries)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_delay_hotspots(
    shipments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find the (supplier, route) pairs that account for at least ``1 / inverse_support`` of late shipments.

    A frequent-items sketch returns at most ``2 * inverse_support`` candidates, with no false negatives. A second scan
    counts the candidates exactly and puts all other pairs in one group, so the long tail of pairs is never shuffled.
    """
    keys = ["supplier_id", "route_id"]
    late_pairs = shipments.filter(
        is_late() & F.col("supplier_id").isNotNull() & F.col("route_id").isNotNull()
    ).select(*keys)
    (frequent_pairs,) = (
        late_pairs.select(F.struct(*keys).alias("pair"))
        .stat.freqItems(["pair"], support=0.5 / inverse_support)
        .first()
    )
    candidates = create_local_df(
        shipments.sparkSession, frequent_pairs, late_pairs.schema
    ).withColumn("candidate", F.struct(*keys))
    return (
        late_pairs.join(F.broadcast(candidates), keys, "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("delayed"))
        .withColumn("total_delayed", F.sum("delayed").over(Window.partitionBy()))
        .filter(
            F.col("candidate").isNotNull()
            & (F.col("delayed") * inverse_support >= F.col("total_delayed"))
        )
        .select("candidate.*", "delayed", "total_delayed")
    )
