"""Enrich shipments with supplier and route attributes using a star join."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_labelled
from shiprisk.operators.joins import lookup_join, aggregate_lookup_join
from shiprisk.schemas import RISK_FACTORS
from shiprisk.sources.tables import FreightTables, estimate_size_bytes, can_broadcast

SUPPLIER_ATTRIBUTES = ("reliability_score", "country", "tier", "category")
ROUTE_ATTRIBUTES = ("distance_km", "avg_days")

# Target on-disk size of the shipments in each join batch. Every batch scans all shipments, so the count is capped.
_SLICE_BYTES = 64 << 20
_MAX_SLICES = 4


def _star_join(
    shipments: DataFrame, suppliers: DataFrame, routes: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(shipments, routes, "route_id"), suppliers, "supplier_id"
    )


def enrich_shipments(tables: FreightTables) -> DataFrame:
    """Join supplier and route attributes to historical or planned shipments.

    Rows with a null or unmatched supplier or route are dropped, and duplicates are preserved. ``transport_mode`` comes
    from the shipment, even if it differs from the route's.
    """
    shipments, suppliers, routes = tables
    return _star_join(
        shipments,
        suppliers.select("supplier_id", *SUPPLIER_ATTRIBUTES),
        routes.select("route_id", *ROUTE_ATTRIBUTES),
    ).select(*shipments.columns, *SUPPLIER_ATTRIBUTES, *ROUTE_ATTRIBUTES)


def enrich_labelled(tables: FreightTables) -> DataFrame:
    """Apply :func:`enrich_shipments` to labelled shipments only.

    The filter is applied first because it would not be pushed down to the scan through a salted join.
    """
    return enrich_shipments(
        tables._replace(shipments=tables.shipments.filter(is_labelled()))
    )


def split_for_join(tables: FreightTables) -> list[FreightTables]:
    """Split the shipments by id hash into batches to be joined sequentially. Duplicates stay in the same batch.

    A non-broadcast join shuffles the shipments, which takes several times the disk space of the source files. Batching
    limits how much shuffle data is on disk at once. Inputs that are small or need no shuffle are not split.
    """
    num_batches = min(
        math.ceil(estimate_size_bytes(tables.shipments) / _SLICE_BYTES), _MAX_SLICES
    )
    if num_batches < 2 or (
        can_broadcast(tables.suppliers) and can_broadcast(tables.routes)
    ):
        return [tables]
    batch_id = F.pmod(F.xxhash64("shipment_id"), F.lit(num_batches))
    return [
        tables._replace(shipments=tables.shipments.filter(batch_id == i))
        for i in range(num_batches)
    ]


def enriched_totals(
    tables: FreightTables,
    by: Sequence[str],
    totals: Mapping[str, Column],
    **derived: Column
) -> DataFrame:
    """Compute counts and sums over :func:`enrich_shipments` rows without shuffling shipments for the supplier join.

    ``by`` can list shipment columns, supplier attributes, or ``derived`` columns computed from shipment columns.
    """
    route_matched = lookup_join(
        tables.shipments.withColumns(derived),
        tables.routes.select("route_id"),
        "route_id",
    )
    return aggregate_lookup_join(
        route_matched, tables.suppliers, "supplier_id", by, totals
    )


def prediction_input(tables: FreightTables) -> DataFrame:
    """Build the warehouse extract for modelling: raw attributes and the label, sorted by shipment id.

    Unlike in :func:`enrich_shipments`, ``transport_mode`` comes from the route. The input partition id breaks ties in
    the sort, so that a heavily duplicated shipment can be spread across tasks.
    """
    joined = _star_join(
        tables.shipments.drop("transport_mode"),
        tables.suppliers.select("supplier_id", "reliability_score", "tier", "country"),
        tables.routes.select("route_id", "distance_km", "transport_mode"),
    )
    model_input = joined.select(
        "shipment_id",
        "reliability_score",
        "tier",
        F.col("country").alias("supplier_country"),
        "distance_km",
        "transport_mode",
        "weight_kg",
        "order_value",
        "expected_days",
        *RISK_FACTORS,
        "product_category",
        F.col("is_delayed").alias("label_to_predict"),
    )
    return (
        model_input.withColumn("_origin", F.spark_partition_id())
        .orderBy("shipment_id", "_origin")
        .drop("_origin")
    )
