"""Apply change data capture (CDC) updates to shipments and upserts to suppliers.

A shipment's state consists of its columns, a ``cancelled`` flag and the version (``stamp``) of the change that produced
it. Versions are ordered by timestamp, then update id. Rows from the original export have a null version and are older
than any change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampType

from shiprisk.functions.dates import month_label, month_start
from shiprisk.functions.outcomes import (
    COST_PER_DAY,
    holding_cost,
    late_count,
    late_sum,
    coalesce_zero,
)
from shiprisk.functions.rounding import percent_half_up
from shiprisk.operators.joins import lookup_join
from shiprisk.schemas import SUPPLIERS_SCHEMA, build_schema

CANCEL = "cancel"

STATE_FIELDS = build_schema(
    stamp=build_schema(changed_at=TimestampType(), update_id=LongType()),
    cancelled=BooleanType(),
)

# Shipment columns required by the monthly report.
MONTHLY_COLUMNS = ("shipment_id", "order_date", "is_delayed")


def states_from_export(shipments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one initial state per exported shipment. Rows with the same id are assumed to be exact duplicates."""
    initial_state = {
        "stamp": F.lit(None).cast(STATE_FIELDS["stamp"].dataType),
        "cancelled": F.lit(False),
    }
    return shipments.select(*columns).distinct().withColumns(initial_state)


def get_latest_states(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest state per shipment in a change feed, tolerating duplicate and out-of-order updates."""
    version = F.struct("changed_at", "update_id")
    state = F.struct(
        *columns,
        version.alias("stamp"),
        (F.col("change_type") == CANCEL).alias("cancelled")
    )
    return (
        updates.groupBy("shipment_id")
        .agg(F.max_by(state, version).alias("state"))
        .select("state.*")
    )


def filter_newer_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming states that are newer than the stored version, or have no stored version."""
    versions = stored.filter(F.col("stamp.update_id").isNotNull()).select(
        "shipment_id", F.col("stamp").alias("_stored")
    )
    is_newer = F.col("_stored").isNull() | (F.col("stamp") > F.col("_stored"))
    return (
        incoming.join(versions, "shipment_id", "left").filter(is_newer).drop("_stored")
    )


def filter_active_shipments(states: DataFrame) -> DataFrame:
    """Filter out cancelled shipments and drop the state metadata columns."""
    return states.filter(~F.col("cancelled")).drop(*STATE_FIELDS.names)


def negate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate all non-key columns so that the totals can be retracted from a sum."""
    return totals.withColumns(
        {name: -F.col(name) for name in totals.columns if name not in keys}
    )


def exposure_by_mode(
    shipments: DataFrame, cost_per_day: int = COST_PER_DAY
) -> DataFrame:
    """Return total and late counts per transport mode, with the order value and holding cost of late shipments."""
    return shipments.groupBy("transport_mode").agg(
        F.count("*").alias("total"),
        late_count().alias("delayed"),
        coalesce_zero(late_sum("order_value")).alias("value_at_risk"),
        coalesce_zero(holding_cost(cost_per_day)).alias("holding_cost"),
    )


def _monthly_counts(shipments: DataFrame) -> DataFrame:
    counts = shipments.groupBy(month_start().alias("month")).agg(
        F.count("*").alias("total_shipments"), late_count().alias("delayed")
    )
    return counts.withColumn("month", month_label("month"))


def _monthly_report_columns(old_shipments: Column, old_delayed: Column) -> list[Column]:
    total = F.col("total_shipments")
    delayed = F.col("delayed")
    return [
        F.col("month"),
        old_shipments.alias("old_shipments"),
        old_delayed.alias("old_delayed"),
        total,
        delayed,
        percent_half_up(delayed, total).alias("delay_rate_pct"),
    ]


def monthly_report_from_export(shipments: DataFrame) -> DataFrame:
    """Build the initial monthly delay report from an export, with identical baseline (``old_*``) and current counts."""
    counts = _monthly_counts(shipments.select(*MONTHLY_COLUMNS).distinct())
    return counts.select(
        *_monthly_report_columns(F.col("total_shipments"), F.col("delayed"))
    )


def restate_months(
    report: DataFrame, shipments: DataFrame, changed_states: DataFrame
) -> DataFrame:
    """Return the monthly ``report`` rows that are new or updated after applying ``changed_states``.

    Current counts are computed incrementally from the baseline by subtracting the exported versions of the changed
    shipments and adding their current versions. Unchanged shipments are not recounted, and reapplying the same changes
    to a restated report returns no rows.
    """
    changed_ids = changed_states.select("shipment_id")
    superseded = lookup_join(
        shipments.select(*MONTHLY_COLUMNS), changed_ids, "shipment_id", "left_semi"
    )
    baseline = report.select("month", "old_shipments", "old_delayed")
    combined = (
        baseline.withColumns(
            {"total_shipments": F.col("old_shipments"), "delayed": F.col("old_delayed")}
        )
        .unionByName(
            negate_totals(_monthly_counts(superseded.distinct()), ["month"]),
            allowMissingColumns=True,
        )
        .unionByName(
            _monthly_counts(filter_active_shipments(changed_states)),
            allowMissingColumns=True,
        )
    )
    totals = combined.groupBy("month").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in combined.columns[1:])
    )
    return totals.select(
        *_monthly_report_columns(F.col("old_shipments"), F.col("old_delayed"))
    ).subtract(report)


def merge_suppliers(master: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert ``export`` into the supplier ``master``. Both inputs must have one row per supplier.

    ``status`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a supplier missing from the export.
    """
    record = F.struct(*SUPPLIERS_SCHEMA.names)
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    return (
        master.select("supplier_id", record.alias("old"))
        .join(export.select("supplier_id", record.alias("new")), "supplier_id", "full")
        .select(
            F.coalesce(new, old).alias("row"),
            status.otherwise("updated").alias("status"),
        )
        .select("row.*", "status")
    )
