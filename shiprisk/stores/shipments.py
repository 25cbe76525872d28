"""The persistent shipment table, used as the merge target for the change feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiprisk.operators.changes import (
    STATE_FIELDS,
    states_from_export,
    get_latest_states,
    filter_active_shipments,
    filter_newer_states,
)
from shiprisk.schemas import SHIPMENTS_SCHEMA
from shiprisk.sources.scratch import stage
from shiprisk.stores.versioned import SEGMENT_ROWS, RangePartitionedTable


class ShipmentStore:
    """Stores one row per shipment ID, with all shipment columns or a given subset.

    Each row records the change that produced it, and cancelled shipments are retained as tombstones. A stale change
    can therefore never overwrite a newer one, so merges are idempotent and independent of batching and order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(SHIPMENTS_SCHEMA.names),
        segment_rows: int = SEGMENT_ROWS,
    ):
        self.columns = columns
        schema = StructType(
            [*(SHIPMENTS_SCHEMA[name] for name in columns), *STATE_FIELDS]
        )
        self.table = RangePartitionedTable(
            spark, path, schema, ["shipment_id"], segment_rows
        )

    def initialise(self, read_export: Callable[[], DataFrame]) -> None:
        """Bootstrap a new store from an export. If the store already exists, do nothing and skip reading the export."""
        if not self.table.exists():
            self.table.write(states_from_export(read_export(), self.columns))

    def shipments(self) -> DataFrame:
        """Return the current shipments, excluding cancelled ones."""
        return filter_active_shipments(self.table.read())

    def pending(self, updates: DataFrame) -> DataFrame | None:
        """Return the states that merging ``updates`` would upsert, or None if the store is already up to date."""
        newer_states = filter_newer_states(
            get_latest_states(updates, self.columns), self.table.read_around(updates)
        )
        states = stage(newer_states, "pending-changes")
        return None if states.isEmpty() else states

    def replaced_by(self, states: DataFrame) -> DataFrame:
        """Return the active shipments that the :meth:`pending` states would replace or cancel."""
        return filter_active_shipments(self.table.read_around(states)).join(
            states, "shipment_id", "left_semi"
        )

    def apply(self, states: DataFrame) -> None:
        """Upsert the :meth:`pending` states, rewriting only the affected segments."""
        self.table.upsert(states)

    def merge(self, updates: DataFrame) -> None:
        """Apply the inserts, updates and cancellations from a change feed."""
        states = self.pending(updates)
        if states is not None:
            self.apply(states)
