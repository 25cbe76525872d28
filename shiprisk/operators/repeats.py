"""Deduplicate shipments without shuffling the rows whose id is unique."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.sources.scratch import release_staged, stage
from shiprisk.sources.tables import FreightTables

# Maximum number of duplicate ids to broadcast.
_FEW_IDS = 2_000_000


def derive_deduplicated(
    tables: FreightTables, transform: Callable[[FreightTables], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``transform(tables).distinct()``, avoiding a full shuffle where possible.

    ``transform`` must map each row of the star join to at most one row and preserve its id. Only the ids are shuffled
    to find duplicates, and then only the rows with those ids. Falls back to a full ``distinct()`` if there are too many
    duplicate ids, or if a supplier or route key is duplicated, since the join itself then produces duplicates.
    """
    shipments, suppliers, routes = tables
    if (
        not _repeated(suppliers, "supplier_id")
        .union(_repeated(routes, "route_id"))
        .isEmpty()
    ):
        return transform(tables).distinct()
    duplicate_ids = stage(_repeated(shipments, "shipment_id"), "repeated-ids")
    if duplicate_ids.count() > _FEW_IDS:
        release_staged(duplicate_ids)
        return transform(tables).distinct()
    join_condition = coalesce_zero(F.col("shipment_id")) == F.col("_repeated")
    unique_rows, duplicate_rows = (
        transform(
            tables._replace(
                shipments=shipments.join(
                    F.broadcast(duplicate_ids), join_condition, how
                )
            )
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys. Null is treated as 0, which at worst sends a few extra rows through deduplication."""
    return (
        rows.groupBy(coalesce_zero(F.col(key)).alias("_repeated"))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
