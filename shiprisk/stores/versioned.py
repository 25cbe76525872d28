"""Versioned, copy-on-write Parquet tables.

Plain Parquet cannot be updated in place or overwritten while it is being read. Each write therefore goes to its own
``version=N`` directory, which contains only the changed segments as ``segment=K`` partitions. A version is committed
once Spark writes its ``_SUCCESS`` marker, and readers load each segment from the latest committed version that
contains it. An interrupted write is never visible and is overwritten on retry.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprisk.functions.search import range_start
from shiprisk.operators.ordering import running_totals
from shiprisk.sources.filesystem import glob, remove_owned_directory
from shiprisk.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    can_broadcast,
    create_local_df,
)

# Retain each segment's previous version along with the current one for in-flight readers.
_RETAINED_VERSIONS = 2

# Maximum rows rewritten per changed row (write amplification). Each segment is a directory, so increase this for
# very large tables.
SEGMENT_ROWS = 50_000
_MIN_KEY = -(2**63)


def read_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at ``path`` without needing its schema or keys."""
    segment_dirs = _list_current_dirs(spark, path)
    if not segment_dirs:
        raise FileNotFoundError(f"No rows have been stored in {path} yet.")
    return spark.read.parquet(*segment_dirs)


def list_obsolete_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the segment directories under ``path`` that readers no longer need and a retention job can delete."""
    return [
        _get_segment_dir(path, version, segment)
        for segment, versions in _get_segment_versions(spark, path).items()
        for version in versions[:-_RETAINED_VERSIONS]
    ]


def _get_segment_dir(path: str, version: int, segment: int) -> str:
    return f"{path}/version={version}/segment={segment}"


def _list_committed_versions(spark: SparkSession, path: str) -> set[int]:
    markers = glob(spark, f"{path}/version=*/_SUCCESS")
    return {int(re.search(r"version=(\d+)/_SUCCESS$", marker)[1]) for marker in markers}


def _get_segment_versions(spark: SparkSession, path: str) -> dict[int, list[int]]:
    """Map each segment to the committed versions that contain it, oldest first."""
    committed_versions = _list_committed_versions(spark, path)
    versions_by_segment = defaultdict(list)
    for segment_dir in glob(spark, f"{path}/version=*/segment=*"):
        version, segment = map(
            int, re.search(r"version=(\d+)/segment=(-?\d+)$", segment_dir).groups()
        )
        if version in committed_versions:
            versions_by_segment[segment].append(version)
    return {
        segment: sorted(versions) for segment, versions in versions_by_segment.items()
    }


def _list_current_dirs(
    spark: SparkSession, path: str, segments: Collection[int] | None = None
) -> list[str]:
    return [
        _get_segment_dir(path, versions[-1], segment)
        for segment, versions in _get_segment_versions(spark, path).items()
        if segments is None or segment in segments
    ]


class VersionedTable:
    """A versioned table at ``path`` with ``keys`` as its primary key.

    ``segment`` is a partition expression that maps the keys to a low-cardinality integer. Without it, every write
    rewrites the whole table. Supports concurrent readers, but only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        segment: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.segment = segment
        self._own_versions: set[int] = set()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(_list_committed_versions(self.spark, self.path), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_version() >= 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(segments=None)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the segments that the keys in ``rows`` map to."""
        segment = self._stored_segment()
        if segment is None or not self.exists():
            return self.read()
        return self._scan(
            {
                segment_id
                for (segment_id,) in rows.select(segment.alias("segment"))
                .distinct()
                .collect()
            }
        )

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite every segment that ``rows`` map to and commit as ``version`` (default: the next version)."""
        segment = self._new_segment(rows)
        self._commit(self._clustered(rows, segment), segment, version)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with matching keys. Keys must not be null."""
        unchanged_df = self.read_around(rows).join(rows, self.keys, "left_anti")
        if can_broadcast(rows.select(*self.keys)):
            # With a broadcast anti join, unchanged rows stay clustered by segment and are rewritten without a shuffle.
            segment = self._new_segment(unchanged_df.unionByName(rows))
            self._commit(
                unchanged_df.unionByName(self._clustered(rows, segment)), segment
            )
        else:
            self.write(unchanged_df.unionByName(rows))

    def _stored_segment(self) -> Column | None:
        """Return the expression that maps a row's keys to its current segment."""
        return self.segment

    def _new_segment(self, rows: DataFrame) -> Column | None:
        """Return the expression that assigns ``rows`` to their target segments on write."""
        return self.segment

    def _clustered(self, rows: DataFrame, segment: Column | None) -> DataFrame:
        """Range-partition by segment and keys so each task writes few files. Large segments are split across tasks."""
        if segment is None:
            return rows
        return (
            rows.withColumn("segment", segment)
            .repartitionByRange("segment", *self.keys)
            .drop("segment")
        )

    def _commit(
        self, rows: DataFrame, segment: Column | None, version: int | None = None
    ) -> None:
        version = self.latest_version() + 1 if version is None else version
        segment = F.lit(0) if segment is None else segment
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            segment.alias("segment"),
        )
        writer = rows.write.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            f"{self.path}/version={version}", mode="overwrite", partitionBy="segment"
        )
        self._own_versions.add(version)
        self._remove_outdated_segments()

    def _scan(self, segments: Collection[int] | None) -> DataFrame:
        segment_dirs = _list_current_dirs(self.spark, self.path, segments)
        if not segment_dirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*segment_dirs)

    def _remove_outdated_segments(self) -> None:
        """Delete obsolete segment versions to bound a long-running writer's storage usage.

        Only versions written by this instance are deleted; files from earlier runs are left untouched.
        """
        retained_versions = {max(self._own_versions)}
        for segment, versions in _get_segment_versions(self.spark, self.path).items():
            retained_versions.update(versions[-_RETAINED_VERSIONS:])
            for version in self._own_versions.intersection(
                versions[:-_RETAINED_VERSIONS]
            ):
                remove_owned_directory(
                    self.spark, _get_segment_dir(self.path, version, segment)
                )
        for version in self._own_versions - retained_versions:
            remove_owned_directory(self.spark, f"{self.path}/version={version}")
        self._own_versions &= retained_versions


class RangePartitionedTable(VersionedTable):
    """A versioned table range-partitioned on its first key (a bigint), so update cost scales with the changed data.

    Each segment is named after its inclusive lower bound, so the directory names fully define the range boundaries. A
    segment that exceeds ``segment_rows`` is split, in the same write, into segments of half that many rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        segment_rows: int = SEGMENT_ROWS,
    ):
        super().__init__(spark, path, schema, keys)
        self.segment_rows = segment_rows

    def _starts(self) -> list[int]:
        lower_bounds = sorted(_get_segment_versions(self.spark, self.path)) or [
            _MIN_KEY
        ]
        if lower_bounds[0] != _MIN_KEY:
            raise ValueError(
                f"The segments of {self.path} are not key ranges. Rebuild the table in a new folder."
            )
        return lower_bounds

    def _stored_segment(self) -> Column:
        return range_start(F.col(self.keys[0]), self._starts())

    def _new_segment(self, rows: DataFrame) -> Column:
        key = F.col(self.keys[0])
        lower_bounds = self._starts()
        keys_df = rows.select(range_start(key, lower_bounds).alias("segment"), key)
        segment_sizes = keys_df.groupBy("segment").count()
        oversized = [
            segment_id
            for segment_id, _ in segment_sizes.filter(
                F.col("count") > self.segment_rows
            ).collect()
        ]
        if oversized:
            key_counts = (
                keys_df.filter(F.col("segment") == range_start(key, sorted(oversized)))
                .groupBy("segment", key)
                .count()
            )
            rows_before = F.col("count_before")
            target_rows = max(self.segment_rows // 2, 1)
            is_split_point = (rows_before > 0) & (
                F.pmod(-rows_before, F.lit(target_rows)) < F.col("count")
            )
            split_keys = (
                running_totals(key_counts, [key], ["count"], by=["segment"])
                .filter(is_split_point)
                .select(key)
            )
            lower_bounds = sorted(
                [*lower_bounds, *(split_key for (split_key,) in split_keys.collect())]
            )
        return range_start(key, lower_bounds)
