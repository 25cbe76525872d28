"""Shared scratch storage for intermediate results.

All data is written under ``spark.checkpoint.dir``, which every executor can access, so intermediate results survive
executor loss.
"""

import atexit
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shiprisk.sources.filesystem import remove_owned_directory

logger = logging.getLogger(__name__)

_setup_lock = threading.Lock()
_current_scope: ContextVar["Scope"] = ContextVar("scratch_scope")
_staged_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@dataclass
class Scope:
    """Tracks the staging directories created within one :func:`scratch_scope`."""

    outer: "Scope | None"
    folders: list[str] = field(default_factory=list)

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Exclude a :func:`stage` result from this scope's cleanup and transfer it to the parent scope, if any."""
        self.folders.remove(_staged_dirs[staged_df])
        if self.outer:
            self.outer.folders.append(_staged_dirs[staged_df])
        return staged_df


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process. On a cluster the
    setting is required, because no other machine could read a local folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _get_temp_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shiprisk-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def allocate_working_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path and register it for cleanup with the enclosing :func:`scratch_scope`, if any."""
    path = _new_scratch_path(spark, purpose)
    if scope := _current_scope.get(None):
        scope.folders.append(path)
    return path


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's output directory: ``output_dir`` if provided, otherwise a new scratch path."""
    path = str(output_dir) if output_dir else _new_scratch_path(spark, job_name)
    logger.info("%s writes to %s", job_name, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    purpose: str,
    spark: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, using ``spark`` if given or else the DataFrame's session.

    Unlike a checkpoint, this supports column pruning and predicate pushdown, and gives the optimizer accurate size
    statistics. ``compact`` enables zstd compression, which produces smaller files but is slightly slower to write.
    """
    spark = spark or rows.sparkSession
    path = allocate_working_dir(spark, purpose)
    rows.write.parquet(path, compression="zstd" if compact else None)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_dirs[staged_df] = path
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`stage` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _staged_dirs.pop(df, None):
            remove_owned_directory(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scope]:
    """On exit, delete the data :func:`stage` wrote within the block, invalidating any DataFrames that depend on it."""
    scope = Scope(_current_scope.get(None))
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for path in scope.folders:
            remove_owned_directory(spark, path)
