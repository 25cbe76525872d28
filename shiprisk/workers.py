"""Distribute the package to the executors for operators that run Python code in their tasks."""

import gc
import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from shiprisk.sources.filesystem import write_bytes
from shiprisk.sources.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"

_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable in the executors' Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        path = f"{get_scratch_root(spark)}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


@cache
def settle_worker() -> None:
    """Exclude this Python worker's existing objects, mostly modules, from garbage collection. Call from within a task.

    Workers run garbage collection after every task, and scanning the loaded modules can take as long as a short task.
    """
    gc.collect()
    gc.freeze()
