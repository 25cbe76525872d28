"""Exact deduplication as a stateful stream over Parquet files of documents.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. For each digest of a
normalized text, the state store (RocksDB, on disk, no TTL) holds the id and *location* (file path and row index) of its
first occurrence. No text is kept in state. When a digest recurs, both texts are fetched by location and compared in
full, so hash collisions cannot affect the result.

State is maintained by an aggregation, which combines duplicates before the shuffle, so a hot key does not cause skew.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprisk.llm.execution import broadcast_if_small, materialize
from shiprisk.llm.expressions import collapse_whitespace
from shiprisk.operators.joins import lookup_join
from shiprisk.session import default_settings
from shiprisk.sources.scratch import stage, allocate_working_dir
from shiprisk.stores.batches import BatchTable
from shiprisk.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    create_stream_reader,
    run_stream,
)

Digest = Callable[[Column], Column]

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = (
    "doc_id bigint, digest binary, file string, row bigint, "
    "first_id bigint, first_file string, first_row bigint, variant string"
)
_GROUP_KEYS = ["first_file", "first_row", "variant"]
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def run_dedup_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    trigger: Pacing = AVAILABLE_NOW,
    digest: Digest = sha256,
) -> DataFrame:
    """Process the files added to ``source`` since the last run with this ``state_dir`` and return the ledger.

    The ledger, stored in ``state_dir/ledger``, has one row per ingested row: ``doc_id``, ``digest``, its location
    (``file`` and ``row``), and ``first_id``, ``first_file`` and ``first_row`` of the digest's first occurrence. The
    first occurrence never changes; ties within a micro-batch go to the smallest id. ``variant`` is empty if the two
    texts are equal, and contains the row's own text on a hash collision. Files must not be moved or modified once read.
    """
    ledger = BatchTable(
        spark, f"{state_dir}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
    )
    stream_df = (
        create_stream_reader(spark, trigger).schema(_DOCUMENT_SCHEMA).parquet(source)
    )
    hashed_df = stream_df.select(
        "doc_id",
        digest(collapse_whitespace("text")).alias("digest"),
        *_row_location_columns(stream_df),
    )
    duplicate_digests_df = (
        hashed_df.withColumn("arrived", F.current_timestamp())
        .groupBy("digest")
        .agg(
            F.min(F.struct("arrived", *_dedup_order())).alias("holder"),
            F.count("*").alias("seen"),
        )
        .filter("seen > 1")
        .select(
            "digest",
            "holder.doc_id",
            "holder.file",
            "holder.row",
            F.lit(True).alias("is_holder"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df, "micro-batch", spark)
        first_seen_df, incoming_df = (
            staged_df.filter(F.col("is_holder") == flag).drop("is_holder")
            for flag in (True, False)
        )
        ledger.append(_build_ledger_rows(incoming_df, first_seen_df), batch_id)

    run_stream(
        hashed_df.withColumn("is_holder", F.lit(False)).unionByName(
            duplicate_digests_df
        ),
        write_batch,
        state_dir,
        trigger,
    )
    return ledger.read()


def duplicate_groups(ledger_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file`` and ``row`` for each ledger row.

    Each duplicate group keeps the row with the smallest id, even if it arrived after the first occurrence.
    """
    groups_df = ledger_df.groupBy(*_GROUP_KEYS).agg(
        F.min(F.struct(*_dedup_order())).alias("keeper"), F.count("*").alias("size")
    )
    duplicate_groups_df = materialize(groups_df.filter("size > 1"), "duplicate-groups")
    canonical = F.coalesce("keeper", F.struct(*_dedup_order()))
    return lookup_join(ledger_df, duplicate_groups_df, _GROUP_KEYS, "left").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (
            (canonical["file"] == F.col("file")) & (canonical["row"] == F.col("row"))
        ).alias("kept"),
        "digest",
        "file",
        "row",
    )


def find_exact_duplicates(
    docs: DataFrame, trigger: Pacing = AVAILABLE_NOW
) -> DataFrame:
    """Return the :func:`duplicate_groups` of ``docs``, using fresh streaming state in the shared scratch directory.

    Null text is treated as empty, and long text is compared in full. Every input row is returned and counted, and
    exactly one row per group is kept, even among identical rows. A row with a null id is kept only if no duplicate has
    an id. Empty input gives empty output, and other columns are dropped regardless of their names.
    """
    return _run_dedup_once(*_ensure_parquet_source(docs, "doc_id", "text"), trigger)


def drop_exact_duplicates(
    docs: DataFrame, trigger: Pacing = AVAILABLE_NOW
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    scan_df, source = _ensure_parquet_source(docs, "*")
    groups_df = _run_dedup_once(scan_df, source, trigger)
    duplicates_df = broadcast_if_small(
        materialize(
            groups_df.filter("NOT kept").select("file", "row"), "exact-duplicates"
        )
    )
    file_col, row_col = _row_location_columns(scan_df)
    return scan_df.join(
        duplicates_df,
        (file_col == duplicates_df["file"]) & (row_col == duplicates_df["row"]),
        "left_anti",
    )


def _run_dedup_once(scan_df: DataFrame, source: str, trigger: Pacing) -> DataFrame:
    """Return the :func:`duplicate_groups` of a source from :func:`_ensure_parquet_source`, using single-use state.

    Executors keep each partition's state store open, with its threads and off-heap memory, for some time after the
    stream ends. If all files fit in one micro-batch, no store is read twice, so each is unloaded on commit.
    """
    spark = scan_df.sparkSession
    with default_settings(
        spark,
        (
            _UNLOAD_STATE_CONF
            if len(scan_df.inputFiles()) <= trigger.files_per_batch
            else {}
        ),
    ):
        ledger_df = run_dedup_stream(
            spark, source, allocate_working_dir(spark, "exact-dedup"), trigger
        )
    return duplicate_groups(ledger_df)


def _ensure_parquet_source(docs: DataFrame, *columns: str) -> tuple[DataFrame, str]:
    """Return a Parquet scan of ``docs`` and a glob for its files, materializing it unless it is already such a scan."""
    if _get_scan_path(docs) is None:
        docs = materialize(
            docs.select(*columns).withColumn("doc_id", F.col("doc_id").cast("long")),
            "documents",
        )
    # Use a glob because the streaming file source rejects a plain path to a single file.
    parent_dir, name = _escape_glob(_get_scan_path(docs)).rsplit("/", 1)
    return docs, f"{parent_dir}/{{{name}}}"


def _get_scan_path(docs: DataFrame) -> str | None:
    """Return the path if ``docs`` is a plain scan of one Parquet file or unpartitioned directory, otherwise None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    relation = plan.relation()
    paths = relation.location().rootPaths()
    is_plain_scan = (
        paths.size() == 1
        and relation.partitionSchema().isEmpty()
        and relation.options().size() <= 1
    )
    return paths.head().toString() if is_plain_scan else None


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _row_location_columns(scan_df: DataFrame) -> tuple[Column, Column]:
    metadata = scan_df.metadataColumn("_metadata")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("row")


def _dedup_order() -> list[Column]:
    return [
        F.col("doc_id").isNull().alias("nameless"),
        F.col("doc_id"),
        F.col("file"),
        F.col("row"),
    ]


def _build_ledger_rows(incoming_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Build the ledger rows for one micro-batch, given the first occurrence of each repeated digest."""
    column_mapping = {"first_id": "doc_id", "first_file": "file", "first_row": "row"}
    lookup_df = first_seen_df.withColumnsRenamed(
        {source: target for target, source in column_mapping.items()}
    )
    joined_df = materialize(
        lookup_join(incoming_df, lookup_df, "digest", "left"), "matched"
    )
    is_unique = F.col("first_file").isNull()
    entries_df = joined_df.withColumns(
        {
            target: F.when(is_unique, F.col(source)).otherwise(F.col(target))
            for target, source in column_mapping.items()
        }
    )

    candidates_df = entries_df.filter(
        (F.col("file") != F.col("first_file")) | (F.col("row") != F.col("first_row"))
    )
    locations_df = first_seen_df.select(
        "digest", "file", "row", F.lit(True).alias("is_holder")
    ).unionByName(
        candidates_df.select("digest", "file", "row", F.lit(False).alias("is_holder"))
    )
    collisions_df = _find_hash_collisions(locations_df)
    if collisions_df is None:
        return entries_df.withColumn("variant", F.lit(""))
    return entries_df.join(collisions_df, ["file", "row"], "left").fillna(
        {"variant": ""}
    )


def _find_hash_collisions(locations_df: DataFrame) -> DataFrame | None:
    """Return ``file``, ``row`` and ``variant`` for rows whose text differs from their digest's first occurrence.

    Returns None if there are no collisions. Only the files in ``locations_df`` are read. Grouping by the full text
    compares it byte for byte, mostly before the shuffle.
    """
    row_counts_by_file = dict(locations_df.groupBy("file").count().collect())
    if not row_counts_by_file:
        return None
    scan_df = locations_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
        *(_escape_glob(unquote(f)) for f in row_counts_by_file)
    )
    contents_df = (
        scan_df.select("text", *_row_location_columns(scan_df))
        .join(broadcast_if_small(locations_df), ["file", "row"])
        .withColumn("text", collapse_whitespace("text"))
    )
    texts_df = contents_df.groupBy("digest", "text").agg(
        F.bool_or("is_holder").alias("held"), F.count("*").alias("rows")
    )
    texts_df = materialize(
        texts_df.withColumn("text", F.when(~F.col("held"), F.col("text"))), "compared"
    )
    num_fetched, num_collisions = texts_df.agg(F.sum("rows"), F.count("text")).first()
    if num_fetched != sum(row_counts_by_file.values()):
        raise ValueError(
            "A file of documents has changed since the stream read it, so its texts cannot be compared."
        )
    if not num_collisions:
        return None
    collisions_df = contents_df.join(texts_df, ["digest", "text"], "left_semi")
    return collisions_df.select(
        "file", "row", F.concat(F.lit("="), "text").alias("variant")
    )
