"""Schemas and readers for the corpus tables, each a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.sources.tables import estimate_size_bytes, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_BYTES_PER_CORE = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-intensive work, repartitioning small tables that would otherwise run in one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_partitions = estimate_size_bytes(docs) // _BYTES_PER_CORE
    return (
        docs.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else docs
    )
