"""From raw documents to packed training sequences: drop toxic texts, copies and repeated passages, then pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes the session, the documents that its predecessor kept, and the data folder. All but the last return the
columns that they were given, extra ones included, whatever their names. A null text is read as empty, texts are read
whole, and no documents give no rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.exact_dedup import drop_exact_duplicates
from shiprisk.llm.execution import materialize
from shiprisk.llm.packing import pack_documents
from shiprisk.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    with_checksums,
)
from shiprisk.llm.simhash import drop_near_duplicates
from shiprisk.llm.substring_dedup import remove_repeated_spans
from shiprisk.llm.tables import read_corpus_table
from shiprisk.llm.toxicity import SEED_WORDS, fit_classifier_chain, score_toxicity
from shiprisk.llm.vocabularies import resolve_tokenizer_path
from shiprisk.session import build_session
from shiprisk.sources.scratch import release_staged, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled corpus. Rows are scored independently."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    chain = fit_classifier_chain(corpus, labels, ["toxic"], SEED_WORDS)
    return _unpack_columns(
        score_toxicity(_pack_columns(docs), chain).filter("kept"), docs.columns
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the row with the smallest id, nulls last."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a smaller id, and update ``n_chars``.

    A document is dropped only if all its words were removed. Duplicate rows are treated identically, and rows with a
    null id are left unchanged.
    """
    deduped = remove_repeated_spans(_pack_columns(docs), min_words=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.when(
            F.col("n_removed") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        deduped = deduped.withColumn(
            "others",
            F.col("others").withField(
                "n_chars", length.otherwise(F.col("others.n_chars"))
            ),
        )
    return _unpack_columns(deduped, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and null ids, into segments with their training sequence positions."""
    return with_checksums(
        pack_documents(
            docs,
            resolve_tokenizer_path(PACKING_TOKENIZER),
            END_OF_DOCUMENT,
            CONTEXT_TOKENS,
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory, so executor loss recomputes at most
    part of one stage. A stage's input and intermediate data are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with scratch_scope(spark) as scope:
            result = scope.keep(materialize(stage_fn(spark, docs, sf_dir), name))
        release_staged(docs)
        docs = result
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting passthrough columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(packed_df: DataFrame, columns: list[str]) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in columns
        )
    )


def main() -> None:
    """Run the pipeline on a data directory and write the packed segments to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
