"""End-to-end pipeline tests on a corpus with injected duplicates and toxic texts. The insults are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiprisk.llm.tables import SCHEMAS
from shiprisk.sources.filesystem import glob
from shiprisk.sources.scratch import get_scratch_root, stage
from shiprisk.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_records,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows

CLEAN_DOCS = {n: generate_text(n, 1500 if n == 1 else 80) for n in range(100)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 40)} you stupid idiot {generate_text(-n, 40)}"
    for n in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0].replace(" ", "\n"),
    201: CLEAN_DOCS[1] + " postscript",
    202: f"{generate_text(202, 200)} {CLEAN_DOCS[2]}",
    203: " ".join(CLEAN_DOCS[1].split()[100:160]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (n, text, "xx", "web", len(text))
            for n, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [(n, 1, int(n in TOXIC_DOCS)) for n in range(10, 120)],
    }
    for name, records in tables.items():
        create_local_df(spark, records, SCHEMAS[name]).coalesce(2).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = results[name] = stage(transform(spark, docs, data_dir), "result")
    return results


def test_each_stage_removes_only_its_injected_cases(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered, packed = run_pipeline_stages(spark, docs, data_dir).values()
    assert all(result.dtypes == docs.dtypes for result in filtered)
    id_diffs_by_stage = [
        {n for (n,) in rows(result, "doc_id")} ^ set(CLEAN_DOCS)
        for result in [*filtered, packed]
    ]
    assert id_diffs_by_stage == [
        {200, 201, 202, 203},
        {201, 202, 203},
        {202, 203},
        {202},
        {202},
    ]
    expected = CLEAN_DOCS | {202: f"{generate_text(202, 200)} "}
    assert sorted(rows(filtered[-1])) == [
        (n, text, "xx", "web", len(text)) for n, text in expected.items()
    ]

    initial_paths = set(glob(spark, f"{get_scratch_root(spark)}/*"))
    assert sorted(rows(corpus_pipeline.run(spark, data_dir))) == sorted(rows(packed))
    remaining_prefixes = {
        path.rsplit("/", 1)[1].rsplit("-", 1)[0]
        for path in set(glob(spark, f"{get_scratch_root(spark)}/*")) - initial_paths
    }
    assert remaining_prefixes == {"packing"}


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, data_dir):
    conflicting_columns = (
        "kept",
        "score",
        "original",
        "document",
        "n_words",
        "n_removed",
        "fingerprint",
        "digest",
    )
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_records(LONG_TEXT)), *conflicting_columns
    )
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    *filtered, packed = run_pipeline_stages(spark, docs, data_dir).values()
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert filtered[0].count() == docs.count()
    assert filtered[-1].exceptAll(docs.distinct()).isEmpty()
    assert (
        packed.filter("start = 0").count() == filtered[-1].count() == docs.count() - 5
    )


def test_empty_input_returns_no_rows(spark, data_dir):
    empty_docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "doc_id < 0"
    )
    assert all(
        result.isEmpty()
        for result in run_pipeline_stages(spark, empty_docs, data_dir).values()
    )
