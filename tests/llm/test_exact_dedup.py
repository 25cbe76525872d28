"""Test that streaming deduplication matches the batch result across restarts, failures and hash collisions."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiprisk.llm import queries
from shiprisk.llm.exact_dedup import (
    drop_exact_duplicates,
    duplicate_groups,
    find_exact_duplicates,
    run_dedup_stream,
)
from shiprisk.stores.batches import BatchTable
from shiprisk.streaming.runner import AVAILABLE_NOW, Pacing
from tests.llm.corpus import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    documents,
    make_edge_case_records,
    add_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
)

ONE_FILE_PER_BATCH = Pacing(files_per_batch=1)
DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_groups(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).digest()


def write_input_file(input_dir, name, records):
    input_dir.mkdir(exist_ok=True)
    ids, texts = zip(*records, strict=True)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), input_dir / f"{name}.parquet"
    )


def test_finds_exact_duplicates_in_edge_case_rows(spark):
    texts = [
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n "),
        LONG_TEXT + "x",
        "one ",
        "One",
        *["Two \t words"] * 50,
    ]
    records = make_edge_case_records(*texts)
    docs = add_conflicting_columns(documents(spark, records), "digest", "file", "row")
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_same_rows(
            rows(find_exact_duplicates(docs), *DEDUP_RESULT_COLUMNS, "digest"),
            list(expected_groups(records)),
        )


def test_preserves_row_values_with_conflicting_columns_and_special_path_characters(
    spark, tmp_path
):
    records = [
        (2, "a  b"),
        (2, "a  b"),
        (3, "a b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    input_dir = str(tmp_path / "50% of a,b")
    add_conflicting_columns(
        documents(spark, records), "file", "row", "_metadata"
    ).write.parquet(input_dir)
    deduplicated = drop_exact_duplicates(spark.read.parquet(input_dir))
    assert_same_rows(
        rows(deduplicated),
        [(*records[n], "clash", "clash", "clash") for n in (0, 4, 5)],
    )
    assert any(tmp_path.name in path for path in deduplicated.inputFiles())


def test_stream_recovers_state_after_failure_and_detects_hash_collisions(
    spark, tmp_path
):
    def run_stream():
        def weak_digest(text):
            return F.substring(text, 1, 1).cast("binary")

        return run_dedup_stream(
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "state"),
            ONE_FILE_PER_BATCH,
            weak_digest,
        )

    first_batch = [(5, "apple"), (6, "avocado"), (7, "berry")]
    second_batch = [(1, "apple"), (8, "avocado"), (9, "bean"), (2, "c")]
    write_input_file(tmp_path / "in", "first", first_batch)
    run_stream()
    write_input_file(tmp_path / "in", "second", second_batch)
    with patch.object(
        BatchTable, "append", side_effect=OSError("stopped")
    ), pytest.raises(StreamingQueryException):
        run_stream()
    dedup_log = run_stream()
    assert sorted(rows(dedup_log, "doc_id", "first_id", "variant")) == [
        *[(1, 5, ""), (2, 2, ""), (5, 5, ""), (6, 5, "=avocado")],
        *[(7, 7, ""), (8, 5, "=avocado"), (9, 7, "=bean")],
    ]
    assert_same_rows(
        rows(duplicate_groups(dedup_log), *DEDUP_RESULT_COLUMNS),
        [row[:4] for row in expected_groups(first_batch + second_batch)],
    )
    assert "RocksDB" in (tmp_path / "state/checkpoint/offsets/0").read_text()


def list_open_state_stores():
    """Return the local RocksDB working directories, each of which exists until its state store is closed."""
    return set(Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*"))


@pytest.mark.parametrize(
    ("pacing", "open_after_batch"),
    [(AVAILABLE_NOW, [False]), (ONE_FILE_PER_BATCH, [True, True])],
)
def test_state_store_stays_open_only_with_multiple_micro_batches(
    spark, tmp_path, pacing, open_after_batch
):
    write_input_file(tmp_path / "in", "first", [(1, "apple"), (2, "berry")])
    write_input_file(tmp_path / "in", "second", [(3, "apple")])
    initial_stores = list_open_state_stores()
    observed_open = []
    original_append = BatchTable.append

    def spy_append(*args):
        observed_open.append(bool(list_open_state_stores() - initial_stores))
        original_append(*args)

    with patch.object(BatchTable, "append", spy_append):
        deduplicated = drop_exact_duplicates(
            spark.read.parquet(str(tmp_path / "in")), pacing
        )
    assert sorted(rows(deduplicated)) == [(1, "apple"), (2, "berry")]
    assert observed_open == open_after_batch


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_exact_duplicates(documents(spark, []))) == []


def test_exact_duplicates_match_sql_on_sample_corpus(spark, sample_data):
    assert_matches_corpus_sql(
        queries.exact_duplicates(spark, sample_data),
        sample_data,
        queries.EXACT_DUPLICATES_SQL,
    )
