"""Streaming jobs match batch results regardless of input file boundaries or failure point."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shiprisk.plans import analyst, scoring
from shiprisk.schemas import SHIPMENTS_SCHEMA
from shiprisk.sources.csv_parsing import build_header_line
from shiprisk.sources.filesystem import glob
from shiprisk.sources.scratch import get_scratch_root
from shiprisk.stores.batches import BatchTable
from shiprisk.stores.versioned import VersionedTable
from shiprisk.streaming import alerts, change_feed, ingest, rates
from shiprisk.streaming.runner import Pacing
from tests.awkward_data import generate_edge_case_tables, to_csv_line
from tests.support import (
    SMALL_ENSEMBLES,
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    rows,
    write_data_dir,
)

ONE_FILE_PER_BATCH = Pacing(files_per_batch=1)


def inject_failure_after(target, method_name):
    """Patch a write method to raise after succeeding, simulating a crash before the micro-batch is committed."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    return patch.object(target, method_name, write_then_fail)


def run_with_crash_recovery(spark, tmp_path, job, source, failure_point, **options):
    """Process a third of the input, then append the rest, fail the next micro-batch and restart the job."""
    tables = generate_edge_case_tables()
    batches = [tables[source][start::3] for start in range(3)]
    data_dir = write_data_dir(tmp_path / "in", **{**tables, source: batches[0]})
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir, pacing=ONE_FILE_PER_BATCH, **options)
    for batch in batches[1:]:
        append_parquet_file(data_dir, source, batch)
    with inject_failure_after(*failure_point), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        job(spark, data_dir, output_dir, pacing=ONE_FILE_PER_BATCH, **options)
    return (
        job(spark, data_dir, output_dir, pacing=ONE_FILE_PER_BATCH, **options),
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "streamed", "write", "sql"),
    [
        (rates.stream_monthly_trend, "shipments", "write", analyst.MONTHLY_TREND_SQL),
        (rates.stream_supplier_flags, "shipments", "write", rates.SUPPLIER_FLAGS_SQL),
        (
            change_feed.stream_value_at_risk,
            "shipment_updates",
            "write",
            change_feed.VALUE_AT_RISK_SQL,
        ),
        (
            change_feed.stream_value_at_risk,
            "shipment_updates",
            "upsert",
            change_feed.VALUE_AT_RISK_SQL,
        ),
    ],
    ids=[
        "trend",
        "supplier flags",
        "value at risk between its two writes",
        "value at risk after both",
    ],
)
def test_aggregates_count_replayed_batch_exactly_once(
    spark, tmp_path, job, streamed, write, sql
):
    result, data_dir = run_with_crash_recovery(
        spark, tmp_path, job, streamed, (VersionedTable, write)
    )
    assert_matches_sql(result, data_dir, sql)


def test_route_windows_resume_and_quarantine_late_updates_once(spark, tmp_path):
    job = change_feed.stream_route_delay_windows
    windows, data_dir = run_with_crash_recovery(
        spark, tmp_path, job, "shipment_updates", (VersionedTable, "write")
    )
    assert_matches_sql(windows, data_dir, change_feed.ROUTE_DELAY_WINDOWS_SQL)
    late_ids_sql = """SELECT DISTINCT update_id FROM shipment_updates WHERE change_type <> 'cancel' AND route_id IS NOT NULL
        AND is_delayed IN (0, 1) AND received_at > changed_at + INTERVAL 48 HOURS"""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out/too_late")).select("update_id"),
        data_dir,
        late_ids_sql,
    )


def test_ingestion_resumes_without_duplicating_rows_or_rejects(spark, tmp_path):
    job = ingest.stream_ingest_shipments
    shipments, data_dir = run_with_crash_recovery(
        spark, tmp_path, job, "shipment_csv", (BatchTable, "append")
    )
    assert_matches_sql(shipments, data_dir, ingest.INGESTED_SHIPMENTS_SQL)
    rejected = rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line_id", "defect"
    )
    assert len(rejected) == len(set(rejected))
    assert {defect for _, defect in rejected} == {"malformed", "null_key"}
    assert glob(spark, f"{get_scratch_root(spark)}/micro-batch-*") == []


def test_plain_csv_files_are_ingested_incrementally(spark, tmp_path):
    def write_and_ingest(filename, *ids):
        header = (
            build_header_line(SHIPMENTS_SCHEMA)
            if 1 in ids
            else ",".join(f'"{column}"' for column in SHIPMENTS_SCHEMA.names)
        )
        lines = [
            header,
            *(
                to_csv_line("shipments", {"shipment_id": shipment_id})
                for shipment_id in ids
            ),
        ]
        (tmp_path / filename).write_text("\n".join(lines))
        return sorted(
            rows(
                ingest.stream_ingest_shipments(
                    spark, str(tmp_path), str(tmp_path / "out")
                ),
                "shipment_id",
            )
        )

    assert write_and_ingest("shipments_1.csv", 1, 2, 2) == [(1,), (2,)]
    (tmp_path / "shipments_1.csv.bak").write_text("a leftover that must not be read")
    assert write_and_ingest("shipments_2.csv", 2, 3, None) == [(1,), (2,), (3,)]
    assert rows(spark.read.parquet(str(tmp_path / "out/quarantine")), "defect") == [
        ("null_key",)
    ]


def test_alerts_resume_with_same_model_and_match_batch_scores(spark, tmp_path):
    job = alerts.stream_high_risk_alerts
    failure_point = (BatchTable, "append")
    scores, data_dir = run_with_crash_recovery(
        spark,
        tmp_path,
        job,
        "planned_shipments",
        failure_point,
        settings=SMALL_ENSEMBLES,
    )
    model_dir = str(tmp_path / "out/model")
    model_files = sorted(Path(model_dir).rglob("*"))
    batch_scores = scoring.predict_delays(spark, data_dir, model_dir=model_dir)
    assert sorted(Path(model_dir).rglob("*")) == model_files
    assert_same_rows(
        rows(scores, "shipment_id", "delay_probability"),
        rows(batch_scores, "shipment_id", "delay_probability"),
    )
    alerted_ids = rows(spark.read.parquet(str(tmp_path / "out/alerts")), "shipment_id")
    assert alerted_ids
    assert_same_rows(
        alerted_ids, rows(batch_scores.filter("risk_level = 'High'"), "shipment_id")
    )
