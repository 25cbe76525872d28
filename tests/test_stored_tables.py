"""Table maintenance jobs give the same result when rerun, interrupted or run incrementally."""

import random
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shiprisk.plans import ingestion, maintenance, ratings, warehouse
from shiprisk.schemas import SHIPMENTS_SCHEMA, build_schema
from shiprisk.sources.tables import create_local_df, read_table
from shiprisk.stores.shipments import ShipmentStore
from shiprisk.stores.versioned import (
    RangePartitionedTable,
    VersionedTable,
    list_obsolete_dirs,
    read_current_snapshot,
)
from shiprisk.streaming import change_feed, rates
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    make_csv_archive,
    assert_matches_sql,
    assert_same_rows,
    rows,
    table,
    write_data_dir,
)

KEY_VALUE_SCHEMA = build_schema(key=LongType(), value=LongType())


def make_key_value_table(spark, path):
    return VersionedTable(
        spark, str(path), KEY_VALUE_SCHEMA, ["key"], F.floor(F.col("key") / 10)
    )


def folders(path, pattern="version=*/segment=*"):
    return sorted(str(directory.relative_to(path)) for directory in path.glob(pattern))


def test_upsert_rewrites_only_affected_segments(spark, tmp_path):
    target = make_key_value_table(spark, tmp_path)
    target.write(create_local_df(spark, [(-1, 0), (11, 0), (12, 0)], KEY_VALUE_SCHEMA))
    target.upsert(create_local_df(spark, [(12, 1), (25, 1)], KEY_VALUE_SCHEMA))
    assert sorted(rows(read_current_snapshot(spark, str(tmp_path)))) == [
        (-1, 0),
        (11, 0),
        (12, 1),
        (25, 1),
    ]
    assert folders(tmp_path, "version=1/segment=*") == [
        "version=1/segment=1",
        "version=1/segment=2",
    ]


def get_segment_row_counts(path, version):
    return [
        pq.read_table(segment_dir).num_rows
        for segment_dir in path.glob(f"version={version}/segment=*")
    ]


def test_splits_segment_exceeding_row_limit(spark, tmp_path):
    target = RangePartitionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], segment_rows=10
    )
    keys = [-(2**63), 0, 100, 2**63 - 1]
    target.write(create_local_df(spark, [(key, 0) for key in keys], KEY_VALUE_SCHEMA))
    target.upsert(
        create_local_df(spark, [(key, 1) for key in range(20)], KEY_VALUE_SCHEMA)
    )
    target.upsert(create_local_df(spark, [(100, 2)], KEY_VALUE_SCHEMA))
    assert [
        sorted(get_segment_row_counts(tmp_path, version)) for version in range(3)
    ] == [[4], [3, 5, 5, 5, 5], [3]]
    expected = dict.fromkeys(keys, 0) | dict.fromkeys(range(20), 1) | {100: 2}
    assert sorted(rows(read_current_snapshot(spark, str(tmp_path)))) == sorted(
        expected.items()
    )


def test_range_partitioned_table_rejects_incompatible_partitioning(spark, tmp_path):
    make_key_value_table(spark, tmp_path).write(
        create_local_df(spark, [(25, 0)], KEY_VALUE_SCHEMA)
    )
    with pytest.raises(ValueError, match="not key ranges"):
        RangePartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
            create_local_df(spark, [(25, 1)], KEY_VALUE_SCHEMA)
        )


@pytest.mark.parametrize(
    ("job", "feed", "name"),
    [
        (maintenance.upsert_shipments, "shipment_updates", "shipments"),
        (change_feed.stream_value_at_risk, "shipment_updates", "shipments"),
        (rates.stream_supplier_flags, "shipments", "supplier_flags"),
    ],
)
def test_one_change_rewrites_a_bounded_number_of_rows(spark, tmp_path, job, feed, name):
    records = [
        {"shipment_id": 6_000_000_000 + 3 * n, "supplier_id": n} for n in range(400)
    ]
    data_dir = write_data_dir(tmp_path / "in", shipments=records, suppliers=records)
    job(spark, data_dir, str(tmp_path), segment_rows=100)
    change = {
        "update_id": 1,
        "change_type": "upsert",
        "changed_at": datetime(2025, 1, 1, tzinfo=timezone.utc),
    }
    append_parquet_file(data_dir, feed, [{**change, **records[222], "is_delayed": 1}])
    job(spark, data_dir, str(tmp_path), segment_rows=100)
    assert get_segment_row_counts(tmp_path / name, 1) == [50]
    assert read_current_snapshot(spark, str(tmp_path / name)).count() == 400


def test_uncommitted_write_is_ignored_and_discarded(spark, tmp_path):
    target = make_key_value_table(spark, tmp_path)
    target.write(create_local_df(spark, [(1, 0)], KEY_VALUE_SCHEMA))
    create_local_df(spark, [(1, 666)], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "version=1/segment=0")
    )
    assert rows(target.read()) == [(1, 0)]
    target.write(create_local_df(spark, [(11, 1)], KEY_VALUE_SCHEMA))
    assert sorted(rows(target.read())) == [(1, 0), (11, 1)]


def test_writer_deletes_only_its_own_obsolete_versions(spark, tmp_path):
    make_key_value_table(spark, tmp_path).write(
        create_local_df(spark, [(1, 0)], KEY_VALUE_SCHEMA)
    )
    second_writer = make_key_value_table(spark, tmp_path)
    second_writer.write(create_local_df(spark, [(1, 1), (11, 1)], KEY_VALUE_SCHEMA))
    for value in (2, 3, 4):
        second_writer.write(create_local_df(spark, [(1, value)], KEY_VALUE_SCHEMA))
    assert folders(tmp_path) == [
        f"version={v}/segment={s}" for v, s in [(0, 0), (1, 1), (3, 0), (4, 0)]
    ]
    assert list_obsolete_dirs(spark, str(tmp_path)) == [
        f"{tmp_path}/version=0/segment=0"
    ]
    assert sorted(rows(second_writer.read())) == [(1, 4), (11, 1)]


def test_change_feed_merge_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    updates = generate_edge_case_tables()["shipment_updates"]
    random.Random(1).shuffle(updates)
    store = ShipmentStore(spark, str(tmp_path))
    store.initialise(lambda: read_table(spark, awkward_data, "shipments"))
    for start in range(3):
        store.merge(table(spark, "shipment_updates", updates[start::3]))
    version = store.table.latest_version()
    store.merge(table(spark, "shipment_updates", updates))
    assert store.table.latest_version() == version
    assert_matches_sql(
        store.shipments(), awkward_data, maintenance.UPDATED_SHIPMENTS_SQL
    )


def test_late_arriving_ratings_split_and_merge_validity_periods(
    spark, awkward_data, tmp_path
):
    rating_log = generate_edge_case_tables()["supplier_ratings"]
    for batch_id, batch in enumerate([rating_log[::2], rating_log[1::2], rating_log]):
        data_dir = write_data_dir(tmp_path / f"in-{batch_id}", supplier_ratings=batch)
        periods = ratings.supplier_rating_history(
            spark, data_dir, str(tmp_path), segment_rows=30
        )
    assert_matches_sql(periods, awkward_data, ratings.RATING_PERIODS_SQL)
    assert folders(tmp_path / "rating_history", "version=*") == [
        "version=0",
        "version=1",
    ]
    quarantined_count = spark.read.parquet(
        str(tmp_path / "quarantine/supplier_ratings")
    ).count()
    assert (
        quarantined_count
        == sum(
            None in (rating["supplier_id"], rating["valid_from"])
            for rating in rating_log
        )
        > 0
    )


def test_supplier_exports_are_upserted_incrementally(spark, tmp_path):
    def upsert_export(name, *lines):
        master = [
            {"supplier_id": 1, "tier": "Tier1"},
            {"supplier_id": 2, "tier": "Tier2"},
        ]
        data_dir = write_data_dir(
            tmp_path / name,
            suppliers=master,
            supplier_csv=make_csv_archive("suppliers", lines),
        )
        merged = maintenance.upsert_suppliers(spark, data_dir, str(tmp_path / "out"))
        return rows(merged.orderBy("supplier_id"), "tier", "status")

    csv_lines = ["2,,,,,,Tier1", "3,,,,,,Tier3", ",,,,,,Tier3", "2,,,,,,tier2"]
    assert upsert_export("first", *csv_lines) == [
        ("Tier1", "kept"),
        ("tier2", "updated"),
        ("Tier3", "inserted"),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/suppliers"))
    assert rows(quarantine, "line", "defect") == [(",,,,,,Tier3", "null_key")]
    assert upsert_export("second", csv_lines[-1]) == [
        ("Tier1", "kept"),
        ("tier2", "unchanged"),
        ("Tier3", "kept"),
    ]


def test_refresh_rewrites_only_changed_months(spark, tmp_path):
    def make_update(update_id, month, change_type="upsert"):
        metadata = {
            "update_id": update_id,
            "changed_at": datetime(2025, 1, 1, tzinfo=timezone.utc),
        }
        return {
            **metadata,
            "change_type": change_type,
            "shipment_id": 2,
            "order_date": date(2024, month, 1),
        }

    def refresh():
        return sorted(
            rows(
                maintenance.refresh_monthly_delay(
                    spark, data_dir, str(tmp_path / "out")
                )
            )
        )

    shipments = [
        {"shipment_id": month, "order_date": date(2024, month, 5), "is_delayed": 1}
        for month in (1, 2)
    ]
    data_dir = write_data_dir(
        tmp_path / "in", shipments=shipments, shipment_updates=[make_update(1, month=3)]
    )
    january = ("2024-01", 1, 1, 1, 1, 100.0)
    february = ("2024-02", 1, 1, 0, 0, None)
    assert refresh() == refresh() == [january, february, ("2024-03", 0, 0, 1, 0, 0.0)]
    append_parquet_file(
        data_dir, "shipment_updates", [make_update(2, month=3, change_type="cancel")]
    )
    assert refresh() == [january, february]
    expected = [(0, 202401), (0, 202402), (1, 202402), (1, 202403), (2, 202403)]
    assert folders(tmp_path / "out/monthly_delay") == [
        f"version={v}/segment={month}" for v, month in expected
    ]


def test_create_tables_is_idempotent_and_preserves_constraints(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "it's a warehouse")
    first_result = rows(
        ingestion.create_tables(spark, awkward_data, output_dir, database="freight")
    )
    loaded_rows = rows(spark.table("freight.shipments"))
    assert_same_rows(
        rows(
            ingestion.create_tables(spark, awkward_data, output_dir, database="freight")
        ),
        first_result,
    )
    assert_same_rows(rows(spark.table("freight.shipments")), loaded_rows)
    assert spark.table("freight.shipments").schema == SHIPMENTS_SCHEMA
    assert all(count > 0 for name, _, count in first_result if name == "shipments")
    assert (
        ingestion.check_constraints(spark, output_dir)
        .filter("violations > 0")
        .isEmpty()
    )
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/shipments")
        .filter("line IS NULL")
        .isEmpty()
    )


def test_create_tables_rejects_existing_database_at_different_location(
    spark, empty_data, tmp_path
):
    ingestion.create_tables(
        spark, empty_data, str(tmp_path / "first"), database="taken"
    )
    with pytest.raises(ValueError, match="already"):
        ingestion.create_tables(
            spark, empty_data, str(tmp_path / "second"), database="taken"
        )


def test_report_job_overwrites_previous_output_with_full_reports(
    spark, small_data, awkward_data, tmp_path
):
    warehouse.sql_report_job(spark, small_data, str(tmp_path))
    totals = warehouse.sql_report_job(spark, awkward_data, str(tmp_path))
    for (name,) in rows(totals, "report"):
        report = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(
            report, awkward_data, getattr(warehouse, f"{name.upper()}_SQL")
        )
