"""Test CSV reading and writing. All malformed lines are synthetic."""

import csv
import gzip
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiprisk.plans import analyst, evaluation, ingestion
from shiprisk.schemas import ROUTES_SCHEMA, SHIPMENTS_SCHEMA
from shiprisk.sources.csv_exports import (
    MONTHLY_TREND_CSV,
    RISK_SCORES_CSV,
    SUPPLIER_RISK_CSV,
    export_sorted_csv,
)
from shiprisk.sources.csv_feeds import read_feed
from shiprisk.sources.csv_parsing import build_header_line, parse_lines
from shiprisk.sources.tables import create_local_df
from tests.awkward_data import to_csv_line
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    make_csv_archive,
    rows,
    session_settings,
    write_data_dir,
)

SCHEMA = (
    SHIPMENTS_SCHEMA[:2]
    .add(SHIPMENTS_SCHEMA["product_category"])
    .add(SHIPMENTS_SCHEMA["order_value"])
    .add(SHIPMENTS_SCHEMA["delay_days"])
)

VALID_LINES = {
    "1,2024-02-29,Bolts,12.5,-3": (1, date(2024, 2, 29), "Bolts", Decimal("12.50"), -3),
    '"007","2024-01-01"," a, ""b"" ","-0.05","0"': (
        7,
        date(2024, 1, 1),
        ' a, "b" ',
        Decimal("-0.05"),
        0,
    ),
    ',"","",,""': (None,) * 5,
    ",, ,9999999999.99,2147483647": (
        None,
        None,
        " ",
        Decimal("9999999999.99"),
        2**31 - 1,
    ),
    ',,"""",,': (None, None, '"', None, None),
    ',,Port "X" East,,': (None, None, 'Port "X" East', None, None),
    ',,a""b,,': (None, None, 'a""b', None, None),
    "2,,A\uffffZ,1,2": (2, None, "A\uffffZ", Decimal("1.00"), 2),
    "3,,the line after,,": (3, None, "the line after", None, None),
    ",,# back\\slash\\,,": (None, None, "# back\\slash\\", None, None),
    ',,"'
    + 'long ""text"", ' * 20_000
    + '",,': (None, None, 'long "text", ' * 20_000, None, None),
}

MALFORMED_LINES = [
    "1,,,",
    "1,,,,,",
    '1,,"open,,',
    '1,,"closed"early,,',
    '1,,3/4" hose,,',
    "1;;;;",
    "+1,,,,",
    " 1,,,,",
    "1.0,,,,",
    "١,,,,",
    "9223372036854775808,,,,",
    "1,2023-02-29,,,",
    "1,2024-1-5,,,",
    "1,2024-01-05T00:00,,,",
    "1,,,1.234,",
    "1,,,1e3,",
    "1,,,.5,",
    "1,,,10000000000,",
    "1,,,,2147483648",
    "1,,,,5\n",
]


def parse(spark, lines, schema=SCHEMA):
    return parse_lines(
        create_local_df(spark, [(line,) for line in lines], "line string"), schema
    )


def test_parses_valid_lines(spark):
    assert rows(parse(spark, VALID_LINES)) == [
        (line, *values, True) for line, values in VALID_LINES.items()
    ]


def test_strict_parsing_flags_malformed_lines(spark):
    assert rows(parse(spark, MALFORMED_LINES), "line", "well_formed") == [
        (line, False) for line in MALFORMED_LINES
    ]


CITY_STRATEGY = st.text(
    st.sampled_from('",\\ \t#')
    | st.characters(codec="utf-8", exclude_characters="\r\n"),
    min_size=1,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CITY_STRATEGY, CITY_STRATEGY), min_size=40, max_size=60))
def test_csv_round_trips_arbitrary_text(spark, lanes):
    lines = [
        to_csv_line("routes", {"origin_city": origin, "dest_city": dest})
        for origin, dest in lanes
    ]
    expected = [(*lane, True) for lane in lanes]
    assert (
        rows(
            parse(spark, lines, ROUTES_SCHEMA),
            "origin_city",
            "dest_city",
            "well_formed",
        )
        == expected
    )


def test_raw_file_line_numbers_are_sequential_across_splits(spark, tmp_path):
    def build_csv(first_id, count):
        return "".join(
            f"{line}\r\n"
            for line in [
                build_header_line(ROUTES_SCHEMA),
                *(f"{first_id + n},A,B,,,," for n in range(count)),
            ]
        )

    (tmp_path / "routes_1.csv").write_text("\ufeff" + build_csv(2, 999), newline="")
    (tmp_path / "routes_2.csv.gz").write_bytes(
        gzip.compress(build_csv(1002, 49).encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_feed(spark, str(tmp_path), "routes").orderBy("line_id")
    line_ids = [*range(2, 1001), *range(1002, 1051)]
    expected = [
        (line_id, line_id, (line_id - 1) % 1000 + 1, None) for line_id in line_ids
    ]
    assert rows(lines, "route_id", "line_id", "line_no", "defect") == expected


def test_quarantines_malformed_lines_and_unexpected_headers_with_file_name(
    spark, tmp_path, caplog
):
    (tmp_path / "routes_1.csv").write_text(
        f"{build_header_line(ROUTES_SCHEMA)}\n1,A,B,,,,\n\n2,A,B,far,,,\n"
    )
    (tmp_path / "routes_2.csv").write_text(
        "route_id,origin_city,dest_city,km,transport_mode,avg_days\n3,B,A,,,\n"
    )
    routes = ingestion.read_routes(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(routes, "route_id") == [(1,)]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/routes")).orderBy(
        "line_id"
    )
    assert [
        (name.rsplit("/", 1)[1], line_no, line[:9], *rest)
        for _, name, line_no, line, *rest in rows(quarantine)
    ] == [
        ("routes_1.csv", 4, "2,A,B,far", "malformed", None),
        ("routes_2.csv", 1, "route_id,", "unexpected_header", "distance_km,toll_cost"),
        ("routes_2.csv", 2, "3,B,A,,,", "malformed", "distance_km,toll_cost"),
    ]
    assert "unexpected header" in caplog.text and "routes_2.csv" in caplog.text


def test_archived_files_map_columns_by_position_despite_unexpected_header(
    spark, tmp_path
):
    header, line = make_csv_archive("routes", ["3,B,A,,,,"])
    data_dir = write_data_dir(
        tmp_path, route_csv=[{**header, "line": "id,from,to"}, line]
    )
    assert rows(
        ingestion.read_routes(spark, data_dir, str(tmp_path / "out")),
        "route_id",
        "dest_city",
    ) == [(3, "A")]
    assert rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/routes")), "defect"
    ) == [("unexpected_header",)]


def test_raw_files_map_columns_by_name_and_backups_are_ignored(spark, tmp_path):
    (tmp_path / "routes").mkdir()
    files = {
        "routes.csv": f'{build_header_line(ROUTES_SCHEMA)}\n1,"A, a",B,90,Sea,4,7',
        "routes.csv.bak": f'{build_header_line(ROUTES_SCHEMA)}\n1,"A, a",B,90,Sea,4,7',
        "routes_2.csv": "route_id,dest_city,origin_city,toll_cost,transport_mode,avg_days,distance_km\n"
        '2,B,"A, a",7,Sea,4,90\n9,B,A,7,Sea,4',
        "routes/part.csv": f'"note",{build_header_line(ROUTES_SCHEMA)},Route_ID\n"x,""y",3,"A, a",B,90,Sea,4,7,z\n"x,9,A,B,,,,,',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        routes = ingestion.read_routes(spark, str(tmp_path), str(tmp_path / "out"))
        assert sorted(rows(routes)) == [
            (route_id, "A, a", "B", 90, "Sea", 4, 7) for route_id in (1, 2, 3)
        ]
    assert rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/routes")), "line_no"
    ) == [(3,), (3,)]


def read_exported_files(export_path):
    """Return (header, records) for each CSV file of a single-file or directory export, ordered by file name."""
    paths = sorted(export_path.glob("*.csv")) if export_path.is_dir() else [export_path]
    files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    return [(records[0], records[1:]) for records in files]


def as_text(row):
    return [
        "" if value is None else "NaN" if value != value else str(value)
        for value in row
    ]


def test_report_export_overwrites_previous_with_single_sorted_file(
    spark, small_data, awkward_data, tmp_path
):
    for job, name in [
        (analyst.write_supplier_risk, SUPPLIER_RISK_CSV),
        (analyst.write_monthly_trend, MONTHLY_TREND_CSV),
    ]:
        job(spark, small_data, str(tmp_path))
        with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
            report = job(spark, awkward_data, str(tmp_path))
        assert (tmp_path / name).is_file()
        assert read_exported_files(tmp_path / name) == [
            (report.columns, [as_text(row) for row in rows(report)])
        ]


def test_risk_export_matches_returned_rows(spark, awkward_data, tmp_path):
    scores = evaluation.write_risk_scores(spark, awkward_data, str(tmp_path))
    files = read_exported_files(tmp_path / RISK_SCORES_CSV)
    assert all(header == scores.columns for header, _ in files)
    assert sorted(record for _, records in files for record in records) == sorted(
        map(as_text, rows(scores))
    )


def test_multi_file_export_is_globally_sorted(spark, tmp_path):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        export_sorted_csv(
            spark.range(500).repartition(4),
            ["id"],
            str(tmp_path),
            "ids",
            single_file=False,
        )
    files = read_exported_files(tmp_path / "ids")
    assert len(files) > 1
    assert [int(record[0]) for _, records in files for record in records] == list(
        range(500)
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_failed_export_preserves_previous_output_and_rerun_overwrites_it(
    spark, tmp_path, single_file
):
    def export(df):
        export_sorted_csv(df, ["id"], str(tmp_path), "ids.csv", single_file)

    def read_published_records():
        return [
            record
            for _, records in read_exported_files(tmp_path / "ids.csv")
            for record in records
        ]

    export(spark.range(2))
    with pytest.raises(Exception, match="stopped by the test"):
        export(
            spark.range(9).withColumn(
                "id", F.expr("if(id < 8, id, raise_error('stopped by the test'))")
            )
        )
    assert read_published_records() == [["0"], ["1"]]
    export(spark.range(5, 6))
    assert read_published_records() == [["5"]]
    assert not list(tmp_path.glob("_draft*"))
