"""Helpers to build small inputs and to compare results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shiprisk.ml.settings import ModelSettings
from shiprisk.schemas import TABLE_SCHEMAS
from shiprisk.sources.csv_parsing import build_header_line
from shiprisk.sources.tables import create_local_df

# For tests of job behavior rather than model accuracy.
SMALL_ENSEMBLES = ModelSettings(
    forest_trees=12, forest_depth=5, boosting_stages=3, folds=2
)
TINY_ENSEMBLES = ModelSettings(
    forest_trees=2, forest_depth=2, boosting_stages=2, logistic_iterations=3, folds=2
)

# Disable automatic broadcast joins and AQE partition coalescing so small inputs use the same plans as large ones.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, name, records):
    """Build a DataFrame for the input table ``name`` from dicts, filling missing columns with null."""
    schema = TABLE_SCHEMAS[name]
    return create_local_df(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def append_parquet_file(data_dir, name, records):
    """Append one Parquet file to a table in a data directory."""
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def write_data_dir(data_dir, **tables):
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_csv_archive(name, lines, file_name="delivery.csv", first_id=1):
    """Build the archive records for one CSV file of the table ``name``: its header, then ``lines``."""
    return [
        {
            "line_id": first_id + index,
            "file_name": file_name,
            "line_no": index + 1,
            "line": line,
        }
        for index, line in enumerate([build_header_line(TABLE_SCHEMAS[name]), *lines])
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def rows(df, *columns):
    """Collect a DataFrame as tuples, preserving row order, with timestamps as naive UTC datetimes."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    column_values = (
        [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in c.to_pylist()
        ]
        for c in arrow_table.columns
    )
    return list(zip(*column_values, strict=True))


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, ordered=False):
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, sql, ordered=False):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(rows(df), expected, ordered)


def compute_pairwise_auc(scores_and_labels):
    """Compute the AUC of (score, label) pairs by comparing every positive (late) with every negative (on time)."""
    positive_scores = [score for score, label in scores_and_labels if label == 1]
    negative_scores = [score for score, label in scores_and_labels if label == 0]
    return sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
