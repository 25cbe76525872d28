"""Test the CLI, scratch space management and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from shiprisk import cli
from shiprisk.concurrency import map_concurrently
from shiprisk.plans import modelling, warehouse
from shiprisk.sources.filesystem import exists
from shiprisk.sources.scratch import (
    resolve_output_dir,
    get_scratch_root,
    scratch_scope,
    stage,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_matches_sql,
    session_settings,
)


def test_query_prints_and_saves_result(spark, small_data, tmp_path, capsys):
    cli.main(
        [
            "worst_suppliers",
            small_data,
            "--save",
            str(tmp_path / "result"),
            "--show",
            "3",
        ]
    )
    assert "RISK" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        small_data,
        warehouse.WORST_SUPPLIERS_SQL,
    )


def test_job_requires_and_writes_to_output_dir(spark, small_data, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["stream_monthly_trend", small_data])
    cli.main(
        [
            "stream_monthly_trend",
            small_data,
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"checkpoint", "monthly_trend"}


def test_cli_options_override_model_settings(spark, small_data, tmp_path):
    model_args = [
        "--forest-trees",
        "2",
        "--boosting-stages",
        "1",
        "--logistic-iterations",
        "2",
        "--folds",
        "2",
    ]
    cli.main(
        [
            "cross_validated_auc",
            small_data,
            *model_args,
            "--save",
            str(tmp_path / "result"),
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3 * 2


def test_supplier_export_supports_multiple_part_files(spark, small_data, tmp_path):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        cli.main(
            [
                "write_supplier_risk",
                small_data,
                "--output-dir",
                str(tmp_path),
                "--in-parts",
                "--show",
                "0",
            ]
        )
    assert len(list((tmp_path / "supplier_risk_output.csv").glob("*.csv"))) > 1


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No CSV files match"):
        cli.main(["read_routes", str(tmp_path), "--output-dir", str(tmp_path / "out")])


def test_help_lists_queries_and_excludes_helpers():
    assert (
        cli.discover_commands()["delay_prediction_job"]
        is modelling.delay_prediction_job
    )
    help_text = cli.build_parser().format_help()
    assert "stream_high_risk_alerts" in help_text
    assert "stored_predictor" not in help_text


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in resolve_output_dir(spark, None, "job")
    assert all(
        checkpoint_dir in path for path in stage(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_data_staged_in_scope_by_any_thread(spark):
    unscoped_df = stage(spark.range(1), "outside")
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark,
            lambda size: stage(spark.range(size), "inside").inputFiles()[0],
            [1, 2],
        )
        assert all(exists(spark, path) for path in scoped_paths.values())
    assert not any(exists(spark, path) for path in scoped_paths.values())
    assert unscoped_df.count() == 1


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [2, 0, 1])
