"""Tests for the command-line interface."""

import inspect
from datetime import datetime
from decimal import Decimal

import pytest

from tallyward.catalog import JOBS
from tallyward.cli import build_parser, main
from tallyward.plans.monitoring.features import GAP_AND_WEEKLY_PEAK
from tests.support import (
    collect_sorted_tuples,
    make_txn,
    make_user,
    values,
    write_tables,
)


def test_parser_defaults_match_job_signatures():
    parser = build_parser()
    for name, job in JOBS.items():
        _, _, *job_params = inspect.signature(job).parameters.values()
        defaults = {
            p.name: p.default
            for p in job_params
            if p.default is not inspect.Parameter.empty
        }
        required_args = [
            f"--{param.name}=given"
            for param in job_params
            if param.name not in defaults
        ]
        parsed = vars(parser.parse_args([name, "folder", *required_args]))
        assert {setting: parsed[setting] for setting in defaults} == defaults
        assert name in parser.format_help()


@pytest.mark.parametrize(
    ("line", "setting", "value"),
    [
        ("monitor_income_ratio d --ratio 0.1", "ratio", Decimal("0.1")),
        (
            "monitor_velocity d --flagged-at 2026-06-01T08:00",
            "flagged_at",
            datetime(2026, 6, 1, 8),
        ),
        ("threshold_window_sweep d --windows 3 9", "windows", [3, 9]),
        ("load_credit_files d --no-line-breaks", "line_breaks", False),
        ("synth_users d --size 7", "size", 7),
        (
            "user_history_function d --function tallyward.plans.monitoring.features:GAP_AND_WEEKLY_PEAK",
            "function",
            GAP_AND_WEEKLY_PEAK,
        ),
    ],
)
def test_options_are_parsed_to_job_parameter_types(line, setting, value):
    assert getattr(build_parser().parse_args(line.split()), setting) == value


@pytest.mark.parametrize(
    "line", ["no_such_job d", "export_bank_tables d", "top_alerts d --threshold many"]
)
def test_invalid_command_exits_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_alerts_from_rules_file_are_published_written_and_printed(
    spark, tmp_path, target, warehouse, capsys
):
    data_dir = write_tables(
        tmp_path,
        bank_users=[make_user()],
        bank_transactions=[make_txn("small", 5), make_txn("large", 50)],
    )
    rules_path = tmp_path / "rules.toml"
    output_path = str(tmp_path / "output")
    rules_path.write_text('[doubled]\nvalue = "2 * txn_amount"\nat_least = 100\n')
    main(
        [
            "monitor_custom_rules",
            data_dir,
            "--rules",
            str(rules_path),
            "--target",
            target,
            "--output",
            output_path,
        ]
    )
    assert values(warehouse.read("doubled_alerts"), "doubled_value") == [100]
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        ("doubled", "large", "u", 100)
    ]
    assert "large" in capsys.readouterr().out
