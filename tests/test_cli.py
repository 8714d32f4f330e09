"""Tests for the command-line interface."""

from datetime import timedelta
from pathlib import Path

import pytest

from feedworks import cli
from feedworks.catalog import all_jobs, all_plans
from feedworks.jobs.audits import DataLoss
from tests.support import at, message, send


def run(spark, *argv):
    cli.run_command(
        spark, cli.build_parser().parse_args([str(argument) for argument in argv])
    )


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for subcommand, names in (("job", all_jobs()), ("plan", all_plans())):
        for command in ([subcommand], *([subcommand, name] for name in names)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*command, "--help"])
            assert "usage:" in capsys.readouterr().out


def test_streaming_job_runs_to_completion(spark, tmp_path):
    send(
        tmp_path / "in",
        [message(offset, "same", at(hours)) for offset, hours in enumerate([0, 1, 4])],
    )
    options = "--within", "2h", "--trigger", "available-now"
    run(
        spark,
        "job",
        "dedupe_stream",
        "in",
        "out",
        f"folder:{tmp_path}",
        tmp_path / "checkpoint",
        *options,
    )
    assert sorted(
        row.msg_offset for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == [0, 2]


def test_offset_gap_is_printed_by_default_and_raises_with_fail_on_gap(
    spark, tmp_path, capsys
):
    send(tmp_path / "in", [message(1, "a"), message(500, "b")])
    run(spark, "job", "offset_gap_audit", "cases=in", f"folder:{tmp_path}")
    assert "498" in capsys.readouterr().out
    with pytest.raises(DataLoss, match="cases partition 0 lacks offsets 2 to 499"):
        run(
            spark,
            "job",
            "offset_gap_audit",
            "cases=in",
            f"folder:{tmp_path}",
            "--fail-on-gap",
        )


def test_parses_durations():
    assert cli.duration("90s") == timedelta(seconds=90) and cli.duration(
        "7d"
    ) == timedelta(days=7)
    with pytest.raises(ValueError):
        cli.duration("soon")


def test_catalog_lists_every_job_and_plan():
    jobs_section, _, plans_section = (
        (Path(__file__).parent.parent / "docs" / "catalog.md")
        .read_text()
        .partition("## Plans")
    )
    assert [name for name in all_jobs() if f"| `{name}` |" not in jobs_section] == []
    assert [name for name in all_plans() if f"| `{name}` |" not in plans_section] == []
