"""Tests for the command-line interface."""

import pytest

from chaintally import Store, cli, plans
from chaintally.operators.reporting import ANALYSES
from tests.chains import A
from tests.compare import as_tuples


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in plans.__all__)
    for name in plans.__all__:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--first-block" in capsys.readouterr().out


def test_report_prints_and_stores_every_analysis(spark, worked_dir, tmp_path, capsys):
    assert (
        cli.main(["full_report", worked_dir, str(tmp_path), "--window-blocks", "2"])
        == 0
    )
    assert [
        line for line in capsys.readouterr().out.splitlines() if line in ANALYSES
    ] == list(ANALYSES)
    assert as_tuples(Store(spark, str(tmp_path)).read("tx_count")) == [(3,)]


def test_query_applies_settings_and_saves_results(spark, worked_dir, tmp_path):
    assert (
        cli.main(
            [
                "frequent_senders",
                worked_dir,
                "--top-k",
                "1",
                "--save",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    assert as_tuples(spark.read.parquet(str(tmp_path / "rows"))) == [(A, 4)]


def test_invalid_block_range_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["tx_count", "anywhere", "--first-block", "9", "--last-block", "3"])
    assert "ends before it starts" in capsys.readouterr().err
