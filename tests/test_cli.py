"""End-to-end CLI tests, from loading an empty warehouse to querying it."""

import pytest

from tallyhouse.cli import main
from tests.samples import STATEMENT
from tests.support import make_export_folder, values


def test_loading_and_querying(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    export_args = [
        "--period-statements",
        make_export_folder(tmp_path / "statements", STATEMENT),
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    warehouse_dir,
                    "--source",
                    "rootfi",
                    "--key",
                    "march",
                    *export_args,
                ]
            )
            == 0
        )
    assert main(["refresh", warehouse_dir, *export_args]) == 1
    assert "has to be confirmed" in capsys.readouterr().err

    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT net_profit FROM v_profit_loss",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir)) == [(400,)]
    assert (
        main(["ask", warehouse_dir, "Revenue last year?", "--as-of", "2025-02-01"]) == 0
    )
    assert "500.00" in capsys.readouterr().out


def test_runs_plan_by_name(spark, data_root, capsys):
    assert main(["plan", "monthly_revenue", str(data_root / "sf0.001")]) == 0
    assert "January" in capsys.readouterr().out


def test_reports_errors_for_missing_table_and_invalid_arguments(
    spark, tmp_path, capsys
):
    assert main(["views", str(tmp_path)]) == 1
    assert "has no table" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path), "--source", "abacus"])
