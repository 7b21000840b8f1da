"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import uuid
from datetime import date

import pytest

from packyard import cli
from tests.support import (
    make_line,
    make_single_supplier_tables,
    make_pack,
    piece,
    get_sample_dir,
    values,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def source(extracts):
    """Write extracts with one overdue line and a pack whose null length violates the pack table's key."""
    return extracts(
        **make_single_supplier_tables(),
        contract_delivery=[make_line(1, due="2025-01-01", meters=10)],
        product=[make_pack(1)],
        product_piece=[piece(1, None)],
    )


def test_rejected_table_fails_run_but_valid_table_is_queryable(
    run, source, tmp_path, capsys
):
    assert run("refresh", "--source", source, "--dry-run") == 0
    assert run("refresh", "--source", source, "--target", tmp_path) == 1
    assert run("reconcile", "--source", source, "--target", tmp_path) == 1
    assert (
        run("sql", "SELECT supplier_name FROM v_overdue_orders", "--target", tmp_path)
        == 0
    )
    assert "Saw Oy" in capsys.readouterr().out


def test_model_reports_use_as_of_or_model_specific_dates(spark, run, tmp_path):
    def run_report(name, *options):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        assert (
            run(
                "report",
                name,
                "--source",
                get_sample_dir("sf0.001"),
                "--output",
                output_dir,
                *options,
            )
            == 0
        )
        return spark.read.parquet(output_dir)

    for option in ("--as-of", "--forecast-from"):
        weeks = values(
            run_report("consumption_forecast", option, "2025-06-18"), "week_start"
        )
        assert (weeks[0], weeks[-1]) == ((date(2025, 6, 16),), (date(2025, 9, 1),))
    assert (
        run_report("late_delivery_risk", "--train-before", "2000-01-01").count() > 100
    )


def test_reports_missing_required_settings(run, tmp_path, caplog, monkeypatch):
    monkeypatch.delenv("PACKYARD_SOURCE_URL", raising=False)
    assert run("land", "--source", tmp_path) == 1
    assert "PACKYARD_SOURCE_URL" in caplog.text
    with pytest.raises(SystemExit):
        run("refresh", "--source", tmp_path)
