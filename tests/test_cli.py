"""End-to-end tests for the warehouse CLI, from initial load to data correction."""

import pytest

from flagfall.catalog import REPORTS
from flagfall.cli import BAD_ARGUMENTS, CHECKS_FAILED, main
from flagfall.datasets import Warehouse
from flagfall.sources.feeds import GREEN
from tests.builders import write_landing_file, make_trip, collect_sorted_tuples

ZONE_CSV_TEMPLATE = (
    "LocationID,Borough,Zone,service_zone\n1,{},Summit,Core\n2,Shore,Pier,Outer\n"
)


def test_warehouse_lifecycle(spark, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    zones_csv = tmp_path / "zones.csv"

    def run_cli(command, *args):
        return main([command, str(warehouse_dir), *map(str, args)], spark)

    def collect_revenue():
        return collect_sorted_tuples(
            Warehouse(spark, warehouse_dir).table("mart_revenue"),
            "month",
            "pu_borough",
            "gross_revenue",
        )

    zones_csv.write_text(ZONE_CSV_TEMPLATE.format("Hill"))
    write_landing_file(landing_dir, "2024-01", [make_trip(), make_trip()])
    assert run_cli("load", landing_dir, "--as-of", "2024-02") == 0
    assert run_cli("build", "--zones", zones_csv) == 0
    assert collect_revenue() == [(1, "Hill", 12.0)]

    write_landing_file(
        landing_dir, "2024-02", [make_trip("2024-02-01 08:00:00", vendorid=None)], GREEN
    )
    assert run_cli("refresh", landing_dir, "--as-of", "2024-02") == CHECKS_FAILED
    assert run_cli("check", "--staging-only") == CHECKS_FAILED
    assert "1 checks failed" in capsys.readouterr().out

    write_landing_file(
        landing_dir,
        "2024-02",
        [make_trip("2024-02-01 08:00:00", total_amount=20.0)],
        GREEN,
    )
    assert run_cli("replace-files", landing_dir, "2024-02") == 0
    zones_csv.write_text(ZONE_CSV_TEMPLATE.format("Ridge"))
    assert run_cli("restate-zones", zones_csv) == 0
    assert run_cli("compact", "2024-01", "2024-02") == run_cli("refresh-revenue") == 0
    assert collect_revenue() == [(1, "Ridge", 12.0), (2, "Ridge", 20.0)]

    assert run_cli("report", "north_star", "--output", tmp_path / "report") == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("Ridge", "morning_rush", 2, 32.0, 8.0, 1)
    ]
    capsys.readouterr()
    assert (
        run_cli("sql", "SELECT safe_ratio(sum(total_amount), count(*)) FROM fct_trips")
        == 0
    )
    assert "16.0" in capsys.readouterr().out
    assert (
        run_cli("sql", "SELECT * FROM masked_trips")
        == run_cli("diff", warehouse_dir)
        == 0
    )
    assert run_cli("status", landing_dir, "--as-of", "2024-02") == 0
    stdout = capsys.readouterr().out
    assert "Ridge" in stdout and "Summit" not in stdout and "not_published" in stdout


def test_reports_invalid_arguments(spark, tmp_path, capsys):
    assert (
        main(["load", str(tmp_path), str(tmp_path / "misspelt")], spark)
        == BAD_ARGUMENTS
    )
    assert main(["build", str(tmp_path)], spark) == BAD_ARGUMENTS
    with pytest.raises(SystemExit):
        main(["compact", str(tmp_path), "2024-01", "2024-13"], spark)
    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in ("no landing folder", "no zones yet", "invalid month")
    )


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert REPORTS.keys() <= set(capsys.readouterr().out.split())
