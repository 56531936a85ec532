"""End-to-end CLI tests, from downloaded archives to dashboard panels."""

import shlex
import uuid

import pytest

from sectorpulse.cli import main
from sectorpulse.session import DEFAULTS
from tests.builders import AUGUST, JULY
from tests.compare import assert_rows, collect_sorted_column
from tests.small_feed import (
    INITIAL_TRENDS,
    REVISED_TRENDS,
    archives,
    write_downloads,
    write_landed_files,
)


@pytest.fixture
def run(spark, tmp_path, settings):
    """Return a function that expands a command's option placeholders, runs it and reads its output."""
    settings(DEFAULTS)
    warehouse_option = f"--warehouse {tmp_path}/warehouse"
    options = {
        "archives": f"--archives {tmp_path}/downloads",
        "manifest": f"--manifest {tmp_path}/downloads/manifest.txt",
        "warehouse": warehouse_option,
        "table": f"{warehouse_option} --database test_{uuid.uuid4().hex}",
    }

    def run_command(command: str):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([*shlex.split(command.format(**options)), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_run_month_loads_downloads_into_dashboard_panel(run, tmp_path, monkeypatch):
    write_downloads(tmp_path / "downloads", archives())
    monkeypatch.setattr("sectorpulse.cli._today", lambda: AUGUST.replace(day=20))
    assert_rows(run("run-month {manifest} {archives} {table}"), [INITIAL_TRENDS[JULY]])
    panel_df = run(
        "panel per-event --state CA --sector BUS --start 2020-01-01 --end 2020-12-31 {table}"
    )
    assert_rows(
        panel_df, [{"time": JULY, "impact": 50.0, "confidence": 70.0, "metric": "CA"}]
    )
    assert collect_sorted_column(
        run("compact-mentions --month 2020-07-01 {warehouse}"), "row_count"
    ) == [4]
    drilldown_sql = "SELECT globaleventid FROM sector_events e JOIN trends t ON e.month = month(t.monthyear)"
    assert collect_sorted_column(
        run(f"sql '{drilldown_sql}' {{table}}"), "globaleventid"
    ) == ["july"]


def test_load_audit_catch_up_and_revise_months(run, tmp_path):
    file_options = f"--files {write_landed_files(tmp_path / 'feed')} --daily-mentions"
    assert_rows(
        run("load-month 2020-08-01 {table} " + file_options), [INITIAL_TRENDS[AUGUST]]
    )
    assert collect_sorted_column(
        run("audit-month 2020-07-01 {warehouse} " + file_options), "lost"
    ) == [3, 4]
    assert_rows(run("catch-up {table} " + file_options), INITIAL_TRENDS.values())
    assert_rows(run("revise-month 2020-06-01 {table}"), REVISED_TRENDS.values())
    assert collect_sorted_column(
        run("merge-trends --since 2020-07-01 {table}"), "action"
    ) == ["kept", "updated", "updated"]
    assert collect_sorted_column(run("repair-trends {table}"), "copies") == [1, 1, 1]


def test_backfill_loads_landed_files_into_jdbc_database(run, tmp_path):
    write_downloads(tmp_path / "downloads", archives())
    assert (
        collect_sorted_column(
            run("ingest 2020-06-01 {manifest} {archives} {warehouse}"), "status"
        )
        == ["landed"] * 6
    )
    (tmp_path / "jdbc.properties").write_text(
        "# An embedded database.\ncreate = true\n"
    )
    jdbc_options = f"--jdbc-url jdbc:derby:memory:{uuid.uuid4().hex} --jdbc-properties {tmp_path}/jdbc.properties"
    assert_rows(run("backfill {warehouse} " + jdbc_options), REVISED_TRENDS.values())


def test_follow_revises_earlier_months(run, tmp_path):
    write_downloads(tmp_path / "downloads", archives()[:2])
    assert collect_sorted_column(run("follow {archives} {table}"), "event_counts") == [
        1
    ]
    write_downloads(tmp_path / "downloads", archives()[2:])
    assert_rows(run("follow {archives} {table}"), REVISED_TRENDS.values())


def test_default_menus_list_eight_sectors_and_all_states(run):
    assert (
        collect_sorted_column(run("menus").dropDuplicates(["code"]), "menu")
        == ["sector"] * 8 + ["state"] * 51
    )


def test_query_accepts_named_parameters_and_rejects_unknown_ones(run, sample_data):
    panel_df = run(
        f"query dashboard_per_event --data {sample_data} --set state=NY --set start=2018-12-01"
    )
    assert set(collect_sorted_column(panel_df, "metric")) == {"NY"}
    assert {day.month for day in collect_sorted_column(panel_df, "time")} == {12}
    with pytest.raises(SystemExit, match="no parameter colour"):
        run(f"query dashboard_per_event --data {sample_data} --set colour=red")
