"""Tests for the backfill and monthly jobs on real text files, including failures and retries."""

import datetime as dt
import re
from pathlib import Path

import pytest

from sectorpulse import schemas
from sectorpulse.plans import monthly
from sectorpulse.plans.backfill import backfill
from sectorpulse.plans.loading import load_month_files, reconcile_month
from sectorpulse.sources import raw_feed
from sectorpulse.sources.raw_feed import LandedFiles
from sectorpulse.sources.records import EVENTS
from tests.builders import (
    AUGUST,
    JULY,
    JUNE,
    event_line,
    make_df,
    listing,
    mention_line,
    make_line_rows,
    make_trend_row,
    write_file,
)
from tests.compare import (
    assert_rows,
    collect_sorted_column,
    get_physical_plan,
    collect_rows,
)
from tests.faults import InjectedError, fail_on_call
from tests.small_feed import (
    INITIAL_TRENDS,
    REVISED_TRENDS,
    archives,
    write_landed_files,
)

MAY = dt.date(2020, 5, 1)


@pytest.fixture
def feed(spark, tmp_path):
    return LandedFiles(spark, write_landed_files(tmp_path / "feed"))


@pytest.fixture
def run_july(spark, warehouse, table):
    manifest_df = make_df(
        spark, make_line_rows(map(listing, archives())), schemas.MANIFEST
    )

    def run(archive_rows: list[dict]):
        downloads_df = make_df(spark, archive_rows, schemas.ARCHIVE)
        return monthly.run_scheduled_month(
            manifest_df, downloads_df, warehouse, table, JULY, dt.timedelta()
        )

    return run


def test_backfill_includes_late_rows_and_is_idempotent(spark, feed, table):
    table.publish(
        make_df(
            spark,
            [make_trend_row(MAY), make_trend_row(JUNE, state="NY")],
            schemas.TREND,
        )
    )
    for _ in range(2):
        assert_rows(
            backfill(feed, table), [make_trend_row(MAY), *REVISED_TRENDS.values()]
        )


def test_late_events_preserve_published_rows_for_month_without_files(
    spark, feed, table
):
    late_lines = [
        event_line("may", "20200501"),
        event_line("may", "20200501", actor1type1code="GOV"),
    ]
    write_file(Path(feed.root, "recent/events/20200801000000.export.CSV"), late_lines)
    write_file(
        Path(feed.root, "recent/mentions/20200801000000.mentions.CSV"),
        [mention_line("may")],
    )
    published_rows = [
        make_trend_row(MAY, events=200, state="CA  "),
        make_trend_row(MAY, state="NY"),
    ]
    table.publish(make_df(spark, published_rows, schemas.TREND))
    for _ in range(2):
        assert_rows(
            backfill(feed, table),
            [
                *published_rows,
                make_trend_row(MAY, actor1type1code="GOV"),
                *REVISED_TRENDS.values(),
            ],
        )


def test_month_without_input_preserves_rows_and_is_not_marked_finished(
    spark, feed, warehouse, table, run_july
):
    published_rows = [make_trend_row(MAY), make_trend_row(JULY)]
    table.publish(make_df(spark, published_rows, schemas.TREND))
    assert_rows(monthly.load_month(feed, warehouse, table, MAY), published_rows)
    assert_rows(monthly.revise_month(warehouse, table, MAY), published_rows)
    assert_rows(run_july([]), published_rows)
    assert not warehouse.finished("published_months")


def test_late_file_triggers_reprocessing_of_affected_months(
    feed, warehouse, table, monkeypatch
):
    scan_calls = fail_on_call(monkeypatch, raw_feed, "scan_text")
    monthly.catch_up(feed, warehouse, table)
    assert len(scan_calls) == 2
    late_lines = [
        mention_line("july", confidence=10),
        mention_line("august", "20200801000000", confidence=10),
    ]
    write_file(
        Path(feed.root, "recent/mentions/20200731234500.mentions.CSV"), late_lines
    )
    expected = [
        INITIAL_TRENDS[JUNE],
        make_trend_row(JULY, confidence=40.0),
        make_trend_row(AUGUST, score=100.0, confidence=30.0),
    ]
    assert_rows(monthly.catch_up(feed, warehouse, table), expected)


def test_validated_lines_are_not_reread_or_reparsed(feed):
    validated_df = feed.judged(EVENTS, [JUNE, JULY])
    assert not any(path.endswith(".CSV") for path in validated_df.inputFiles())
    assert "split(" not in get_physical_plan(validated_df)


def test_load_month_is_idempotent_and_preserves_other_months(
    spark, feed, warehouse, table
):
    table.publish(make_df(spark, [make_trend_row(MAY)], schemas.TREND))
    for day in (1, 31):
        assert_rows(
            monthly.load_month(feed, warehouse, table, JULY.replace(day=day)),
            [make_trend_row(MAY), INITIAL_TRENDS[JULY]],
        )
    assert collect_sorted_column(warehouse.store(EVENTS).read(), "globaleventid") == [
        "july",
        "june-added-late",
    ]
    assert collect_sorted_column(warehouse.rejected_lines(), "reason") == ["blank"]


def test_rerun_ignores_files_from_later_months(feed, warehouse, table):
    late_mention = mention_line("july", confidence=10)
    write_file(
        Path(feed.root, "recent/mentions/20200801000000.mentions.CSV"), [late_mention]
    )
    load_month_files(feed, warehouse, AUGUST)
    assert_rows(
        monthly.load_month(feed, warehouse, table, JULY), [INITIAL_TRENDS[JULY]]
    )
    assert_rows(
        monthly.revise_month(warehouse, table, JULY),
        [make_trend_row(JULY, confidence=40.0)],
    )


def test_reconciliation_detects_missing_line_masked_by_duplicate(feed, warehouse):
    load_month_files(feed, warehouse, JULY)
    june_file, july_file = sorted(Path(warehouse.store(EVENTS).path).rglob("*.parquet"))
    june_file.write_bytes(july_file.read_bytes())
    audit_df = reconcile_month(feed, warehouse, JULY).drop("file_path").orderBy("kind")
    assert [tuple(row.values()) for row in collect_rows(audit_df)] == [
        ("events", 3, 2, 1, 1, 1),
        ("mentions", 4, 4, 0, 0, 0),
    ]


def test_reconciliation_reads_only_relevant_day_partitions(feed, warehouse):
    load_month_files(feed, warehouse, JUNE, JULY, AUGUST)
    input_paths = " ".join(reconcile_month(feed, warehouse, JULY).inputFiles())
    assert set(re.findall(r"month=\d+/day=\d+", input_paths)) == {
        "month=6/day=30",
        "month=7/day=15",
    }


def test_catch_up_resumes_from_unfinished_month(feed, warehouse, table, monkeypatch):
    publish_calls = fail_on_call(monkeypatch, monthly, "publish_month", 2)
    with pytest.raises(InjectedError):
        monthly.catch_up(feed, warehouse, table)
    assert_rows(table.read(), [INITIAL_TRENDS[JUNE]])

    resumed_df = monthly.catch_up(feed, warehouse, table, before=AUGUST.replace(day=20))
    assert_rows(resumed_df, [INITIAL_TRENDS[JUNE], INITIAL_TRENDS[JULY]])
    assert_rows(monthly.catch_up(feed, warehouse, table), INITIAL_TRENDS.values())
    assert [month for *_, month in publish_calls] == [JUNE, JULY, JULY, AUGUST]

    revised_df = monthly.revise_month(warehouse, table, JUNE)
    assert_rows(
        revised_df, [REVISED_TRENDS[JUNE], INITIAL_TRENDS[JULY], INITIAL_TRENDS[AUGUST]]
    )


def test_failed_stage_is_retried_three_times(run_july, monkeypatch):
    load_calls = fail_on_call(monkeypatch, monthly, "load_month_files", 1, 2, 3)
    assert_rows(run_july(archives()), [INITIAL_TRENDS[JULY]])
    assert len(load_calls) == 4


def test_rerun_resumes_from_failed_stage_after_retries_are_exhausted(
    run_july, table, monkeypatch
):
    land_calls = fail_on_call(monkeypatch, monthly, "land_month")
    fail_on_call(monkeypatch, monthly, "load_month_files", 1, 2, 3, 4)
    with pytest.raises(InjectedError):
        run_july(archives())
    assert table.read().isEmpty()
    assert_rows(run_july(archives()), [INITIAL_TRENDS[JULY]])
    assert len(land_calls) == 1


def test_rerun_ingests_previously_missing_archives(run_july, warehouse):
    assert run_july(
        [download for download in archives() if "export" in download["file_name"]]
    ).isEmpty()
    assert collect_sorted_column(warehouse.landing_report().read(), "status") == [
        "landed",
        "missing",
    ]
    assert_rows(run_july(archives()), [INITIAL_TRENDS[JULY]])
