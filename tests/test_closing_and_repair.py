"""Tests for month-end close and store repair with injected failures. The data corruption is synthetic."""

import datetime as dt
from pathlib import Path

import pytest

from sectorpulse import filesystem, schemas
from sectorpulse.plans import closing
from sectorpulse.plans.loading import load_month_files
from sectorpulse.plans.repair import repair_warehouse
from sectorpulse.sources.raw_feed import LandedFiles
from sectorpulse.sources.records import EVENTS
from tests.builders import (
    AUGUST,
    JULY,
    JUNE,
    archive,
    make_df,
    listing,
    mention_line,
    make_line_rows,
    make_trend_row,
)
from tests.compare import assert_rows, collect_rows
from tests.faults import InjectedError, fail_on_call
from tests.small_feed import INITIAL_TRENDS, archives, write_landed_files

MAY = dt.date(2020, 5, 1)


def test_ended_months_are_closed_and_reopened_by_late_archives(
    spark, warehouse, table, monkeypatch
):
    midnight = dt.datetime(2020, 8, 1, tzinfo=dt.UTC)
    downloads = [
        *archives(),
        archive("20200630234500.mentions.CSV", [mention_line("july", confidence=0)]),
        archive("20200701000000.export.CSV"),
        archive("20200702000000.export.CSV", zip_bytes=b"cut"),
        archive(
            "20200731234500.mentions.CSV",
            [mention_line("july", confidence=10)],
            fetched_at=midnight,
        ),
    ]
    manifest_df = make_df(
        spark, make_line_rows(map(listing, downloads)), schemas.MANIFEST
    )
    archives_df = make_df(
        spark, [*downloads, archive("20200501000000.export.CSV")], schemas.ARCHIVE
    )
    table.publish(make_df(spark, [make_trend_row(MAY)], schemas.TREND))

    def run_close(day: int) -> list[tuple]:
        report_df = closing.close_months(
            manifest_df, archives_df, warehouse, table, MAY, AUGUST.replace(day=day)
        )
        return sorted(row[1:] for row in report_df.collect())

    expected_may = (MAY, "no_input", 0, 0, None, None)
    assert run_close(1) == [
        expected_may,
        (JUNE, "published", 3, 1, 50, 20),
        (JULY, "published", 3, 1, 50, 70),
    ]
    fail_on_call(monkeypatch, closing, "publish_month", 1)
    with pytest.raises(InjectedError):
        run_close(2)
    assert run_close(2) == [
        expected_may,
        (JUNE, "unchanged", 3, 1, 50, 20),
        (JULY, "published", 4, 1, 50, 40),
    ]
    assert_rows(
        table.read(),
        [
            make_trend_row(MAY),
            INITIAL_TRENDS[JUNE],
            make_trend_row(JULY, confidence=40.0),
        ],
    )


def test_interrupted_repair_resumes_without_rewriting_intact_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = LandedFiles(spark, write_landed_files(tmp_path / "feed"))
    store = warehouse.store(EVENTS)
    load_month_files(feed, warehouse, JUNE, JULY, AUGUST)
    original_rows = collect_rows(store.read().drop("data_file"))
    intact_file, deleted_file, duplicated_file, _ = sorted(
        Path(store.path).rglob("*.parquet")
    )
    deleted_file.unlink()
    duplicated_file.with_name("copy.parquet").write_bytes(duplicated_file.read_bytes())

    fail_on_call(monkeypatch, filesystem, "move", 2)
    with pytest.raises(InjectedError):
        repair_warehouse(feed, warehouse)
    report_df = repair_warehouse(feed, warehouse)
    assert_rows(store.read().drop("data_file"), original_rows)
    assert intact_file.exists()
    assert {
        (row.rows_removed, row.rows_added, row.rows_after - row.rows_before)
        for row in report_df.collect()
    } == {(0, 0, 0)}
