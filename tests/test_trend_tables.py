"""Tests for the serving table's Spark catalog and JDBC backends. JDBC tests use an in-process Derby database."""

import datetime as dt
import re
import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from sectorpulse.plans.maintenance import deduplicate_trends, upsert_trends
from sectorpulse.plans.queries import trend_table_upsert
from sectorpulse.reports.dashboard import (
    build_panel_sql,
    per_event_panel,
    run_panel_query,
    share_panel,
)
from sectorpulse.schemas import TREND
from sectorpulse.sinks.jdbc import JdbcTrendTable
from sectorpulse.sources.tables import read_table
from tests.builders import (
    AUGUST,
    JULY,
    JUNE,
    event,
    make_df,
    mention,
    make_trend_row,
    write_dataset,
)
from tests.compare import (
    assert_rows,
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    run_sql,
)


@pytest.fixture
def jdbc_table(spark):
    return JdbcTrendTable(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["table", "jdbc_table"])
def any_table(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cells(spark):
    return lambda *rows: make_df(spark, rows, TREND)


def test_publish_overwrites_only_specified_months(any_table, cells):
    assert any_table.read().isEmpty()
    unaffected_rows = [
        make_trend_row(JUNE),
        make_trend_row(JUNE),
        make_trend_row(monthyear=None, state=None, actor1type1code=None, score=None),
    ]
    any_table.publish(
        cells(
            *unaffected_rows, make_trend_row(JULY, state="NY"), make_trend_row(AUGUST)
        )
    )
    for _ in range(2):
        any_table.publish(cells(make_trend_row(JULY, events=2)), [JULY, AUGUST])
        assert_rows(
            any_table.read(), [*unaffected_rows, make_trend_row(JULY, events=2)]
        )
    any_table.publish(cells(), [])
    assert any_table.read().count() == 4


def test_publish_accepts_mistyped_year(any_table, cells):
    mistyped_date = dt.date(202, 7, 1)
    for _ in range(2):
        any_table.publish(cells(make_trend_row(mistyped_date)), [mistyped_date])
    assert_rows(any_table.read(), [make_trend_row(mistyped_date)])


def test_deduplicates_table_in_place(any_table, cells):
    any_table.publish(
        cells(
            make_trend_row(events=1),
            make_trend_row(events=3, score=10.0),
            make_trend_row(JUNE),
            make_trend_row(JUNE),
        )
    )
    report_df = deduplicate_trends(any_table.read(), any_table)
    assert collect_sorted_column(report_df, "conflicting") == [False, True]
    assert_rows(
        any_table.read(), [make_trend_row(events=3, score=10.0), make_trend_row(JUNE)]
    )


def test_upsert_is_idempotent(table, cells):
    existing_df = cells(
        make_trend_row(JUNE), make_trend_row(state="CA  "), make_trend_row()
    )
    updates_df = cells(make_trend_row(events=5), make_trend_row(AUGUST))
    expected = [make_trend_row(JUNE), make_trend_row(events=5), make_trend_row(AUGUST)]
    assert collect_sorted_column(
        upsert_trends(existing_df, updates_df, table), "action"
    ) == ["inserted", "kept", "updated"]
    assert_rows(table.read(), expected)
    assert collect_sorted_column(
        upsert_trends(table.read(), updates_df, table), "action"
    ) == ["kept", "updated", "updated"]
    assert_rows(table.read(), expected)


def test_upserts_with_different_start_months_preserve_rows_from_both(spark, tmp_path):
    events = [event("1"), event("2", "20200801")]
    mentions = [mention("1"), mention("2")]
    data_dir = write_dataset(
        tmp_path,
        news_events=events,
        news_mentions=mentions,
        published_trends=[make_trend_row(JUNE)],
    )
    for start_month in (JULY, AUGUST):
        merged_df = trend_table_upsert(
            spark, data_dir, start_month, str(tmp_path / "job")
        )
        assert_rows(
            merged_df.drop("action"),
            [make_trend_row(JUNE), make_trend_row(JULY), make_trend_row(AUGUST)],
        )


@pytest.mark.parametrize(
    ("panel", "function"), [("share", share_panel), ("per_event", per_event_panel)]
)
def test_panel_sql_matches_dataframe_api_in_both_engines(
    spark, table, data, panel, function
):
    published_df = read_table(spark, data, "published_trends")
    date_range = (dt.date(2018, 1, 1), dt.date(2018, 12, 31))
    table.publish(published_df)
    panel_rows = collect_rows(run_panel_query(table, panel, "NY", "GOV", *date_range))
    assert panel_rows and panel_rows == sorted(panel_rows, key=lambda row: row["time"])
    assert_rows(function(published_df, "NY", "GOV", *date_range), panel_rows)
    literals = {
        "state": "'NY'",
        "sector": "'GOV'",
        "first_day": f"DATE '{date_range[0]}'",
        "last_day": f"DATE '{date_range[1]}'",
    }
    rendered_sql = re.sub(
        r":(\w+)",
        lambda match: literals[match[1]],
        build_panel_sql(panel, "published_trends"),
    )
    assert_same_rows(run_sql(data, rendered_sql), panel_rows)


def test_read_does_not_create_table(spark, jdbc_table):
    table_with_driver = replace(
        jdbc_table, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )
    assert table_with_driver.read().isEmpty()
    assert (
        spark.read.jdbc(jdbc_table.url, "sys.systables")
        .filter("tabletype = 'T'")
        .isEmpty()
    )


def test_upsert_does_not_duplicate_state_with_trailing_space(table, cells):
    updates_df = cells(make_trend_row(state="C "))
    for _ in range(2):
        upsert_trends(table.read(), updates_df, table)
    assert_rows(table.read(), [make_trend_row(state="C ")])


def test_spark_sql_reads_latest_published_rows(spark, table, cells):
    for event_count in (1, 2):
        table.publish(cells(make_trend_row(events=event_count)), [JULY])
        assert_rows(
            spark.sql(f"SELECT * FROM {table.name}"),
            [make_trend_row(events=event_count)],
        )
    assert dict(spark.table(table.name).dtypes) == TREND


@pytest.fixture
def legacy_table(jdbc_table, cells):
    """Simulate an externally created table with upper-case column names, padded states and 32-bit counts."""
    legacy_df = cells(make_trend_row(JUNE), make_trend_row(JULY)).toDF(
        *map(str.upper, TREND)
    )
    column_types = "STATE CHAR(4), ACTOR1TYPE1CODE CHAR(3), EVENT_COUNTS INTEGER"
    legacy_df.write.option("createTableColumnTypes", column_types).jdbc(
        jdbc_table.url, jdbc_table.table
    )
    return jdbc_table


def test_publish_supports_existing_legacy_table(legacy_table, cells):
    legacy_table.publish(cells(make_trend_row(events=2)), [JULY])
    assert_rows(legacy_table.read(), [make_trend_row(JUNE), make_trend_row(events=2)])


def test_failed_publish_leaves_database_unchanged(spark, legacy_table, cells):
    with pytest.raises(Py4JJavaError):
        legacy_table.publish(cells(make_trend_row(events=2**40)), [JULY])
    assert_rows(legacy_table.read(), [make_trend_row(JUNE), make_trend_row(JULY)])
    tables_df = spark.read.jdbc(legacy_table.url, "sys.systables").filter(
        "tabletype = 'T'"
    )
    assert collect_sorted_column(tables_df, "TABLENAME") == ["SECTOR_TRENDS"]
