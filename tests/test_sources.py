"""Tests for reading lines, files and the manifest. The malformed lines are synthetic."""

import datetime as dt

from sectorpulse import schemas
from sectorpulse.sources import manifest
from sectorpulse.sources.raw_feed import LandedFiles
from sectorpulse.sources.records import EVENTS, MENTIONS, parse_lines, rejected_lines
from tests.builders import (
    JULY,
    to_tsv_line,
    event,
    event_line,
    make_df,
    mention_line,
    make_line_rows,
    write_file,
)
from tests.compare import assert_rows, collect_sorted_column, collect_rows

MENTION_LINES = [
    mention_line("1", mentionidentifier='https://a.example/"lone quote'),
    "",
    mention_line("3")[:-1],
    mention_line("4") + "\t",
    mention_line("5", confidence="72.5"),
    mention_line("6", confidence=None),
    mention_line("7", "20200732000000"),
]


def test_column_pruning_does_not_change_which_lines_are_valid(spark):
    parsed_df = parse_lines(
        make_df(spark, make_line_rows(MENTION_LINES, "file"), schemas.LINE), MENTIONS
    )
    assert parsed_df.count() == 3
    assert collect_sorted_column(parsed_df, "globaleventid") == ["1", "6", "7"]
    assert collect_sorted_column(parsed_df, "confidence") == [50, 50, None]
    assert (
        collect_rows(parsed_df)[0]["mentionidentifier"]
        == 'https://a.example/"lone quote'
    )


def test_rejected_lines_report_first_failed_check(spark):
    rejected_df = rejected_lines(
        make_df(spark, make_line_rows(MENTION_LINES, "file"), schemas.LINE), MENTIONS
    )
    assert {
        row["line_no"]: (row["reason"], row["field_count"])
        for row in collect_rows(rejected_df)
    } == {
        2: ("blank", 1),
        3: ("field_count", 15),
        4: ("field_count", 17),
        5: ("bad_number", 16),
        7: ("bad_date", 16),
    }


def test_old_and_new_event_schemas_parse_to_same_columns(spark):
    record = event(
        actor1geo_adm2code="CA001", actor1geo_lat="36.1", sourceurl="https://a.example/"
    )
    line_rows = make_line_rows(
        [to_tsv_line(record, schema) for schema in (schemas.EVENT, schemas.WIDE_EVENT)],
        "file",
    )
    parsed_df = parse_lines(make_df(spark, line_rows, schemas.LINE), EVENTS)
    assert (len(schemas.EVENT), len(schemas.WIDE_EVENT)) == (58, 61)
    assert_rows(
        parsed_df.select(*record), [record, {**record, "actor1geo_adm2code": None}]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    lines_by_path = {
        "recent/events/20200701000000.export.CSV": [
            f"line {i}" * (i % 5) for i in range(3000)
        ],
        "recent/events/20200701001500.export.CSV": ["carriage\rreturn", "", "é"],
    }
    for path, lines in lines_by_path.items():
        write_file(tmp_path / path, lines)
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    expected = [
        row
        for path, lines in lines_by_path.items()
        for row in make_line_rows(lines, path)
    ]
    assert_rows(LandedFiles(spark, str(tmp_path)).month(EVENTS, JULY), expected)


def test_january_filter_does_not_match_fourth_quarter_files(spark, tmp_path):
    for month in ("202001", "202010", "202012", "notes"):
        write_file(tmp_path / f"recent/events/{month}15000000.export.CSV", [month])
    feed = LandedFiles(spark, str(tmp_path))
    assert collect_sorted_column(
        feed.month(EVENTS, dt.date(2020, 1, 20)), "line_text"
    ) == ["202001"]
    assert feed.published_months() == [dt.date(2020, month, 1) for month in (1, 10, 12)]
    assert feed.month(EVENTS, JULY).isEmpty()
    assert feed.month(MENTIONS, JULY).isEmpty()


def test_unions_history_and_recent_files_and_ignores_temp_files(spark, tmp_path):
    write_file(
        tmp_path / "history/events/20181201000000.export.csv",
        [event_line("old"), event_line("both")],
    )
    write_file(
        tmp_path / "history/events/20181201000000.export.csv.tmp",
        [event_line("leftover")],
    )
    write_file(
        tmp_path / "recent/events/20190101000000.export.CSV", [event_line("both")]
    )
    events_df = parse_lines(
        LandedFiles(spark, str(tmp_path)).everything(EVENTS), EVENTS
    )
    assert collect_sorted_column(events_df, "globaleventid") == ["both", "both", "old"]


def test_file_metadata_comes_from_last_manifest_entry(spark, tmp_path):
    make_url = "http://feed.example/v2/{}.{}.CSV.zip".format
    write_file(
        tmp_path / "manifest.txt",
        [
            f"1 aa {make_url('20200630234500', 'export')}",
            f"2 bb {make_url('20200701000000', 'export')}",
            f"3 cc {make_url('20200701000000', 'themes')}",
            f" 4  DD {make_url('20200701000000', 'export')} ",
            make_url("20200801000000", "mentions"),
            make_url("202008010000000", "mentions"),
            "",
        ],
    )
    selected_df = manifest.select_files(
        manifest.read_manifest(spark, str(tmp_path / "manifest.txt")), JULY
    )
    assert sorted(tuple(row.values()) for row in collect_rows(selected_df)) == [
        (
            "20200701000000",
            "export",
            202007,
            2,
            make_url("20200701000000", "export"),
            4,
            "dd",
        ),
        (
            "20200801000000",
            "mentions",
            202008,
            1,
            make_url("20200801000000", "mentions"),
            None,
            None,
        ),
    ]
