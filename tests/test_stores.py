"""Tests that partitioned stores contain each line exactly once, even after repeated or failed loads."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sectorpulse import schemas
from sectorpulse.plans.loading import (
    CompactionMismatchError,
    compact_mentions,
    load_lines,
)
from sectorpulse.sinks import store as store_module
from sectorpulse.sinks.store import with_partition_columns
from sectorpulse.sources.records import EVENTS, MENTIONS, parse_lines
from tests.builders import (
    JULY,
    JUNE,
    event,
    event_line,
    make_df,
    mention,
    mention_line,
    make_line_rows,
)
from tests.compare import (
    assert_rows,
    collect_sorted_column,
    get_physical_plan,
    collect_rows,
)
from tests.faults import fail_on_call

# With `as_if_large`, this row count triggers the large-load path regardless of the number of cores.
LARGE_LOAD = 400


@pytest.fixture
def load(spark, warehouse):
    def load_file(kind, timestamp: str, lines: list[str]):
        lines_df = make_df(
            spark,
            make_line_rows(
                lines, f"recent/{kind.folder}/{timestamp}.{kind.marker}.CSV"
            ),
            schemas.LINE,
        )
        load_lines(lines_df, kind, warehouse)
        return lines_df

    return load_file


def list_data_files(store) -> list[Path]:
    return sorted(Path(store.path).rglob("*.parquet"))


def folders(store) -> set[str]:
    return {str(path.parent.relative_to(store.path)) for path in list_data_files(store)}


def test_load_preserves_identical_lines_and_is_idempotent(load, warehouse):
    lines = [event_line(), event_line(), "", event_line(day="2020"), ""]
    load(EVENTS, "20200715120000", lines)
    initial_files = list_data_files(warehouse.store(EVENTS))
    load(EVENTS, "20200715120000", lines)
    assert list_data_files(warehouse.store(EVENTS)) == initial_files
    assert collect_sorted_column(warehouse.store(EVENTS).read(), "line_no") == [1, 2]
    assert collect_sorted_column(warehouse.rejected_lines(), "reason") == [
        "bad_date",
        "blank",
        "blank",
    ]


def test_rejected_lines_from_undated_file_are_quarantined_once(load, warehouse):
    for _ in range(2):
        load(MENTIONS, "unstamped", [""])
    assert collect_sorted_column(warehouse.rejected_lines(), "reason") == ["blank"]


def test_late_event_is_partitioned_by_event_date(load, warehouse):
    load(EVENTS, "20200605120000", [event_line("early", "20200605")])
    load(EVENTS, "20200801000000", [event_line("late", "20200605", year="2017")])
    store = warehouse.store(EVENTS)
    assert folders(store) == {"year=2020/month=6/day=5"}
    assert collect_sorted_column(store.read(JUNE), "reported_year") == ["2017", "2020"]


def test_rerun_completes_partial_load(load, warehouse):
    lines = [
        mention_line(str(minute), f"2020071512{minute:02d}59")
        for minute in range(0, 60, 15)
    ]
    lines_df = load(MENTIONS, "20200715130000", lines)
    store = warehouse.store(MENTIONS)
    for data_file in list_data_files(store)[::2]:
        data_file.unlink()
    load(MENTIONS, "20200715130000", lines)
    assert "year=2020/month=7/day=15/hour=12/minute=45" in folders(store)
    assert_rows(
        store.read().select(*schemas.LINE_ID, *schemas.MENTION),
        collect_rows(parse_lines(lines_df, MENTIONS)),
    )


def test_monthly_read_prunes_other_partitions(load, warehouse):
    days = ["20191231", "20200115", "20200715", "20201015", "20210115"]
    load(EVENTS, "20210115000000", [event_line(day=day) for day in days])
    store = warehouse.store(EVENTS)
    january_df = store.read(JULY.replace(month=1))
    assert ["/year=2020/month=1/" in path for path in january_df.inputFiles()] == [True]
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(january_df)
    assert collect_sorted_column(store.read_since(JULY), "sqldate") == days[2:]
    assert store.read(JUNE).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(load, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    load(
        EVENTS,
        "20200715120000",
        [event_line()] * 200 + [event_line(day="20200701")] * 5,
    )
    day_partitions = [
        path.parent.name for path in list_data_files(warehouse.store(EVENTS))
    ]
    assert day_partitions.count("day=15") > 4
    assert day_partitions.count("day=1") == 1
    assert warehouse.store(EVENTS).read().count() == 205


def make_records_df(spark, kind, store, records: list[dict]):
    rows = [
        {"file_path": "recent/file", "line_no": line_no, **record}
        for line_no, record in enumerate(records, 1)
    ]
    return with_partition_columns(
        make_df(spark, rows, {**schemas.LINE_ID, **kind.schema}), kind, store.partitions
    )


@pytest.mark.parametrize(
    ("kind", "line"), [(EVENTS, event_line), (MENTIONS, mention_line)]
)
@pytest.mark.usefixtures("as_if_large")
def test_large_load_shuffles_and_sorts_narrow_rows(load, monkeypatch, kind, line):
    write_calls = fail_on_call(monkeypatch, store_module, "write_parquet")
    load(kind, "20200715120000", [line()] * LARGE_LOAD)
    ((written_df, *_),) = write_calls
    operators = re.findall(
        r"\) (Exchange|Sort)\nInput \[(\d+)\]", get_physical_plan(written_df)
    )
    assert [operator for operator, _ in operators] == ["Exchange", "Sort"]
    assert all(int(column_count) < 12 for _, column_count in operators)


@pytest.mark.parametrize(("kind", "record"), [(EVENTS, event()), (MENTIONS, mention())])
@pytest.mark.usefixtures("as_if_large")
def test_large_load_preserves_nulls_and_special_characters(
    spark, warehouse, kind, record
):
    # Synthetic malformed field values.
    edge_values = [
        None,
        "",
        " 1 ",
        "\t",
        "a\tb",
        "\0",
        "a\0",
        "\\N",
        '"',
        "a\r\nb",
        "null",
        "é😀",
    ]
    first_field, *_, last_field = text_fields = [
        name for name in kind.schema if name not in (kind.date_field, kind.number_field)
    ]
    records = [
        {**record, first_field: first_value, last_field: last_value}
        for first_value in edge_values
        for last_value in edge_values
    ]
    records += [
        {**record, kind.number_field: None, **dict.fromkeys(text_fields, value)}
        for value in edge_values
    ]
    store = warehouse.store(kind)
    records_df = make_records_df(
        spark, kind, store, records * 2 + [record] * LARGE_LOAD
    )
    for _ in range(2):
        store.add(records_df)
    assert_rows(store.read().select(records_df.columns), collect_rows(records_df))


@pytest.mark.usefixtures("as_if_large")
def test_large_load_preserves_invalid_utf8_bytes(spark, warehouse):
    store = warehouse.store(EVENTS)
    # Synthetic input: a two-byte UTF-8 character split across adjacent fields.
    invalid_utf8_columns = {
        "actor1code": expr("CAST(X'C3' AS string)"),
        "actor1name": expr("CAST(X'A9' AS string)"),
    }
    store.add(
        make_records_df(spark, EVENTS, store, [event()] * LARGE_LOAD).withColumns(
            invalid_utf8_columns
        )
    )
    assert (
        store.read().select(*map(F.hex, invalid_utf8_columns)).collect()
        == [("C3", "A9")] * LARGE_LOAD
    )


@pytest.mark.parametrize(
    "paths",
    [["é😀/a", "é😀/a1", "é😀/b", None], ["", "recent/a"]],
    ids=["alike", "unlike"],
)
@pytest.mark.usefixtures("as_if_large")
def test_large_load_preserves_source_file_paths(spark, warehouse, paths):
    store = warehouse.store(EVENTS)
    records = [event(file_path=path) for path in paths] + [
        event(day="20200615", file_path=paths[1])
    ] * LARGE_LOAD
    records_df = make_records_df(spark, EVENTS, store, records)
    store.add(records_df)
    assert_rows(
        store.read().select(*schemas.LINE_ID),
        collect_rows(records_df.select(*schemas.LINE_ID)),
    )


@pytest.fixture
def minute_store(load, warehouse):
    timestamps = [
        "20200630235959",
        "20200701000000",
        "20200701000000",
        "20200701000059",
        "20200701234500",
    ]
    load(
        MENTIONS,
        "20200702000000",
        [mention_line(seen=timestamp, extras="é") for timestamp in timestamps],
    )
    return warehouse.store(MENTIONS)


def test_compaction_resumes_and_preserves_all_fields(minute_store, warehouse):
    (july_stats,) = collect_rows(compact_mentions(warehouse, JULY))
    assert (
        july_stats["day"],
        july_stats["row_count"],
        july_stats["minute_partitions"],
        july_stats["file_count"],
    ) == (JULY, 4, 2, 1)
    assert collect_sorted_column(compact_mentions(warehouse), "file_count") == [1, 1]
    daily_store = warehouse.daily_mentions()
    assert folders(daily_store) == {
        "year=2020/month=6/day=30",
        "year=2020/month=7/day=1",
    }
    assert_rows(
        daily_store.read().select(*schemas.MENTION),
        collect_rows(minute_store.read().select(*schemas.MENTION)),
    )


@pytest.mark.usefixtures("minute_store")
def test_compaction_detects_duplicate_file(warehouse):
    compact_mentions(warehouse)
    original_file = list_data_files(warehouse.daily_mentions())[0]
    original_file.with_name("copy.parquet").write_bytes(original_file.read_bytes())
    with pytest.raises(CompactionMismatchError, match="2020-06-30"):
        compact_mentions(warehouse)
