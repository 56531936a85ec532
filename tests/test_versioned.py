"""Tests for versioned tables with atomic writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from sectorpulse import filesystem
from sectorpulse.sinks import versioned
from sectorpulse.sinks.versioned import VersionedTable
from tests.compare import collect_sorted_column, collect_rows
from tests.faults import InjectedError, fail_on_call


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), {"id": "string", "value": "int"}, key=["id"]
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "id string, value int")


def test_merge_replaces_all_rows_with_matching_keys(table, rows):
    assert table.read().isEmpty()
    table.merge(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    snapshot_df = table.read()
    table.merge(rows(("a", 5), ("c", 6), (None, 7)))
    table.merge(rows(("c", 8), ("c", 8)))
    assert collect_sorted_column(table.read(), "value") == [3, 5, 7, 8, 8]
    assert collect_sorted_column(snapshot_df, "value") == [1, 2, 3, 4]


@pytest.mark.parametrize("costly", [False, True])
def test_with_stored_unions_batch_with_current_rows_for_matching_keys(
    table, rows, costly
):
    table.merge(rows(("a", 1), ("b", 2)))
    table.merge(rows(("a", 3)))
    combined_df = table.with_stored(rows(("a", 4), ("c", 5)), costly)
    assert {row["value"]: row["stored"] for row in collect_rows(combined_df)} == {
        3: True,
        4: False,
        5: False,
    }


def test_replayed_write_returns_original_result(table, rows):
    table.merge(rows(("a", 1)), "first")
    table.merge(rows(("a", 2)), "second")
    assert collect_sorted_column(table.merge(rows(("a", 9)), "first"), "value") == [1]
    assert collect_sorted_column(table.read_before("second"), "value") == [1]
    assert collect_sorted_column(table.read(), "value") == [2]


def test_partial_write_is_not_visible(table, rows):
    table.replace(rows(("a", 1)))
    failing_expr = when(col("id") == "c", raise_error("made-up failure")).otherwise(
        col("value")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(
            rows(("b", 2), ("c", 3)).withColumn("value", failing_expr), "next"
        )
    assert collect_sorted_column(table.read(), "value") == [1]
    table.replace(rows(("b", 2)), "next")
    assert collect_sorted_column(table.read(), "value") == [2]


def test_uncommitted_write_is_not_visible(table, rows, monkeypatch):
    table.replace(rows(("a", 1)))
    fail_on_call(monkeypatch, filesystem, "mark", 1)
    with pytest.raises(InjectedError):
        table.merge(rows(("a", 2)))
    table.merge(rows(("b", 3)))
    assert collect_sorted_column(table.read(), "value") == [1, 3]


def test_pending_changes_are_compacted_into_single_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    for value, key in enumerate("aba"):
        table.merge(rows((key, value)))
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_column(table.read(), "value") == [1, 2]


def test_small_batch_reads_and_compacts_only_affected_key_range(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_BYTES", 0)
    for range_count in (3, 30):
        table = VersionedTable(
            spark,
            f"{tmp_path}/{range_count}",
            dict(rows().dtypes),
            ["id"],
            "int(id) DIV 10",
        )
        table.merge(rows(*((str(i), 0) for i in range(10 * range_count)), (None, 0)))
        combined_df = table.with_stored(rows(("15", 1)))
        assert (
            len(combined_df.inputFiles()),
            collect_sorted_column(combined_df, "value"),
        ) == (1, [0, 1])
        initial_files = set(table.read().inputFiles())
        table.merge(rows(("15", 1)), "batch")
        assert len(set(table.read().inputFiles()) - initial_files) == 1
        assert collect_sorted_column(table.read(), "value") == [
            0
        ] * 10 * range_count + [1]
        assert set(table.read_before("batch").inputFiles()) == initial_files


def test_commit_marker_listing_does_not_grow_with_history(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "PAGE_MARKERS", 10)
    list_calls = fail_on_call(monkeypatch, filesystem, "list_names")
    marker_counts = []
    latest_version = 0
    for history_length in (25, 255):
        for version in range(latest_version + 1, history_length):
            table._commit(versioned._Version(f"{version:09d}", "full", "", "made-up"))
        table.replace(rows(("a", 1)))
        list_calls.clear()
        table.merge(rows(("a", 2)), f"after-{history_length}")
        marker_counts.append(
            sum(len(list(Path(folder).glob("[0-9]*"))) for _, folder in list_calls)
        )
        latest_version = history_length + 1
    assert marker_counts[0] == marker_counts[1]


def test_merge_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.merge(rows(), "../elsewhere")
