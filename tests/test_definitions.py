"""Test every named query against its SQL definition and on an empty dataset."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest

from sectorpulse.catalog import QUERIES
from sectorpulse.definitions import sql_definition
from sectorpulse.session import defaults
from tests.builders import LARGE_DATA_CONF
from tests.compare import assert_same_rows, collect_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]

# These queries return one row per rule, column or month, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "event_filter_funnel": 7,
    "feed_column_profile": 74,
    "month_end_close": 9,
}

# Run queries concurrently because a single small query leaves most cores idle.
CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def runs(request, spark, messy_data) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected queries up front and yield their futures, keyed by (query name, dataset).

    The messy dataset exercises salted and shuffle joins; the other datasets use broadcast joins.
    """

    def run_query(name: str, data_dir: str) -> list[dict]:
        session = spark.newSession()
        with defaults(session, LARGE_DATA_CONF if data_dir == messy_data else {}):
            return collect_rows(QUERIES[name](session, data_dir))

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["dataset"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample_data", "messy_data"])
def test_query_matches_sql_definition(request, runs, dataset, name):
    expected = run_sql(request.getfixturevalue(dataset), sql_definition(QUERIES[name]))
    assert expected, "the dataset doesn't exercise this query"
    actual = runs[name, dataset].result()
    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["empty_data"])
def test_query_accepts_empty_tables(runs, dataset, name):
    assert len(runs[name, dataset].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_job_is_idempotent_when_rerun_in_same_folder(spark, messy_data, tmp_path):
    def assert_idempotent(name: str) -> None:
        session = spark.newSession()
        folder = str(tmp_path / name)
        first_rows, second_rows = (
            collect_rows(QUERIES[name](session, messy_data, folder=folder))
            for _ in range(2)
        )
        assert first_rows, name
        if name == "trend_table_upsert":
            first_rows = [
                {**row, "action": row["action"].replace("inserted", "updated")}
                for row in first_rows
            ]
        if name == "store_repair":
            no_changes = {"rows_removed": 0, "rows_added": 0}
            first_rows = [
                {**row, "rows_before": row["rows_after"], **no_changes}
                for row in first_rows
                if row["rows_after"]
            ]
        assert_same_rows(second_rows, first_rows)

    job_names = [
        name
        for name, query in QUERIES.items()
        if query.__module__ == "sectorpulse.plans.queries"
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        assert list(pool.map(assert_idempotent, job_names))


def test_every_sql_definition_belongs_to_a_query():
    packages = {query.__module__.rpartition(".")[0] for query in QUERIES.values()}
    assert sorted(
        path.stem for package in packages for path in files(package).glob("sql/*.sql")
    ) == sorted(QUERIES_WITH_SQL)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"\*\*`(\w+)`\*\*", query_docs) == list(QUERIES)
