"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from sectorpulse.catalog import QUERIES
from sectorpulse.operators.queries import sector_trends
from sectorpulse.reports.queries import dashboard_sector_share, top_events_per_month
from tests.compare import get_physical_plan

# Jobs, streams and models execute eagerly. These packages return lazy DataFrames whose plans cover the whole query.
DECLARATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search(r"\.(sources|operators|reports|quality)\.", query.__module__)
]

pytestmark = pytest.mark.usefixtures("as_if_large")


def parse_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_queries_avoid_cartesian_products_and_python_udfs(spark, empty_data, name):
    operators = " ".join(
        parse_plan_operators(get_physical_plan(QUERIES[name](spark, empty_data)))
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operators)


def test_trends_prune_columns_push_down_filters_and_aggregate_before_join(
    spark, sample_data
):
    plan = get_physical_plan(sector_trends(spark, sample_data))
    event_columns, mention_columns = (
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall("ReadSchema: struct<(.*)>", plan)
    )
    assert len(event_columns) == 8
    assert mention_columns == ["globaleventid", "confidence"]
    assert "EqualTo(actor1geo_countrycode,US)" in plan
    assert "In(actor1type1code" in plan
    assert "Broadcast" not in plan

    operators = parse_plan_operators(plan)
    assert [
        previous
        for previous, operator in zip(operators, operators[1:])
        if operator == "Exchange"
    ] == ["HashAggregate"] * 4


def test_deduplication_prunes_irrelevant_columns(spark, sample_data):
    plan = get_physical_plan(QUERIES["deduplicated_sector_trends"](spark, sample_data))
    assert not re.search(
        "sourceurl|actiongeo|actor2geo|actor1geo_lat",
        " ".join(re.findall("ReadSchema: .*", plan)),
    )


def test_share_panel_scans_once_and_does_not_push_down_sector_filter(
    spark, sample_data
):
    plan = get_physical_plan(dashboard_sector_share(spark, sample_data))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "StringStartsWith(state,CA)" in pushed_filters
    assert "GreaterThanOrEqual(monthyear,2018-01-01)" in pushed_filters
    assert "actor1type1code" not in pushed_filters


def test_top_n_limit_is_applied_before_shuffle(spark, sample_data):
    assert "WindowGroupLimit Exchange" in " ".join(
        parse_plan_operators(
            get_physical_plan(top_events_per_month(spark, sample_data))
        )
    )
