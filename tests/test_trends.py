"""Tests for aggregating events and mentions into trend rows, using small inputs with hand-calculated results."""

import pytest

from sectorpulse.operators.events import get_latest_versions, sector_events
from sectorpulse.operators.mentions import deduplicate
from sectorpulse.operators.trends import estimated_trends, sector_trends
from sectorpulse.reports.dashboard import per_event_panel, share_panel
from sectorpulse.schemas import EVENT, MENTION, TREND
from tests.builders import AUGUST, JULY, JUNE, event, make_df, mention, make_trend_row
from tests.compare import assert_rows, collect_sorted_column, collect_rows


@pytest.fixture(params=[sector_trends, estimated_trends])
def trends_of(request, spark):
    return lambda events, mentions: request.param(
        make_df(spark, events, EVENT), make_df(spark, mentions, MENTION)
    )


def test_sector_filter_uses_exact_string_matching(spark):
    valid_overrides = [
        {},
        {"actor1code": "NULL"},
        {"actor1code": ""},
        {"actor1type1code": "COP"},
    ]
    invalid_overrides = [
        {name: value}
        for name, values in {
            "actor1geo_countrycode": [None, "us", " US", "CA"],
            "actor1code": [None, "null"],
            "actor1type1code": [None, "gov", "MIL"],
            "actor1geo_adm1code": [None, "", "US"],
        }.items()
        for value in values
    ]
    events = [event("kept", **fields) for fields in valid_overrides] + [
        event("dropped", **fields) for fields in invalid_overrides
    ]
    assert collect_sorted_column(
        sector_events(make_df(spark, events, EVENT)), "globaleventid"
    ) == ["kept"] * len(valid_overrides)


def test_state_is_third_and_fourth_characters_of_adm1_code(spark):
    events_df = make_df(
        spark,
        [event(actor1geo_adm1code=code) for code in ("USC", "USNY", "USTXXX")],
        EVENT,
    )
    assert collect_sorted_column(sector_events(events_df), "state") == ["C", "NY", "TX"]


def test_goldstein_scores_are_rescaled_between_0_and_100(spark):
    events_df = make_df(
        spark,
        [event(goldsteinscale=score) for score in (-10.0, 0.0, 3.4, 10.0, None)],
        EVENT,
    )
    assert collect_sorted_column(sector_events(events_df), "goldsteinscale_norm") == [
        0.0,
        50.0,
        67.0,
        100.0,
        None,
    ]


def test_trends_sum_mean_mention_confidence_per_event(trends_of):
    mentions = [mention("1", confidence=value) for value in (10, 10, 70, None)] + [
        mention("2", None, confidence=100)
    ]
    assert_rows(
        trends_of([event("1"), event("2")], mentions),
        [make_trend_row(events=2, score=100.0, confidence=130.0)],
    )


def test_duplicate_event_increases_sums_but_not_event_count(trends_of):
    assert_rows(
        trends_of([event(), event()], [mention()]),
        [make_trend_row(events=1, score=100.0, confidence=100.0)],
    )


def test_join_requires_exact_event_id_match(trends_of):
    assert_rows(
        trends_of(
            [event(None), event("7")], [mention(None), mention("07"), mention("7 ")]
        ),
        [],
    )


def test_sums_are_null_when_all_values_are_null(trends_of):
    result_df = trends_of([event(goldsteinscale=None)], [mention(confidence=None)])
    assert_rows(result_df, [make_trend_row(score=None, confidence=None)])


def test_mismatched_year_is_grouped_separately_and_invalid_dates_are_dropped(trends_of):
    events = [event(), event(year="2017"), event(year="20"), event(monthyear="202013")]
    assert_rows(
        trends_of(events, [mention()]), [make_trend_row(), make_trend_row(year=2017)]
    )


def test_selects_latest_version_and_breaks_ties_on_other_fields(spark):
    versions = [
        event(dateadded=None, actor1name="UNDATED"),
        event(dateadded="20200701000000", actor1name="OLDER"),
        event(actor1name=None),
        event(actor1name="A"),
        event(actor1name="B"),
        event(None),
    ]
    assert collect_sorted_column(
        get_latest_versions(make_df(spark, versions, EVENT)), "actor1name"
    ) == ["B"]


def test_deduplicate_keeps_highest_confidence_then_earliest_mention(spark):
    duplicates = [
        mention(seen=None),
        mention(seen="20200720000000"),
        mention(),
        mention(seen="2019", confidence=None),
    ]
    invalid_mentions = [
        mention(None),
        mention(mentionidentifier=""),
        mention(mentionidentifier=None),
    ]
    assert_rows(
        deduplicate(make_df(spark, duplicates + invalid_mentions, MENTION)),
        [{**mention(), "copies": 4}],
    )


@pytest.fixture
def published(spark):
    rows = [
        make_trend_row(AUGUST, 0, 0.0, None),
        make_trend_row(JULY, 2, 30.0, 10.0, state="CA  "),
        make_trend_row(JULY, 1, 90.0, 10.0, actor1type1code="GOV"),
        make_trend_row(JULY, 1, 500.0, 500.0, state="CAX"),
        make_trend_row(JUNE, 4, 80.0, 40.0),
    ]
    return make_df(spark, rows, TREND)


def points(panel_df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_rows(panel_df)]


def test_shares_are_computed_per_month_and_sorted_chronologically(published):
    expected = [
        (JUNE, 100.0, 100.0, "CA"),
        (JULY, 25.0, 50.0, "CA"),
        (AUGUST, None, None, "CA"),
    ]
    assert points(share_panel(published, "CA", "BUS", JUNE, AUGUST)) == expected
    assert points(share_panel(published, "CA", "BUS", JULY, JULY)) == expected[1:2]


def test_per_event_metrics_are_null_when_event_count_is_zero(published):
    expected = [
        (JUNE, 20.0, 10.0, "CA"),
        (JULY, 15.0, 5.0, "CA"),
        (AUGUST, None, None, "CA"),
    ]
    assert points(per_event_panel(published, "CA", "BUS", JUNE, AUGUST)) == expected
