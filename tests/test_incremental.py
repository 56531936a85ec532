"""Test that incremental tables are independent of batch boundaries and idempotent on replay."""

import random

from sectorpulse.definitions import sql_definition
from sectorpulse.operators.trends import as_trend_rows, trend_facts
from sectorpulse.plans.incremental import IncrementalTrends, LatestEvents
from sectorpulse.plans.queries import event_latest_upsert
from sectorpulse.schemas import EVENT, MENTION, TREND_CELL
from tests.builders import event, make_df, mention, make_trend_row
from tests.compare import assert_rows, run_sql


def test_latest_events_upsert_is_independent_of_batching(spark, messy_data, tmp_path):
    rows = run_sql(messy_data, "SELECT * FROM news_events")
    random.Random(5).shuffle(rows)
    latest_events = LatestEvents(spark, str(tmp_path))
    for batch_index in range(3):
        latest_events.upsert(make_df(spark, rows[batch_index::3], EVENT))
    assert latest_events.upsert(make_df(spark, rows[::3], EVENT)).isEmpty()
    assert_rows(
        latest_events.read(), run_sql(messy_data, sql_definition(event_latest_upsert))
    )


def test_late_arriving_rows_update_trends_exactly_once(spark, tmp_path):
    trends = IncrementalTrends(spark, str(tmp_path), TREND_CELL)

    def apply_batch(batch_id: str, events: list[dict], mentions: list[dict]):
        trends.apply(
            trends.arrivals(
                trend_facts(make_df(spark, events, EVENT)),
                make_df(spark, mentions, MENTION),
            ),
            batch_id,
        )
        return as_trend_rows(trends.read())

    initial_df = apply_batch(
        "early",
        [event("1", goldsteinscale=None), event("2")],
        [mention("1", confidence=None)],
    )
    assert_rows(initial_df, [make_trend_row(score=None, confidence=None)])
    for _ in range(2):
        updated_df = apply_batch(
            "late",
            [event("1", actor1type1code="GOV")],
            [mention("1", confidence=30), mention("2")],
        )
        assert_rows(
            updated_df,
            [
                make_trend_row(events=2, confidence=80.0),
                make_trend_row(actor1type1code="GOV", confidence=30.0),
            ],
        )
