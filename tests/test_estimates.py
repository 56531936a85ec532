"""Test that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict

import pytest

from sectorpulse.definitions import sql_definition, with_shared_ctes
from sectorpulse.operators.queries import approx_sector_trends, sector_trends
from sectorpulse.reports.queries import approx_score_quantiles, approx_sector_reach
from sectorpulse.schemas import TREND_CELL
from tests.builders import event, mention, write_dataset
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["training_data", "messy_data"])
def data(request) -> str:
    """Provide one dataset with groups large enough to make sketches inexact, and one with malformed rows."""
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], key_columns, value_column: str) -> dict[tuple, int]:
    return {
        tuple(row[column] for column in key_columns): row[value_column] for row in rows
    }


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    out_of_tolerance = [
        key
        for key in exact
        if abs(estimated[key] - exact[key]) > max(0.15 * exact[key], 2)
    ]
    assert len(out_of_tolerance) <= 0.01 * len(exact)


def test_approx_event_counts_are_within_tolerance(spark, data):
    estimated = collect_rows(approx_sector_trends(spark, data))
    exact = run_sql(data, sql_definition(sector_trends))
    assert_close_counts(
        index_by_key(estimated, TREND_CELL, "event_counts"),
        index_by_key(exact, TREND_CELL, "event_counts"),
    )
    for metric in ("goldsteinscale_norm_sum", "confidence_sum"):
        assert index_by_key(estimated, TREND_CELL, metric) == pytest.approx(
            index_by_key(exact, TREND_CELL, metric)
        )


def test_approx_reach_is_within_tolerance(spark, data):
    articles_sql = """
        SELECT sector, state, year(month), mentionidentifier FROM counted_rows JOIN news_mentions USING (globaleventid)
    """
    articles_by_group = defaultdict(set)
    for sector, state, year, article in map(
        dict.values, run_sql(data, with_shared_ctes(articles_sql))
    ):
        for group in [
            (sector, state, year),
            (sector, state, None),
            (sector, None, year),
            (sector, None, None),
        ]:
            articles_by_group[group].update([article] if article else [])
    estimated = index_by_key(
        collect_rows(approx_sector_reach(spark, data)),
        ["sector", "state", "year"],
        "articles",
    )
    assert_close_counts(
        estimated,
        {group: len(articles) for group, articles in articles_by_group.items()},
    )


def test_mentions_without_article_id_have_zero_reach(spark, tmp_path):
    mentions_without_article = [
        mention(mentionidentifier=None),
        mention(mentionidentifier=""),
    ]
    data_dir = write_dataset(
        tmp_path, news_events=[event()], news_mentions=mentions_without_article
    )
    groups = [
        {"state": state, "year": year}
        for state in ("CA", None)
        for year in (2020, None)
    ]
    assert_rows(
        approx_sector_reach(spark, data_dir),
        [{"sector": "BUS", **group, "articles": 0} for group in groups],
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    sorted_scores_sql = (
        "SELECT sector, month, list(score ORDER BY score) AS scores FROM sector_rows"
    )
    exact = run_sql(
        data,
        with_shared_ctes(
            f"{sorted_scores_sql} WHERE month NOT NULL AND score NOT NULL GROUP BY ALL"
        ),
    )
    scores_by_group = index_by_key(exact, ["sector", "month"], "scores")
    estimated = collect_rows(approx_score_quantiles(spark, data))
    assert len(estimated) == len(scores_by_group)
    for row in estimated:
        scores = scores_by_group[row["sector"], row["month"]]
        n = len(scores)
        assert row["event_rows"] == n
        assert row["p10"] <= row["p50"] <= row["p90"]
        for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            acceptable_scores = [
                score
                for rank, score in enumerate(scores, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
            assert pytest.approx(row[column], abs=1e-9) in acceptable_scores
