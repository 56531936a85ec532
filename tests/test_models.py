"""Test the models on held-out data and on small cases with known results."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sectorpulse.definitions import with_shared_ctes
from sectorpulse.models import predictors, queries
from sectorpulse.models.outlook import forecast_volume
from sectorpulse.schemas import SECTORS
from sectorpulse.sources.tables import read_news
from tests.builders import JULY, event, mention, write_dataset
from tests.compare import assert_rows, collect_sorted_column, collect_rows, run_sql


def values(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


def test_sector_classifier_beats_majority_class_baseline(spark, training_data):
    labeled_rows = [
        row
        for row in collect_rows(queries.actor_sector_classifier(spark, training_data))
        if row["known_sector"]
    ]
    labels = values(labeled_rows, "known_sector")
    baseline_accuracy = max(Counter(labels).values()) / len(labels)
    assert (
        np.mean(labels == values(labeled_rows, "predicted_sector"))
        >= baseline_accuracy + 0.2
    )


def test_confidence_imputation_beats_mean_baseline(spark, training_data):
    labeled_rows = collect_rows(
        queries.mention_confidence_imputation(spark, training_data).dropna(
            subset="confidence"
        )
    )
    train_mean_sql = "SELECT avg(confidence) AS mean FROM news_mentions WHERE mentiontimedate < '20200701'"
    actual = values(labeled_rows, "confidence")
    train_mean = run_sql(training_data, train_mean_sql)[0]["mean"]
    assert np.linalg.norm(
        actual - values(labeled_rows, "predicted_confidence")
    ) <= 0.85 * np.linalg.norm(actual - train_mean)


def test_breakout_prediction_meets_minimum_auc(spark, training_data):
    rows = collect_rows(queries.event_breakout_prediction(spark, training_data))
    probabilities = values(rows, "probability")
    is_breakout = values(rows, "widely_reported")
    negatives_ranked_below = np.searchsorted(
        np.sort(probabilities[~is_breakout]), probabilities[is_breakout]
    )
    assert negatives_ranked_below.mean() / np.sum(~is_breakout) >= 0.6


def test_classifies_all_non_training_actors_without_label_leakage(spark, messy_data):
    events_df, _ = read_news(spark, messy_data)
    result_df = predictors.classify_sectors(events_df, JULY)
    assert_rows(
        result_df.drop("predicted_sector", "probability"),
        run_sql(
            messy_data,
            f"""
        SELECT globaleventid, actor1name, actor1type1code AS known_sector FROM news_events
        WHERE actor1name NOT NULL
            AND (known_sector IS NULL OR known_sector IN {SECTORS} AND coalesce(dateadded >= '20200701', true))
    """,
        ),
    )
    assert all(
        row["predicted_sector"] in SECTORS and 0 <= row["probability"] <= 1
        for row in collect_rows(result_df)
    )

    is_holdout_label = (col("dateadded") >= "20200701") & col("actor1type1code").isin(
        *SECTORS
    )
    masked_df = events_df.withColumn(
        "actor1type1code",
        when(is_holdout_label, "ENV").otherwise(col("actor1type1code")),
    )
    assert_rows(
        predictors.classify_sectors(masked_df, JULY).drop("known_sector"),
        collect_rows(result_df.drop("known_sector")),
    )


def test_imputes_confidence_for_all_non_training_mentions_without_label_leakage(
    spark, messy_data
):
    _, mentions_df = read_news(spark, messy_data)
    result_df = predictors.impute_confidence(mentions_df, JULY)
    assert_rows(
        result_df.drop("predicted_confidence"),
        run_sql(
            messy_data,
            """
        SELECT globaleventid, mentionidentifier, mentiontimedate, confidence FROM news_mentions
        WHERE confidence IS NULL OR coalesce(mentiontimedate >= '20200701', true)
    """,
        ),
    )
    assert all(
        0 <= prediction <= 100
        for prediction in collect_sorted_column(result_df, "predicted_confidence")
    )

    masked_df = mentions_df.withColumn(
        "confidence", when(col("mentiontimedate") < "20200701", col("confidence"))
    )
    assert_rows(
        predictors.impute_confidence(masked_df, JULY).drop("confidence"),
        collect_rows(result_df.drop("confidence")),
    )


def test_predicts_breakout_probability_for_all_non_training_events(spark, messy_data):
    result_df = queries.event_breakout_prediction(
        spark, messy_data, dt.date(2019, 2, 1)
    )
    assert_rows(
        result_df.drop("probability"),
        run_sql(
            messy_data,
            with_shared_ctes("""
        SELECT globaleventid, coalesce(mention_count >= 5, false) AS widely_reported
        FROM news_events LEFT JOIN mention_totals USING (globaleventid)
        WHERE globaleventid NOT NULL
        GROUP BY ALL HAVING coalesce(min(dateadded) >= '20190201', true)
    """),
        ),
    )
    assert all(
        0 <= probability <= 1
        for probability in collect_sorted_column(result_df, "probability")
    )


@pytest.mark.parametrize("training_days", [[], ["20200101"]])
def test_predictors_handle_empty_or_single_row_training_set(
    spark, tmp_path, training_days
):
    days = [*training_days, "20200801"]
    data_dir = write_dataset(
        tmp_path,
        news_events=[event(day, day, actor1name="ACME") for day in days],
        news_mentions=[mention(day, f"{day}000000", confidence=0) for day in days],
    )
    assert collect_sorted_column(
        queries.actor_sector_classifier(spark, data_dir), "predicted_sector"
    ) == ["BUS"]
    (confidence,) = collect_sorted_column(
        queries.mention_confidence_imputation(spark, data_dir), "predicted_confidence"
    )
    assert confidence == pytest.approx(0 if training_days else 50)
    (probability,) = collect_sorted_column(
        queries.event_breakout_prediction(spark, data_dir), "probability"
    )
    assert 0 < probability <= 0.5


def test_forecast_beats_naive_last_month_baseline(spark, training_data):
    counts_by_series = defaultdict(Counter)
    for row in run_sql(training_data, with_shared_ctes("SELECT * FROM monthly_counts")):
        counts_by_series[row["state"], row["sector"]][row["month"]] = row["events"]
    cutoff_month = dt.date(2020, 9, 1)
    rows = collect_rows(queries.sector_volume_forecast(spark, training_data))
    assert len(rows) == 3 * sum(
        min(counts) <= cutoff_month for counts in counts_by_series.values()
    )

    monthly_counts = [counts_by_series[row["state"], row["sector"]] for row in rows]
    actual = values(rows, "actual_events")
    assert actual.tolist() == [
        counts[row["month"]] for counts, row in zip(monthly_counts, rows, strict=True)
    ]
    naive_forecast = np.array([counts[cutoff_month] for counts in monthly_counts])
    assert np.linalg.norm(actual - values(rows, "forecast")) < np.linalg.norm(
        actual - naive_forecast
    )


def test_forecast_ignores_future_data_and_predicts_zero_for_inactive_series(spark):
    constant_rows = [
        ("CA", dt.date(2019, month, 1), "BUS", 10) for month in range(1, 13)
    ]
    future_and_inactive_rows = [
        ("CA", dt.date(2020, 1, 1), "BUS", 999),
        ("NY", dt.date(2010, 1, 1), "GOV", 5),
    ]
    totals_df = spark.createDataFrame(
        constant_rows + future_and_inactive_rows,
        "state string, month date, sector string, events bigint",
    )
    inactive_forecast, active_forecast = collect_sorted_column(
        forecast_volume(totals_df, dt.date(2019, 12, 1), horizon=1), "forecast"
    )
    assert inactive_forecast == pytest.approx(0, abs=1e-5)
    assert active_forecast == pytest.approx(10, rel=0.01)


def test_forecast_reflects_seasonal_peak_from_two_years_earlier(spark):
    months = [
        dt.date(year, month, 1) for year in (2018, 2019) for month in range(1, 13)
    ]
    rows = [
        ("CA", month, "BUS", 400 if month == months[0] else 100) for month in months
    ]
    totals_df = spark.createDataFrame(
        rows, "state string, month date, sector string, events bigint"
    )
    january, february = (
        forecast_volume(totals_df, months[-1], horizon=2).sort("month").collect()
    )
    assert january.forecast > 1.5 * february.forecast


def test_every_state_is_assigned_to_nearest_centroid(spark, data):
    counts_by_state = defaultdict(lambda: np.zeros(len(SECTORS)))
    for row in run_sql(
        data,
        with_shared_ctes("""
        SELECT state, sector, count(DISTINCT globaleventid) AS events
        FROM sector_rows JOIN state_menu ON state = state_code GROUP BY ALL HAVING events > 0
    """),
    ):
        counts_by_state[row["state"]][SECTORS.index(row["sector"])] = row["events"]
    rows = collect_rows(queries.state_profile_clusters(spark, data))
    assert {row["state"]: row["events"] for row in rows} == {
        state: counts.sum() for state, counts in counts_by_state.items()
    }

    profiles = np.array([counts_by_state[row["state"]] / row["events"] for row in rows])
    cluster_ids = values(rows, "cluster")
    assert set(cluster_ids) == set(range(min(4, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [
            profiles[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert values(rows, "distance") == pytest.approx(
        distances[np.arange(len(rows)), cluster_ids], abs=1e-9
    )
    assert values(rows, "distance") == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_opportunity_ranking_favors_volume_growth_stability_and_positive_tone(
    spark, tmp_path
):
    events, mentions = [], []
    for state, tone, months in [
        ("CA", "5", [f"2020{month:02d}" for month in range(1, 13)] * 2),
        ("NY", "-5", ["201901"] * 6 + ["202001"] * 2),
        ("TX", "9", ["201901"]),
        ("ZZ", "9", ["202001"] * 50),
    ]:
        for index, month in enumerate(months):
            events += [
                event(f"{state}{index}", f"{month}15", actor1geo_adm1code=f"US{state}")
            ] * 2
            mentions += [
                mention(f"{state}{index}", mentiondoctone=raw_tone)
                for raw_tone in (tone, "unreadable")
            ]
    data_dir = write_dataset(
        tmp_path,
        news_events=events,
        news_mentions=mentions,
        sector_menu=[{"sector_code": "BUS", "sector_label": "Business"}],
        state_menu=[
            {"state_code": code, "state_label": code} for code in ("CA", "NY", "TX")
        ],
    )
    columns = ["position", "state", "level", "growth", "tone", "stability", "score"]
    expected = [
        (1, "CA", 2.0, 2.4, 120 / 34, 1.0, 100.0),
        (2, "NY", 1 / 6, -0.25, -10 / 12, 1 / (1 + 11**0.5), 0.0),
    ]
    ranking_df = queries.business_opportunity_ranking(spark, data_dir).select(columns)
    assert_rows(ranking_df, [dict(zip(columns, row, strict=True)) for row in expected])
