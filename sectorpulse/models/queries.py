"""Query entry points that run each model against a dataset."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.models import names, networks, outlook, peers, predictors
from sectorpulse.operators.trends import monthly_totals
from sectorpulse.reports.rankings import get_top_actors
from sectorpulse.sources.tables import read_menus, read_news, read_table

TRAINING_CUTOFF = dt.date(2020, 7, 1)


def actor_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank organisations by their influence in the directed graph of actor interactions."""
    return networks.rank_actors_by_influence(
        read_table(spark, data_dir, "news_events"), iterations
    )


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into stories based on their co-occurrence in articles."""
    return networks.cluster_stories(read_table(spark, data_dir, "news_mentions"))


def sector_story_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stories per cell to distinguish broad activity from a single heavily reported story."""
    return networks.count_stories_per_cell(*read_news(spark, data_dir))


def actor_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organisation's spelling variants to a canonical name."""
    return names.resolve_names(read_table(spark, data_dir, "news_events"))


def top_resolved_actors(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most active organisations per state and sector, grouped by canonical name."""
    events = read_table(spark, data_dir, "news_events")
    return get_top_actors(events, count, canonical_names=names.resolve_names(events))


def sector_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known: dt.date = dt.date(2020, 9, 1),
    horizon: int = 3,
) -> DataFrame:
    """Forecast the event count per state and sector for the next ``horizon`` months."""
    return outlook.forecast_volume(
        monthly_totals(*read_news(spark, data_dir)), last_known, horizon
    )


def business_opportunity_ranking(
    spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2020, 12, 1)
) -> DataFrame:
    """Rank sectors and states for a new business by the level, growth, tone and stability of their trends."""
    return outlook.rank_opportunities(
        *read_news(spark, data_dir), *read_menus(spark, data_dir), last_month
    )


def state_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster states by their sector distribution."""
    events = read_table(spark, data_dir, "news_events")
    state_menu = read_table(spark, data_dir, "state_menu")
    return peers.cluster_states(events, state_menu, clusters)


def actor_sector_classifier(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the sector of events whose actor has no type."""
    return predictors.classify_sectors(
        read_table(spark, data_dir, "news_events"), cutoff
    )


def mention_confidence_imputation(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing mention confidence, and predict it for post-cutoff mentions to validate the estimates."""
    return predictors.impute_confidence(
        read_table(spark, data_dir, "news_mentions"), cutoff
    )


def event_breakout_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict from an event's own fields whether it will be widely reported."""
    return predictors.predict_breakouts(*read_news(spark, data_dir), cutoff)
