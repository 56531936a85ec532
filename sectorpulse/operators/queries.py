"""Query entry points that run each step, from typed events and mentions to the trend table, against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.operators import events, mentions, trends
from sectorpulse.sources.tables import read_news, read_table


def sector_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to US events in the ten sectors, adding their state and a score from 0 to 100."""
    return events.sector_events(read_table(spark, data_dir, "news_events")).select(
        *events.SECTOR_EVENT_COLUMNS
    )


def event_mean_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event's mentions and average their confidence."""
    return mentions.event_confidence(read_table(spark, data_dir, "news_mentions"))


def mention_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and recrawled mentions to one per event and article."""
    return mentions.deduplicate(read_table(spark, data_dir, "news_mentions"))


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector events that have mentions, with their score and mean mention confidence."""
    return trends.scored_events(*read_news(spark, data_dir))


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend table by state, month and sector."""
    return trends.sector_trends(*read_news(spark, data_dir))


def deduplicated_sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend table from the latest version of each event and one mention per event and article."""
    all_events, all_mentions = read_news(spark, data_dir)
    latest_events = events.get_latest_values(all_events, trends.TREND_INPUT_COLUMNS)
    return trends.sector_trends(latest_events, mentions.deduplicate(all_mentions))


def approx_sector_trends(
    spark: SparkSession, data_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Compute the trend table with approximate distinct event counts."""
    return trends.estimated_trends(*read_news(spark, data_dir), relative_error)
