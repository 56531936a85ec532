"""Entry points that run each data quality check on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.quality import feed, fields, reconciliation
from sectorpulse.sources.raw_feed import LineTables
from sectorpulse.sources.tables import read_downloads, read_news, read_table


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate downloads against the manifest's sizes and checksums to find archives that must be refetched."""
    return feed.audit_archives(*read_downloads(spark, data_dir))


def archive_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between archive publication and download, by day."""
    return feed.compute_fetch_delays(read_table(spark, data_dir, "feed_archives"))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which the feed published no event file or no mention file."""
    return feed.find_publication_gaps(read_table(spark, data_dir, "feed_manifest"))


def history_union_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly volume and overlap of the historical and recent files."""
    return feed.compute_history_overlap(LineTables.read(spark, data_dir))


def event_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events with invalid or inconsistent dates."""
    return fields.find_date_problems(read_table(spark, data_dir, "news_events"))


def event_reissue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events whose score, sector, location or month changed between deliveries."""
    return fields.find_reissue_changes(read_table(spark, data_dir, "news_events"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the event and mention tables."""
    events, mentions = read_news(spark, data_dir)
    return fields.profile_columns(events, "news_events").unionByName(
        fields.profile_columns(mentions, "news_mentions")
    )


def event_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event rows dropped by each filter rule when building the trend table."""
    return reconciliation.compute_filter_funnel(*read_news(spark, data_dir))


def unmatched_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event IDs that appear only in events or only in mentions."""
    return reconciliation.find_unmatched_ids(*read_news(spark, data_dir))


def same_month_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the events and mentions that monthly loads miss compared with the backfill."""
    return reconciliation.same_month_loss(*read_news(spark, data_dir))


def duplicate_event_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trend cells whose sums are inflated by duplicate or reissued events."""
    return reconciliation.compute_duplicate_inflation(*read_news(spark, data_dir))
