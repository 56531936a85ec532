"""Streaming queries that process all available data in a dataset and then stop.

Each stream stores its checkpoint and tables under ``folder``. Rerunning with the same folder processes only the files
added since the last run. The default is a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date

from sectorpulse.plans.loading import summarize_partitions
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.schemas import EVENT_ID
from sectorpulse.scratch import resolve_work_folder
from sectorpulse.sinks.store import BY_DAY
from sectorpulse.sources.raw_feed import RECENT, filter_by_folder
from sectorpulse.sources.records import EVENTS, MENTIONS, FileKind
from sectorpulse.sources.tables import stream_table
from sectorpulse.streaming import coverage, feed, trends
from sectorpulse.streaming.runner import RunningStream, StreamRunner, await_all


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract each archive into the landing zone as it arrives."""
    warehouse = Warehouse(spark, resolve_work_folder(spark, folder))
    archives = stream_table(spark, data_dir, "feed_archives")
    return (
        feed.land_archive_stream(
            archives, warehouse, StreamRunner.within(warehouse, "landing")
        )
        .result()
        .drop("content_md5")
    )


def stream_store_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally load landed event and mention files into the stores, and summarize each daily partition."""
    warehouse = Warehouse(
        spark, resolve_work_folder(spark, folder), mentions_by_minute=False
    )

    def start_load(kind: FileKind, table_name: str) -> RunningStream:
        lines = filter_by_folder(stream_table(spark, data_dir, table_name), RECENT)
        return feed.load(
            lines, kind, warehouse, StreamRunner.within(warehouse, kind.folder)
        )

    def summarize_by_day(kind: FileKind) -> DataFrame:
        return summarize_partitions(warehouse.store(kind)).select(
            lit(kind.folder).alias("kind"),
            make_date(*BY_DAY).alias("day"),
            "row_count",
            "events",
        )

    await_all(
        [start_load(EVENTS, "event_lines"), start_load(MENTIONS, "mention_lines")]
    )
    return summarize_by_day(EVENTS).unionByName(summarize_by_day(MENTIONS))


def stream_event_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, since the feed repeats and reissues rows."""
    events = _stream_events(spark, data_dir).select(
        EVENT_ID,
        "sqldate",
        "actor1type1code",
        "actor1geo_adm1code",
        "goldsteinscale",
        "dateadded",
    )
    return feed.deduplicate_events(
        events, _create_runner(spark, folder, "first_deliveries")
    ).result()


def stream_event_confidence(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each event's running mention count and mean confidence."""
    return trends.start_confidence_stream(
        _stream_mentions(spark, data_dir), _create_runner(spark, folder, "confidence")
    ).result()


def stream_sector_trends(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the trend table with each micro-batch of events and mentions."""
    events = _stream_events(spark, data_dir)
    mentions = _stream_mentions(spark, data_dir)
    warehouse = Warehouse(spark, resolve_work_folder(spark, folder))
    table = warehouse.own_trend_table()
    await_all(
        [
            trends.start_trends_stream(
                events, mentions, StreamRunner.within(warehouse, "trends"), table
            )
        ]
    )
    return table.read()


def stream_mention_volume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate mention volume and confidence over one-hour windows that slide every 15 minutes."""
    return trends.start_volume_stream(
        _stream_mentions(spark, data_dir), _create_runner(spark, folder, "volume")
    ).result()


def stream_first_day_mentions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the mentions from a sector event's first 24 hours with the event's state and sector."""
    events = _stream_events(spark, data_dir)
    mentions = _stream_mentions(spark, data_dir)
    return coverage.join_early_mentions(
        events, mentions, _create_runner(spark, folder, "early_mentions")
    ).result()


def stream_coverage_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each event's mentions into sessions separated by inactivity gaps."""
    return coverage.sessionize_mentions(
        _stream_mentions(spark, data_dir), _create_runner(spark, folder, "waves")
    ).result()


def stream_breakout_alerts(
    spark: SparkSession, data_dir: str, sources: int = 5, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each event reported by at least ``sources`` distinct sources."""
    runner = _create_runner(spark, folder, f"alerts_at_{sources}")
    return coverage.detect_breakouts(
        _stream_mentions(spark, data_dir), runner, sources
    ).result()


def _create_runner(spark: SparkSession, folder: str | None, name: str) -> StreamRunner:
    return StreamRunner.within(
        Warehouse(spark, resolve_work_folder(spark, folder)), name
    )


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "news_events")


def _stream_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "news_mentions")
