"""Aggregate and deduplicate event mentions.

Mentions are the largest table and are heavily skewed: one event can account for a third of the rows. Everything here
uses partial aggregation, so a task shuffles one row per grouping key regardless of how many mentions it reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, min_by, struct

from sectorpulse.schemas import EVENT_ID


def event_confidence(mentions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``mention_count`` and ``avg_confidence`` per event id. The average is null if all confidences are."""
    return mentions.groupBy(EVENT_ID).agg(
        count("*").alias("mention_count"),
        avg("confidence").alias("avg_confidence"),
        *extra_aggs
    )


def join_event_confidence(event_totals: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join the metrics from :func:`event_confidence` to events, dropping events with no mentions.

    ``event_totals`` must already be aggregated by event, so that neither side of the join has a hot key.
    """
    return event_totals.join(event_confidence(mentions), EVENT_ID)


def filter_article_mentions(mentions: DataFrame) -> DataFrame:
    """Filter to mentions that have both an event id and an article identifier."""
    return mentions.filter(col(EVENT_ID).isNotNull() & (col("mentionidentifier") != ""))


def deduplicate(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions by event and article, recording the original row count in ``copies``.

    Keeps the mention with the highest confidence, breaking ties by earliest time, then source name. Nulls sort last.
    """
    sort_columns = (
        -col("confidence"),
        col("mentiontimedate"),
        col("mentionsourcename"),
    )
    sort_key = struct(
        *(field for column in sort_columns for field in (column.isNull(), column))
    )
    values = struct("confidence", "mentiontimedate", "mentionsourcename")
    return (
        filter_article_mentions(mentions)
        .groupBy(EVENT_ID, "mentionidentifier")
        .agg(min_by(values, sort_key).alias("kept"), count("*").alias("copies"))
        .select(EVENT_ID, "mentionidentifier", "kept.*", "copies")
    )
