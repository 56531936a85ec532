"""Streaming jobs that track news coverage per event.

These jobs keep their state in tables rather than in Spark's session windows, stream-stream joins or grouped state
functions. Those shuffle all rows for a key to one task, and a session window never emits without a watermark. Running
a batch job per trigger allows pre-aggregation before the shuffle and rewrites only the events affected by the batch.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from sectorpulse.functions.dates import parse_time
from sectorpulse.functions.numbers import sum_columns
from sectorpulse.functions.text import normalize_source_name
from sectorpulse.operators.events import sector_facts
from sectorpulse.operators.frames import top_n_per_group, with_column_evaluated_once
from sectorpulse.operators.joins import broadcast_if_small, many_to_many_join
from sectorpulse.schemas import EVENT_ID, Schema
from sectorpulse.scratch import materialize
from sectorpulse.sinks.versioned import VersionedTable
from sectorpulse.streaming.runner import RunningStream, StreamRunner

WAVE: Schema = {
    EVENT_ID: "string",
    "wave_start": "timestamp",
    "wave_end": "timestamp",
    "mentions": "bigint",
}
ALERT: Schema = {
    EVENT_ID: "string",
    "first_mention": "timestamp",
    "breakout_at": "timestamp",
}
EARLY_MENTION: Schema = {
    EVENT_ID: "string",
    "state": "string",
    "sector": "string",
    "added_at": "timestamp",
    "mentioned_at": "timestamp",
    "mentionsourcename": "string",
    "confidence": "int",
}

# Extra mentions ranked per event to allow for repeated sources before a rescan is needed. Affects performance only.
_MENTION_RANK_MARGIN = 100


def sessionize_mentions(
    mentions: DataFrame, runner: StreamRunner, gap: dt.timedelta = dt.timedelta(hours=6)
) -> RunningStream:
    """Group each event's mentions into sessions (waves) separated by more than ``gap`` of inactivity.

    A late-arriving mention may merge two sessions.
    """
    gap_seconds = int(gap.total_seconds())
    sessions_table = runner.table("waves", WAVE, [EVENT_ID])

    def process_batch(batch: DataFrame, label: str) -> None:
        # Mentions in the same gap-sized time bucket share a session, so pre-aggregating leaves few rows per event per day.
        partial_sessions = batch.groupBy(
            EVENT_ID, floor(unix_seconds("seen_at") / gap_seconds)
        ).agg(
            F.min("seen_at").alias("wave_start"),
            F.max("seen_at").alias("wave_end"),
            count("*").alias("mentions"),
        )
        sessions_table.merge(
            _merge_sessions(
                sessions_table.with_stored(partial_sessions.select(*WAVE), costly=True),
                gap_seconds,
            ),
            label,
        )

    return runner.each_batch(
        _get_timestamped_mentions(mentions).select(EVENT_ID, "seen_at"),
        process_batch,
        sessions_table.read,
    )


def detect_breakouts(
    mentions: DataFrame, runner: StreamRunner, min_sources: int = 5
) -> RunningStream:
    """Upsert an alert for each event reported by ``min_sources`` distinct sources, with the time it reached that count.

    State holds only the earliest ``min_sources`` sources per event. An evicted source can affect the result only if an
    earlier mention from it arrives, and that mention adds it back.
    """
    source_mentions = (
        _get_timestamped_mentions(mentions)
        .select(EVENT_ID, normalize_source_name().alias("source"), "seen_at")
        .dropna(subset="source")
    )
    sources_table = runner.table(
        "earliest_sources", dict(source_mentions.dtypes), [EVENT_ID]
    )
    alerts_table = runner.table("alerts", ALERT, [EVENT_ID])

    def process_batch(batch: DataFrame, label: str) -> None:
        earliest_sources = _get_earliest_sources(
            sources_table.with_stored(batch, costly=True), min_sources
        )
        sources_table.merge(earliest_sources, label)
        alerts_table.merge(
            earliest_sources.filter(col("position") == min_sources).withColumnRenamed(
                "seen_at", "breakout_at"
            ),
            label,
        )

    return runner.each_batch(source_mentions, process_batch, alerts_table.read)


def join_early_mentions(
    events: DataFrame,
    mentions: DataFrame,
    runner: StreamRunner,
    join_window: dt.timedelta = dt.timedelta(hours=24),
) -> RunningStream:
    """Join each sector event to its mentions seen less than ``join_window`` after it was added, and append the pairs.

    Either side can arrive first, by any amount of time, so both are buffered in a table partitioned into time buckets
    of ``join_window`` (daily by default). Each pair is written by the batch that completes it, which reads only the
    partitions that could contain the other side.
    """
    window_seconds = int(join_window.total_seconds())
    event_rows = sector_facts(events).select(
        EVENT_ID, "state", "sector", parse_time("dateadded").alias("seen_at")
    )
    mention_rows = _get_timestamped_mentions(mentions).select(
        EVENT_ID, "mentionsourcename", "confidence", "seen_at"
    )
    combined = (
        event_rows.dropna()
        .unionByName(mention_rows, True)
        .withColumn("second", unix_seconds("seen_at"))
        .drop("seen_at")
    )
    buffer_table = runner.table(
        "arrivals", dict(combined.dtypes), ranges=f"floor(second / {window_seconds})"
    )
    pairs_table = runner.table(
        "pairs",
        EARLY_MENTION,
        ranges=f"floor(unix_seconds(added_at) / {window_seconds})",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_rows = buffer_table.merge(batch, label).withColumn("is_new", lit(True))
        buffered_rows = _get_join_candidates(
            buffer_table, label, new_rows, window_seconds
        ).withColumn("is_new", lit(False))
        pairs_table.merge(
            _join_new_pairs(new_rows.unionByName(buffered_rows), window_seconds), label
        )

    return runner.each_batch(combined, process_batch, pairs_table.read)


def _get_timestamped_mentions(mentions: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        mentions, "seen_at", parse_time("mentiontimedate")
    ).dropna(subset=[EVENT_ID, "seen_at"])


def _get_earliest_sources(mentions: DataFrame, n: int) -> DataFrame:
    """Return each event's first ``n`` sources, with their ``position`` and the event's ``first_mention``.

    Sources are first ranked using only an event's earliest mentions. This takes one shuffle, with few rows per task
    even for a hot key. If those mentions hit the limit with too few distinct sources, the event is re-ranked over all
    of its mentions.
    """
    order_cols = ["seen_at", "source"]
    mention_limit = n + _MENTION_RANK_MARGIN
    event_window = Window.partitionBy(EVENT_ID)

    def aggregate_by_source(df: DataFrame) -> DataFrame:
        return df.groupBy(EVENT_ID, "source").agg(
            F.min("seen_at").alias("seen_at"), count("*").alias("mentions")
        )

    def rank_sources(source_stats: DataFrame, *extra_cols: Column) -> DataFrame:
        columns = [
            EVENT_ID,
            *order_cols,
            "position",
            F.min("seen_at").over(event_window).alias("first_mention"),
            *extra_cols,
        ]
        return materialize(
            top_n_per_group(source_stats, [EVENT_ID], order_cols, n).select(columns),
            "earliest-sources",
        )

    earliest_mentions = top_n_per_group(mentions, [EVENT_ID], order_cols, mention_limit)
    needs_rescan = (F.sum("mentions").over(event_window) == mention_limit) & (
        count("*").over(event_window) < n
    )
    ranked_sources = rank_sources(
        aggregate_by_source(earliest_mentions), needs_rescan.alias("undecided")
    )
    resolved_sources = ranked_sources.filter("NOT undecided").drop("undecided")
    rescan_ids = ranked_sources.filter("undecided AND position = 1").select(EVENT_ID)
    if rescan_ids.isEmpty():
        return resolved_sources
    return resolved_sources.union(
        rank_sources(
            aggregate_by_source(mentions).join(
                broadcast_if_small(rescan_ids), EVENT_ID, "left_semi"
            )
        )
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    event_window = Window.partitionBy(EVENT_ID).orderBy("wave_start")
    prev_max_end = F.max("wave_end").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens_wave",
        unix_seconds("wave_start") - unix_seconds(prev_max_end) > gap_seconds,
    )
    return (
        flagged.withColumn("wave", count_if("opens_wave").over(event_window))
        .groupBy(EVENT_ID, "wave")
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            *sum_columns("mentions"),
        )
    )


def _get_join_candidates(
    buffer_table: VersionedTable, label: str, new_rows: DataFrame, window_seconds: int
) -> DataFrame:
    """Return earlier batches' rows that share an event ID with ``new_rows``, from the same and adjacent time buckets."""
    lookup_times = new_rows.selectExpr(
        f"explode(array(second - {window_seconds}, second, second + {window_seconds})) AS second"
    )
    buffered_rows = buffer_table.read_before(label, near=lookup_times)
    if buffered_rows.isEmpty():
        return buffered_rows.limit(0)
    return buffered_rows.join(
        broadcast_if_small(new_rows.select(EVENT_ID).distinct()), EVENT_ID, "left_semi"
    )


def _join_new_pairs(df: DataFrame, window_seconds: int) -> DataFrame:
    """Join the event and mention rows in ``df``, returning the pairs in which at least one side is new.

    This is a range join over time buckets of ``window_seconds``. An event is matched only against mentions in its own
    bucket and the next, and a previously buffered event only against new mentions.
    """
    time_bucket = floor(col("second") / window_seconds)
    events = df.filter(col("sector").isNotNull()).select(
        EVENT_ID,
        "state",
        "sector",
        col("second").alias("added"),
        explode(array(time_bucket, time_bucket + 1)).alias("stretch"),
        expr("explode(if(is_new, array(true, false), array(true))) AS is_new"),
    )
    mentions = (
        df.filter(col("sector").isNull())
        .drop("state", "sector")
        .withColumn("stretch", time_bucket)
    )
    is_within_window = (col("second") - col("added")).between(0, window_seconds - 1)
    return (
        many_to_many_join(events, mentions, EVENT_ID, also_on=["stretch", "is_new"])
        .filter(is_within_window)
        .withColumns(
            {
                "added_at": timestamp_seconds("added"),
                "mentioned_at": timestamp_seconds("second"),
            }
        )
    )
