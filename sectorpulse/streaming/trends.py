"""Streaming aggregations for sector trends and their underlying metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from sectorpulse.functions.dates import parse_time
from sectorpulse.operators.frames import with_column_evaluated_once
from sectorpulse.operators.mentions import event_confidence
from sectorpulse.operators.trends import as_trend_rows, trend_facts
from sectorpulse.plans.incremental import IncrementalTrends
from sectorpulse.schemas import EVENT_ID, TREND_CELL
from sectorpulse.sinks.trend_table import (
    TrendTable,
    in_months,
    get_distinct_months,
    upsert_cells,
)
from sectorpulse.streaming.runner import RunningStream, StreamRunner


def start_trends_stream(
    events: DataFrame,
    mentions: DataFrame,
    runner: StreamRunner,
    serving_table: TrendTable | None = None,
) -> RunningStream:
    """Maintain the trend table incrementally. After each micro-batch it matches a full recompute of the input so far.

    If ``serving_table`` is given, changed cells are also upserted into it, however old. Its other cells are preserved.
    """
    trends = IncrementalTrends(runner.spark, runner.folder, TREND_CELL)

    def read_trends() -> DataFrame:
        return as_trend_rows(trends.read())

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        changed_cells = trends.apply(batch_df, batch_label)
        if serving_table is not None and (months := get_distinct_months(changed_cells)):
            serving_table.publish(
                upsert_cells(read_trends(), serving_table.read()).filter(
                    in_months(months)
                ),
                months,
            )

    return runner.each_batch(
        trends.arrivals(trend_facts(events), mentions), process_batch, read_trends
    )


def start_confidence_stream(mentions: DataFrame, runner: StreamRunner) -> RunningStream:
    """Maintain each event's mention count, mean confidence and latest mention timestamp."""
    last_mention = F.max(parse_time("mentiontimedate")).alias("last_mention")
    return runner.upsert(
        event_confidence(mentions.filter(col(EVENT_ID).isNotNull()), last_mention),
        [EVENT_ID],
    )


def start_volume_stream(mentions: DataFrame, runner: StreamRunner) -> RunningStream:
    """Maintain mention counts and mean confidence over one-hour windows that slide every 15 minutes."""
    timestamped_df = with_column_evaluated_once(
        mentions, "seen_at", parse_time("mentiontimedate")
    )
    windowed_df = timestamped_df.groupBy(window("seen_at", "1 hour", "15 minutes")).agg(
        count("*").alias("mentions"),
        count("mentiondoctranslationinfo").alias("translated"),
        avg("confidence").alias("avg_confidence"),
    )
    volume_df = windowed_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "mentions",
        "translated",
        "avg_confidence",
    )
    return runner.upsert(volume_df, ["window_start"])
