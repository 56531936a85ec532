"""Media coverage metrics by sector.

Mentions are always aggregated per event before being joined to events, to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from sectorpulse.functions.dates import month_of_time, parse_time
from sectorpulse.functions.numbers import (
    snap_to_zero,
    parse_number,
    percent,
    sum_columns,
)
from sectorpulse.functions.text import normalize_source_name
from sectorpulse.operators.events import monthly_facts, per_event, sector_facts
from sectorpulse.operators.frames import top_n_per_group, with_column_evaluated_once
from sectorpulse.operators.joins import HotKeys, salted_join
from sectorpulse.operators.series import SERIES_KEYS
from sectorpulse.operators.trends import CELL_KEYS
from sectorpulse.schemas import EVENT_ID
from sectorpulse.scratch import materialize

_HOUR, _DAY = 3600, 86400

# Exclusive upper bound of each lag bucket, in seconds.
LAG_BUCKETS = {
    "negative": 0,
    "hour": _HOUR,
    "day": _DAY,
    "week": 7 * _DAY,
    "month": 30 * _DAY,
}


def compute_weighted_impact(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute each trend cell's mean impact, weighting events by the total confidence of their mentions.

    Equivalent to joining every event row to each of its mentions, but computed by multiplying per-event totals.
    """
    mention_totals = mentions.groupBy(EVENT_ID).agg(
        F.count("*").alias("mentions"), F.sum("confidence").alias("confidence")
    )
    weight = F.sum(col("scored_rows") * col("confidence"))
    return (
        per_event(monthly_facts(events), CELL_KEYS)
        .join(mention_totals, EVENT_ID)
        .groupBy(CELL_KEYS)
        .agg(
            F.sum(col("event_rows") * col("mentions")).alias("pairs"),
            zeroifnull(weight).alias("weight"),
            try_divide(F.sum(col("score_sum") * col("confidence")), weight).alias(
                "weighted_impact"
            ),
        )
    )


def get_top_sources(
    events: DataFrame, mentions: DataFrame, count: int = 20
) -> DataFrame:
    """Return each sector's top sources by mention count, with their share of the sector's mentions."""
    mention_counts = (
        _get_mentions_with_source(mentions)
        .groupBy(EVENT_ID, "source")
        .agg(F.count("*").alias("mentions"))
    )
    # The number of sources per event is unbounded, so this join can still have hot keys.
    joined = salted_join(
        mention_counts,
        _get_distinct_event_groups(events, ["sector"]),
        EVENT_ID,
        hot=HotKeys.of_rows(mentions, EVENT_ID),
    )
    source_counts = materialize(
        joined.groupBy("sector", "source").agg(
            *sum_columns("mentions"), F.count("*").alias("events")
        ),
        "sector-sources",
    )
    # Safe to broadcast: at most one row per sector. A window would shuffle all of a sector's sources into one task.
    sector_totals = source_counts.groupBy("sector").agg(
        F.sum("mentions").alias("total")
    )
    top = top_n_per_group(
        source_counts, ["sector"], [desc("mentions"), "source"], count
    ).join(broadcast(sector_totals), "sector")
    share = percent(col("mentions"), col("total"))
    return top.select(
        "sector",
        "position",
        "source",
        "mentions",
        "events",
        share.alias("share_percent"),
    )


def find_dominant_sources(mentions: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return sources that account for at least ``min_percent`` of a month's mentions and could bias its trends.

    Exact counts need one partial aggregation, so they cost no more than a heavy-hitter sketch.
    """
    with_month = _get_mentions_with_source(mentions).withColumn(
        "month", month_of_time("mentiontimedate")
    )
    source_counts = materialize(
        with_month.groupBy("month", "source").agg(F.count("*").alias("mentions")),
        "month-sources",
    )
    # Safe to broadcast: at most one row per calendar month. The join also drops mentions without a valid timestamp.
    month_totals = source_counts.groupBy("month").agg(
        F.sum("mentions").alias("month_mentions")
    )
    joined = source_counts.join(broadcast(month_totals), "month")
    return joined.filter(col("mentions") * 100 >= col("month_mentions") * min_percent)


def profile_mention_lag(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute each sector's event-to-mention lag distribution, which shows how long a month's trends keep changing."""
    lag = unix_seconds(parse_time("mentiontimedate")) - unix_seconds(
        parse_time("eventtimedate")
    )
    bucketed = mentions.withColumn("lag", lag).withColumn(
        "lag_band", _lag_bucket(col("lag"))
    )
    mention_counts = bucketed.groupBy(EVENT_ID, "lag_band").agg(
        F.count("*").alias("mentions")
    )
    bucket_counts = (
        mention_counts.join(_get_distinct_event_groups(events, ["sector"]), EVENT_ID)
        .groupBy("sector", "lag_band")
        .agg(*sum_columns("mentions"))
    )
    sector_total = F.sum("mentions").over(Window.partitionBy("sector"))
    return bucket_counts.withColumn(
        "share_percent", percent(col("mentions"), sector_total)
    )


def compute_media_tone(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Aggregate article tone by state, sector and mention month."""
    with_month = with_column_evaluated_once(
        mentions, "month", month_of_time("mentiontimedate")
    ).filter(col("month").isNotNull())
    tone_totals = (
        with_month.withColumn("tone", parse_number("mentiondoctone"))
        .groupBy(EVENT_ID, "month")
        .agg(
            F.count("*").alias("mentions"),
            F.count("tone").alias("toned"),
            count_if(col("tone") < 0).alias("negative"),
            F.sum("tone").alias("tone_sum"),
        )
    )
    return (
        tone_totals.join(_get_distinct_event_groups(events, SERIES_KEYS), EVENT_ID)
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            *sum_columns("mentions", "toned", "negative"),
            snap_to_zero(try_divide(F.sum("tone_sum"), F.sum("toned"))).alias(
                "mean_tone"
            ),
        )
    )


def estimate_sector_reach(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Estimate distinct articles per sector by state and year, by each alone, and overall. Null keys mark subtotals.

    Articles are aggregated into one HyperLogLog sketch per event. Sketches merge without double-counting, so article
    identifiers are never shuffled and the subtotals need no extra scan. The standard error is about 1.6%.
    """
    keys = ["sector", "state", "year"]
    article_hash = when(col("mentionidentifier") != "", xxhash64("mentionidentifier"))
    event_sketches = mentions.groupBy(EVENT_ID).agg(
        hll_sketch_agg(article_hash).alias("sketch")
    )
    group_sketches = (
        per_event(monthly_facts(events), keys)
        .join(event_sketches, EVENT_ID)
        .groupBy(keys)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    grouping_sets = [keys, ["sector", "state"], ["sector", "year"], ["sector"]]
    return group_sketches.groupingSets(grouping_sets, *keys).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("articles")
    )


def _get_mentions_with_source(mentions: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        mentions, "source", normalize_source_name()
    ).filter(col("source").isNotNull())


def _get_distinct_event_groups(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of event ID and ``keys`` across all deliveries of sector events."""
    return sector_facts(events).select(EVENT_ID, *keys).distinct()


def _lag_bucket(lag: Column) -> Column:
    bucket = when(lag.isNull(), "unknown")
    for name, upper_bound in LAG_BUCKETS.items():
        bucket = bucket.when(lag < upper_bound, name)
    return bucket.otherwise("later")
