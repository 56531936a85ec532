"""Reconciliation checks for rows that the trend table drops or double-counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from sectorpulse.functions.dates import month_of_time, parse_month, parse_year
from sectorpulse.functions.numbers import percent
from sectorpulse.operators.events import monthly_facts, per_event, sector_rules
from sectorpulse.operators.mentions import event_confidence
from sectorpulse.operators.trends import CELL_KEYS, monthly_totals
from sectorpulse.schemas import EVENT_ID


def compute_filter_funnel(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the event rows dropped by each filter rule and the rows that reach the trend table.

    A row is attributed to the first rule it fails. Every rule appears in the output, even if it drops no rows.
    """
    rules = sector_rules()
    failed_rule = coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
    has_valid_period = (
        parse_year("year").isNotNull() & parse_month("monthyear").isNotNull()
    )
    # Null out the IDs of rejected rows so they pre-aggregate before the shuffle and never match in the join.
    row_counts = (
        events.withColumn("failed_rule", failed_rule)
        .groupBy(
            "failed_rule",
            when(col("failed_rule").isNull(), col(EVENT_ID)).alias(EVENT_ID),
            has_valid_period.alias("dated"),
        )
        .agg(count("*").alias("event_rows"))
    )
    post_join_outcome = (
        when(col("mention_count").isNull(), "no_mention")
        .when(~col("dated"), "bad_period")
        .otherwise("kept")
    )
    classified = row_counts.join(
        event_confidence(mentions), EVENT_ID, "left"
    ).withColumn("outcome", coalesce("failed_rule", post_join_outcome))

    outcomes = [*rules, "no_mention", "bad_period", "kept"]
    count_exprs = (
        f"nvl(sum(event_rows) FILTER (WHERE outcome = '{name}'), 0) AS {name}"
        for name in outcomes
    )
    stage_exprs = (
        f"{index + 1}, '{name}', {name}, {' + '.join(outcomes[index:])}"
        for index, name in enumerate(outcomes)
    )
    return classified.selectExpr(*count_exprs).selectExpr(
        f"stack({len(outcomes)}, {', '.join(stage_exprs)}) AS (stage, outcome, event_rows, rows_reaching)"
    )


def find_unmatched_ids(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return event IDs found only in events or only in mentions, which the trend join silently drops."""
    combined = events.selectExpr(
        EVENT_ID, "true AS is_event", "dateadded AS seen"
    ).unionByName(
        mentions.selectExpr(EVENT_ID, "false AS is_event", "mentiontimedate AS seen")
    )
    id_summary = (
        combined.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID)
        .agg(
            when(bool_and("is_event"), "event_only")
            .when(~bool_or("is_event"), "mention_only")
            .alias("side"),
            count("*").alias("row_count"),
            F.min("seen").alias("first_seen"),
        )
    )
    return id_summary.filter(col("side").isNotNull())


def same_month_loss(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compare backfill counts with those of a monthly load, which only reads mentions from the event's own month."""
    mention_counts = mentions.groupBy(
        EVENT_ID, month_of_time("mentiontimedate").alias("seen_in")
    ).agg(count("*").alias("mentions"))
    event_totals = (
        per_event(monthly_facts(events), CELL_KEYS)
        .join(mention_counts, EVENT_ID)
        .groupBy(EVENT_ID, *CELL_KEYS)
        .agg(
            F.sum("mentions").alias("mentions"),
            expr("sum(if(seen_in = month, mentions, 0)) AS timely"),
        )
    )
    cell_totals = event_totals.groupBy(CELL_KEYS).agg(
        count("*").alias("events_all"),
        count_if(col("timely") > 0).alias("events_same_month"),
        F.sum("mentions").alias("mentions_all"),
        F.sum("timely").alias("mentions_same_month"),
    )
    lost_event_count = col("events_all") - col("events_same_month")
    return cell_totals.withColumn(
        "lost_percent", percent(lost_event_count, col("events_all"))
    )


def compute_duplicate_inflation(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return trend cells containing duplicate events, with their total impact as published and after deduplication."""
    deduplicated_sum = F.sum(try_divide("score_sum", "scored_rows")).alias(
        "score_sum_once"
    )
    inflated = monthly_totals(events, mentions, deduplicated_sum).filter(
        col("event_rows") > col("events")
    )
    return inflated.select(
        *CELL_KEYS, "event_rows", "events", "score_sum", "score_sum_once"
    )
