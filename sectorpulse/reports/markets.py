"""Market structure by state and sector: actor turnover, concentration and interstate flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from sectorpulse.functions.dates import month_number
from sectorpulse.functions.numbers import percent
from sectorpulse.functions.text import normalize_actor_name
from sectorpulse.operators.events import (
    monthly_facts,
    per_event,
    aggregate_by_group,
    sector_facts,
    extract_state,
)
from sectorpulse.operators.series import SERIES_KEYS
from sectorpulse.schemas import EVENT_ID


def compute_actor_turnover(events: DataFrame) -> DataFrame:
    """Count actors per series and month that are new, continuing from the previous month or returning after a gap.

    The window input is deduplicated to one row per series, actor and month, regardless of the actor's event count.
    """
    actor_months = (
        _get_facts_with_actor(events).select(*SERIES_KEYS, "actor", "month").distinct()
    )
    prev_active_month = lag(month_number("month")).over(
        Window.partitionBy(*SERIES_KEYS, "actor").orderBy("month")
    )
    months_since = col("months_since")
    return (
        actor_months.withColumn(
            "months_since", month_number("month") - prev_active_month
        )
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            count("*").alias("actors"),
            count_if(months_since.isNull()).alias("new_actors"),
            count_if(months_since == 1).alias("continuing_actors"),
            count_if(months_since > 1).alias("returning_actors"),
        )
    )


def compute_actor_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated events are among actors for each state, sector and year.

    ``effective_actors`` is the inverse Herfindahl index: the number of equally active actors that would give the same
    concentration. An event reissued with a different actor counts toward both actors.
    """
    market_keys = [*SERIES_KEYS, "year"]
    actor_keys = [*market_keys, "actor"]
    total_events = F.sum("events")
    return (
        aggregate_by_group(
            per_event(_get_facts_with_actor(events), actor_keys), actor_keys
        )
        .groupBy(market_keys)
        .agg(
            count("*").alias("actors"),
            total_events.alias("events"),
            percent(F.max("events"), total_events).alias("leader_percent"),
            (F.pow(total_events, 2) / F.sum(F.pow("events", 2))).alias(
                "effective_actors"
            ),
        )
    )


def compute_interstate_flows(events: DataFrame) -> DataFrame:
    """Compute the count and mean score of interstate events by state, sector and partner state."""
    keys = [*SERIES_KEYS, "partner_state"]
    domestic = sector_facts(events).filter(col("actor2geo_countrycode") == "US")
    interstate = domestic.withColumn("partner_state", extract_state("actor2")).filter(
        "partner_state NOT IN ('', state)"
    )
    return aggregate_by_group(per_event(interstate, keys), keys).select(
        *keys, "events", "mean_score"
    )


def _get_facts_with_actor(events: DataFrame) -> DataFrame:
    with_actor = monthly_facts(events).withColumn(
        "actor", normalize_actor_name("actor1name")
    )
    return with_actor.filter(col(EVENT_ID).isNotNull() & col("actor").isNotNull())
