"""Top-N rankings of sectors, states, events and actors. Tie-breakers make every ranking deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sectorpulse.functions.text import normalize_actor_name
from sectorpulse.operators.events import (
    monthly_facts,
    per_event,
    aggregate_by_group,
    sector_facts,
)
from sectorpulse.operators.frames import top_n_per_group
from sectorpulse.operators.joins import salted_join
from sectorpulse.operators.mentions import join_event_confidence
from sectorpulse.operators.series import SERIES_KEYS
from sectorpulse.operators.trends import CELL_KEYS, yearly_totals
from sectorpulse.schemas import EVENT_ID


def get_top_sectors(
    events: DataFrame, mentions: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top sectors by total impact for each state and year."""
    scored = yearly_totals(events, mentions).filter(col("score_sum").isNotNull())
    top = top_n_per_group(
        scored, ["state", "year"], [_rounded_desc("score_sum"), "sector"], count
    )
    return top.select("state", "year", "position", "sector", "events", "score_sum")


def get_top_states(
    events: DataFrame,
    mentions: DataFrame,
    state_menu: DataFrame,
    count: int = 5,
    min_events: int = 3,
) -> DataFrame:
    """Return the top menu states by mean impact per sector and year, among those with at least ``min_events`` events."""
    state_labels = state_menu.withColumnRenamed("state_code", "state")
    totals = yearly_totals(events, mentions).join(state_labels, "state")
    candidates = totals.filter(
        (col("events") >= min_events) & col("mean_score").isNotNull()
    )
    top = top_n_per_group(
        candidates,
        ["sector", "year"],
        [_rounded_desc("mean_score"), desc("events"), "state"],
        count,
    )
    return top.select(
        "sector", "year", "position", "state", "state_label", "events", "mean_score"
    )


def get_top_events(events: DataFrame, mentions: DataFrame, count: int = 3) -> DataFrame:
    """Return the most mentioned events per state, sector and month, each with a source article URL."""
    event_totals = join_event_confidence(
        per_event(
            monthly_facts(events), CELL_KEYS, F.min("sourceurl").alias("sourceurl")
        ),
        mentions,
    )
    top = top_n_per_group(
        event_totals, CELL_KEYS, [desc("mention_count"), EVENT_ID], count
    )
    return top.select(
        *CELL_KEYS,
        "position",
        EVENT_ID,
        col("mention_count").alias("mentions"),
        "sourceurl"
    )


def get_top_actors(
    events: DataFrame, count: int = 10, canonical_names: DataFrame | None = None
) -> DataFrame:
    """Return the top actors by event count for each state and sector, matching names case-insensitively.

    Pass ``canonical_names``, the output of ``models.names.resolve_names``, to also merge spelling variants.
    """
    facts = (
        sector_facts(events)
        .selectExpr(EVENT_ID, *SERIES_KEYS, "score", "actor1name AS name")
        .dropna(subset="name")
    )
    if canonical_names is not None:
        name_lookup = canonical_names.select("name", "canonical_name")
        facts = salted_join(facts, name_lookup, "name").withColumn(
            "name", col("canonical_name")
        )
    with_actor = facts.withColumn("actor", normalize_actor_name("name")).filter(
        col("actor").isNotNull()
    )
    keys = [*SERIES_KEYS, "actor"]
    top = top_n_per_group(
        aggregate_by_group(per_event(with_actor, keys), keys),
        SERIES_KEYS,
        [desc("events"), "actor"],
        count,
    )
    return top.select(*SERIES_KEYS, "position", "actor", "events", "mean_score")


def _rounded_desc(metric_col: str) -> Column:
    # Floating-point sums vary slightly with summation order, so round them to keep rankings deterministic.
    return F.round(metric_col, 6).desc()
