"""Filter, score, aggregate and deduplicate events."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring, try_divide, year

from sectorpulse.functions.dates import parse_month
from sectorpulse.functions.numbers import sum_columns
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.schemas import EVENT_ID, SECTORS
from sectorpulse.scratch import materialize

# Bounds of the Goldstein scale, which the feed uses to rate an action's impact.
MIN_IMPACT, MAX_IMPACT = -10, 10

SECTOR_EVENT_COLUMNS = (
    EVENT_ID,
    "sqldate",
    "monthyear",
    "year",
    "actor1code",
    "actor1type1code",
    "actor1geo_countrycode",
    "actor1geo_adm1code",
    "state",
    "goldsteinscale",
    "goldsteinscale_norm",
)


def extract_state(actor: str) -> Column:
    """Extract the state of ``actor1`` or ``actor2`` from its region code (two-letter country + two-letter state)."""
    return substring(f"{actor}geo_adm1code", 3, 2)


def sector_rules() -> dict[str, Column]:
    """Return the predicates a sector event must satisfy, keyed by rejection reason."""
    return {
        "not_us": col("actor1geo_countrycode") == "US",
        "no_actor": col("actor1code") != "null",
        "other_sector": col("actor1type1code").isin(*SECTORS),
        "no_state": extract_state("actor1") != "",
    }


def sector_events(events: DataFrame) -> DataFrame:
    """Filter to events with a US sector actor, adding ``state`` and the impact normalised to 0-100."""
    normalized_impact = (
        (col("goldsteinscale") - MIN_IMPACT) * 100 / (MAX_IMPACT - MIN_IMPACT)
    )
    filtered = events.filter(reduce(and_, sector_rules().values()))
    return filtered.withColumns(
        {"state": extract_state("actor1"), "goldsteinscale_norm": normalized_impact}
    )


def sector_facts(events: DataFrame) -> DataFrame:
    """Return sector events with the reporting column names ``state``, ``sector`` and ``score``."""
    return sector_events(events).withColumnsRenamed(
        {"actor1type1code": "sector", "goldsteinscale_norm": "score"}
    )


def monthly_facts(events: DataFrame) -> DataFrame:
    """Return sector facts that have a valid month, with derived ``month`` (its first day) and ``year`` columns."""
    facts = sector_facts(events).withColumn("month", parse_month("monthyear"))
    return facts.filter(col("month").isNotNull()).withColumn("year", year("month"))


def per_event(facts: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per event id and ``keys``, dropping rows with a null id.

    This runs before any join, so duplicate ids are combined map-side before the shuffle and a downstream distinct
    event count becomes a plain row count.
    """
    return (
        facts.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID, *keys)
        .agg(
            count("*").alias("event_rows"),
            count("score").alias("scored_rows"),
            F.sum("score").alias("score_sum"),
            *extra_aggs,
        )
    )


def event_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum the metrics from :func:`per_event`."""
    return sum_columns("event_rows", "scored_rows", "score_sum")


def aggregate_by_group(
    event_totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`per_event` output by ``keys``: distinct ``events``, summed metrics and ``mean_score``."""
    totals = event_totals.groupBy(*keys).agg(
        count("*").alias("events"), *event_total_aggs(), *extra_aggs
    )
    return totals.withColumn("mean_score", try_divide("score_sum", "scored_rows"))


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest version of each event by ``dateadded``.

    Ties are broken by the greater value in the first column that differs, so the result is deterministic regardless
    of row order or batching.
    """
    version = struct(
        "dateadded",
        *(name for name in events.columns if name not in (EVENT_ID, "dateadded")),
    )
    latest = (
        events.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID)
        .agg(F.max(version).alias("version"))
    )
    return latest.select(EVENT_ID, "version.*").select(events.columns)


def get_latest_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the id and ``columns`` of :func:`get_latest_versions` without shuffling full rows.

    The tie-break runs only for events whose latest rows differ in ``columns``, and compares only the fields up to
    the last of those columns in schema order.
    """
    values = struct(*columns)
    versions = (
        events.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID, "dateadded")
        .agg(
            F.max(values).alias("values"),
            (F.min(values) != F.max(values)).alias("tied"),
        )
    )
    max_versions = versions.groupBy(EVENT_ID).agg(
        F.max(struct("dateadded", "tied", "values")).alias("issue")
    )
    latest = materialize(
        max_versions.select(EVENT_ID, "issue.tied", "issue.values.*"), "latest-values"
    )
    tiebreak_columns = dict.fromkeys(
        [
            EVENT_ID,
            *events.columns[: max(map(events.columns.index, columns)) + 1],
            "dateadded",
        ]
    )
    tied = events.select(*tiebreak_columns).join(
        broadcast_if_small(latest.filter("tied").select(EVENT_ID)), EVENT_ID, "semi"
    )
    return (
        latest.filter("NOT tied")
        .drop("tied")
        .union(get_latest_versions(tied).select(EVENT_ID, *columns))
    )
