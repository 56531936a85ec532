"""Additional trend summaries: subtotals, sector pivots, and breakdowns by partner and location."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    percentile_approx,
)

from sectorpulse.functions.numbers import parse_number
from sectorpulse.operators.events import (
    monthly_facts,
    per_event,
    aggregate_by_group,
    event_total_aggs,
    sector_facts,
)
from sectorpulse.operators.frames import expand_grouping_sets
from sectorpulse.operators.mentions import join_event_confidence
from sectorpulse.operators.trends import yearly_totals
from sectorpulse.schemas import EVENT_ID, SECTORS

# Values of quadclass: verbal and material cooperation, verbal and material conflict.
COOPERATIVE, HOSTILE = ("1", "2"), ("3", "4")


def compute_subtotals(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute a cube of totals over state, sector and year. Null keys mark subtotals.

    A reissued event can belong to two groups, so event counts are not additive and each subtotal deduplicates its own.
    """
    keys = ["state", "sector", "year"]
    grouping_sets = [
        grouping_set
        for size in range(len(keys), -1, -1)
        for grouping_set in combinations(keys, size)
    ]
    event_totals = join_event_confidence(
        per_event(monthly_facts(events), keys), mentions
    )
    event_group_totals = (
        expand_grouping_sets(event_totals, grouping_sets)
        .groupBy(EVENT_ID, *keys)
        .agg(*event_total_aggs())
    )
    return aggregate_by_group(event_group_totals, keys).select(
        *keys, "events", "event_rows", "score_sum", "mean_score"
    )


def sector_pivot(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per state and month, with its distinct event count and a total impact column per sector."""
    keys = ["state", "month"]
    sector_aggs = [
        expr(f"sum(score) FILTER (WHERE sector = '{code}') AS {code.lower()}")
        for code in SECTORS
    ]
    event_totals = join_event_confidence(
        per_event(monthly_facts(events), keys, *sector_aggs), mentions
    )
    return event_totals.groupBy(keys).agg(
        count("*").alias("events"),
        *(F.sum(code.lower()).alias(code.lower()) for code in SECTORS),
    )


def compute_location_quotients(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Divide each sector's yearly share of a state's events by its national share. Above 1 means overrepresented."""

    def yearly_total_by(*keys: str):
        return F.sum("events").over(Window.partitionBy("year", *keys))

    shares = yearly_totals(events, mentions).select(
        "state",
        "year",
        "sector",
        "events",
        (col("events") / yearly_total_by("state")).alias("state_share"),
        (yearly_total_by("sector") / yearly_total_by()).alias("national_share"),
    )
    return shares.withColumn("quotient", col("state_share") / col("national_share"))


def summarize_interactions(events: DataFrame) -> DataFrame:
    """Compute total, cooperative and hostile event counts and mean score by state, sector and ``partner`` type."""
    keys = ["state", "sector", "partner"]
    categories = {"cooperative": COOPERATIVE, "hostile": HOSTILE}
    facts = sector_facts(events).withColumnRenamed("actor2type1code", "partner")
    flags = [
        bool_or(col("quadclass").isin(*quad_classes)).alias(category)
        for category, quad_classes in categories.items()
    ]
    totals = aggregate_by_group(
        per_event(facts, keys, *flags),
        keys,
        *(count_if(category).alias(category) for category in categories),
    )
    return totals.select(*keys, "events", *categories, "mean_score")


def aggregate_by_grid_cell(events: DataFrame) -> DataFrame:
    """Aggregate events by sector and one-degree grid cell, keyed by its south-west corner. Drops invalid coordinates."""
    keys = ["sector", "cell_lat", "cell_long"]
    latitude = parse_number("actor1geo_lat")
    longitude = parse_number("actor1geo_long")
    with_grid_cell = (
        sector_facts(events)
        .filter((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180))
        .withColumns(
            {
                "cell_lat": floor(latitude).try_cast("int"),
                "cell_long": floor(longitude).try_cast("int"),
            }
        )
    )
    return aggregate_by_group(per_event(with_grid_cell, keys), keys).select(
        *keys, "events", "mean_score"
    )


def estimate_score_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p10, p50 and p90 scores per sector and month. The relative rank error is at most ``1 / accuracy``."""
    scored = monthly_facts(events).filter(col("score").isNotNull())
    quantiles = scored.groupBy("sector", "month").agg(
        count("*").alias("event_rows"),
        percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("quantiles"),
    )
    return quantiles.selectExpr(
        "sector",
        "month",
        "event_rows",
        "quantiles[0] AS p10",
        "quantiles[1] AS p50",
        "quantiles[2] AS p90",
    )
