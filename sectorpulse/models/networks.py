"""Graph analytics on actor interactions and on events that co-occur in articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from sectorpulse.functions.numbers import percent
from sectorpulse.functions.text import normalize_actor_name
from sectorpulse.operators.events import monthly_facts, per_event, sector_events
from sectorpulse.operators.graph import connected_components, page_rank
from sectorpulse.operators.joins import HotKeys, salted_join
from sectorpulse.operators.mentions import filter_article_mentions
from sectorpulse.operators.trends import CELL_KEYS
from sectorpulse.schemas import EVENT_ID
from sectorpulse.scratch import materialize


def rank_actors_by_influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank actors by PageRank, treating each sector event as an edge from its source actor to its target actor."""
    interactions = sector_events(events).select(
        EVENT_ID,
        normalize_actor_name("actor1name").alias("source"),
        normalize_actor_name("actor2name").alias("target"),
    )
    edges = (
        interactions.dropna()
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count_distinct(EVENT_ID).alias("weight"))
    )
    return page_rank(edges, iterations).withColumnsRenamed(
        {"node": "actor", "rank": "influence"}
    )


def cluster_stories(mentions: DataFrame) -> DataFrame:
    """Cluster mentioned events into stories, the connected components of events linked by shared articles.

    ``story_id`` is the smallest event id in the story. An event that shares no article forms a single-event story.
    """
    components = connected_components(_link_events_by_article(mentions))
    stories = components.groupBy("component").agg(
        F.min("node").alias("story_id"), count("*").alias("story_size")
    )
    event_stories = salted_join(components, stories, "component").withColumnRenamed(
        "node", EVENT_ID
    )
    return (
        mentions.select(EVENT_ID)
        .dropna()
        .distinct()
        .join(event_stories, EVENT_ID, "left")
        .select(
            EVENT_ID,
            coalesce("story_id", EVENT_ID).alias("story_id"),
            coalesce("story_size", lit(1)).alias("story_size"),
        )
    )


def count_stories_per_cell(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count mentioned ``events`` and ``stories`` per state, month and sector, with the largest story's share."""
    event_stories = per_event(monthly_facts(events), CELL_KEYS).join(
        cluster_stories(mentions), EVENT_ID
    )
    return (
        event_stories.groupBy(*CELL_KEYS, "story_id")
        .count()
        .groupBy(CELL_KEYS)
        .agg(
            F.sum("count").alias("events"),
            count("*").alias("stories"),
            percent(F.max("count"), F.sum("count")).alias("largest_story_percent"),
        )
    )


def _link_events_by_article(mentions: DataFrame) -> DataFrame:
    """Link each article's events to its smallest event id, giving the same components as linking every pair."""
    article_events = filter_article_mentions(mentions).selectExpr(
        "mentionidentifier AS article", f"{EVENT_ID} AS a"
    )
    articles = article_events.groupBy("article").agg(
        F.min("a").alias("b"),
        F.max("a").alias("largest"),
        count("*").alias("sightings"),
    )
    shared = materialize(
        articles.filter("b != largest").drop("largest"), "shared-articles"
    )
    return salted_join(
        article_events,
        shared,
        "article",
        hot=HotKeys.of_counts(shared, "article", "sightings"),
    )
