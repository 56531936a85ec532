"""Feed completeness checks for the manifest, the downloads and the raw files."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    lead,
    least,
    length,
    lit,
    md5,
    sort_array,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from sectorpulse.functions.dates import day_of_time, parse_time
from sectorpulse.functions.numbers import sum_columns
from sectorpulse.schemas import EVENT_ID
from sectorpulse.sources.manifest import parse_manifest_entries, get_latest_checksums
from sectorpulse.sources.raw_feed import RawFeed
from sectorpulse.sources.records import KINDS, FileKind, parse_lines

SLOT_SECONDS = 15 * 60
_SLOTS_PER_DAY = 96


def audit_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Validate downloads against the manifest. Any ``status`` other than ``ok`` or ``unlisted`` requires a refetch."""
    downloads = archives.select(
        "file_name",
        length("zip_bytes").cast("bigint").alias("actual_bytes"),
        md5("zip_bytes").alias("actual_md5"),
    )
    status = (
        when(col("listed_bytes").isNull(), "unlisted")
        .when(col("actual_bytes").isNull(), "missing")
        .when(col("listed_bytes") != col("actual_bytes"), "wrong_size")
        .when(col("listed_md5") != col("actual_md5"), "wrong_checksum")
        .otherwise("ok")
    )
    comparison = get_latest_checksums(manifest).join(downloads, "file_name", "full")
    return comparison.select(
        "file_name", "listed_bytes", "actual_bytes", status.alias("status")
    )


def compute_fetch_delays(archives: DataFrame) -> DataFrame:
    """Compute the publication-to-fetch delay per day, which determines how long a monthly run must wait.

    An archive is ``overdue`` if it was fetched after its publication day ended. Archives without a valid timestamp
    in their file name are grouped under a null day.
    """
    file_timestamp = substring_index("file_name", ".", 1)
    archive_times = archives.select(
        day_of_time(file_timestamp).alias("day"),
        unix_seconds("fetched_at").alias("fetched"),
        unix_seconds(parse_time(file_timestamp)).alias("published"),
    )
    return archive_times.groupBy("day").agg(
        count("*").alias("archives"),
        expr("count_if(fetched >= (unix_date(day) + 1) * 86400L) AS overdue"),
        expr("avg(fetched - published) / 60 AS mean_delay_minutes"),
        expr("max(fetched - published) / 60 AS max_delay_minutes"),
    )


def find_publication_gaps(manifest: DataFrame) -> DataFrame:
    """Find ranges of 15-minute slots with no manifest entry, between the first and last file of each kind."""
    slot = floor(unix_seconds(parse_time("file_id")) / SLOT_SECONDS)
    published_slots = (
        parse_manifest_entries(manifest)
        .select("kind", slot.alias("slot"))
        .filter(col("slot").isNotNull())
    )
    # Sort each day's slots (at most 96) in an array, so the window processes only one row per day.
    daily_slots = published_slots.groupBy(
        "kind", floor(col("slot") / _SLOTS_PER_DAY).alias("day")
    ).agg(sort_array(collect_set("slot")).alias("slots"))
    next_day_first_slot = lead(get("slots", 0)).over(
        Window.partitionBy("kind").orderBy("day")
    )
    with_next_slots = daily_slots.withColumn(
        "next_slots",
        array_append(F.slice("slots", 2, _SLOTS_PER_DAY), next_day_first_slot),
    )
    slot_pairs = with_next_slots.select(
        "kind", inline(arrays_zip("slots", "next_slots")).alias("slot", "next_slot")
    )
    gap_start = col("slot") + 1
    gap_end = col("next_slot")
    return slot_pairs.filter(gap_start < gap_end).select(
        "kind",
        timestamp_seconds(gap_start * SLOT_SECONDS).alias("gap_start"),
        timestamp_seconds(gap_end * SLOT_SECONDS).alias("gap_end"),
        (gap_end - gap_start).alias("missing_slots"),
    )


def compute_history_overlap(feed: RawFeed) -> DataFrame:
    """Count historical lines, recent lines and the event IDs present in both, per kind and month.

    The backfill reads both sources, so it double-counts shared lines. Undated lines are grouped under a null month.
    """

    def tag_source(lines: DataFrame, kind: FileKind, is_historical: bool) -> DataFrame:
        return parse_lines(lines, kind).select(
            lit(kind.folder).alias("kind"),
            trunc(kind.day(), "month").alias("month"),
            EVENT_ID,
            lit(is_historical).alias("old"),
        )

    tagged_dfs = [
        tag_source(feed.history(kind), kind, True).union(
            tag_source(feed.recent(kind), kind, False)
        )
        for kind in KINDS
    ]
    counts_by_event = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("kind", "month", EVENT_ID)
        .agg(
            count_if("old").alias("old_rows"),
            count_if(~col("old")).alias("recent_rows"),
        )
    )
    return counts_by_event.groupBy("kind", "month").agg(
        *sum_columns("old_rows", "recent_rows"),
        F.sum(col("old_rows") + col("recent_rows")).alias("combined_rows"),
        count(EVENT_ID).alias("distinct_ids"),
        count(when(least("old_rows", "recent_rows") > 0, col(EVENT_ID))).alias(
            "shared_ids"
        ),
    )
