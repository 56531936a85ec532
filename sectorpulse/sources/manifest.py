"""Parse the feed manifest, which has one ``SIZE MD5 URL`` line per published archive and may contain malformed lines."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    get,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from sectorpulse.functions.dates import month_prefix
from sectorpulse.operators.frames import with_column_evaluated_once
from sectorpulse.schemas import MANIFEST
from sectorpulse.scratch import materialize
from sectorpulse.sources.records import KINDS
from sectorpulse.sources.text_files import number_lines, scan_text, with_read_order

_SIZE_PATTERN = "[0-9]{1,18}"
_ARCHIVE_SUFFIX_PATTERN = rf"\.(?:{'|'.join(kind.marker for kind in KINDS)})\.CSV\.zip"
_LAST_TIMESTAMP_PATTERN = r"(?<![0-9])([0-9]{14})[^0-9]*\z"
_COMPLETE_LISTING_PATTERN = rf"\A{_SIZE_PATTERN} [^ ]+ [^ ]*{_ARCHIVE_SUFFIX_PATTERN}\z"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a downloaded manifest file as ``line_no`` and ``line_text``."""
    lines = materialize(with_read_order(scan_text(spark.read, path)), "manifest")
    return number_lines(lines).select(*MANIFEST)


def parse_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Extract ``file_id`` and ``kind`` from manifest lines, even if the rest of the line is malformed.

    A line whose last number is a 14-digit timestamp produces one entry for each file kind it contains.
    """
    markers = array(*(lit(kind.marker) for kind in KINDS))
    return (
        with_column_evaluated_once(
            manifest, "file_id", regexp_extract("line_text", _LAST_TIMESTAMP_PATTERN, 1)
        )
        .filter(col("file_id") != "")
        .withColumn("kind", explode(markers))
        .filter(col("line_text").contains(col("kind")))
    )


def select_files(manifest: DataFrame, start: dt.date) -> DataFrame:
    """Select the files to download from the month of ``start`` onward, with metadata from each one's latest entry."""
    latest_entries = (
        parse_manifest_entries(manifest)
        .filter(col("file_id") >= month_prefix(start))
        .groupBy("file_id", "kind")
        .agg(
            count("*").alias("listings"),
            split(trim(max_by("line_text", "line_no")), " +").alias("fields"),
        )
    )
    is_complete = F.size("fields") == 3
    size = get("fields", 0)
    return latest_entries.select(
        "file_id",
        "kind",
        substring("file_id", 1, 6).cast("int").alias("year_month"),
        "listings",
        element_at("fields", -1).alias("url"),
        when(
            is_complete & size.rlike(rf"\A{_SIZE_PATTERN}\z"), size.try_cast("bigint")
        ).alias("size_bytes"),
        when(is_complete, lower(get("fields", 1))).alias("listed_md5"),
    )


def get_listed_archives(manifest: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Return each distinct, complete archive ``file_name`` in the manifest, optionally filtered by month."""
    file_names = regexp_extract_all(
        "line_text", lit(rf"(?<![^/\s])[^/\s]+?{_ARCHIVE_SUFFIX_PATTERN}"), 0
    )
    archives = manifest.select(explode(file_names).alias("file_name"))
    return archives.filter(
        col("file_name").startswith(month_prefix(month) if month else "")
    ).distinct()


def get_latest_checksums(manifest: DataFrame) -> DataFrame:
    """Return ``listed_bytes`` and ``listed_md5`` from each archive's latest complete manifest entry."""
    line = trim("line_text")
    fields = split(line, " ")
    entry = struct(
        get(fields, 0).try_cast("bigint").alias("listed_bytes"),
        lower(get(fields, 1)).alias("listed_md5"),
    )
    return (
        manifest.filter(line.rlike(_COMPLETE_LISTING_PATTERN))
        .groupBy(substring_index(get(fields, 2), "/", -1).alias("file_name"))
        .agg(max_by(entry, "line_no").alias("listing"))
        .select("file_name", "listing.*")
    )
