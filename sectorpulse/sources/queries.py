"""Queries that run the source readers against a dataset."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.sources.manifest import select_files
from sectorpulse.sources.records import EVENTS, MENTIONS, parse_lines
from sectorpulse.sources.tables import read_table


def manifest_file_selection(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2020, 7, 1)
) -> DataFrame:
    """List the archives to download from a given month onward, with their expected sizes and checksums."""
    return select_files(read_table(spark, data_dir, "feed_manifest"), start)


def event_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event lines in the old and new layouts into one typed schema, dropping malformed lines."""
    return parse_lines(read_table(spark, data_dir, "event_lines"), EVENTS)


def mention_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mention lines into their typed schema, dropping malformed lines."""
    return parse_lines(read_table(spark, data_dir, "mention_lines"), MENTIONS)
