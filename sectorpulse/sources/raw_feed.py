"""Read the raw feed: tab-separated files under ``history/KIND/`` and ``recent/KIND/``.

The feed is exposed as rows of ``file_path``, ``line_no`` and ``line_text``, whether it is backed by text files or by
line tables.
"""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    substring,
    substring_index,
    xxhash64,
)

from sectorpulse import filesystem
from sectorpulse.functions.dates import month_prefix, parse_month
from sectorpulse.operators.frames import empty
from sectorpulse.scratch import materialize
from sectorpulse.sources.records import (
    EVENTS,
    KINDS,
    MENTIONS,
    FileKind,
    validate_lines,
)
from sectorpulse.sources.tables import file_stream_options, read_table
from sectorpulse.sources.text_files import number_lines, scan_text, with_read_order

RECENT = "recent/"
HISTORY = "history/"


def recent_folder(kind: FileKind) -> str:
    """Return the landing directory for new files of the given kind, relative to the feed root."""
    return f"{RECENT}{kind.folder}/"


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Filter to lines from files under ``folder``."""
    return lines.filter(col("file_path").startswith(folder))


def filter_historical_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Filter to lines from historical files of the given kind."""
    return filter_by_folder(lines, f"{HISTORY}{kind.folder}/").filter(
        col("file_path").endswith(f".{kind.marker}.csv")
    )


def published_in(lines: DataFrame, *months: dt.date) -> DataFrame:
    """Filter to lines whose file name starts with one of the given months."""
    prefixes = [month_prefix(month) for month in months]
    # Logically redundant with the file name check, but cheaper, and eliminates most lines from other months.
    prefilter = reduce(
        or_, (col("file_path").contains(prefix) for prefix in prefixes), lit(False)
    )
    return lines.filter(prefilter & substring(_file_name(), 1, 6).isin(prefixes))


def published_by(lines: DataFrame, month: dt.date) -> DataFrame:
    """Filter to lines from files published in or before ``month``."""
    return lines.filter(substring(_file_name(), 1, 6) <= month_prefix(month))


def publication_month() -> Column:
    """Parse the file name's month prefix as the first day of that month, or null if the prefix is invalid."""
    return parse_month(substring(_file_name(), 1, 6))


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


class Coverage(NamedTuple):
    """A month's file count (``files``) and a fingerprint of the month and its file paths (``signature``)."""

    files: int
    signature: str


def coverage_by_month(files: DataFrame) -> dict[dt.date, Coverage]:
    """Compute coverage per publication month, oldest first. Expects distinct ``file_path`` values."""
    monthly_stats = files.groupBy(publication_month().alias("month")).agg(
        F.count("*"), bit_xor(xxhash64("file_path"))
    )
    return {
        month: Coverage(count, f"{month_prefix(month)}-{count}-{digest % 2**64:016x}")
        for month, count, digest in sorted(
            monthly_stats.filter("month IS NOT NULL").collect()
        )
    }


class RawFeed(ABC):
    """Abstract source of raw feed lines."""

    @abstractmethod
    def history(self, kind: FileKind) -> DataFrame:
        """Read ``line_text`` from the historical files, ignoring non-data files such as ``.tmp`` files."""

    @abstractmethod
    def recent(self, kind: FileKind) -> DataFrame:
        """Read ``line_text`` from all recent files."""

    @abstractmethod
    def month(self, kind: FileKind, month: dt.date) -> DataFrame:
        """Read numbered lines from the recent files published in ``month``."""

    @abstractmethod
    def recent_files(self, kind: FileKind, month: dt.date | None = None) -> DataFrame:
        """List the ``file_path`` of each recent file, optionally filtered by month."""

    @abstractmethod
    def history_files(self, kind: FileKind) -> DataFrame:
        """List the ``file_path`` of each historical file."""

    @abstractmethod
    def judged(self, kind: FileKind, months: Sequence[dt.date]) -> DataFrame:
        """Validate the numbered lines of the recent files for ``months``, materializing them once in a scratch table."""

    def everything(self, kind: FileKind) -> DataFrame:
        """Union ``line_text`` from historical and recent files without deduplicating."""
        return self.history(kind).unionByName(self.recent(kind))

    def published_months(self) -> list[dt.date]:
        """List the months in which recent files were published, oldest first."""
        return list(self.coverage())

    def coverage(self, month: dt.date | None = None) -> dict[dt.date, Coverage]:
        """Return the coverage of recent files by month, optionally restricted to ``month``."""
        return coverage_by_month(
            self.recent_files(EVENTS, month).union(self.recent_files(MENTIONS, month))
        )

    def months_with_files(self) -> list[dt.date]:
        """List the months in which historical or recent files were published."""
        listings = (
            list_files(kind)
            for list_files in (self.history_files, self.recent_files)
            for kind in KINDS
        )
        return list(coverage_by_month(reduce(DataFrame.union, listings)))


@dataclass(frozen=True)
class LandedFiles(RawFeed):
    """Raw feed backed by text files under ``root``."""

    spark: SparkSession
    root: str

    def history(self, kind: FileKind) -> DataFrame:
        return self._scan(f"{HISTORY}{kind.folder}/", f"*.{kind.marker}.csv").select(
            "line_text"
        )

    def recent(self, kind: FileKind) -> DataFrame:
        return self._scan(recent_folder(kind), "*").select("line_text")

    def month(self, kind: FileKind, month: dt.date) -> DataFrame:
        raw_lines = self._scan(recent_folder(kind), f"{month_prefix(month)}*")
        return number_lines(materialize(with_read_order(raw_lines), "raw-lines"))

    def recent_files(self, kind: FileKind, month: dt.date | None = None) -> DataFrame:
        return self._list(
            recent_folder(kind), f"{month_prefix(month)}*" if month else "*"
        ).select("file_path")

    def history_files(self, kind: FileKind) -> DataFrame:
        return self._list(f"{HISTORY}{kind.folder}/", f"*.{kind.marker}.csv").select(
            "file_path"
        )

    def judged(self, kind: FileKind, months: Sequence[dt.date]) -> DataFrame:
        raw_lines = self._scan(
            recent_folder(kind),
            "{" + ",".join(f"{month_prefix(month)}*" for month in months) + "}",
        )
        return number_lines(
            materialize(
                validate_lines(with_read_order(raw_lines), kind), "judged-lines"
            )
        )

    def stream(self, kind: FileKind) -> DataFrame:
        """Stream recent files of the given kind as they land. The caller must assign line numbers per micro-batch."""
        # Use a glob so the directory doesn't have to exist before the first file lands.
        folder_glob = f"{self.root}/{RECENT}{{{kind.folder}}}"
        return scan_text(
            self.spark.readStream.options(**file_stream_options()),
            folder_glob,
            recent_folder(kind),
        )

    def inventory(self) -> DataFrame:
        """List the ``file_path``, ``byte_count`` and modification time (``landed_at``) of every recent file."""
        return reduce(
            DataFrame.union, (self._list(recent_folder(kind), "*") for kind in KINDS)
        )

    def _list(self, folder: str, name_glob: str) -> DataFrame:
        path = f"{self.root}/{folder}"
        if not filesystem.exists(self.spark, path):
            return empty(
                self.spark,
                {
                    "file_path": "string",
                    "byte_count": "bigint",
                    "landed_at": "timestamp",
                },
            )
        # With the content column pruned, a binaryFile scan is a distributed listing that opens no files.
        files = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", name_glob)
            .load(path)
        )
        file_metadata = files.select(
            concat(lit(folder), "_metadata.file_name"), "length", "modificationTime"
        )
        return file_metadata.toDF("file_path", "byte_count", "landed_at")

    def _scan(self, folder: str, name_glob: str) -> DataFrame:
        path = f"{self.root}/{folder}"
        if not filesystem.exists(self.spark, path):
            return empty(
                self.spark,
                {"file_path": "string", "split_start": "bigint", "line_text": "string"},
            )
        return scan_text(
            self.spark.read.option("pathGlobFilter", name_glob), path, folder
        )


@dataclass(frozen=True)
class LineTables(RawFeed):
    """Raw feed backed by two tables with one row per line."""

    event_lines: DataFrame
    mention_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LineTables":
        """Read a dataset's line tables."""
        return cls(
            read_table(spark, data_dir, "event_lines"),
            read_table(spark, data_dir, "mention_lines"),
        )

    def lines(self, kind: FileKind) -> DataFrame:
        """Return all numbered lines of the given kind."""
        return self.event_lines if kind is EVENTS else self.mention_lines

    def history(self, kind: FileKind) -> DataFrame:
        return filter_historical_lines(self.lines(kind), kind).select("line_text")

    def recent(self, kind: FileKind) -> DataFrame:
        return filter_by_folder(self.lines(kind), RECENT).select("line_text")

    def month(self, kind: FileKind, month: dt.date) -> DataFrame:
        return published_in(filter_by_folder(self.lines(kind), RECENT), month)

    def recent_files(self, kind: FileKind, month: dt.date | None = None) -> DataFrame:
        lines = (
            self.month(kind, month)
            if month
            else filter_by_folder(self.lines(kind), RECENT)
        )
        return lines.select("file_path").distinct()

    def history_files(self, kind: FileKind) -> DataFrame:
        return (
            filter_historical_lines(self.lines(kind), kind)
            .select("file_path")
            .distinct()
        )

    def judged(self, kind: FileKind, months: Sequence[dt.date]) -> DataFrame:
        return materialize(
            validate_lines(
                published_in(filter_by_folder(self.lines(kind), RECENT), *months), kind
            ),
            "judged-lines",
        )
