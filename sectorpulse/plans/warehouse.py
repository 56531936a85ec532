"""Storage layout for job outputs and progress markers."""

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectorpulse import filesystem
from sectorpulse.operators.events import sector_events
from sectorpulse.sinks.landing import OUTCOME
from sectorpulse.sinks.store import (
    BY_DAY,
    BY_MINUTE,
    Store,
    create_quarantine_store,
    create_record_store,
)
from sectorpulse.sinks.trend_table import DEFAULT_TABLE, CatalogTrendTable
from sectorpulse.sinks.versioned import VersionedTable
from sectorpulse.sources.raw_feed import LandedFiles
from sectorpulse.sources.records import EVENTS, MENTIONS, REJECTED_LINE, FileKind

_DAILY_MENTIONS = "daily_mentions"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse directory on storage shared across the cluster.

    If ``mentions_by_minute`` is false, mentions are written directly to day partitions and need no compaction. The
    first such load persists that layout, and the warehouse then uses day partitions regardless of this flag.
    """

    spark: SparkSession
    root: str
    mentions_by_minute: bool = True

    def landing(self) -> LandedFiles:
        """Return the unzipped files in the landing zone."""
        return LandedFiles(self.spark, f"{self.root}/landing")

    def landing_report(self) -> VersionedTable:
        """Return the table that tracks the latest ingestion outcome of each requested archive."""
        return VersionedTable(
            self.spark, f"{self.root}/landing_report", OUTCOME, key=["file_name"]
        )

    def store(self, kind: FileKind) -> Store:
        """Return the target store for records of the given kind."""
        if kind is EVENTS:
            return create_record_store(
                self.spark, f"{self.root}/stores/events", EVENTS, BY_DAY
            )
        if self.mentions_by_minute and not self.finished(_DAILY_MENTIONS):
            return create_record_store(
                self.spark, f"{self.root}/stores/mentions", MENTIONS, BY_MINUTE
            )
        return self.daily_mentions()

    def record_layout(self) -> None:
        """Write a layout marker if mentions are being loaded into day partitions."""
        if not self.mentions_by_minute:
            self.finish(_DAILY_MENTIONS, "chosen")

    def daily_mentions(self) -> Store:
        """Return the day-partitioned mention store."""
        return create_record_store(
            self.spark, f"{self.root}/stores/daily_mentions", MENTIONS, BY_DAY
        )

    def quarantine(self, kind: FileKind) -> Store:
        """Return the quarantine store for rejected lines of the given kind."""
        return create_quarantine_store(
            self.spark, f"{self.root}/quarantine/{kind.folder}"
        )

    def rejected_lines(self, month: dt.date | None = None) -> DataFrame:
        """Return the quarantined event and mention lines, optionally limited to one month's files."""
        events, mentions = (
            self.quarantine(kind).read(month) for kind in (EVENTS, MENTIONS)
        )
        return events.unionByName(mentions).select(*REJECTED_LINE)

    def create_views(self) -> None:
        """Register the current warehouse contents as temporary SQL views for this session."""
        events = self.store(EVENTS).read()
        views = {
            "events": events,
            "sector_events": sector_events(events),
            "mentions": self.store(MENTIONS).read(),
            "rejected_lines": self.rejected_lines(),
            "landing_report": self.landing_report().read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def trend_table(
        self, database: str, table: str = DEFAULT_TABLE
    ) -> CatalogTrendTable:
        """Return a serving table in the Spark catalog."""
        return CatalogTrendTable(self.spark, f"{self.root}/serving", database, table)

    def own_trend_table(self) -> CatalogTrendTable:
        """Return a serving table in a warehouse-specific database, so a trial run never overwrites a live table."""
        return self.trend_table(
            f"trends_{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex}"
        )

    def finished(self, job: str) -> set[str]:
        """Return the steps of a job that are marked complete."""
        return set(filesystem.list_names(self.spark, f"{self.root}/progress/{job}"))

    def finish(self, job: str, step: str) -> None:
        """Mark a job step as complete."""
        filesystem.mark(self.spark, f"{self.root}/progress/{job}/{step}")
