"""Incrementally maintained tables that merge new rows without a full recompute."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.operators.events import get_latest_versions
from sectorpulse.schemas import EVENT, EVENT_ID, Schema
from sectorpulse.scratch import scratch_scope
from sectorpulse.sinks.versioned import EVENT_ID_RANGES, VersionedTable

METRICS_SCHEMA: Schema = {
    "events": "bigint",
    "score_sum": "double",
    "confidence_sum": "double",
}

_EVENT_TOTALS_SCHEMA: Schema = {"event_rows": "bigint", "score_total": "double"}
_MENTION_TOTALS_SCHEMA: Schema = {
    "mentions": "bigint",
    "rated_mentions": "bigint",
    "confidence_total": "bigint",
}
_TOTALS: Schema = {**_EVENT_TOTALS_SCHEMA, **_MENTION_TOTALS_SCHEMA}


@dataclass(frozen=True)
class IncrementalTrends:
    """Trend metrics grouped by the ``cell`` columns that stay exact when events and mentions arrive out of order.

    A late-arriving mention can change an existing event's mean confidence or make it count for the first time, so
    per-cell sums are not enough state. A ledger stores each event's running totals: one row per cell the event belongs
    to, plus one row with null cell keys for its mentions. Each batch updates the affected events and applies the
    delta between their new and previous contributions to each cell.
    """

    spark: SparkSession
    path: str
    cell: Schema

    def read(self) -> DataFrame:
        """Read the cells with their ``events``, ``score_sum`` and ``confidence_sum``."""
        return self._cells().read()

    def read_before(self, batch_label: str) -> DataFrame:
        """Read the snapshot of the cells from before the given batch."""
        return self._cells().read_before(batch_label)

    def arrivals(self, facts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Union scored events and mentions, batch or streaming, into the input schema of :meth:`apply`."""
        event_rows = facts.selectExpr(
            EVENT_ID, *self.cell, "1L AS event_rows", "score AS score_total"
        )
        mention_rows = mentions.selectExpr(
            EVENT_ID,
            "1L AS mentions",
            "nvl2(confidence, 1L, 0L) AS rated_mentions",
            "confidence AS confidence_total",
        )
        return event_rows.unionByName(mention_rows, allowMissingColumns=True).filter(
            col(EVENT_ID).isNotNull()
        )

    def apply(self, batch: DataFrame, batch_label: str) -> DataFrame:
        """Merge a batch and return the affected cells.

        Duplicate rows are counted by design, so replays are detected by ``batch_label``. A replay completes any work
        left by an interrupted attempt and is otherwise a no-op.
        """
        ledger, cells = self._ledger(), self._cells()
        batch_totals = batch.groupBy(EVENT_ID, *self.cell).agg(*sum_columns(*_TOTALS))
        with scratch_scope():
            updated = ledger.merge(
                self._updated_events(ledger.with_stored(batch_totals, costly=True)),
                batch_label,
            )
        deltas = updated.filter(col("events").isNotNull()).select(
            *self.cell, *METRICS_SCHEMA
        )
        return cells.merge(
            cells.with_stored(deltas)
            .groupBy(*self.cell)
            .agg(*sum_columns(*METRICS_SCHEMA)),
            batch_label,
        )

    def _updated_events(self, df: DataFrame) -> DataFrame:
        """Compute new ledger rows for the affected events, with the metric deltas to apply to their cells."""
        totals = df.groupBy(EVENT_ID, *self.cell).agg(
            *sum_columns(*_TOTALS),
            *(
                expr(f"sum({name}) FILTER (WHERE stored) AS old_{name}")
                for name in _TOTALS
            ),
        )
        current = _cell_contribution("")
        previous = _cell_contribution("old_")
        return totals.withColumns(
            {
                name: current[name] - coalesce(previous[name], lit(0))
                for name in METRICS_SCHEMA
            }
        )

    def _ledger(self) -> VersionedTable:
        schema = {EVENT_ID: "string", **self.cell, **_TOTALS, **METRICS_SCHEMA}
        return VersionedTable(
            self.spark,
            f"{self.path}/ledger",
            schema,
            key=[EVENT_ID],
            ranges=EVENT_ID_RANGES,
        )

    def _cells(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.path}/cells",
            {**self.cell, **METRICS_SCHEMA},
            key=list(self.cell),
        )


def _cell_contribution(prefix: str) -> dict[str, Column]:
    """Return a ledger row's cell metrics from the totals with ``prefix``; null unless it is an event with mentions."""
    event_window = Window.partitionBy(EVENT_ID)
    mention_count, rated_count, confidence_total = (
        F.max(prefix + name).over(event_window) for name in _MENTION_TOTALS_SCHEMA
    )
    event_rows, score_total = (col(prefix + name) for name in _EVENT_TOTALS_SCHEMA)
    is_mentioned_event = event_rows.isNotNull() & mention_count.isNotNull()
    return {
        "events": when(is_mentioned_event, 1),
        "score_sum": when(is_mentioned_event, score_total),
        "confidence_sum": event_rows * try_divide(confidence_total, rated_count),
    }


@dataclass(frozen=True)
class LatestEvents:
    """A table holding the latest version of each event."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read one row per event, in the event schema."""
        return self._table().read()

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert and return the rows of ``batch`` that are new or supersede the stored version of their event.

        Replayed rows and older versions are ignored, so upserts are idempotent and batches may arrive in any order.
        """
        table = self._table()
        # `stored` is the last column, so it breaks the tie in favour of a stored row over its replay.
        latest = get_latest_versions(table.with_stored(batch.select(*EVENT)))
        return table.merge(latest.filter(~col("stored")))

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, EVENT, key=[EVENT_ID], ranges=EVENT_ID_RANGES
        )
