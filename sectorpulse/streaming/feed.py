"""Land, load and deduplicate the feed as it arrives."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorpulse.plans.loading import load_lines
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.schemas import EVENT_ID
from sectorpulse.sinks.landing import land_archives
from sectorpulse.sources.records import FileKind
from sectorpulse.sources.text_files import number_lines, with_read_order
from sectorpulse.streaming.runner import RunningStream, StreamRunner


def land_archive_stream(
    archives: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> RunningStream:
    """Extract each incoming archive into its landing directory and append the outcome to a report."""
    return runner.append(land_archives(archives, warehouse.landing().root))


def load(
    lines: DataFrame, kind: FileKind, warehouse: Warehouse, runner: StreamRunner
) -> RunningStream:
    """Load incoming lines from a line table or ``LandedFiles.stream`` into the store for ``kind``.

    This uses the monthly job's idempotent load, so the two jobs can write to the same store, one at a time, and a
    replayed batch adds no duplicates.
    """

    def load_batch(batch: DataFrame, _label: str) -> None:
        load_lines(
            (
                batch
                if "line_no" in batch.columns
                else number_lines(with_read_order(batch))
            ),
            kind,
            warehouse,
        )

    return runner.each_batch(lines, load_batch, warehouse.store(kind).read)


def deduplicate_events(events: DataFrame, runner: StreamRunner) -> RunningStream:
    """Append events to a table, deduplicated by event ID no matter how often or how late they are resent or reissued."""

    # Streaming deduplication has no map-side step. Deduplicate each Arrow batch first so a hot key can't overload one task.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[EVENT_ID]), batch[EVENT_ID]))

    locally_deduped = events.filter(col(EVENT_ID).isNotNull()).mapInArrow(
        deduplicate_within_batches, events.schema
    )
    return runner.append(locally_deduped.dropDuplicates([EVENT_ID]))
