"""Start checkpointed streaming queries and return handles to their results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.schemas import EVENT_ID, Schema
from sectorpulse.scratch import scratch_scope
from sectorpulse.session import defaults
from sectorpulse.sinks.versioned import EVENT_ID_RANGES, VersionedTable

# State is retained for the lifetime of the stream, so store it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table, or raise its error if it failed."""
        await_all([self])
        return self.read()


def await_all(streams: Sequence[RunningStream]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active_queries = [stream.query for stream in streams]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@dataclass(frozen=True)
class StreamRunner:
    """Starts a stream whose checkpoint and tables are stored under ``folder``.

    ``every`` is the trigger interval, such as ``"15 minutes"``. Without it, the stream processes the available data
    and stops. Restarting a job with the same ``folder`` resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    @classmethod
    def within(
        cls, warehouse: Warehouse, name: str, every: str | None = None
    ) -> "StreamRunner":
        """Create a runner for the named stream under the warehouse root."""
        return cls(warehouse.spark, f"{warehouse.root}/streams/{name}", every)

    def table(
        self,
        name: str,
        schema: Schema,
        key_columns: Sequence[str] = (),
        ranges: str | None = None,
    ) -> VersionedTable:
        """Return a versioned table in this stream's folder. Tables keyed by event ID are range-partitioned on it."""
        ranges = EVENT_ID_RANGES if EVENT_ID in key_columns else ranges
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, ranges
        )

    def append(self, df: DataFrame) -> RunningStream:
        """Append a stream to a Parquet table with exactly-once semantics."""
        path = f"{self.folder}/output"
        query = self._start(df.writeStream.format("parquet").option("path", path))
        return RunningStream(
            query, lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def upsert(
        self, aggregates: DataFrame, key_columns: Sequence[str]
    ) -> RunningStream:
        """Upsert the updated rows of a streaming aggregation into a table. Replaying a batch is idempotent."""
        table = self.table("output", dict(aggregates.dtypes), key_columns)
        writer = aggregates.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.merge(batch_df)
        )
        return RunningStream(self._start(writer), table.read)

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        read_output: Callable[[], DataFrame],
    ) -> RunningStream:
        """Call ``handler`` with each micro-batch and its label. A replayed batch has the same rows and label."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, f"batch-{batch_id}")

        return RunningStream(
            self._start(df.writeStream.foreachBatch(process_batch)), read_output
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with defaults(self.spark, _STATE_STORE_DEFAULTS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
