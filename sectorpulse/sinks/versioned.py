"""A versioned Parquet table with atomic writes.

Each write goes to a new directory and is committed by creating an empty marker of the same name in ``_commits``.
Data files are immutable, so an interrupted write leaves either the old or the new snapshot, and a write can safely read
from its target table. Concurrent writers are not supported.

The cost of a small write is independent of the table's history. Commit markers are paginated and only the latest pages
are listed. Deltas are compacted into one partition per key range, and only affected partitions are read or rewritten.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from sectorpulse import filesystem
from sectorpulse.operators.frames import conform_to_schema, empty
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.schemas import EVENT_ID, Schema, to_ddl
from sectorpulse.scratch import materialize
from sectorpulse.sinks.parquet import write_parquet

# Deltas are compacted after a day of 15-minute batches, or immediately after a large batch.
MAX_PENDING_CHANGES, MAX_CHANGE_BYTES = 96, 2**28
PAGE_MARKERS = 100

# The feed assigns increasing event IDs, so most rows in a batch fall into the latest key range.
EVENT_ID_RANGES = f"try_cast({EVENT_ID} AS bigint) DIV 1000000"

_FULL, _FOLD, _CHANGE = "full", "fold", "change"
_NUMBER, _RANGE = "_version", "key_range"


class _Version(NamedTuple):
    number: str
    scope: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


@dataclass(frozen=True)
class VersionedTable:
    """A base snapshot followed by deltas. If ``key`` is set, a delta replaces all earlier rows with matching keys.

    ``ranges`` is a SQL expression for a row's integer partition ID. If ``key`` is set, it must depend only on the key.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    ranges: str | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is unaffected by later writes."""
        return self._current(self._live())

    def with_stored(self, rows: DataFrame, costly: bool = False) -> DataFrame:
        """Union ``rows`` with the existing rows that match their keys, flagging the latter in a ``stored`` column.

        The table is not shuffled if the keys are small enough to broadcast. Extracting the keys re-evaluates ``rows``,
        so set ``costly`` to materialize an expensive input in a scratch table first.
        """
        versions = self._live()
        if costly and versions:
            rows = materialize(rows, "arrivals")
        existing = self._current(versions, near=rows, keys_of=rows).select(
            *rows.columns, lit(True).alias("stored")
        )
        return rows.withColumn("stored", lit(False)).unionByName(existing)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        ``label`` is an idempotency key: if it matches one of the last 100 commits, the write is skipped and that
        commit's rows are returned.
        """
        return self._current([self._write(rows, _FULL, label)])

    def merge(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``rows``, replacing all earlier rows with matching keys, and return the written rows.

        The delta contains only ``rows``, regardless of table size. ``label`` works as in :meth:`replace`.
        """
        version = self._write(rows, _CHANGE, label)
        if (self.key or self.ranges) and version in (active := self._live()):
            if (
                len(active) > MAX_PENDING_CHANGES
                or filesystem.size(self.spark, self._folder(version)) > MAX_CHANGE_BYTES
            ):
                self._fold(active)
        return self._current([version])

    def read_before(self, label: str, near: DataFrame | None = None) -> DataFrame:
        """Read the snapshot preceding the commit with ``label``, or the current one if no such commit is found.

        If ``near`` is given, partitions that none of its rows map to may be pruned.
        """
        return self._current(self._live(before=self._labelled(label)), near)

    def folders(self) -> list[str]:
        """List the directories referenced by the current snapshot. A retention job may expire all others."""
        active = self._live()
        index_paths = [
            f"{self._folder(version)}/directory"
            for version in active
            if version.scope == _FOLD
        ]
        return [*index_paths, *self._row_folders(active)]

    def _newest_first(self, commit_dir: str = "_commits") -> Iterator[_Version]:
        for name in reversed(
            filesystem.list_names(self.spark, f"{self.path}/{commit_dir}")
        ):
            if "." in name:
                yield _Version(*name.split("."))
            else:
                yield from self._newest_first(f"{commit_dir}/{name}")

    def _labelled(self, label: str) -> _Version | None:
        return next(
            (
                version
                for version in islice(self._newest_first(), PAGE_MARKERS)
                if version.label == label
            ),
            None,
        )

    def _live(self, before: _Version | None = None) -> list[_Version]:
        active: list[_Version] = []
        for version in self._newest_first():
            if before is None or version.number < before.number:
                active.insert(0, version)
                if version.scope != _CHANGE:
                    break
        return active

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _range(self) -> Column:
        return expr(f"nvl(CAST({self.ranges or 0} AS bigint), -1)").alias(_RANGE)

    def _directory(self, compaction: _Version) -> DataFrame:
        """Read the partition index, which maps each key range to the compaction that last wrote it."""
        return self.spark.read.schema(f"{_RANGE} bigint, fold string").parquet(
            f"{self._folder(compaction)}/directory"
        )

    def _row_folders(
        self, versions: list[_Version], near: DataFrame | None = None
    ) -> list[str]:
        paths = [
            self._folder(version) for version in versions if version.scope != _FOLD
        ]
        if len(paths) == len(versions):
            return paths
        index = self._directory(versions[0])
        if near is not None:
            index = index.join(
                near.select(self._range()).distinct(), _RANGE, "left_semi"
            )
        return [
            f"{self.path}/{compaction}/rows/{_RANGE}={range_id}"
            for range_id, compaction in index.collect()
        ] + paths

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = {**self.schema, _NUMBER: "int"}
        if not paths:
            return empty(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _current(
        self,
        versions: list[_Version],
        near: DataFrame | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        if not versions:
            return empty(self.spark, self.schema)
        key_cols = list(self.key)
        lookup_keys = (
            None
            if keys_of is None
            else broadcast_if_small(keys_of.select(key_cols).distinct())
        )

        def scan_versions(selected_versions: list[_Version]) -> DataFrame:
            rows = self._scan(self._row_folders(selected_versions, near))
            return (
                rows
                if lookup_keys is None
                else rows.join(lookup_keys, key_cols, "left_semi")
            )

        rows = scan_versions(versions)
        if key_cols and len(versions) > 1:
            # Aggregate only the delta keys. The base is not shuffled as long as they are small enough to broadcast.
            delta_keys = (
                scan_versions(versions[1:])
                .groupBy(struct(*key_cols).alias("_key"))
                .agg(F.max(_NUMBER).alias("_newest"))
            )
            is_superseded = (struct(*key_cols) == col("_key")) & (
                col(_NUMBER) < col("_newest")
            )
            rows = rows.join(delta_keys, is_superseded, "left_anti")
        return rows.selectExpr(*(f"`{name}`" for name in self.schema))

    def _write(self, rows: DataFrame, scope: str, label: str) -> _Version:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        version = self._labelled(label) if label else None
        if version is None:
            version = self._next_version(scope, label)
            versioned_rows = conform_to_schema(rows, self.schema).withColumn(
                _NUMBER, lit(int(version.number))
            )
            write_parquet(versioned_rows, self._folder(version))
            self._commit(version)
        return version

    def _fold(self, versions: list[_Version]) -> None:
        """Compact the partitions modified since the last compaction, leaving the others in place."""
        compaction = self._next_version(_FOLD, "")
        pending = self._scan(
            [self._folder(version) for version in versions if version.scope != _FOLD]
        )
        rows = self._current(versions, near=pending).select(
            "*", lit(int(compaction.number)).alias(_NUMBER), self._range()
        )
        write_parquet(
            rows.hint("rebalance", _RANGE), f"{self._folder(compaction)}/rows", [_RANGE]
        )
        index = pending.select(self._range(), lit(compaction.name).alias("fold"))
        if versions[0].scope == _FOLD:
            index = index.union(self._directory(versions[0]))
        write_parquet(
            index.groupBy(_RANGE).agg(F.max("fold").alias("fold")),
            f"{self._folder(compaction)}/directory",
        )
        self._commit(compaction)

    def _next_version(self, scope: str, label: str) -> _Version:
        latest = next(self._newest_first(), None)
        return _Version(
            f"{int(latest.number) + 1 if latest else 1:09d}",
            scope,
            label,
            uuid.uuid4().hex[:8],
        )

    def _commit(self, version: _Version) -> None:
        page_group, page = divmod(int(version.number) // PAGE_MARKERS, PAGE_MARKERS)
        filesystem.mark(
            self.spark,
            f"{self.path}/_commits/book-{page_group:05d}/page-{page:02d}/{version.name}",
        )
