"""The seven-column SQL serving table for the dashboard."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim, struct

from sectorpulse import filesystem
from sectorpulse.functions.dates import date_literal
from sectorpulse.operators.frames import conform_to_schema
from sectorpulse.schemas import TREND, to_ddl
from sectorpulse.sinks.versioned import VersionedTable

DEFAULT_TABLE = "sector_trends"


class TrendTable(Protocol):
    """Serving table interface used by the jobs."""

    def read(self) -> DataFrame:
        """Return the published rows, or an empty DataFrame if the table doesn't exist yet."""

    def publish(
        self, trends: DataFrame, months: Collection[dt.date] | None = None
    ) -> None:
        """Atomically replace the rows for ``months`` with ``trends``, or all rows if ``months`` is ``None``.

        The table is created if it doesn't exist.
        """


@dataclass(frozen=True)
class CatalogTrendTable:
    """The trend table in Spark's catalog, with its files under ``path``.

    It holds one row per state, month and sector regardless of feed size, so each publish writes a full snapshot and
    then updates the table location. Running queries continue to read the snapshot they started with.
    """

    spark: SparkSession
    path: str
    database: str
    table: str = DEFAULT_TABLE

    @property
    def name(self) -> str:
        """The table's quoted name, for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def read(self) -> DataFrame:
        return self._copies().read()

    def publish(
        self, trends: DataFrame, months: Collection[dt.date] | None = None
    ) -> None:
        rows = conform_to_schema(trends, TREND)
        if months is not None:
            rows = rows.unionByName(self.read().filter(~in_months(months)))
        self._copies().replace(rows.hint("rebalance"))
        (snapshot_path,) = self._copies().folders()
        db_location = self._location(self.path)
        table_location = self._location(snapshot_path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {db_location}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(TREND)}) USING parquet LOCATION {table_location}"
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {table_location}")

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return bool(self._copies().folders())

    def _copies(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{self.table}", TREND)

    def _location(self, path: str) -> str:
        escaped = (
            filesystem.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"


def get_distinct_months(trends: DataFrame) -> list[dt.date]:
    """Return the distinct months in ``trends``."""
    return [row.monthyear for row in trends.select("monthyear").distinct().collect()]


def upsert_cells(updates: DataFrame, base: DataFrame) -> DataFrame:
    """Return ``base`` with ``updates`` upserted by state, month and sector."""
    join_key = struct(rtrim("state").alias("state"), "monthyear", "actor1type1code")
    update_keys = updates.select(join_key.alias("cell"))
    return updates.unionByName(
        base.withColumn("cell", join_key)
        .join(update_keys, "cell", "left_anti")
        .drop("cell")
    )


def in_months(months: Collection[dt.date]) -> Column:
    """Return a predicate matching trend rows in ``months``. It is false when the month is null."""
    return col("monthyear").isin(*map(date_literal, months)).eqNullSafe(True)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
