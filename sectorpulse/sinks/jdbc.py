"""JDBC sink for the trend table in a relational database such as PostgreSQL."""

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import row_number, rtrim

from sectorpulse.operators.frames import conform_to_schema, empty
from sectorpulse.schemas import TREND
from sectorpulse.sinks.trend_table import DEFAULT_TABLE

_MAX_CONNECTIONS = 4
# SQLSTATE codes for "table not found" in PostgreSQL, MySQL, SQL Server, Db2 and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42S02", "S0002", "42704", "42X05")

_CODE_COLUMNS = ("state", "actor1type1code")
# Spark cannot write a null VARCHAR to some databases, so nulls are staged as a sentinel too long to be a valid code.
_NULL_CODE_SENTINEL = "(none)"
_CODE_COLUMN_TYPES = ", ".join(
    f"{name} VARCHAR({len(_NULL_CODE_SENTINEL)})" for name in _CODE_COLUMNS
)


@dataclass(frozen=True)
class JdbcTrendTable:
    """A serving table accessed over JDBC. ``properties`` holds the credentials and other connection settings.

    Tasks write to a staging table, whose rows are then copied to the target in a single transaction. Publishing is
    therefore atomic and idempotent: the dashboard never sees partial results, and retries create no duplicates.
    """

    spark: SparkSession
    url: str
    table: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        if not self._exists():
            return empty(self.spark, TREND)
        df = self._open()
        # An existing table may have space-padded codes or different column name casing.
        return conform_to_schema(
            df.toDF(*map(str.lower, df.columns)), TREND
        ).withColumn("state", rtrim("state"))

    def publish(
        self, trends: DataFrame, months: Collection[dt.date] | None = None
    ) -> None:
        self._writer(empty(self.spark, TREND), self.table).save(mode="ignore")
        column_mapping = {name.lower(): name for name in self._open().columns}
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        # A task retried after committing inserts its rows again. Numbering identical rows lets DISTINCT drop those
        # duplicates while preserving duplicates in the input.
        copy_no = row_number().over(Window.partitionBy(*TREND).orderBy("state"))
        numbered = (
            conform_to_schema(trends, TREND)
            .fillna(_NULL_CODE_SENTINEL, _CODE_COLUMNS)
            .withColumn("copy_no", copy_no)
        )
        self._writer(numbered.limit(0), staging_table).save()
        try:
            self._writer(numbered, staging_table).save(mode="append")
            self._move_into_place(staging_table, column_mapping, months)
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _move_into_place(
        self,
        staging_table: str,
        column_mapping: Mapping[str, str],
        months: Collection[dt.date] | None,
    ) -> None:
        with self._transaction() as statement:
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            target_columns = {
                name: f"{quote}{column_mapping[name]}{quote}" for name in TREND
            }
            source_exprs = {name: f"{quote}{name}{quote}" for name in TREND}
            source_exprs |= {
                name: f"NULLIF({source_exprs[name]}, '{_NULL_CODE_SENTINEL}')"
                for name in _CODE_COLUMNS
            }
            if months is None:
                statement.executeUpdate(f"DELETE FROM {self.table}")
            for month in months or ():
                statement.executeUpdate(
                    f"DELETE FROM {self.table} WHERE {target_columns['monthyear']} = {{d '{month}'}}"
                )
            statement.executeUpdate(
                f"INSERT INTO {self.table} ({', '.join(target_columns.values())}) "
                f"SELECT {', '.join(source_exprs.values())} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            )

    def _exists(self) -> bool:
        try:
            with self._transaction() as statement:
                statement.executeQuery(
                    f"SELECT 1 FROM {self.table} WHERE 1 = 0"
                ).close()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def _open(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.table, properties=dict(self.properties)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        options = {"url": self.url, "dbtable": table, "numPartitions": _MAX_CONNECTIONS}
        return df.write.format("jdbc").options(
            **options, createTableColumnTypes=_CODE_COLUMN_TYPES, **self.properties
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        if "driver" in self.properties:
            # A driver loaded with --jars is only visible to DriverManager after Spark registers it.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])
        java_properties = java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, java_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
