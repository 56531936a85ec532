"""Cogroup query rows with the target rows they search, in tiles of bounded size."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sectorpulse.operators.joins import HotKeys


class Side(NamedTuple):
    """One side of a tiled search: its rows, its id column, and the hot keys to split by salting."""

    rows: DataFrame
    identity: str
    crowded: HotKeys

    @classmethod
    def of(cls, df: DataFrame, key: str, id_column: str, rows_per_tile: int) -> "Side":
        """Build a side by counting rows per key, so that each tile gets at most about ``rows_per_tile`` of them."""
        return cls(df, id_column, HotKeys.of_rows(df, key, rows_per_tile))


def search_tiles(
    queries: Side,
    targets: Side,
    key: str,
    search: Callable[[pa.Table, pa.Table], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``search`` per tile, so that each query and target pair sharing a key appears in exactly one call.

    ``search`` receives non-empty tables of queries and targets, and yields the columns of ``schema``.
    """

    def search_tile(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and target_table.num_rows):
            return schema.empty_table()
        results = search(query_table.sort_by(query_id), target_table.sort_by(target_id))
        return pa.Table.from_batches(
            [pa.record_batch(list(columns), schema=schema) for columns in results],
            schema,
        )

    query_id = queries.identity
    target_id = targets.identity
    left = targets.crowded.repeat(
        queries.crowded.split(queries.rows, key, "lane", query_id), key, "part"
    )
    right = queries.crowded.repeat(
        targets.crowded.split(targets.rows, key, "part", target_id), key, "lane"
    )
    tile_keys = [key, "lane", "part"]
    # Re-alias the columns to avoid ambiguous references in the cogroup when both sides derive from the same table.
    left, right = (
        repartition_for_compute(side.toDF(*side.columns), *tile_keys).groupBy(tile_keys)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(search_tile, from_arrow_schema(schema))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data explicitly, so that Spark doesn't coalesce it into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
