"""General-purpose helpers for reshaping DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    row_number,
    split,
    when,
)

from sectorpulse.schemas import Schema

_SEPARATOR, _NULL_FIELD = "\t", "\0"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling any missing from ``df`` with nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in schema.items()
    )
    return df.selectExpr(*casts)


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).limit(0), schema)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that uses it, but cannot do so through a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def pack_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack string ``columns`` into one tab-separated ``line`` column to reduce shuffle and sort size.

    Spark uses eight bytes per column and pads each string to a multiple of eight, which outweighs a short field's
    data. Rows that cannot be packed losslessly keep their values in the ``verbatim`` array instead.
    """
    text = concat_ws(" ", "fields")
    needs_verbatim = (
        text.contains(_SEPARATOR) | text.contains(_NULL_FIELD) | ~is_valid_utf8(text)
    )
    return (
        df.withColumn("fields", array(*columns))
        .withColumn("verbatim", when(needs_verbatim, col("fields")))
        .withColumn(
            "line",
            when(
                col("verbatim").isNull(), array_join("fields", _SEPARATOR, _NULL_FIELD)
            ),
        )
        .drop("fields", *columns)
    )


def unpack_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by :func:`pack_fields`."""
    with_fields = df.withColumn(
        "fields", coalesce("verbatim", split("line", _SEPARATOR))
    )

    def decode_field(index: int) -> Column:
        value = get("fields", index)
        return when((value != _NULL_FIELD) | col("verbatim").isNotNull(), value)

    unpacked = with_fields.withColumns(
        {name: decode_field(index) for index, name in enumerate(columns)}
    )
    return unpacked.drop("line", "verbatim", "fields")


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only a few rows per task.
    """
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def expand_grouping_sets(
    df: DataFrame, groupings: Iterable[Sequence[str]]
) -> DataFrame:
    """Replicate each row once per grouping set, setting the grouping columns outside that set to null.

    ``GROUPING SETS`` does the same but loses the input partitioning. A generator preserves it, so input partitioned
    by event id supports a distinct id count in every subtotal without another shuffle.
    """
    groupings = list(groupings)
    group_columns = list(
        dict.fromkeys(name for grouping in groupings for name in grouping)
    )
    struct_exprs = (
        "struct({})".format(
            ", ".join(
                name if name in grouping else f"NULL AS {name}"
                for name in group_columns
            )
        )
        for grouping in groupings
    )
    other_columns = [name for name in df.columns if name not in group_columns]
    return df.selectExpr(*other_columns, f"inline(array({', '.join(struct_exprs)}))")
