"""Read text files as numbered lines while keeping large files split across many tasks."""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from sectorpulse.scratch import materialize

_SPLIT = ["file_path", "split_start"]


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, path_prefix: str = ""
) -> DataFrame:
    """Read lines with their ``file_path`` (``path_prefix`` plus the file name) and input split offset.

    Line feed is the only line separator; carriage returns are preserved as data.
    """
    return reader.text(path, lineSep="\n").select(
        concat(lit(path_prefix), "_metadata.file_name").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a ``read_order`` column that records the scan order and is consecutive within each input split."""
    return lines.withColumn("read_order", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file: the position within the split plus the line counts of preceding splits.

    The lines are not shuffled as long as Spark can broadcast the split offsets. ``lines`` is evaluated twice and must
    be partitioned identically both times. This holds for a materialized table or a micro-batch, but not for a direct
    file scan, whose splits depend on the number of active executors.
    """
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets = (
        lines.groupBy(_SPLIT)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            *_SPLIT,
            (F.sum("lines").over(file_window) - col("last_read")).alias("shift")
        )
    )
    numbered = lines.join(materialize(offsets, "splits"), _SPLIT).withColumn(
        "line_no", expr("read_order + shift")
    )
    return numbered.drop("split_start", "read_order", "shift")
