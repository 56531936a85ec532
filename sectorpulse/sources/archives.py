"""Read downloaded zip archives as rows of ``file_name``, ``fetched_at`` and ``zip_bytes``."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from sectorpulse.sources.tables import file_stream_options

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_archives(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read the ``.zip`` files in a download directory. Filtering on ``file_name`` prunes files without opening them."""
    return _scan(spark.read, download_dir)


def stream_archives(spark: SparkSession, download_dir: str) -> DataFrame:
    """Stream archives as they arrive in a download directory."""
    return _scan(spark.readStream.options(**file_stream_options()), download_dir)


def _scan(reader: DataFrameReader | DataStreamReader, download_dir: str) -> DataFrame:
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE)
        .option("pathGlobFilter", "*.zip")
        .load(download_dir)
    )
    return files.select(
        "_metadata.file_name",
        col("modificationTime").alias("fetched_at"),
        col("content").alias("zip_bytes"),
    )
