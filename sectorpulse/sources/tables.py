"""Read the feed's tables from a dataset, a directory of ``NAME.parquet`` files or subdirectories."""

from pyspark.sql import DataFrame, SparkSession

from sectorpulse import schemas
from sectorpulse.session import apply_tuning_defaults

TABLES = {
    "news_events": schemas.EVENT,
    "news_mentions": schemas.MENTION,
    "event_lines": schemas.LINE,
    "mention_lines": schemas.LINE,
    "stored_events": schemas.STORED_LINE,
    "stored_mentions": schemas.STORED_LINE,
    "feed_manifest": schemas.MANIFEST,
    "feed_archives": schemas.ARCHIVE,
    "published_trends": {**schemas.TREND, "event_counts": "int"},
    "sector_menu": schemas.SECTOR_MENU,
    "state_menu": schemas.STATE_MENU,
}

# Limit the micro-batch size so a failure reprocesses one batch rather than the whole backlog.
BYTES_PER_TRIGGER = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    apply_tuning_defaults(spark)
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def with_line_id(df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``line_no`` from file metadata so table rows can be loaded into a store like raw lines."""
    return df.selectExpr(
        "_metadata.file_path", "_metadata.row_index + 1 AS line_no", "*"
    )


def read_news(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed events and their mentions."""
    return read_table(spark, data_dir, "news_events"), read_table(
        spark, data_dir, "news_mentions"
    )


def read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the manifest and the downloaded archives."""
    return read_table(spark, data_dir, "feed_manifest"), read_table(
        spark, data_dir, "feed_archives"
    )


def read_menus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the dashboard's sector and state menu options."""
    return read_table(spark, data_dir, "sector_menu"), read_table(
        spark, data_dir, "state_menu"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a table's existing and newly added files."""
    apply_tuning_defaults(spark)
    # The file source rejects a single-file path but accepts a glob, which matches both files and directories.
    return (
        spark.readStream.schema(schemas.to_ddl(TABLES[name]))
        .options(**file_stream_options(bytes_per_trigger))
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def file_stream_options(bytes_per_trigger: int = BYTES_PER_TRIGGER) -> dict[str, str]:
    """Return the options shared by all file streams.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the newest one seen.
    """
    return {"maxBytesPerTrigger": str(bytes_per_trigger), "maxFileAge": "36500d"}
