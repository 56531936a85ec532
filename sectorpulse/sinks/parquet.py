"""Shared writer for all of the library's Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Override any of these by setting the same key with the `spark.hadoop` prefix.
_HADOOP_DEFAULTS = {
    # The default commit algorithm renames every file again, serially, at job commit. On an object store, where a
    # rename is a copy, that takes longer than the job itself.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}
# Skip Hadoop's local .crc files, since Parquet pages have their own checksums. This applies only in local mode;
# on a cluster, file system configuration is left to the deployment.
_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_parquet(
    df: DataFrame, path: str, partition_columns: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write ``df`` as Parquet, with each task committing its files directly to the destination.

    A failed job leaves partial output, so callers must either ignore it or complete it.
    """
    spark = df.sparkSession
    default_options = _HADOOP_DEFAULTS | (
        _LOCAL_FS_OPTIONS if spark.sparkContext.master.startswith("local") else {}
    )
    options = {
        name: spark.conf.get(f"spark.hadoop.{name}", value)
        for name, value in default_options.items()
    }
    df.write.options(**options).partitionBy(*partition_columns).parquet(path, mode)
