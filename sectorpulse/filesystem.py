"""Directory and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from sectorpulse.sinks.task_folder import MARKER, S3_SCHEMES, TaskFolder

# Maps Hadoop S3A config keys (without the `fs.s3a.` prefix) to Arrow option names.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves identically on every cluster node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file if it does not exist. The file is empty, so creation is atomic even on object stores."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` rather than overwriting an existing target."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def resolve_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Return a ``TaskFolder`` that lets Python tasks access ``path`` with Spark's endpoint and credentials."""
    uri = qualify_path(spark, path)
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        mark(spark, f"{uri}/{MARKER}")
    return TaskFolder(
        uri, s3_options(spark, location.split("/")[2]) if scheme in S3_SCHEMES else {}
    )


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A configuration for a bucket to Arrow S3 client arguments."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_conf(key: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{key}") or hadoop_conf.get(
            f"fs.s3a.{key}"
        )

    options = {
        arrow_key: value
        for key, arrow_key in _S3_OPTIONS.items()
        if (value := get_conf(key))
    }
    return {
        **options,
        "scheme": "http" if get_conf("connection.ssl.enabled") == "false" else "https",
    }


def create_temp_dir(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier.

    Raises ``FileExistsError`` if the directory exists, so cleanup never deletes pre-existing data.
    """
    fs, temp_path = _resolve_path(spark, folder)
    if fs.exists(temp_path):
        raise FileExistsError(folder)
    fs.mkdirs(temp_path)
    fs.deleteOnExit(temp_path)

    def cleanup() -> None:
        fs.delete(temp_path, True)
        fs.cancelDeleteOnExit(temp_path)

    return cleanup
