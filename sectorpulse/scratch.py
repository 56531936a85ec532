"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from sectorpulse import filesystem
from sectorpulse.sinks.parquet import write_parquet

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def resolve_work_folder(spark: SparkSession, output_path: str | None) -> str:
    """The folder that the caller chose for a job's output, or else a new one under ``spark.checkpoint.dir``."""
    return output_path or _new_scratch_path(spark, "job")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    The table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer accurate size
    statistics for choosing broadcast joins. It is kept until the innermost :func:`scratch_scope` exits or, outside
    any scope, until the application ends.
    """
    spark = rows.sparkSession
    temp_dir = _new_scratch_path(spark, purpose)
    remove_temp_dir = filesystem.create_temp_dir(spark, temp_dir)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(remove_temp_dir)
    write_parquet(rows, f"{temp_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of an iterative computation and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute(), purpose)


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{_get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorpulse-"))
    return sc.getCheckpointDir()
