"""Unzip archives into the landing directories."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.pandas.types import from_arrow_schema

from sectorpulse import filesystem
from sectorpulse.schemas import Schema
from sectorpulse.sinks import unzip
from sectorpulse.sources.raw_feed import RECENT
from sectorpulse.sources.records import KINDS

cloudpickle.register_pickle_by_value(unzip)

_OUTCOME_TYPE = from_arrow_schema(unzip.OUTCOME)
OUTCOME: Schema = {field.name: field.dataType.simpleString() for field in _OUTCOME_TYPE}


def land_archives(archives: DataFrame, landing_root: str) -> DataFrame:
    """Extract the member of each event or mention archive, unmodified, to ``landing_root/recent/KIND/``.

    Extraction is lazy: files are written when the returned batch or streaming DataFrame is evaluated. It has one row
    per archive, with status ``landed``, ``unreadable``, or ``missing`` if its bytes are null. Re-evaluating it writes
    the same files under the same names.
    """
    routed = archives.select(
        "file_name", _folder().alias("folder"), "zip_bytes"
    ).dropna(subset="folder")
    landing = filesystem.resolve_task_folder(
        archives.sparkSession, f"{landing_root}/{RECENT}"
    )
    # Input splits are based on compressed size, which greatly underestimates the work. The shuffle is relatively cheap.
    return routed.repartition("file_name").mapInArrow(
        partial(unzip.land_batches, landing=landing), _OUTCOME_TYPE
    )


def _folder() -> Column:
    """Return the target directory for ``file_name``, or null if it is not an event or mention archive."""
    file_name = col("file_name")
    return coalesce(
        *(
            when(file_name.endswith(f".{kind.marker}.CSV.zip"), kind.folder)
            for kind in KINDS
        )
    )
