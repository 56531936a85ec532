"""Direct file access from Python tasks, using the session's storage settings.

This module imports nothing from the rest of the package and is pickled by value, so it does not need to be installed
on executors.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker file written to a mounted directory before tasks use it. If a task cannot see it, the path is not shared.
MARKER = "_shared"

S3_SCHEMES = ("s3", "s3a", "s3n")


@dataclass(frozen=True)
class TaskFolder:
    """A directory identified by an absolute ``uri``, with PyArrow client options if it is on S3."""

    uri: str
    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the directory's path within it."""
        scheme, path = self.uri.split(":", 1)
        if scheme in S3_SCHEMES:
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        if scheme != "file":
            return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
        local_fs = fs.LocalFileSystem(use_mmap=True)
        if not local_fs.get_file_info(f"{path}/{MARKER}").is_file:
            raise FileNotFoundError(f"{self.uri} is not shared with the executors")
        return local_fs, path
