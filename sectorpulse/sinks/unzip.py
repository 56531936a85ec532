"""Executor-side landing logic: extract one member of each zip archive to a file.

Spark can neither read zip archives nor write a file under a given name. This module is pickled by value, so it does
not need to be installed on executors.
"""

import hashlib
import io
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from sectorpulse.sinks.task_folder import TaskFolder

_CHUNK_BYTES = 2**20

OUTCOME = pa.schema(
    [
        ("file_name", pa.string()),
        ("folder", pa.string()),
        ("status", pa.string()),
        ("byte_count", pa.int64()),
        ("line_count", pa.int64()),
        ("content_md5", pa.string()),
    ]
)


class UnreadableArchiveError(Exception):
    """Raised when a zip archive is invalid or truncated, or the expected member is missing or corrupt."""


def land_batches(
    batches: Iterator[pa.RecordBatch], landing: TaskFolder
) -> Iterator[pa.RecordBatch]:
    """Extract each archive under ``landing`` and yield the outcomes.

    Bad archives are reported in ``status``. Storage errors are raised so that Spark retries the task.
    """
    file_system, root = landing.open()
    for batch in batches:
        outcomes = []
        names = batch["file_name"].to_pylist()
        folders = batch["folder"].to_pylist()
        for name, folder, zip_bytes in zip(
            names, folders, batch["zip_bytes"], strict=True
        ):
            outcome = _extract_member(
                file_system,
                f"{root}/{folder}",
                name.removesuffix(".zip"),
                zip_bytes.as_py(),
            )
            outcomes.append({"file_name": name, "folder": folder, **outcome})
        yield pa.RecordBatch.from_pylist(outcomes, OUTCOME)


def _iter_member_chunks(zip_bytes: bytes, member: str) -> Iterator[bytes]:
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive, archive.open(
            member
        ) as source:
            while chunk := source.read(_CHUNK_BYTES):
                yield chunk
    except MemoryError:
        raise
    except Exception as error:
        # Corruption raises many unrelated exception types, depending on its location and the compression method.
        raise UnreadableArchiveError(member) from error


def _extract_member(
    file_system: fs.FileSystem, folder: str, member: str, zip_bytes: bytes | None
) -> dict:
    """Extract to a hidden temp file and rename it once the checksum passes, so readers never see a partial file."""
    if zip_bytes is None:
        return {"status": "missing"}
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    digest = hashlib.md5(usedforsecurity=False)
    byte_count = 0
    newline_count = 0
    has_unterminated_line = False
    try:
        with file_system.open_output_stream(temp_path, compression=None) as target:
            for chunk in _iter_member_chunks(zip_bytes, member):
                target.write(chunk)
                digest.update(chunk)
                byte_count += len(chunk)
                newline_count += chunk.count(b"\n")
                has_unterminated_line = not chunk.endswith(b"\n")
    except UnreadableArchiveError:
        file_system.delete_file(temp_path)
        return {"status": "unreadable"}
    # The member name comes from the feed, so escape its slashes to prevent path traversal.
    file_system.move(temp_path, f"{folder}/{quote(member, safe='')}")
    return {
        "status": "landed",
        "byte_count": byte_count,
        "line_count": newline_count + has_unterminated_line,
        "content_md5": digest.hexdigest(),
    }
