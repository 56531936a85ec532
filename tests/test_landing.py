"""Test archive extraction and ingestion jobs, using Python's ``zipfile`` as the reference."""

import hashlib
import io
import os
import zipfile
import zlib
from pathlib import Path

import pytest

from sectorpulse import filesystem, schemas
from sectorpulse.definitions import sql_definition
from sectorpulse.plans.ingest import ingest
from sectorpulse.plans.queries import (
    feed_ingest,
    monthly_trend_load,
    scheduled_month_run,
)
from sectorpulse.sinks.landing import land_archives
from sectorpulse.sinks.task_folder import MARKER, TaskFolder
from sectorpulse.sources.queries import manifest_file_selection
from sectorpulse.streaming.queries import stream_archive_ingest
from tests.builders import (
    JULY,
    archive,
    make_df,
    listing,
    make_line_rows,
    write_dataset,
    make_zip,
)
from tests.compare import assert_rows, collect_sorted_column, collect_rows, run_sql

FOLDERS = {"export": "events", "mentions": "mentions"}


def read_archive_members(data_dir: str) -> dict[str, bytes | None]:
    """Map each event and mention archive's member name to its content, or to ``None`` if unreadable."""
    members = {}
    for row in run_sql(data_dir, "SELECT file_name, zip_bytes FROM feed_archives"):
        name = row["file_name"].removesuffix(".zip")
        if name.endswith((".export.CSV", ".mentions.CSV")):
            try:
                members[name] = zipfile.ZipFile(io.BytesIO(row["zip_bytes"])).read(name)
            except (zipfile.BadZipFile, zlib.error, KeyError, EOFError):
                members[name] = None
    return members


def read_landed_files(root: str) -> dict[str, bytes]:
    landed_paths = (
        path
        for path in Path(root).rglob("*")
        if path.is_file() and MARKER not in path.name
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in landed_paths}


def test_ingest_reports_every_selected_file(spark, data):
    members, expected = read_archive_members(data), []
    for row in run_sql(data, sql_definition(manifest_file_selection)):
        name = f"{row['file_id']}.{row['kind']}.CSV"
        content = members.get(name)
        expected.append(
            {
                "file_name": name,
                "folder": FOLDERS[row["kind"]],
                "status": (
                    "missing"
                    if name not in members
                    else "unreadable" if content is None else "landed"
                ),
                "byte_count": None if content is None else len(content),
                "content_md5": (
                    None if content is None else hashlib.md5(content).hexdigest()
                ),
            }
        )
    assert_rows(feed_ingest(spark, data), expected)


def test_streaming_ingest_reports_every_archive(spark, data):
    expected = [
        {
            "file_name": f"{name}.zip",
            "folder": FOLDERS[name.split(".")[-2]],
            "status": "unreadable" if content is None else "landed",
            "byte_count": None if content is None else len(content),
            "line_count": (
                None if content is None else len(io.BytesIO(content).readlines())
            ),
        }
        for name, content in read_archive_members(data).items()
    ]
    assert_rows(stream_archive_ingest(spark, data), expected)


def test_scheduled_run_matches_monthly_load_of_extracted_lines(spark, data, tmp_path):
    manifest_text = "\n".join(
        row["line_text"] for row in run_sql(data, "SELECT line_text FROM feed_manifest")
    )
    lines_by_folder = {"events": [], "mentions": []}
    for name, content in read_archive_members(data).items():
        if content and f"{name}.zip" in manifest_text:
            folder = FOLDERS[name.split(".")[-2]]
            lines_by_folder[folder] += make_line_rows(
                content.decode().split("\n"), f"recent/{folder}/{name}"
            )
    landed_dir = write_dataset(
        tmp_path,
        event_lines=lines_by_folder["events"],
        mention_lines=lines_by_folder["mentions"],
    )
    expected = run_sql(landed_dir, sql_definition(monthly_trend_load))
    assert expected
    assert_rows(scheduled_month_run(spark, data), expected)


def test_land_archives_extracts_only_intact_members_and_preserves_bytes(
    spark, tmp_path
):
    # The file contents and the corruption are synthetic.
    binary_content = b"\xff\xfe not text\r\n\x00"
    large_content = b"0123456789\n" * 300_000
    corrupt_zip = make_zip({"4.export.CSV": large_content}, zipfile.ZIP_STORED).replace(
        b"9\nPK", b"8\nPK"
    )
    archives = [
        archive(
            "1.export.CSV",
            zip_bytes=make_zip({"extra": b"x", "1.export.CSV": binary_content}),
        ),
        archive(
            "2.mentions.CSV", zip_bytes=make_zip({"2.mentions.CSV": large_content})
        ),
        archive("3.mentions.CSV"),
        archive("4.export.CSV", zip_bytes=corrupt_zip),
        archive("../5.export.CSV", ["outside"]),
    ]
    root = str(tmp_path / "with space")
    report_df = land_archives(make_df(spark, archives, schemas.ARCHIVE), root)
    assert collect_sorted_column(report_df, "status") == ["landed"] * 4 + ["unreadable"]
    assert read_landed_files(root) == {
        "recent/events/1.export.CSV": binary_content,
        "recent/mentions/2.mentions.CSV": large_content,
        "recent/mentions/3.mentions.CSV": b"",
        "recent/events/..%2F5.export.CSV": b"outside\n",
    }


def test_rerun_completes_interrupted_ingest(spark, warehouse):
    archives = [
        archive("20200701000000.export.CSV", ["a", "b"]),
        archive("20200701000000.mentions.CSV", ["c"]),
    ]
    manifest_df = make_df(
        spark, make_line_rows(map(listing, archives * 2)), schemas.MANIFEST
    )
    root = warehouse.landing().root

    first_report_df = ingest(
        manifest_df, make_df(spark, archives[:1], schemas.ARCHIVE), warehouse, JULY
    )
    assert collect_sorted_column(first_report_df, "status") == ["landed", "missing"]
    Path(root, "recent/events/20200701000000.export.CSV").write_bytes(b"a")

    ingest(manifest_df, make_df(spark, archives, schemas.ARCHIVE), warehouse, JULY)
    assert sorted(read_landed_files(root).values()) == [b"a\nb\n", b"c\n"]
    assert [
        row["status"] for row in collect_rows(warehouse.landing_report().read())
    ] == ["landed", "landed"]


def test_rerun_extracts_only_stale_or_truncated_files(spark, warehouse):
    names = [f"2020070{day}000000.export.CSV" for day in (1, 2, 3)]
    archives = [archive(name, ["a"]) for name in names]
    input_dfs = make_df(
        spark, make_line_rows(map(listing, archives)), schemas.MANIFEST
    ), make_df(spark, archives, schemas.ARCHIVE)
    first_report_rows = collect_rows(ingest(*input_dfs, warehouse, JULY))
    intact_file, stale_file, truncated_file = (
        Path(warehouse.landing().root, "recent/events", name) for name in names
    )
    original_mtime = intact_file.stat().st_mtime_ns
    stale_file.write_bytes(b"b\n")
    os.utime(stale_file, (1, 1))
    truncated_file.write_bytes(b"")

    assert_rows(ingest(*input_dfs, warehouse, JULY), first_report_rows)
    assert intact_file.stat().st_mtime_ns == original_mtime
    assert stale_file.read_bytes() == truncated_file.read_bytes() == b"a\n"


def test_task_folder_rejects_unshared_path(tmp_path):
    with pytest.raises(FileNotFoundError, match="not shared"):
        TaskFolder(f"file:{tmp_path}").open()


def test_s3_options_are_read_from_session_config(spark, settings):
    # The endpoints and access key are dummy values.
    settings(
        {
            "fs.s3a.endpoint": "all.example",
            "fs.s3a.bucket.feed.endpoint": "feed.example",
            "fs.s3a.access.key": "made-up",
        }
    )
    expected = {
        "endpoint_override": "feed.example",
        "access_key": "made-up",
        "scheme": "https",
    }
    assert filesystem.s3_options(spark, "feed") == expected
    assert filesystem.s3_options(spark, "other")["endpoint_override"] == "all.example"
