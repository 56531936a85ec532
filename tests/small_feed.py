"""A synthetic three-month feed, small enough to verify by hand. July's files include late-arriving data for June."""

from pathlib import Path

from tests.builders import (
    AUGUST,
    JULY,
    JUNE,
    archive,
    event_line,
    listing,
    mention_line,
    make_trend_row,
    write_file,
)

FILES = {
    "20200615120000.export.CSV": [
        event_line("june", "20200615"),
        event_line("june-mentioned-late", "20200615"),
    ],
    "20200615120000.mentions.CSV": [
        mention_line("june", "20200615120000", confidence=20)
    ],
    "20200715120000.export.CSV": [
        event_line("july"),
        "",
        event_line("june-added-late", "20200630"),
    ],
    "20200715120000.mentions.CSV": [
        mention_line("july", confidence=70),
        mention_line("june", confidence=40),
        mention_line("june-mentioned-late"),
        mention_line("june-added-late"),
    ],
    "20200815120000.export.CSV": [event_line("august", "20200815", goldsteinscale=10)],
    "20200815120000.mentions.CSV": [mention_line("august", "20200815120000")],
}

# Expected trend row per month: at month end (initial) and after all files are processed (revised).
INITIAL_TRENDS = {
    JUNE: make_trend_row(JUNE, confidence=20.0),
    JULY: make_trend_row(JULY, confidence=70.0),
    AUGUST: make_trend_row(AUGUST, score=100.0),
}
REVISED_TRENDS = {
    **INITIAL_TRENDS,
    JUNE: make_trend_row(JUNE, events=3, score=150.0, confidence=130.0),
}


def archives() -> list[dict]:
    return [archive(file_name, lines) for file_name, lines in FILES.items()]


def write_landed_files(root: Path) -> str:
    for file_name, lines in FILES.items():
        write_file(
            root
            / "recent"
            / ("events" if "export" in file_name else "mentions")
            / file_name,
            lines,
        )
    return str(root)


def write_downloads(download_dir: Path, downloads: list[dict]) -> None:
    """Put archives into a download folder, and list them in its ``manifest.txt``."""
    write_file(download_dir / "manifest.txt", map(listing, downloads))
    for download in downloads:
        (download_dir / download["file_name"]).write_bytes(download["zip_bytes"])
