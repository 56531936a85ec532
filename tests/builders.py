"""Test data builders. All events, names and URLs are synthetic."""

import datetime as dt
import hashlib
import io
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sectorpulse import schemas
from sectorpulse.schemas import Schema
from sectorpulse.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from sectorpulse.sources.tables import TABLES

JUNE, JULY, AUGUST = (dt.date(2020, month, 1) for month in (6, 7, 8))

# Force the large-data code paths on small inputs: disable broadcasts and treat keys with over 10 rows as hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "10",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def event(event_id: str | None = "1", day: str = "20200715", **fields) -> dict:
    """Build a California business event with a score of 50. ``fields`` overrides the defaults."""
    return {
        "globaleventid": event_id,
        "sqldate": day,
        "monthyear": day[:6],
        "year": day[:4],
        "actor1code": "USABUS",
        "actor1type1code": "BUS",
        "actor1geo_countrycode": "US",
        "actor1geo_adm1code": "USCA",
        "goldsteinscale": 0.0,
        "dateadded": f"{day}120000",
        **fields,
    }


def mention(
    event_id: str | None = "1", seen: str | None = "20200715130000", **fields
) -> dict:
    """Build a mention with a confidence of 50. ``fields`` overrides the defaults."""
    return {
        "globaleventid": event_id,
        "mentiontimedate": seen,
        "mentionsourcename": "daily.example",
        "mentionidentifier": f"https://daily.example/{event_id}",
        "confidence": 50,
        **fields,
    }


def make_trend_row(
    month: dt.date = JULY,
    events: int = 1,
    score: float | None = 50.0,
    confidence=50.0,
    **fields,
) -> dict:
    """Build the expected trend row for one default event with one default mention. Arguments override its values."""
    values = ("CA", month.year, month, "BUS", events, score, confidence)
    return {**dict(zip(schemas.TREND, values, strict=True)), **fields}


def to_tsv_line(record: Mapping, schema: Schema) -> str:
    return "\t".join(
        "" if record.get(name) is None else str(record[name]) for name in schema
    )


def event_line(*args, **fields) -> str:
    return to_tsv_line(event(*args, **fields), schemas.EVENT)


def mention_line(*args, **fields) -> str:
    return to_tsv_line(mention(*args, **fields), schemas.MENTION)


def make_line_rows(lines: Iterable[str], file_path: str | None = None) -> list[dict]:
    """Build rows for a raw line table, or for a manifest if ``file_path`` is omitted."""
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def write_file(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(encode_lines(lines))


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(member_name: str, lines: Iterable[str] = (), **fields) -> dict:
    """Build the row for a downloaded ZIP archive that contains a single file."""
    return {
        "file_name": f"{member_name}.zip",
        "fetched_at": dt.datetime(2020, 7, 16, tzinfo=dt.UTC),
        "zip_bytes": make_zip({member_name: encode_lines(lines)}),
        **fields,
    }


def listing(download: Mapping) -> str:
    """Build the manifest line for an archive."""
    content = download["zip_bytes"]
    return f"{len(content)} {hashlib.md5(content).hexdigest()} http://feed.example/v2/{download['file_name']}"


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: Schema) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(rows, schema))


def add_rows(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a dataset table as one new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(rows, TABLES[table_name]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_dataset(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are written empty."""
    for table_name in TABLES:
        add_rows(data_dir, table_name, rows_by_table.get(table_name, ()))
    return str(data_dir)


def _make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()),
    )
