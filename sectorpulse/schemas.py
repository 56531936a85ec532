"""Schemas for the news feed and the trend table.

Schemas are plain ``{column: SQL type}`` mappings, so they can be imported and combined without a session.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

EVENT_ID = "globaleventid"

# Actor types that count as business sectors: police, government, agriculture, business, development,
# education, environment, health, media and non-governmental organisations.
SECTORS = ("COP", "GOV", "AGR", "BUS", "DEV", "EDU", "ENV", "HLH", "MED", "NGO")

# The fields that describe each of an event's two actors and three locations, in file order.
_ACTOR_FIELDS = (
    "code",
    "name",
    "countrycode",
    "knowngroupcode",
    "ethniccode",
    "religion1code",
    "religion2code",
    "type1code",
    "type2code",
    "type3code",
)
_PLACE_FIELDS = (
    "type",
    "fullname",
    "countrycode",
    "adm1code",
    "adm2code",
    "lat",
    "long",
    "featureid",
)


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# The 61 fields of the current event file format, in file order.
WIDE_EVENT: Schema = {
    **_string_fields(EVENT_ID, "sqldate", "monthyear", "year", "fractiondate"),
    **_string_fields(
        *(actor + field for actor in ("actor1", "actor2") for field in _ACTOR_FIELDS)
    ),
    **_string_fields(
        "isrootevent", "eventcode", "eventbasecode", "eventrootcode", "quadclass"
    ),
    "goldsteinscale": "double",
    **_string_fields("nummentions", "numsources", "numarticles", "avgtone"),
    **_string_fields(
        *(
            f"{prefix}geo_{field}"
            for prefix in ("actor1", "actor2", "action")
            for field in _PLACE_FIELDS
        )
    ),
    **_string_fields("dateadded", "sourceurl"),
}

# Older event files lack the three county codes.
EVENT: Schema = {
    name: sql_type
    for name, sql_type in WIDE_EVENT.items()
    if not name.endswith("adm2code")
}

# The 16 fields of a mention file, in file order.
MENTION: Schema = {
    **_string_fields(
        EVENT_ID,
        "eventtimedate",
        "mentiontimedate",
        "mentiontype",
        "mentionsourcename",
        "mentionidentifier",
    ),
    **_string_fields(
        "sentenceid",
        "actor1charoffset",
        "actor2charoffset",
        "actioncharoffset",
        "inrawtext",
    ),
    "confidence": "int",
    **_string_fields(
        "mentiondoclen", "mentiondoctone", "mentiondoctranslationinfo", "extras"
    ),
}

# The source file path and line number uniquely identify a line in any store.
LINE_ID: Schema = {"file_path": "string", "line_no": "bigint"}
LINE: Schema = {**LINE_ID, "line_text": "string"}
# `place` is the line's date as yyyyMMdd, or `quarantine`.
STORED_LINE: Schema = {**LINE, "place": "string"}

MANIFEST: Schema = {"line_no": "bigint", "line_text": "string"}
ARCHIVE: Schema = {
    "file_name": "string",
    "fetched_at": "timestamp",
    "zip_bytes": "binary",
}

SECTOR_MENU: Schema = _string_fields("sector_code", "sector_label")
STATE_MENU: Schema = _string_fields("state_code", "state_label")

TREND_CELL: Schema = {
    "state": "string",
    "year": "int",
    "monthyear": "date",
    "actor1type1code": "string",
}
TREND_METRICS: Schema = {
    "event_counts": "bigint",
    "goldsteinscale_norm_sum": "double",
    "confidence_sum": "double",
}
TREND: Schema = {**TREND_CELL, **TREND_METRICS}


def to_ddl(schema: Schema) -> str:
    """Render a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
