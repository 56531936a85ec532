"""Parse tab-separated lines into typed events and mentions.

Spark's CSV reader is not used: it validates only the columns a query reads, so the dropped rows vary by query, and it
treats unbalanced quotes in URLs as field quoting. This parser validates the whole line and treats quotes as literals.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, split, when

from sectorpulse import schemas
from sectorpulse.functions.dates import day_of_time, parse_day
from sectorpulse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from sectorpulse.operators.frames import with_column_evaluated_once
from sectorpulse.schemas import LINE_ID, Schema

REJECTED_LINE: Schema = {
    "kind": "string",
    **LINE_ID,
    "reason": "string",
    "field_count": "int",
    "line_text": "string",
}


@dataclass(frozen=True, eq=False)
class FileKind:
    """Format specification for a kind of feed file: events or mentions."""

    folder: str
    marker: str
    layouts: tuple[Schema, ...]
    number_field: str
    number_format: str
    date_field: str
    date_parser: Callable[[Column | str], Column]

    @property
    def schema(self) -> Schema:
        """The widest layout. Fields missing from a narrower layout are parsed as null."""
        return max(self.layouts, key=len)

    def day(self) -> Column:
        """Return the record's date, or null if its date field is invalid."""
        return self.date_parser(self.date_field)


EVENTS = FileKind(
    folder="events",
    marker="export",
    layouts=(schemas.EVENT, schemas.WIDE_EVENT),
    number_field="goldsteinscale",
    number_format=DECIMAL_PATTERN,
    date_field="sqldate",
    date_parser=parse_day,
)
MENTIONS = FileKind(
    folder="mentions",
    marker="mentions",
    layouts=(schemas.MENTION,),
    number_field="confidence",
    number_format=INTEGER_PATTERN,
    date_field="mentiontimedate",
    date_parser=day_of_time,
)
KINDS = (EVENTS, MENTIONS)


def parse_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Replace ``line_text`` with the typed fields of ``kind``, dropping malformed lines. Empty fields become null."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    return (
        _split_fields(lines)
        .filter(_malformed_reason(kind).isNull())
        .selectExpr(*passthrough_cols, *_typed_fields(kind))
    )


def validate_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Split and validate lines in a single pass, adding all columns needed for loading.

    Valid lines get their ``fields`` and date field. Rejected lines keep their ``line_text`` and get the first
    applicable ``reason``: ``blank``, ``field_count``, ``bad_number`` or ``bad_date`` (well-formed, but with no valid
    partition date).
    """
    raw_date = F.expr(_field_sql(kind, kind.date_field))
    reason = _malformed_reason(kind).when(
        kind.date_parser(raw_date).isNull(), "bad_date"
    )
    is_valid = col("reason").isNull()
    return with_column_evaluated_once(
        _split_fields(lines), "reason", reason
    ).withColumns(
        {
            "field_count": size("fields"),
            kind.date_field: when(is_valid, raw_date),
            "fields": when(is_valid, col("fields")),
            "line_text": when(~is_valid, col("line_text")),
        }
    )


def get_valid_records(validated: DataFrame, kind: FileKind) -> DataFrame:
    """Return typed records for the lines that passed validation."""
    return validated.filter(col("reason").isNull()).selectExpr(
        *LINE_ID, *_typed_fields(kind)
    )


def get_rejected_lines(validated: DataFrame, kind: FileKind) -> DataFrame:
    """Return the lines that failed validation."""
    return (
        validated.filter(col("reason").isNotNull())
        .withColumn("kind", lit(kind.folder))
        .select(*REJECTED_LINE)
    )


def rejected_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Validate raw lines and return the rejected ones, each with the first applicable reason."""
    return get_rejected_lines(validate_lines(lines, kind), kind)


def _typed_fields(kind: FileKind) -> list[str]:
    field_exprs = {name: _field_sql(kind, name) for name in kind.schema}
    return [
        f"try_cast(if({expr} = '', NULL, {expr}) AS {kind.schema[name]}) AS {name}"
        for name, expr in field_exprs.items()
    ]


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_column_evaluated_once(lines, "fields", split("line_text", "\t"))


def _field_sql(kind: FileKind, name: str) -> str:
    """Build a SQL expression for a field's raw text, using the line's field count to select the layout."""
    positions = {
        len(layout): list(layout).index(name)
        for layout in kind.layouts
        if name in layout
    }
    if len(positions) == len(kind.layouts) and len(set(positions.values())) == 1:
        return f"get(fields, {positions[len(kind.schema)]})"
    branches = " ".join(
        f"WHEN {field_count} THEN {position}"
        for field_count, position in positions.items()
    )
    return f"get(fields, CASE size(fields) {branches} END)"


def _malformed_reason(kind: FileKind) -> Column:
    raw_number = F.expr(_field_sql(kind, kind.number_field))
    return (
        when(col("line_text") == "", "blank")
        .when(
            ~size("fields").isin([len(layout) for layout in kind.layouts]),
            "field_count",
        )
        .when((raw_number != "") & ~raw_number.rlike(kind.number_format), "bad_number")
    )
