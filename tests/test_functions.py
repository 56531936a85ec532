"""Tests for the column expressions that parse and normalize the feed's text fields."""

import datetime as dt
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from sectorpulse.functions import dates, numbers, text
from sectorpulse.operators.series import MonthRange
from tests.compare import collect_rows

TIMESTAMPS = [
    "".join(parts)
    for parts in product(
        ["0000", "0001", "1582", "1900", "1969", "2019", "2020", "9999"],
        ["00", "02", "03", "10", "11", "13"],
        ["00", "01", "08", "10", "29", "31"],
        ["000000", "013000", "023000", "235959", "240000", "126000", "120060"],
    )
]
MALFORMED_VALUES = [
    None,
    "",
    " 202007",
    "202007\n",
    "20200715\n",
    "+2020071",
    "2020-7-1",
    "٢٠٢٠٠٧",
    "20200715120000\n",
    "9" * 15,
]


def evaluate_expression(spark, expression, values: list) -> list:
    result_df = spark.createDataFrame(values, "string").select(
        expression.alias("result")
    )
    return [row["result"] for row in collect_rows(result_df)]


def parse_reference_time(value: str | None, digits: int) -> dt.datetime | None:
    if not re.fullmatch(f"[0-9]{{{digits}}}", value or ""):
        return None
    padded = value + "00000101000000"[digits:]
    try:
        return dt.datetime(int(padded[:4]), *map(int, re.findall("..", padded[4:])))
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("parser", "digits", "reduced"),
    [
        (dates.parse_month, 6, dt.datetime.date),
        (dates.parse_day, 8, dt.datetime.date),
        (dates.parse_time, 14, lambda timestamp: timestamp),
        (dates.day_of_time, 14, dt.datetime.date),
        (dates.month_of_time, 14, lambda timestamp: timestamp.date().replace(day=1)),
    ],
)
def test_date_parsers_match_python_datetime(spark, parser, digits, reduced):
    values = [
        *{timestamp[:length] for timestamp in TIMESTAMPS for length in (6, 8, 13, 14)},
        *MALFORMED_VALUES,
    ]
    reference_times = [parse_reference_time(value, digits) for value in values]
    assert evaluate_expression(spark, parser("value"), values) == [
        timestamp and reduced(timestamp) for timestamp in reference_times
    ]


def test_arrived_before_excludes_cutoff_and_nulls(spark):
    is_before_cutoff = dates.arrived_before("value", dt.date(2020, 7, 1))
    assert evaluate_expression(
        spark, is_before_cutoff, ["20200630235959", "20200701", "20200701000000", None]
    ) == [True, False, False, False]


def test_month_prefix_is_zero_padded():
    assert dates.month_prefix(dt.date(2020, 1, 31)) == "202001"


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_values = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e2",
        "+4",
        " 4",
        "4.",
        ".5",
        "4d",
        "4\n",
        "٤",
    ]
    assert evaluate_expression(
        spark, numbers.parse_number("value"), ["-96.5", "007", *invalid_values]
    ) == [-96.5, 7.0, *[None] * len(invalid_values)]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert evaluate_expression(
        spark, numbers.percent(lit(1), col("value").cast("int")), ["4", "0", None]
    ) == [25.0, None, None]


def test_name_match_key_normalizes_only_formatting_variants(spark):
    name_variants = [
        "École Unie",
        "  ECOLE   UNIE ",
        "École-unie",
        "The Ecole Unie, Inc.",
        "E.C.O.L.E. UNIE",
    ]
    assert set(
        evaluate_expression(spark, text.name_match_key("value"), name_variants)
    ) == {"ECOLE UNIE"}
    unchanged_names = ["THEATRE TESCO", "DISTRICT 9", "港", None]
    assert (
        evaluate_expression(spark, text.name_match_key("value"), unchanged_names)
        == unchanged_names
    )


def test_month_range_is_inclusive():
    months = MonthRange.ending(dt.date(2020, 12, 1), 24)
    assert (months.first, len(months)) == (dt.date(2019, 1, 1), 24)


@pytest.mark.parametrize("first", [dt.date(2020, 1, 2), dt.date(2021, 1, 1)])
def test_month_range_rejects_mid_month_or_reversed_bounds(first):
    with pytest.raises(ValueError, match="first days"):
        MonthRange(first, dt.date(2020, 12, 1))
