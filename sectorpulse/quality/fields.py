"""Field-level data quality checks for the typed event and mention tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    trunc,
    when,
    zeroifnull,
)

from sectorpulse.functions.dates import day_of_time, parse_day, parse_month, parse_year
from sectorpulse.schemas import EVENT_ID

# The fields that determine an event's grouping keys and score.
_TRACKED_FIELDS = {
    "score": "goldsteinscale",
    "sector": "actor1type1code",
    "place": "actor1geo_adm1code",
    "month": "monthyear",
}


def find_date_problems(events: DataFrame) -> DataFrame:
    """Return one row per event row and date ``problem``: invalid, inconsistent, or added in a later month."""
    passthrough_cols = [EVENT_ID, "sqldate", "monthyear", "year", "dateadded"]
    parsed = events.select(
        *passthrough_cols,
        trunc(parse_day("sqldate"), "month").alias("happened"),
        parse_month("monthyear").alias("stated_month"),
        parse_year("year").alias("stated_year"),
        trunc(
            coalesce(day_of_time("dateadded"), parse_day("dateadded")), "month"
        ).alias("added"),
    )
    problem_conditions = {
        "bad_sqldate": "happened IS NULL",
        "bad_monthyear": "stated_month IS NULL",
        "bad_year": "stated_year IS NULL",
        "bad_dateadded": "added IS NULL",
        "month_mismatch": "stated_month != happened",
        "year_mismatch": "stated_year != year(happened)",
        "late_month": "added > happened",
    }
    problems = array(
        *(when(expr(condition), name) for name, condition in problem_conditions.items())
    )
    return parsed.select(*passthrough_cols, explode(problems).alias("problem")).filter(
        col("problem").isNotNull()
    )


def find_reissue_changes(events: DataFrame) -> DataFrame:
    """Return reissued events whose score, sector, location or month changed, with a change flag for each field."""

    def has_changed(field: str) -> Column:
        partially_null = count(field).between(1, count("*") - 1)
        return partially_null | ~F.min(field).eqNullSafe(F.max(field))

    change_flags = {
        f"{label}_changed": has_changed(field)
        for label, field in _TRACKED_FIELDS.items()
    }
    event_history = (
        events.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID)
        .agg(
            count("*").alias("deliveries"),
            F.min("dateadded").alias("first_added"),
            F.max("dateadded").alias("last_added"),
            *(flag.alias(name) for name, flag in change_flags.items()),
        )
    )
    return event_history.filter(" OR ".join(change_flags))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return null and exact distinct counts per column, plus empty count and maximum length for string columns.

    Profiles all columns in one scan. Values are pre-aggregated before the shuffle, so skewed columns are cheap.
    """
    # Adding zero normalizes -0.0 to 0.0; they are numerically equal but would cast to different strings.
    cast_exprs = (
        f"CAST(`{name}`{' + 0' if dtype in ('float', 'double') else ''} AS string)"
        for name, dtype in df.dtypes
    )
    values = df.selectExpr(
        f"posexplode(array({', '.join(cast_exprs)})) AS (position, value)"
    )
    stats = (
        values.groupBy("position", "value")
        .agg(count("*").alias("copies"))
        .groupBy("position")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(copies) FILTER (WHERE value = '') AS empty_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    columns = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("position", "column_name")
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return columns.join(stats, "position", "left").select(
        lit(table_name).alias("table_name"),
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(is_string, zeroifnull("empty_count")).alias("empty_count"),
        when(is_string, col("max_length")).alias("max_length"),
    )
