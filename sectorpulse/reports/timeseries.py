"""Time series reports by state and sector.

Except for :func:`detect_daily_spikes`, every function takes the result of ``operators.trends.monthly_totals``. Windows
therefore run over monthly aggregates rather than individual events. Their frames are measured in calendar months, so
a missing month is treated as having zero events.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    last,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from sectorpulse.functions.dates import month_number, parse_day
from sectorpulse.functions.numbers import snap_to_zero, percent
from sectorpulse.operators.events import per_event, aggregate_by_group, sector_facts
from sectorpulse.operators.frames import top_n_per_group
from sectorpulse.operators.series import SERIES_KEYS, MonthRange, densify_series
from sectorpulse.schemas import SECTORS


def compute_growth(totals: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in event counts."""
    events = col("events")
    prev_month_events = _lagged_events(1)
    prev_year_events = _lagged_events(12)
    return totals.select(
        *SERIES_KEYS,
        "month",
        events,
        prev_month_events.alias("prev_month_events"),
        prev_year_events.alias("prev_year_events"),
        percent(events - prev_month_events, prev_month_events).alias("mom_percent"),
        percent(events - prev_year_events, prev_year_events).alias("yoy_percent"),
    )


def compute_moving_average(totals: DataFrame) -> DataFrame:
    """Compute trailing three-month averages of event count and score, plus the year-to-date event count."""
    rolling_window = _monthly_window().rangeBetween(-2, 0)
    return totals.select(
        *SERIES_KEYS,
        "month",
        "events",
        (F.sum("events").over(rolling_window) / 3).alias("events_3m"),
        try_divide(
            F.sum("score_sum").over(rolling_window),
            F.sum("scored_rows").over(rolling_window),
        ).alias("score_3m"),
    ).withColumn(
        "events_ytd",
        F.sum("events").over(
            Window.partitionBy(*SERIES_KEYS, year("month")).orderBy("month")
        ),
    )


def fill_gaps(
    totals: DataFrame, sector_menu: DataFrame, state_menu: DataFrame, months: MonthRange
) -> DataFrame:
    """Return a row per menu state, menu sector and month in the range. ``filled_score`` is the forward-filled score."""
    sector_codes = sector_menu.agg(collect_list("sector_code")).scalar()
    spine = (
        state_menu.select(
            col("state_code").alias("state"), sector_codes.alias("sectors")
        )
        .select("state", explode("sectors").alias("sector"))
        .select(
            *SERIES_KEYS,
            explode(months.months()).alias("month"),
            lit(True).alias("charted"),
        )
    )
    points = spine.unionByName(
        totals.select(*SERIES_KEYS, "month", "events", "mean_score"),
        allowMissingColumns=True,
    )
    merged = points.groupBy(*SERIES_KEYS, "month").agg(
        zeroifnull(F.max("events")).alias("events"),
        F.max("mean_score").alias("mean_score"),
        bool_or("charted").alias("charted"),
    )
    filled = merged.withColumns(
        {
            "filled_score": last("mean_score", ignorenulls=True).over(
                _monthly_window()
            ),
            "filled_from": F.max(
                when(col("mean_score").isNotNull(), col("month"))
            ).over(_monthly_window()),
        }
    )
    return filled.filter("charted").drop("charted")


def find_growth_streaks(totals: DataFrame) -> DataFrame:
    """Find every maximal streak of consecutive months with month-over-month growth in event count."""
    growth_months = totals.withColumn(
        "rises", col("events") > _lagged_events(1)
    ).filter("rises")
    # Gaps and islands: the month number minus the row number is constant within a streak.
    streaks = growth_months.withColumn(
        "run", month_number("month") - row_number().over(_monthly_window())
    )
    return (
        streaks.groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").cast("int").alias("months"),
            F.min("events").alias("start_events"),
            F.max("events").alias("end_events"),
        )
        .drop("run")
    )


def fit_trend_lines(totals: DataFrame, months: MonthRange) -> DataFrame:
    """Fit a least-squares line to each series' monthly event counts, with x = 0 at the first month of the range."""
    n = len(months)
    sum_x = sum(range(n))
    sum_xx = sum(x * x for x in range(n))
    x, y = months.position(), _to_decimal("events")
    scaled_var_x = float(n * sum_xx - sum_x**2)
    scaled_var_y = _comoment(n, F.sum(y * y), F.sum(y), F.sum(y))
    scaled_cov = _comoment(n, F.sum(x * y), lit(sum_x), F.sum(y))
    mean = F.sum("events") / n
    slope = scaled_cov / scaled_var_x
    return (
        totals.filter(months.covers())
        .groupBy(SERIES_KEYS)
        .agg(
            mean.alias("mean_events"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(mean - slope * (sum_x / n)).alias("intercept"),
            snap_to_zero(try_divide(slope * scaled_cov, scaled_var_y)).alias(
                "r_squared"
            ),
        )
    )


def detect_level_shifts(
    totals: DataFrame,
    months: MonthRange,
    min_months: int = 3,
    min_explained: float = 0.5,
) -> DataFrame:
    """Detect the best-fitting change point in each series' mean, with at least ``min_months`` on either side.

    ``explained`` is the fraction of the series' variance explained by the shift. Ties resolve to the earliest month,
    and series whose best shift is below ``min_explained`` are omitted.
    """
    n = len(months)
    step = col("step")
    events = _to_decimal("events")
    dense_series = densify_series(totals.filter(months.covers()), months)
    series_window = Window.partitionBy(SERIES_KEYS)
    total = F.sum(events).over(series_window)
    running_totals = dense_series.select(
        *SERIES_KEYS, posexplode("counts").alias("step", "events")
    ).withColumns(
        {
            "before": F.sum("events").over(
                series_window.orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.sum("events").over(
                series_window.orderBy(step).rowsBetween(0, Window.unboundedFollowing)
            ),
            "spread": _comoment(
                n, F.sum(events * events).over(series_window), total, total
            ),
        }
    )
    mean_before = try_divide("before", step)
    mean_after = col("after") / (n - step)
    candidates = running_totals.filter(step.between(min_months, n - min_months)).select(
        *SERIES_KEYS,
        add_months(lit(months.first), step).alias("shift_month"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        try_divide(
            step * (n - step) * F.pow(mean_after - mean_before, 2), "spread"
        ).alias("explained"),
    )
    r_squared = F.round("explained", 6)
    return top_n_per_group(
        candidates.filter(r_squared >= min_explained),
        SERIES_KEYS,
        [r_squared.desc(), "shift_month"],
        1,
    ).drop("position")


def compute_sector_correlations(totals: DataFrame, months: MonthRange) -> DataFrame:
    """Compute the Pearson correlation of monthly event counts for each pair of active sectors in a state.

    The 45 sector pairs are fixed, so their counts are looked up in a per-month map to avoid a self-join.
    """
    counts = map_from_entries(collect_list(struct("sector", "events")))
    pairs_sql = ", ".join(
        f"struct('{a}', '{b}')" for a, b in combinations(sorted(SECTORS), 2)
    )
    pair_counts = (
        totals.filter(months.covers())
        .groupBy("state", "month")
        .agg(counts.alias("counts"))
        .selectExpr(
            "state", "counts", f"inline(array({pairs_sql})) AS (sector_a, sector_b)"
        )
        .selectExpr(
            "*", "nvl(counts[sector_a], 0) AS a", "nvl(counts[sector_b], 0) AS b"
        )
    )
    n = len(months)
    a = _to_decimal("a")
    b = _to_decimal("b")
    scaled_var_a, scaled_var_b = (
        _comoment(n, F.sum(y * y), F.sum(y), F.sum(y)) for y in (a, b)
    )
    correlation = try_divide(
        _comoment(n, F.sum(a * b), F.sum(a), F.sum(b)),
        sqrt(scaled_var_a * scaled_var_b),
    )
    return (
        pair_counts.groupBy("state", "sector_a", "sector_b")
        .agg(
            count_if(least("a", "b") > 0).cast("int").alias("shared_months"),
            snap_to_zero(correlation).alias("correlation"),
            (least(F.max("a"), F.max("b")) > 0).alias("both_active"),
        )
        .filter("both_active")
        .drop("both_active")
    )


def apply_holt_smoothing(
    totals: DataFrame,
    months: MonthRange,
    level_weight: float = 0.5,
    trend_weight: float = 0.25,
) -> DataFrame:
    """Apply Holt's linear smoothing to each active series, returning ``level`` and ``momentum`` (trend) per month."""

    def make_point(events: Column, level: Column, trend: Column) -> Column:
        return struct(
            events.alias("events"),
            level.cast("double").alias("level"),
            trend.alias("momentum"),
        )

    def append_smoothed_point(acc: Column, events: Column) -> Column:
        prev = element_at(acc, -1)
        level = level_weight * events + (1 - level_weight) * (
            prev["level"] + prev["momentum"]
        )
        trend = (
            trend_weight * (level - prev["level"])
            + (1 - trend_weight) * prev["momentum"]
        )
        return array_append(acc, make_point(events, level, trend))

    first_count = get("counts", 0)
    smoothed = aggregate(
        F.slice("counts", 2, len(months)),
        array(make_point(first_count, first_count, lit(0.0))),
        append_smoothed_point,
    )
    dense_series = densify_series(totals.filter(months.covers()), months)
    return dense_series.select(
        *SERIES_KEYS, posexplode(smoothed).alias("step", "point")
    ).select(
        *SERIES_KEYS,
        add_months(lit(months.first), "step").alias("month"),
        "point.events",
        snap_to_zero(col("point.level")).alias("level"),
        snap_to_zero(col("point.momentum")).alias("momentum"),
    )


def detect_daily_spikes(
    events: DataFrame, baseline_days: int = 28, factor: int = 4, min_events: int = 3
) -> DataFrame:
    """Find days whose event count exceeds ``factor`` times the trailing daily mean, counting unmentioned events too."""
    keys = [*SERIES_KEYS, "day"]
    dated_events = (
        sector_facts(events)
        .withColumn("day", parse_day("sqldate"))
        .filter(col("day").isNotNull())
    )
    baseline_window = (
        Window.partitionBy(SERIES_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_totals = aggregate_by_group(per_event(dated_events, keys), keys).withColumn(
        "earlier", zeroifnull(F.sum("events").over(baseline_window))
    )
    event_count = col("events")
    baseline_total = col("earlier")
    spikes = daily_totals.filter(
        (event_count >= min_events)
        & (event_count * baseline_days > baseline_total * factor)
    )
    return spikes.select(
        *keys, event_count, (baseline_total / baseline_days).alias("baseline")
    )


def _monthly_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEYS).orderBy(month_number("month"))


def _lagged_events(lag_months: int) -> Column:
    return zeroifnull(
        F.sum("events").over(_monthly_window().rangeBetween(-lag_months, -lag_months))
    )


def _to_decimal(column_name: str) -> Column:
    """Cast a count column to decimal so its squares can be summed without overflow or precision loss."""
    return col(column_name).cast("decimal(15, 0)")


def _comoment(n: int, sum_of_products: Column, sum_a: Column, sum_b: Column) -> Column:
    """Return the covariance scaled by ``n`` squared. The arithmetic is exact, so a constant series gives exactly 0."""
    return (n * sum_of_products - sum_a * sum_b).cast("double")
