"""Monthly time series per state and sector. Series length depends on the date range, not on event volume."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from sectorpulse.functions.dates import months_since

SERIES_KEYS = ["state", "sector"]


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, each represented by its first day."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                f"Expected the first days of two months in order, got {self.first} and {self.last}"
            )

    @classmethod
    def ending(cls, last: dt.date, num_months: int) -> "MonthRange":
        """Create a range of ``num_months`` months up to and including ``last``."""
        year, month = divmod(last.year * 12 + last.month - num_months, 12)
        return cls(dt.date(year, month + 1, 1), last)

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def covers(self) -> Column:
        """Return a predicate that checks whether the ``month`` column is within the range."""
        return col("month").between(self.first, self.last)

    def position(self) -> Column:
        """Return the 0-based index of the ``month`` column within the range."""
        return months_since("month", self.first)

    def months(self) -> Column:
        """Return an array column of all months in the range."""
        offsets = sequence(lit(0), lit(len(self) - 1))
        return transform(offsets, lambda offset: add_months(lit(self.first), offset))


def densify_series(totals: DataFrame, month_range: MonthRange) -> DataFrame:
    """Return one row per series with a ``counts`` array of events per month in the range, filling gaps with zero."""
    by_month = map_from_entries(
        collect_list(when(month_range.covers(), struct("month", "events")))
    )
    counts = transform(
        month_range.months(),
        lambda month: coalesce(try_element_at("by_month", month), lit(0)),
    )
    return (
        totals.groupBy(SERIES_KEYS)
        .agg(by_month.alias("by_month"))
        .select(*SERIES_KEYS, counts.alias("counts"))
    )
