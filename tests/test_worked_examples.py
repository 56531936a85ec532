"""Test report and audit queries on small synthetic datasets against hand-calculated results."""

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from sectorpulse.catalog import QUERIES
from tests.builders import (
    AUGUST,
    JULY,
    archive,
    event,
    event_line,
    listing,
    mention,
    make_line_rows,
    make_trend_row,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_rows

NOON = "20200715120000"
GOV = {"actor1type1code": "GOV"}
NY = {"actor1geo_adm1code": "USNY"}
MONTHS_2019_2020 = [
    dt.date(year, number, 1) for year in (2019, 2020) for number in range(1, 13)
]
JANUARY, NOVEMBER, DECEMBER, NEXT_JANUARY, NEXT_MARCH = (
    MONTHS_2019_2020[index] for index in (0, 10, 11, 12, 14)
)
EXPECTED_SLOPE = 72 / 1150


def build_news_tables(*events: dict, **tables) -> dict:
    """Build the news tables with one mention per distinct event ID, plus any extra tables."""
    mentions = [
        mention(event_id) for event_id in {row["globaleventid"] for row in events}
    ]
    return {"news_events": events, "news_mentions": mentions, **tables}


def build_monthly_events(counts: dict[dt.date, int], sector: str = "BUS") -> list[dict]:
    days = [f"{month:%Y%m%d}" for month, count in counts.items() for _ in range(count)]
    return [
        event(f"{sector}{index}", day, actor1type1code=sector)
        for index, day in enumerate(days)
    ]


def build_menu_tables(sectors: list[str], states: list[str]) -> dict:
    return {
        "sector_menu": [
            {"sector_code": code, "sector_label": code.lower()} for code in sectors
        ],
        "state_menu": [
            {"state_code": code, "state_label": code.lower()} for code in states
        ],
    }


# Event 1 is duplicated and reissued in another sector, 2 has null metrics, 3 has zero metrics and 4 has no mentions.
SECTOR_STATE_TABLES = {
    "news_events": [
        *(
            event("1"),
            event("1"),
            event("1", goldsteinscale=10, **GOV),
            event("2", goldsteinscale=None),
        ),
        *(event("3", goldsteinscale=-10, **GOV, **NY), event("4"), event(None)),
    ],
    "news_mentions": [
        *(mention("1", confidence=20), mention("1", "20200801000000", confidence=40)),
        *(
            mention("2", "20200801000000", confidence=None),
            mention("3", confidence=0),
            mention("01"),
            mention(None),
        ),
    ],
    **build_menu_tables(["BUS", "EDU"], ["CA"]),
}
MISSING_MONTHS_TABLES = build_news_tables(
    *build_monthly_events(
        {JANUARY: 1, NOVEMBER: 1, DECEMBER: 2, NEXT_JANUARY: 3, NEXT_MARCH: 1}
    )
)
STEP_CHANGE_TABLES = build_news_tables(
    *build_monthly_events(dict.fromkeys(MONTHS_2019_2020[12:], 1)),
    *build_monthly_events(dict.fromkeys(MONTHS_2019_2020[:12], 1), "GOV"),
    *build_monthly_events(dict.fromkeys(MONTHS_2019_2020, 1), "EDU"),
)
ACTOR_TABLES = build_news_tables(
    *(
        event("1", "20190101", actor1name=" acme "),
        event("2", "20191101", actor1name="ACME"),
    ),
    *[event("3", "20191201", actor1name="Acme", goldsteinscale=10)] * 2,
    *(
        event("4", "20191201", actor1name="Bolt", goldsteinscale=None),
        event("5", actor1name=" "),
    ),
)
PUBLISHED_TREND_TABLES = {
    "published_trends": [
        *[make_trend_row(dt.date(2018, 1, 1), 2, 10.0, None, state="CA  ")] * 2,
        make_trend_row(dt.date(2018, 1, 1), 1, 20.0, 5.0, **GOV),
        *(
            make_trend_row(dt.date(2018, 12, 1), 0, 0.0, 8.0),
            make_trend_row(dt.date(2018, 12, 1), state=" CA"),
            make_trend_row(JANUARY),
        ),
    ]
}
MENTION_SOURCE_TABLES = {
    "news_events": [event("1"), event("1"), event("2")],
    "news_mentions": [
        mention("1", mentionsourcename=" B ", mentiondoctone="-1.5"),
        mention("2", mentionsourcename="b", mentiondoctone="1.5"),
        *[mention("1", mentionsourcename="a", mentiondoctone="1e3")] * 2,
        *(
            mention("1", "20200801000000", mentionsourcename=" "),
            mention("1", "20200732000000", mentionsourcename=""),
        ),
    ],
}
ZIP_ARCHIVES = [archive(f"{number}.export.CSV") for number in range(5)]
ZIP_SIZE_BYTES = len(ZIP_ARCHIVES[0]["zip_bytes"])

EXAMPLES = {
    "sector_share_all_states": (
        SECTOR_STATE_TABLES,
        [
            ("CA", JULY, "BUS", 50, 200 / 3),
            ("CA", JULY, "GOV", 50, 100 / 3),
            ("NY", JULY, "GOV", None, None),
        ],
    ),
    "per_event_all_states": (
        SECTOR_STATE_TABLES,
        [
            ("CA", JULY, "BUS", 2, 50, 30),
            ("CA", JULY, "GOV", 1, 100, 30),
            ("NY", JULY, "GOV", 1, 0, 0),
        ],
    ),
    "trend_dashboard_serving": (
        SECTOR_STATE_TABLES,
        [("share", JULY, 50, 100 / 3, "CA"), ("per_event", JULY, 100, 30, "CA")],
    ),
    "duplicate_event_inflation": (
        SECTOR_STATE_TABLES,
        [("CA", JULY, "BUS", 3, 2, 100, 50)],
    ),
    "same_month_loss": (
        SECTOR_STATE_TABLES,
        [
            ("CA", JULY, "BUS", 2, 1, 3, 1, 50),
            ("CA", JULY, "GOV", 1, 1, 2, 1, 0),
            ("NY", JULY, "GOV", 1, 1, 1, 1, 0),
        ],
    ),
    "unmatched_event_ids": (
        SECTOR_STATE_TABLES,
        [("4", "event_only", 1, NOON), ("01", "mention_only", 1, "20200715130000")],
    ),
    "event_reissue_audit": (
        SECTOR_STATE_TABLES,
        [("1", 3, NOON, NOON, True, True, False, False)],
    ),
    "coverage_weighted_impact": (
        SECTOR_STATE_TABLES,
        [
            ("CA", JULY, "BUS", 5, 120, 50),
            ("CA", JULY, "GOV", 2, 60, 100),
            ("NY", JULY, "GOV", 1, 0, None),
        ],
    ),
    "sector_location_quotient": (
        SECTOR_STATE_TABLES,
        [
            ("CA", 2020, "BUS", 2, 2 / 3, 0.5, 4 / 3),
            ("CA", 2020, "GOV", 1, 1 / 3, 0.5, 2 / 3),
            ("NY", 2020, "GOV", 1, 1, 0.5, 2),
        ],
    ),
    "sector_pivot": (
        SECTOR_STATE_TABLES,
        [
            ("CA", JULY, 2, None, 100, None, 100, *[None] * 6),
            ("NY", JULY, 1, None, 0, *[None] * 8),
        ],
    ),
    "top_sectors_per_state": (
        SECTOR_STATE_TABLES,
        [
            ("CA", 2020, 1, "BUS", 2, 100),
            ("CA", 2020, 2, "GOV", 1, 100),
            ("NY", 2020, 1, "GOV", 1, 0),
        ],
    ),
    "trend_rollup": (
        SECTOR_STATE_TABLES,
        [
            (state, sector, year, *metrics)
            for year in (2020, None)
            for state, sector, *metrics in [
                ("CA", "BUS", 2, 3, 100, 50),
                ("CA", "GOV", 1, 1, 100, 100),
                ("NY", "GOV", 1, 1, 0, 0),
                ("CA", None, 2, 4, 200, 200 / 3),
                ("NY", None, 1, 1, 0, 0),
                (None, "BUS", 2, 3, 100, 50),
                (None, "GOV", 2, 2, 100, 50),
                (None, None, 3, 5, 200, 50),
            ]
        ],
    ),
    "dashboard_menu_coverage": (
        SECTOR_STATE_TABLES,
        [
            ("sector", "BUS", "bus", True, 2, JULY, JULY),
            ("sector", "EDU", "edu", True, 0, None, None),
            ("sector", "GOV", None, False, 2, JULY, JULY),
            ("state", "CA", "ca", True, 2, JULY, JULY),
            ("state", "NY", None, False, 1, JULY, JULY),
        ],
    ),
    "dashboard_sector_share": (
        PUBLISHED_TREND_TABLES,
        [
            *[(dt.date(2018, 1, 1), 25, None, "CA")] * 2,
            (dt.date(2018, 12, 1), None, 100, "CA"),
        ],
    ),
    "dashboard_per_event": (
        PUBLISHED_TREND_TABLES,
        [
            *[(dt.date(2018, 1, 1), 5, None, "CA")] * 2,
            (dt.date(2018, 12, 1), None, None, "CA"),
        ],
    ),
    "sector_growth": (
        MISSING_MONTHS_TABLES,
        [
            *(
                ("CA", "BUS", month, 1, 0, 0, None, None)
                for month in (JANUARY, NOVEMBER, NEXT_MARCH)
            ),
            ("CA", "BUS", DECEMBER, 2, 1, 0, 100, None),
            ("CA", "BUS", NEXT_JANUARY, 3, 2, 1, 50, 200),
        ],
    ),
    "sector_moving_average": (
        MISSING_MONTHS_TABLES,
        [
            ("CA", "BUS", JANUARY, 1, 1 / 3, 50, 1),
            ("CA", "BUS", NOVEMBER, 1, 1 / 3, 50, 2),
            ("CA", "BUS", DECEMBER, 2, 1, 50, 4),
            ("CA", "BUS", NEXT_JANUARY, 3, 2, 50, 3),
            ("CA", "BUS", NEXT_MARCH, 1, 4 / 3, 50, 4),
        ],
    ),
    "sector_growth_streaks": (
        MISSING_MONTHS_TABLES,
        [
            ("CA", "BUS", JANUARY, JANUARY, 1, 1, 1),
            ("CA", "BUS", NOVEMBER, NEXT_JANUARY, 3, 1, 3),
            ("CA", "BUS", NEXT_MARCH, NEXT_MARCH, 1, 1, 1),
        ],
    ),
    "sector_level_shifts": (
        STEP_CHANGE_TABLES,
        [("CA", "BUS", NEXT_JANUARY, 0, 1, 1), ("CA", "GOV", NEXT_JANUARY, 1, 0, 1)],
    ),
    "sector_correlation": (
        STEP_CHANGE_TABLES,
        [
            ("CA", "BUS", "EDU", 12, None),
            ("CA", "BUS", "GOV", 0, -1),
            ("CA", "EDU", "GOV", 12, None),
        ],
    ),
    "sector_trend_slope": (
        STEP_CHANGE_TABLES,
        [
            (
                "CA",
                "BUS",
                0.5,
                EXPECTED_SLOPE,
                0.5 - 11.5 * EXPECTED_SLOPE,
                12 * EXPECTED_SLOPE,
            ),
            (
                "CA",
                "GOV",
                0.5,
                -EXPECTED_SLOPE,
                0.5 + 11.5 * EXPECTED_SLOPE,
                12 * EXPECTED_SLOPE,
            ),
            ("CA", "EDU", 1, 0, 1, None),
        ],
    ),
    "sector_trend_smoothing": (
        build_news_tables(*build_monthly_events({MONTHS_2019_2020[22]: 4})),
        [
            *(("CA", "BUS", month, 0, 0, 0) for month in MONTHS_2019_2020[:22]),
            ("CA", "BUS", MONTHS_2019_2020[22], 4, 2, 0.5),
            ("CA", "BUS", MONTHS_2019_2020[23], 0, 1.25, 0.1875),
        ],
    ),
    "sector_series_gap_fill": (
        build_news_tables(
            event("1", "20181231", goldsteinscale=10),
            event("2", "20201201"),
            **build_menu_tables(["BUS"], ["CA"]),
        ),
        [
            *(
                ("CA", "BUS", month, 0, None, 100, dt.date(2018, 12, 1))
                for month in MONTHS_2019_2020[:23]
            ),
            ("CA", "BUS", MONTHS_2019_2020[23], 1, 50, 50, MONTHS_2019_2020[23]),
        ],
    ),
    "sector_daily_spikes": (
        build_news_tables(
            *(
                event(str(n), day)
                for n, day in enumerate(
                    ["20200701"] * 21 + ["20200729", "20200730"] * 3
                )
            )
        ),
        [("CA", "BUS", JULY, 21, 0), ("CA", "BUS", dt.date(2020, 7, 30), 3, 3 / 28)],
    ),
    "top_actors_per_sector": (
        ACTOR_TABLES,
        [("CA", "BUS", 1, "ACME", 3, 75), ("CA", "BUS", 2, "BOLT", 1, None)],
    ),
    "sector_actor_turnover": (
        ACTOR_TABLES,
        [
            ("CA", "BUS", JANUARY, 1, 1, 0, 0),
            ("CA", "BUS", NOVEMBER, 1, 0, 0, 1),
            ("CA", "BUS", DECEMBER, 2, 1, 1, 0),
        ],
    ),
    "sector_actor_concentration": (ACTOR_TABLES, [("CA", "BUS", 2019, 2, 4, 75, 1.6)]),
    "interstate_sector_flows": (
        build_news_tables(
            *(
                event("1", actor2geo_countrycode=code[:2], actor2geo_adm1code=code)
                for code in ("USNY", "USNY", "USCA", "US", "FRTX")
            )
        ),
        [("CA", "BUS", "NY", 1, 50)],
    ),
    "best_states_per_sector": (
        build_news_tables(
            *(
                event(str(n), actor1geo_adm1code=f"US{state}")
                for n, state in enumerate(
                    ["CA", "AL", "PR"] * 3 + ["NY"] * 4 + ["TX"] * 2
                )
            ),
            **build_menu_tables([], ["AL", "CA", "NY", "TX"]),
        ),
        [
            ("BUS", 2020, 1, "NY", "ny", 4, 50),
            ("BUS", 2020, 2, "AL", "al", 3, 50),
            ("BUS", 2020, 3, "CA", "ca", 3, 50),
        ],
    ),
    "top_events_per_month": (
        build_news_tables(
            event("9"),
            event("8"),
            event("7"),
            event("10", sourceurl="b"),
            event("10", sourceurl="B"),
        ),
        [
            ("CA", JULY, "BUS", *ranked_event)
            for ranked_event in [
                (1, "10", 1, "B"),
                (2, "7", 1, None),
                (3, "8", 1, None),
            ]
        ],
    ),
    "sector_interactions": (
        build_news_tables(
            event("1", quadclass="1"),
            event("1", quadclass="4"),
            event("2", actor2type1code="mil ", quadclass="5"),
        ),
        [("CA", "BUS", None, 1, 1, 1, 50), ("CA", "BUS", "mil ", 1, 0, 0, 50)],
    ),
    "sector_map_grid": (
        build_news_tables(
            *(
                event(lat, actor1geo_lat=lat, actor1geo_long="-96.5")
                for lat in ("90", "90.1", "-0.5", " 1")
            )
        ),
        [("BUS", 90, -97, 1, 50), ("BUS", -1, -97, 1, 50)],
    ),
    "top_sources_per_sector": (
        MENTION_SOURCE_TABLES,
        [("BUS", 1, "a", 2, 1, 50), ("BUS", 2, "b", 2, 2, 50)],
    ),
    "approx_dominant_sources": (
        MENTION_SOURCE_TABLES,
        [(JULY, "a", 2, 4), (JULY, "b", 2, 4)],
    ),
    "sector_media_tone": (
        MENTION_SOURCE_TABLES,
        [("CA", "BUS", JULY, 4, 2, 1, 0), ("CA", "BUS", AUGUST, 1, 0, 0, None)],
    ),
    "mention_lag_profile": (
        {
            "news_events": [event(), event()],
            "news_mentions": [
                mention(
                    seen=mention_time and f"2020{mention_time}",
                    eventtimedate="20200701000000",
                )
                for mention_time in (
                    "0630235959",
                    "0701000000",
                    "0701005959",
                    "0701010000",
                    "0702000000",
                    "0708000000",
                    "0731000000",
                    None,
                )
            ],
        },
        [
            ("BUS", "hour", 2, 25),
            *(
                ("BUS", bucket, 1, 12.5)
                for bucket in "negative day week month later unknown".split()
            ),
        ],
    ),
    "event_filter_funnel": (
        build_news_tables(
            event(actor1geo_countrycode=None, actor1code=None),
            event(actor1code="null"),
            event(actor1code="NULL"),
            event(actor1type1code="bus"),
            event(actor1geo_adm1code="US"),
            event(monthyear="202013"),
        ),
        [
            *(
                (1, "not_us", 1, 6),
                (2, "no_actor", 1, 5),
                (3, "other_sector", 1, 4),
                (4, "no_state", 1, 3),
            ),
            *((5, "no_mention", 0, 2), (6, "bad_period", 1, 2), (7, "kept", 1, 1)),
        ],
    ),
    "event_date_audit": (
        build_news_tables(
            event(), event("2", sqldate="20200230"), event("3", sqldate="20191231")
        ),
        [
            ("2", "20200230", "202007", "2020", NOON, "bad_sqldate"),
            *(
                ("3", "20191231", "202007", "2020", NOON, problem)
                for problem in ("month_mismatch", "year_mismatch", "late_month")
            ),
        ],
    ),
    "feed_gap_report": (
        {
            "feed_manifest": make_line_rows(
                f"1 x /20200715{time}.export.CSV.zip"
                for time in ("010000", "001459", "003060")
            )
        },
        [("export", dt.datetime(2020, 7, 15, 0, 15), dt.datetime(2020, 7, 15, 1), 3)],
    ),
    "archive_integrity_audit": (
        {
            "feed_archives": ZIP_ARCHIVES[:4],
            "feed_manifest": make_line_rows(
                [
                    *(
                        "1 x /0.export.CSV.zip",
                        listing(ZIP_ARCHIVES[0]),
                        "1 x /1.export.CSV.zip",
                    ),
                    *(
                        f"{ZIP_SIZE_BYTES} x /2.export.CSV.zip",
                        listing(ZIP_ARCHIVES[4]),
                    ),
                ]
            ),
        },
        [
            ("0.export.CSV.zip", ZIP_SIZE_BYTES, ZIP_SIZE_BYTES, "ok"),
            ("1.export.CSV.zip", 1, ZIP_SIZE_BYTES, "wrong_size"),
            ("2.export.CSV.zip", ZIP_SIZE_BYTES, ZIP_SIZE_BYTES, "wrong_checksum"),
            ("3.export.CSV.zip", None, ZIP_SIZE_BYTES, "unlisted"),
            ("4.export.CSV.zip", ZIP_SIZE_BYTES, None, "missing"),
        ],
    ),
    "archive_fetch_delays": (
        {
            "feed_archives": [
                archive(f"{timestamp}.export.CSV")
                for timestamp in (NOON, "20200715230000", "20200716000000", "x")
            ]
        },
        [
            (dt.date(2020, 7, 15), 2, 2, 390, 720),
            (dt.date(2020, 7, 16), 1, 0, 0, 0),
            (None, 1, 0, None, None),
        ],
    ),
    "history_union_overlap": (
        {
            "event_lines": [
                *make_line_rows(
                    [event_line(), event_line(), event_line(None, "bad")],
                    "history/events/1.export.csv",
                ),
                *make_line_rows([event_line()], "history/events/1.export.csv.tmp"),
                *make_line_rows(
                    [event_line(), event_line("2"), "cut"], "recent/events/2.export.CSV"
                ),
            ]
        },
        [("events", JULY, 2, 2, 4, 2, 1), ("events", None, 1, 0, 1, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    def run_query(name: str, data_dir: str) -> tuple[list, list[dict]]:
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df.dtypes, collect_rows(result_df)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_query, name, write_dataset(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    dtypes, actual = results[name].result()

    def row_to_dict(row: tuple) -> dict:
        fields = zip(dtypes, row, strict=True)
        return {
            column: float(value) if dtype == "double" and value is not None else value
            for (column, dtype), value in fields
        }

    assert_same_rows(actual, map(row_to_dict, EXAMPLES[name][1]))


def test_column_profile_distinguishes_null_empty_and_literal_null_strings(
    spark, tmp_path
):
    events = [
        event(actor1name=name) for name in (None, "", "null", "NULL", "NULL", "🦩" * 5)
    ]
    profile_df = QUERIES["feed_column_profile"](
        spark, write_dataset(tmp_path, news_events=events)
    )
    assert sorted(
        profile_df.filter(
            "column_name IN ('actor1name', 'goldsteinscale', 'extras')"
        ).collect()
    ) == [
        ("news_events", "actor1name", 6, 1, 4, 1, 5),
        ("news_events", "goldsteinscale", 6, 0, 1, None, None),
        ("news_mentions", "extras", 0, 0, 0, 0, None),
    ]
