"""Generate a small test feed with frequent malformed values. All data, including the corruption, is synthetic.

IDs, states and months have low cardinality so that duplicates, ties and near matches are common.
"""

import datetime as dt
import random

from sectorpulse import schemas
from tests.builders import (
    archive,
    to_tsv_line,
    event,
    listing,
    mention,
    make_line_rows,
    make_trend_row,
    make_zip,
)

_IDS = [str(n) for n in range(950, 1100)]
_MONTHS = [
    "201812",
    "201901",
    "201902",
    "201903",
    "201907",
    "202002",
    "202006",
    "202007",
    "202007",
    "202010",
    "202101",
]
_NAMES = [
    "ACME TOOLS",
    " Acme Tools ",
    "ACME  TOOLS",
    "ÉCOLE UNIE",
    "école unie",
    "HARBOUR BANK",
    "CITY HALL",
    "港",
]
_SOURCES = [f"{name}.example" for name in "abcdefgé"] + [
    " A.example ",
    "\ta.example",
    "😀.example",
    "ｚ.example",
]

_EDGE_CASE_IDS = [None, "", "0951", "951 ", "null", "😀", "ｚ"]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "1e2",
    " 4",
    "+4",
    "4.",
    ".5",
    "4\n",
    "-0.0",
    "90",
    "-90.0001",
    "180",
    "9" * 30,
]
_EDGE_CASE_DAYS = [
    None,
    "",
    "2020",
    "20190229",
    "20200229",
    "20200732",
    "2020071",
    " 20200715",
    "20200715\n",
    "15821010",
]
_EDGE_CASE_MONTHS = [
    None,
    "",
    "2020",
    "202013",
    "202000",
    "20207",
    "202007 ",
    "202007\n",
    "٢٠٢٠٠٧",
    "+20207",
    "099912",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "20200715",
    "20200715240000",
    "20200715126000",
    "20200715120060",
    "20190229120000",
    "2020071512000",
    "202007151200000",
    "20200715120000\n",
    "2020-07-15 120",
    "20200308023000",
    "20201101013000",
    "19691231235959",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in the dataset, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    events = [generator.event() for _ in range(700)]
    mentions = [generator.mention() for _ in range(1500)]
    archives = [
        generator.archive(timestamp, feed_type)
        for timestamp in generator.stamps(20)
        for feed_type in ("export", "mentions")
    ]
    manifest_lines = [
        generator.listing(download) for download in archives[3:] + archives[-8:]
    ]
    # Add one series that starts in September and has an event every month through December.
    recurring_events = [
        event(f"s{month}", f"2020{month:02d}01", actor1type1code="AGR")
        for month in range(9, 13)
    ]
    return {
        "news_events": events + events[:40] + recurring_events + [{}],
        "news_mentions": mentions
        + mentions[:80]
        + [mention(row["globaleventid"]) for row in recurring_events]
        + [{}],
        "event_lines": generator.landed("events", "export"),
        "mention_lines": generator.landed("mentions", "mentions"),
        "feed_manifest": make_line_rows(manifest_lines),
        "feed_archives": [
            *archives[:-3],
            archive("20200715000000.themes.csv"),
            archive("notes"),
        ],
        "published_trends": [generator.published() for _ in range(200)] + [{}, {}],
        "sector_menu": [
            {"sector_code": code, "sector_label": code.title()}
            for code in ("BUS", "GOV", "ENV", "XXX")
        ],
        "state_menu": [
            {"state_code": code, "state_label": code.title()}
            for code in ("CA", "NY", "TX", "WA", "ZZ")
        ],
    }


class _RandomDataGenerator(random.Random):
    def spoil(self, value, edge_cases: list, rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < rate else value

    def time(self, month: str | None = None) -> str:
        day = self.choice(["01", "15", "16", "28"])
        hour = self.choice(["00", "06", "12", "23"])
        return f"{month or self.choice(_MONTHS)}{day}{hour}{self.choice(['0000', '0001', '1500', '5959'])}"

    def stamps(self, count: int) -> list[str]:
        timestamps = sorted(
            {
                self.time(self.choice(["202006", "202007", "202007", "202010"]))
                for _ in range(count)
            }
        )
        return self.sample(timestamps, len(timestamps))

    def number(self, bound: int) -> str | None:
        return self.spoil(f"{self.uniform(-bound, bound):.2f}", _EDGE_CASE_NUMBERS, 0.3)

    def event(self, month: str | None = None) -> dict:
        added_at = self.time(month)
        return event(
            self.spoil(self.choice(_IDS[:-10]), _EDGE_CASE_IDS),
            sqldate=self.spoil(added_at[:8], _EDGE_CASE_DAYS),
            monthyear=self.spoil(added_at[:6], _EDGE_CASE_MONTHS + _MONTHS),
            year=self.spoil(
                added_at[:4], [None, "", "20", "2017", "0000", "-202", "2020\n"]
            ),
            actor1code=self.spoil("USA", [None, "null", "NULL", ""]),
            actor1name=self.spoil(self.choice(_NAMES), [None, "", "  ", "?"]),
            actor2name=self.spoil(self.choice(_NAMES), [None, "", "BYSTANDER"], 0.4),
            actor1type1code=self.spoil(
                self.choice(["BUS", "BUS", "GOV", "COP", "NGO"]),
                [None, "MIL", "gov", "BUS "],
            ),
            actor2type1code=self.choice([None, "", "GOV", "MIL"]),
            quadclass=self.choice(["1", "2", "3", "4", "5", None]),
            goldsteinscale=self.choice([-10.0, -0.0, 0.0, 0.1, 3.4, 10.0, None]),
            nummentions=self.number(20),
            avgtone=self.number(10),
            actor1geo_countrycode=self.spoil("US", [None, "us", " US", "CA"]),
            actor1geo_adm1code=self.spoil(
                self.choice(["USCA", "USCA", "USNY", "USTX"]),
                [None, "US", "USC", "USWAXX"],
            ),
            actor1geo_adm2code="CA001",
            actor1geo_lat=self.number(2),
            actor1geo_long=self.number(2),
            actor2geo_countrycode=self.spoil("US", [None, "us", "CA"]),
            actor2geo_adm1code=self.choice(
                ["USCA", "USNY", "USNYXX", "US", "USC", None]
            ),
            dateadded=self.spoil(added_at, [*_EDGE_CASE_TIMES, self.time()]),
            sourceurl=self.choice(
                [
                    None,
                    "",
                    'https://a.example/"quote',
                    "https://a.example/é",
                    "x" * 9000,
                ]
            ),
        )

    def mention(self, month: str | None = None) -> dict:
        mentioned_at = self.time(month)
        return mention(
            self.spoil(self.choice(_IDS[10:]), [*_EDGE_CASE_IDS, *["1000"] * 14], 0.3),
            self.spoil(mentioned_at, _EDGE_CASE_TIMES),
            eventtimedate=self.spoil(
                self.time(mentioned_at[:6]),
                [*_EDGE_CASE_TIMES, self.time(), self.time()],
                0.3,
            ),
            mentionsourcename=self.spoil(self.choice(_SOURCES), [None, "", "  "]),
            mentionidentifier=self.spoil(
                f"https://a.example/{self.randrange(9000)}", [None, ""]
            ),
            sentenceid=self.number(30),
            inrawtext=self.choice(["0", "1", "yes", None]),
            confidence=self.choice([0, 10, 50, 100, None]),
            mentiondoctone=self.number(5),
            mentiondoctranslationinfo=self.choice([None, None, "", "srclc:fra"]),
        )

    def line(self, feed_type: str, timestamp: str) -> str:
        month = self.spoil(timestamp[:6], _MONTHS, 0.3)
        if feed_type == "export":
            record = self.event(month)
            numeric_field = "goldsteinscale"
            schema = self.choice([schemas.EVENT, schemas.WIDE_EVENT])
        else:
            record = self.mention(month)
            numeric_field = "confidence"
            schema = schemas.MENTION
        record[numeric_field] = self.spoil(
            record[numeric_field],
            ["NaN", "1e2", " 4", "+4", "4.", "-", "7.5", "-3", "0000000007"],
        )
        text = to_tsv_line(record, schema).replace("\n", " ")
        return self.spoil(
            text,
            ["", " ", text[:40], f"{text}\t", text + text, "\t" * (len(schema) - 1)],
        )

    def landed(self, subdir: str, feed_type: str) -> list[dict]:
        path_templates = ["recent/{}/{}.{}.CSV"] * 4 + [
            "history/{}/{}.{}.csv",
            "history/{}/{}.{}.csv.tmp",
        ]
        rows = []
        for index, timestamp in enumerate(self.stamps(20)):
            path = path_templates[index % len(path_templates)].format(
                subdir, timestamp, feed_type
            )
            rows += make_line_rows(
                (self.line(feed_type, timestamp) for _ in range(40)), path
            )
        return rows

    def archive(self, timestamp: str, feed_type: str) -> dict:
        member_name = f"{timestamp}.{feed_type}.CSV"
        lines = [self.line(feed_type, timestamp) for _ in range(30)]
        valid_zip = archive(member_name, lines)["zip_bytes"]
        variants = [
            valid_zip[:-30],
            valid_zip[:100] + bytes(20) + valid_zip[120:],
            b"",
            b"<html>Not found</html>",
            make_zip({"other.CSV": b"x"}),
            make_zip({member_name: b""}),
            make_zip({"readme": b"x", member_name: "\n".join(lines).encode()}),
        ]
        return archive(member_name, zip_bytes=self.spoil(valid_zip, variants, 0.35))

    def listing(self, download: dict) -> str:
        line = listing(download)
        size, checksum, url = line.split()
        variants = [
            "",
            url,
            line[:-9],
            f" {line}  ",
            f"{size}  {checksum} {url}",
            f"1 {checksum} {url}",
            f"{size} 0 {url}",
            f"{size} {checksum.upper()} {url}",
            f"{'9' * 19} {checksum} {url}",
            f"{line} export mentions",
            f"{line}.1",
        ]
        return self.spoil(line, variants, 0.4)

    def published(self) -> dict:
        month = dt.date(self.choice([2018, 2018, 2019]), self.choice([1, 2, 12]), 1)
        return make_trend_row(
            month,
            self.choice([0, 1, 1, 7, None]),
            self.choice([0.0, 12.5, 300.0, None]),
            self.choice([0.0, None] if month.month == 2 else [0.0, 80.0, None]),
            state=self.spoil(
                self.choice(["CA  ", "CA", "NY  "]), [None, " CA ", "CAX ", "ca  "]
            ),
            year=self.spoil(month.year, [None, 2017]),
            monthyear=self.spoil(month, [None]),
            actor1type1code=self.spoil(self.choice(["BUS", "GOV"]), [None, "BUS "]),
        )


def corrupt_stored_lines(lines: list[dict]) -> list[dict]:
    """Simulate failed loads by dropping, duplicating or truncating rows, or changing their partition or source file."""
    rng, rows = random.Random(1), []
    for line in lines:
        days = [
            field[:8]
            for field in line["line_text"].split("\t")[1:3]
            if field.isascii() and field.isdigit()
        ]
        overrides = rng.choice(
            [
                {},
                {},
                {},
                {"line_text": "cut"},
                {"file_path": "recent/gone"},
                {"place": "20200101"},
            ]
        )
        rows += [
            {**line, "place": days[-1] if days else "quarantine", **overrides}
        ] * rng.choice([0, 1, 1, 2])
    return rows
