"""Small sample tables. All names, IDs, text and malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
import random

from starboard.schemas import FEEDS

NAN = float("nan")

# Five businesses whose metrics can be computed by hand.
EXAMPLE = {
    "businesses": [
        (1, "b1", "Alpha Diner", 4.5, "Restaurants, Diners", 100),
        (2, "b2", "Beta Bar", 3.0, "Bars, RESTAURANTS", 50),
        (3, "b3", "Gamma Gym", 2.0, "Gyms", 200),
        (4, "b4", "Delta Shop", 5.0, None, 10),
        (5, "b5", "Echo Grill", 4.5, "Restaurants, American (New)", 20),
    ],
    "reviews": [
        (1, "r1", "u1", "b1", 5.0, "great food", "2020-01-01 00:00:00"),
        (2, "r2", "u2", "b1", 3.0, "so so", "2021-06-01 12:00:00"),
        (3, "r3", "u1", "b2", 2.0, "", "2020-12-31 23:59:59"),
        (4, "r4", "u3", "b2", 4.0, "ok 😀", "2021-01-01 00:00:00"),
        (5, "r5", "u2", "b3", 1.0, "bad", "2021-03-01 08:00:00"),
        (6, "r6", "u3", "b5", 5.0, None, "2022-02-01 09:00:00"),
        (7, "r7", "u3", "b9", 4.0, "orphan", "2022-05-01 10:00:00"),
    ],
    "reviewers": [(1, "u1", 10, 4.0, 1), (2, "u2", 20, 3.0, 0), (3, "u3", 60, 3.5, 9)],
}

_WORDS = [
    "good",
    "BAD",
    "Café",
    "crêpe",
    "好吃",
    "x",
    "a_b",
    "42",
    "½½",
    "😀",
    'say "hi"',
    "c:\\",
]
_SEPARATORS = [" ", ", ", "\n", "\r\n", "\t", "\u2028"]
_EDGE_CASE_TEXTS = [None, "", " ", "NA", "null", "  padded  ", '"', "#tag"]
_EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "2021-05-06",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2021-5-6 07:08:09",
    "2021-05-06 24:00:00",
    "2021-05-06T07:08:09",
    " 2021-05-06 07:08:09",
    "2021-05-06 07:08:09\n",
]
# Dates around both New York DST transitions, a year boundary and a leap day.
_DAYS = [
    "2021-03-13",
    "2021-03-14",
    "2021-03-15",
    "2021-11-07",
    "2021-12-31",
    "2022-01-01",
]
_DAYS += ["2016-02-29", "2019-07-01", "2022-08-09"]
_TIMES = ["00:00:00", "01:30:00", "02:30:00", "02:30:01", "23:59:59"]
_CATEGORIES = [
    None,
    "",
    ",",
    "Restaurants",
    "Bars, RESTAURANTS,",
    " restaurants ,Restaurants , Cafés",
    "CAFÉS,Barbers",
    "Coastal (New), Restaurants",
    "Gyms",
]
_REQUESTS = [
    "restaurants",
    " BAR\t",
    "cafés",
    "cafes",
    "",
    None,
    "pubs (",
    "coastal (new)",
]
_REQUESTS += [
    r"coastal \(new\)",
    r"^\D+$",
    "unknown",
    "restaurants",
    r"\bbars\b",
    "gyms|bars",
]


class _EdgeCaseGenerator:
    """Generates random edge-case values. A third of the IDs of each type share one hot key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def either(self, default, edge_cases: list, probability: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def id(self, prefix: str, cardinality: int) -> str | None:
        number = self.either(self.random.randrange(cardinality), [0], 1 / 3)
        return self.either(
            f"{prefix}{number}", [None, "", f" {prefix}1", f"{prefix.upper()}1"]
        )

    def text(self) -> str | None:
        words = self.random.choices(_WORDS, k=self.random.randint(1, 9))
        return self.either(
            "".join(w + self.random.choice(_SEPARATORS) for w in words),
            _EDGE_CASE_TEXTS,
            0.2,
        )

    def date(self) -> str | None:
        valid_timestamp = f"{self.random.choice(_DAYS)} {self.random.choice(_TIMES)}"
        return self.either(valid_timestamp, _EDGE_CASE_DATES, 0.15)

    def stars(self) -> float | None:
        return self.either(float(self.random.randint(1, 5)), [None, NAN, 4.1], 0.15)

    def count(self) -> int | None:
        return self.either(int(self.random.paretovariate(0.7)), [None, 0])

    def record(self, feed: str) -> tuple:
        if feed == "business":
            categories = self.random.choice(_CATEGORIES)
            return self.id("b", 50), self.text(), self.stars(), categories, self.count()
        if feed == "review":
            ids = self.id("r", 400), self.id("u", 40), self.id("b", 40)
            return *ids, self.stars(), self.text(), self.date()
        if feed == "user":
            return self.id("u", 50), self.count(), self.stars(), self.count()
        if feed == "tip":
            return self.id("b", 40), self.text(), self.date()
        entries = [self.date() or "" for _ in range(self.random.randint(1, 8))]
        return self.id("b", 40), self.either(
            self.random.choice([", ", ","]).join(entries), [None]
        )

    def records(self, feed: str, count: int) -> list[tuple]:
        rows = [self.record(feed) for _ in range(count)]
        return rows + self.random.choices(rows[:10], k=count // 4)

    def json_line(self, feed: str) -> str:
        fields = dict(zip(FEEDS[feed].names, self.record(feed)))
        for name, value in fields.items():
            if isinstance(value, int | float):
                fields[name] = self.either(
                    value, [str(value), float(value), [value], True, "n/a"]
                )
        fields["extra"] = {"name": [1]}
        line = json.dumps(fields, ensure_ascii=self.either(True, [False]))
        if feed == "checkin":
            return self.either(line, ["", " \t", "{}"])
        valid = [f" {line}\t", "{}", '{"stars": 1, "name": "first", ' + line[1:]]
        corrupt = [
            "",
            line[:-7],
            line[5:],
            line + line,
            line + " x",
            line[:-1] + ",}",
            f"[{line}]",
        ]
        return self.either(
            line, [*valid, *corrupt, "null", "7", line.replace('"', "'")], 0.25
        )

    def csv_record(self) -> str:
        fields = list(self.record("review"))
        ragged = [
            [*fields, ""],
            [*fields, "more"],
            fields[:4],
            fields[:1],
            [*fields[:3], "five"],
            [],
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(self.either(fields, ragged, 0.3))
        return self.either(buffer.getvalue().removesuffix("\r\n"), [" ", ",,,,,"])

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (n, *row)
            for n, row in zip(self.random.sample(range(10**12), len(rows)), rows)
        ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, NaN, duplicates, hot keys, edge-case text and invalid dates."""
    generator = _EdgeCaseGenerator(seed)
    sizes = {"business": 60, "review": 300, "user": 40, "tip": 40, "checkin": 30}
    lines = [
        (feed, generator.json_line(feed))
        for feed, size in sizes.items()
        for _ in range(size)
    ]
    return {
        "businesses": generator.numbered(generator.records("business", 60)),
        "reviews": generator.numbered(generator.records("review", 400)),
        "reviewers": generator.numbered(generator.records("user", 60)),
        "tips": generator.records("tip", 80),
        "checkins": generator.records("checkin", 40),
        "dump_lines": generator.numbered(lines + lines[::9]),
        "review_csv": generator.numbered(
            [(generator.csv_record(),) for _ in range(120)]
        ),
        "category_requests": list(enumerate(_REQUESTS)),
    }
