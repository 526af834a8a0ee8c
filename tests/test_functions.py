"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from starboard.functions import categories, dates, numbers, text
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts an expression's output per input, with ANSI mode on and off."""

    def assert_expression(expression, cases: dict):
        df = spark.createDataFrame([(value,) for value in cases], "x string")
        assert dict(df.select("x", expression(col("x"))).collect()) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_weight_counts_code_points_and_is_at_least_one(check):
    check(text.review_weight, {"ok 😀": 4, " \n": 2, "": 1, None: 1})


def test_entry_count_is_commas_plus_one(check):
    check(text.entry_count, {"": 1, "a,b,": 3, "é, 😀": 2, None: None})


def test_terms_tokenizes_and_lowercases_text(check):
    cases = {
        "Good, GOOD café! a 42 x_y": ["good", "good", "café", "42", "x_y"],
        "": [],
        None: [],
    }
    check(lambda _: text.terms("x"), cases)


def test_parse_number_accepts_only_finite_decimal_notation(check):
    invalid = dict.fromkeys(
        ["", "NaN", "inf", "1e999", "4d", "0x1p3", "true", "[4]", "1,5", None]
    )
    check(
        numbers.parse_number,
        {"4": 4.0, " 3.5 ": 3.5, "-1e1": -10.0, ".5": 0.5, **invalid},
    )


def test_parse_count_accepts_only_integers_and_preserves_precision(check):
    large_int = 2**53 + 1
    invalid = dict.fromkeys(["5.5", "1e30", "9" * 25, "n/a"])
    check(
        numbers.parse_count,
        {"5": 5, "5.0": 5, "1e2": 100, "-3": -3, str(large_int): large_int, **invalid},
    )


def test_parse_timestamp_accepts_only_valid_times_in_export_format(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "",
    ]
    invalid += [
        "2023-01-01 00:00:00Z",
        "2023-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
        None,
    ]
    # This time falls in the session time zone's DST gap, which must not affect parsing.
    valid = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    check(dates.parse_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_parse_timestamp_accepts_other_iso_formats_when_enabled(check):
    cases = {
        "2021-03-14": datetime(2021, 3, 14),
        "2021-03-14T02:30": datetime(2021, 3, 14, 2, 30),
    }
    check(
        lambda x: dates.parse_timestamp(x, any_iso=True), {**cases, "14/03/2021": None}
    )


def test_uses_first_exactly_matching_date_format(check):
    formats = ["dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd'T'HH.mm"]
    valid = {
        "03/04/2021": (formats[0], datetime(2021, 4, 3)),
        "03/14/2021": (formats[1], datetime(2021, 3, 14)),
        "10/10/1582": (formats[0], datetime(1582, 10, 10)),
        "20210314T02.30": (formats[2], datetime(2021, 3, 14, 2, 30)),
    }
    invalid = [
        "3/4/2021",
        "30/02/2021",
        "01/01/0000",
        " 03/04/2021",
        "٠٣/04/2021",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(
        [*invalid, "20210314T24.00", "20210314T02:30"], (None, None)
    )
    check(
        lambda x: dates.detect_format(x, formats),
        {x: expected[0] for x, expected in cases.items()},
    )
    timestamps = {x: expected[1] for x, expected in cases.items()}
    check(lambda x: dates.parse_timestamp(x, formats=formats), timestamps)


@pytest.mark.parametrize("spelling", ["dd MMM yyyy", "dd/MM", "yyyy-yyyy"])
def test_unsupported_date_format_raises(spark, spelling):
    with pytest.raises(ValueError, match=spelling):
        dates.parse_timestamp(col("x"), formats=[spelling])


def test_weeks_start_on_monday(check):
    cases = {
        "2022-01-02 23:59:59": date(2021, 12, 27),
        "2022-01-03 00:00:00": date(2022, 1, 3),
    }
    check(lambda x: dates.week_start(dates.parse_timestamp(x)), cases)


def test_labels_are_normalized_and_deduplicated(check):
    cases = {" Bars ,CAFÉS,, bars,": ["bars", "cafés"], "\tPubs": ["\tpubs"], "": []}
    check(categories.labels, {**cases, None: ["unknown"]})


@pytest.mark.parametrize(
    ("typed", "cases"),
    [
        (" BAR\t", {"Barbers": True, "Pubs": False, "": False, None: False}),
        ("cafés", {"CAFÉS": True, "Cafes": False}),
        ("american (new)", {"American (New)": False, "American New": True}),
        (r"^\D+$", {"Bars": False, "24": True}),
        (r"caf\b", {"Cafés": False, "Caf, Bars": True}),
        ("unknown", {None: True, "": False}),
        ("", {None: True, "": True}),
        ("gyms {24h}", {"Gyms {24H}": True, "Gyms": False}),
        (r"^o{2}p{,1}\{x{1,}$", {"oo{x": True, "oop{xx": True, "op{x": False}),
        ("ba[[:alpha:]]s[[:^digit:]][[:ascii:]]", {"Bars, ": True, "Ba2s, ": False}),
        (r"\p{L}ars\pN\p{Greek}\p{Nd}", {"Bars2λ3": True, "1ars2λ3": False}),
        (r"a\\{2}\\p{x", {r"a\\\p{x": True}),
    ],
)
def test_category_input_is_matched_as_lowercased_regex(check, typed, cases):
    check(lambda x: categories.matches_category(typed, x), cases)
