"""Tests for CSV I/O, verified against Python's ``csv`` module. All records are synthetic."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StringType, StructField, StructType

from starboard.operators.cleaning import MissingColumnsError
from starboard.sources.archive import restore_csv
from starboard.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows

SCHEMA = StructType([StructField(name, StringType()) for name in "abc"])

_FRAGMENTS = [*',"\\\n\r\t #é😀 x', "\r\n", '""', "NA", "null"]


def _random_field(rng: random.Random) -> str:
    return "".join(rng.choices(_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 8, 200])))


def _expected_row(fields) -> tuple:
    return tuple(field or None for field in [*fields, None, None][:3])


def test_special_characters_round_trip_and_parse_with_python_csv(spark, tmp_path):
    rng = random.Random(2)
    rows = [[_random_field(rng) for _ in range(3)] for _ in range(20_000)]
    write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), SCHEMA), map(_expected_row, rows)
    )

    written_rows = []
    for part_file in (tmp_path / "out").rglob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == SCHEMA.names
        written_rows += records
    assert sorted(written_rows) == sorted(rows)


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(*[st.none() | st.text()] * 3), min_size=20))
def test_arbitrary_unicode_round_trips(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(spark.createDataFrame(rows, SCHEMA), path)
    assert_rows(read_csv(spark, path, SCHEMA), map(_expected_row, rows))


def test_lenient_read_skips_overlong_records_in_large_malformed_file(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        [_random_field(rng) for _ in range(rng.randint(2, 5))] for _ in range(30_000)
    ]
    with (tmp_path / "in.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([SCHEMA.names, *rows])
    expected = [_expected_row(row) for row in rows if len(row) <= 3]

    actual_df = read_csv(spark, str(tmp_path / "in.csv"), SCHEMA, skip_overlong=True)
    assert_rows(actual_df, expected)
    assert_rows(actual_df.select("c"), [row[2:] for row in expected])
    assert actual_df.count() == len(expected)


def test_blank_records_are_skipped_but_empty_fields_are_not(spark, tmp_path):
    lines = ["", " \t", '""', '" "', ",", "1,2,3,", "a,b,c"]
    records_df = spark.createDataFrame([(line,) for line in lines], "csv_text string")
    restore_csv(records_df.repartition(3), str(tmp_path / "in"), SCHEMA)
    assert_rows(
        read_csv(spark, str(tmp_path / "in"), SCHEMA, skip_overlong=True),
        [(None, None, None), (" ", None, None), (None, None, None), ("a", "b", "c")],
    )


def test_strict_read_fails_on_overlong_record_even_when_only_counting(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n1,2,3\n4,5,6,")
    with pytest.raises(PySparkException, match="too many fields"):
        read_csv(spark, str(tmp_path / "in.csv"), SCHEMA).count()


def test_write_overwrites_existing_output(spark, tmp_path):
    for row in (("old", "1", "2"), ("new", "3", "4")):
        write_csv(spark.createDataFrame([row], SCHEMA), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), SCHEMA), [("new", "3", "4")])


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("c,b,a\n3,2,1\n")
    (tmp_path / "2.csv").write_text(
        '\N{BYTE ORDER MARK}b,A,"x,y",a,a\r\n5,no,no,4,no\r\n'
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"a\n6\n7,surplus\n"))
    (tmp_path / "4.csv").touch()
    df = read_csv(spark, str(tmp_path), SCHEMA, skip_overlong=True, required=["a"])
    assert_rows(df, [("1", "2", "3"), ("4", "5", None), ("6", None, None)])
    with pytest.raises(MissingColumnsError, match="b, c"):
        read_csv(spark, str(tmp_path), SCHEMA, required=SCHEMA.names)


@pytest.mark.parametrize("content", ["", "A,b\n"])
def test_missing_required_column_raises_even_without_records(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    assert_rows(read_csv(spark, str(tmp_path / "in.csv"), SCHEMA), [])
    with pytest.raises(MissingColumnsError) as exc_info:
        read_csv(spark, str(tmp_path / "in.csv"), SCHEMA, required=["a"])
    assert exc_info.value.names == ["a"]
