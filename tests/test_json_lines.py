"""Tests for the JSON Lines readers, verified against Python's ``json`` module."""

from __future__ import annotations

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, repeat

from starboard.functions.text import entry_count
from starboard.plans.ingest import read_dump_inferred, strict_dump_read
from starboard.schemas import BUSINESS, CHECKIN
from starboard.sources import json_lines, json_strict
from starboard.storage import require_current_path
from tests.support import assert_rows, query_duckdb, settings, write_warehouse

# All input lines in this module are synthetic, and many are intentionally malformed.
_VALID_LINE = (
    r'{"name": "A \"B\" é\\", "stars": 4.5, "x": [{"name": 1}, null], "y": {"z": NaN}}'
)


def _create_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def _write_lines_file(directory, *lines):
    path = directory / "feed.jsonl"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def _is_json_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except json.JSONDecodeError:
        return False


def _corrupt_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        start = rng.randint(0, len(line))
        fragment = rng.choice(
            [*"{}[],:\"' \t\\0e.-/", "", "", "null", "},{", "}]}", _VALID_LINE]
        )
        line = line[:start] + fragment + line[start + rng.choice([0, 0, 1, 2, 9, 99]) :]
    return line


def test_line_is_record_iff_it_is_a_single_json_object(spark):
    rng = random.Random(1)
    lines = [_corrupt_line(_VALID_LINE, rng) for _ in range(20_000)]
    lines += [
        "",
        " ",
        "{}",
        " {}\t",
        "7",
        "null",
        '""',
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{},",
    ]
    for schema in (None, BUSINESS):
        parsed_df = json_lines.parse_lines(
            _create_lines_df(spark, lines), schema
        ).select("line", "is_record")
        assert [
            line
            for line, is_record in parsed_df.collect()
            if is_record != _is_json_object(line)
        ] == []


def test_type_coercion_does_not_drop_rows(spark):
    lines = [
        '{"business_id":7,"name":true,"stars":"3.5","categories":["a"],"review_count":5.0}',
        '{"name": NaN, "stars": NaN, "review_count": 5.5, "Categories": "wrong case"}',
        r'{"name": "\"NaN\"", "stars": [4], "review_count": "12"}',
        '{"name": "old", "stars": 1, "name": "new", "stars": null, "x": {"categories": "nested"}}',
    ]
    assert_rows(
        json_lines.records(_create_lines_df(spark, lines), BUSINESS),
        [
            (0, "7", "true", 3.5, '["a"]', 5),
            (1, None, "NaN", None, None, None),
            (2, None, '"NaN"', None, None, 12),
            (3, None, "new", None, None, None),
        ],
    )


def test_rejects_unquoted_infinities_and_injected_end_markers(spark):
    malformed = [
        f'{{"stars": {value}}}'
        for value in ("+INF", "-INF", "Infinity", "[-Infinity]", "-NaN")
    ]
    malformed += [
        '{"name":"a"},{"_line_end":1}]} junk',
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        "{NaN: 1}",
    ]
    lines_df = _create_lines_df(
        spark, [*malformed, '{"name": "Infinity, +INF}", "_line_end": 1}']
    )
    assert [
        row.line for row in json_lines.get_rejected_lines(lines_df).collect()
    ] == malformed


@pytest.mark.parametrize(
    "value",
    [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.5",
        "NaN",
        '[1.50,{"k":NaN},"2.0",-1E+2]',
    ],
)
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, value):
    line = rf'{{"name": "\"NaN\", 1.0]", "business_id" : {value} , "stars": 4.50}}'
    records_df = json_lines.records(_create_lines_df(spark, [line]), BUSINESS)
    assert_rows(records_df, [(0, value, '"NaN", 1.0]', 4.5, None, None)])


def test_very_long_checkin_list_is_not_truncated(spark):
    line_col = format_string('{"date": "%s"}', repeat("line", 1_100_000))
    lines_df = _create_lines_df(spark, ["2021-01-01 00:00:00, "]).withColumn(
        "line", line_col
    )
    assert (
        json_lines.records(lines_df, CHECKIN).select(entry_count("date")).first()[0]
        == 1_100_001
    )


def test_position_follows_file_order_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("".join(f"{n}\n" for n in range(500)))
    (tmp_path / "b.jsonl").write_text("".join(f"{n}\r\n" for n in range(500, 3_000)))
    (tmp_path / "c.jsonl.gz").write_bytes(gzip.compress(b"3000\n3001"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        sorted_rows = (
            json_lines.read_lines(spark, str(tmp_path)).orderBy("position").collect()
        )
    assert [int(row.line) for row in sorted_rows] == list(range(3_002))


def test_strict_dump_read_writes_accepted_feeds_and_skips_rejected(spark, tmp_path):
    feeds = {f"feed{n}": json.dumps({"n": n}) for n in range(6)}
    feeds["wide"] = json.dumps({f"key{n}": n for n in range(12_000)})
    feeds |= {"cased": '{"text":"a","Text":"b"}', "broken": "{"}
    lines = [(n, *feed_and_line) for n, feed_and_line in enumerate(feeds.items())]
    data_dir = write_warehouse(tmp_path / "data", dump_lines=lines)
    out_dir = tmp_path / "out"
    status_df = strict_dump_read(spark, data_dir, str(out_dir))
    assert_rows(
        status_df.select("feed", "accepted"),
        [(feed, feed != "broken") for feed in feeds],
    )

    outputs = {
        f.name: spark.read.parquet(require_current_path(spark, str(f)))
        for f in out_dir.iterdir()
    }
    assert outputs.keys() == feeds.keys() - {"broken"}
    assert (outputs["feed5"].first(), outputs["cased"].first()) == ((5,), ("b", "a"))
    assert len(outputs["wide"].first().fields) == 12_000


def test_schema_inference_preserves_all_records_and_keys(spark, medium_dir):
    lines = [
        line
        for (line,) in query_duckdb(
            medium_dir, "SELECT line FROM dump_lines"
        ).fetchall()
    ]
    objects = [json.loads(line) for line in lines if _is_json_object(line)]
    records_df = read_dump_inferred(spark, medium_dir)
    assert records_df.columns == sorted({key for fields in objects for key in fields})
    assert records_df.count() == len(objects)
    price_levels = [
        (fields.get("attributes") or {}).get("price_level", 0) for fields in objects
    ]
    assert records_df.agg(F.sum("attributes.price_level")).first()[0] == sum(
        price_levels
    )


def test_strict_read_ignores_blank_lines_and_keeps_all_fields(spark, tmp_path):
    records_df = json_strict.read_strict(
        spark, _write_lines_file(tmp_path, '{"a": 1}', " \t", "", '{"b": [2]}')
    )
    assert_rows(records_df, [(1, None), (None, [2])])


@pytest.mark.parametrize("bad", ['{"a": 1} x', "[{}]", "7", '{"a": '])
def test_strict_read_rejects_entire_file_on_malformed_line(spark, tmp_path, bad):
    with pytest.raises(json_strict.MalformedFileError, match="feed.jsonl"):
        json_strict.read_strict(spark, _write_lines_file(tmp_path, '{"a": 1}', bad))
