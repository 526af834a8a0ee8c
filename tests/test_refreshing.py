"""Tests for refreshing a ranked store from incremental exports, using synthetic data."""

from __future__ import annotations

import json

import pytest

from starboard import cli
from starboard.schemas import CORE_FEEDS, FEEDS
from tests.support import assert_rows

INCREMENTAL_RECORDS = {
    "business": [
        ("b2", "Beta Gym", 3.0, "Gyms", 50),
        ("b6", "Fine Food", 5.0, "Restaurants", 9),
    ],
    "review": [
        ("r2", "u2", "b1", 5.0, "better", "2025-01-01 00:00:00"),
        ("r1", "u1", "b1", 1.0, "stale", "2019-01-01 00:00:00"),
        ("r8", "u4", "b6", 4.0, "new", "2025-01-01 00:00:00"),
    ],
    "user": [("u1", 11, 4.0, 1), ("u4", 1, 4.0, 0), (None, 1, 1.0, 0)],
}


def _write_export(export_dir, **records) -> str:
    export_dir.mkdir()
    for feed in CORE_FEEDS:
        lines = [
            json.dumps(dict(zip(FEEDS[feed].names, row)))
            for row in records.get(feed, [])
        ]
        (export_dir / f"{feed}.jsonl").write_text("\n".join([*lines, "not JSON"]))
    return str(export_dir)


def test_cli_initializes_store_from_first_export(spark, tmp_path, capsys):
    path_args = [
        "--store",
        str(tmp_path / "store"),
        "--export",
        _write_export(tmp_path / "news", **INCREMENTAL_RECORDS),
    ]
    cli.main(["refresh", "restaurants", "--trees", "2", *path_args])
    assert "b6|    NULL|       1|" in capsys.readouterr().out
