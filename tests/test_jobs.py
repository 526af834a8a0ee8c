"""Integration tests for the training and ranking jobs on real files, via the library and CLI."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest

import starboard
from starboard import Folders, cli, train
from starboard.jobs import training
from starboard.jobs.folders import raw_file_glob
from starboard.schemas import FEEDS
from starboard.sources.json_strict import MalformedFileError
from starboard.storage import find
from tests import samples
from tests.support import assert_rows


def _append_lines(path: Path | str, *lines: str) -> None:
    with open(path, "a", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)


def _get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _get_latest_path(directory: str) -> Path:
    return max(Path(directory).iterdir())


@pytest.fixture
def folders(tmp_path) -> Folders:
    """Write the example dataset as a raw export, with one synthetic malformed review line."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for feed, table in {
        "business": "businesses",
        "review": "reviews",
        "user": "reviewers",
    }.items():
        records = [
            dict(zip(FEEDS[feed].names, row[1:])) for row in samples.EXAMPLE[table]
        ]
        _append_lines(raw_dir / f"export_{feed}.json", *map(json.dumps, records))
    _append_lines(raw_dir / "export_review.json", '{"review_id": "cut')
    return Folders(str(raw_dir), str(tmp_path / "processed"), str(tmp_path / "models"))


def test_raw_file_glob_matches_only_requested_feed(spark, tmp_path):
    expected = ["2025_review.json.gz", "a-review.jsonl", "review.json"]
    for name in [
        *expected,
        "review.json.bak",
        "preview.json",
        "reviews.json",
        ".old.review.json",
    ]:
        (tmp_path / name).touch()
    assert [
        entry.name for entry in find(spark, raw_file_glob(str(tmp_path), "review"))
    ] == expected


def test_cli_end_to_end(spark, folders, example_dir, tmp_path, capsys):
    dir_args = [
        "--raw",
        folders.raw,
        "--processed",
        folders.processed,
        "--models",
        folders.models,
    ]
    with pytest.raises(SystemExit, match="business.csv is missing"):
        cli.main(["rank", "bars", *dir_args])
    cli.main(["preprocess", *dir_args])
    cli.main(["train", "--skip-preprocessing", "--trees", "3", *dir_args])
    cli.main(
        [
            "rank",
            "diners|gyms",
            "--top",
            "1",
            "--output",
            str(tmp_path / "out"),
            *dir_args,
        ]
    )
    assert "Alpha Diner" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out" / "top")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out" / "histogram")).count() == 30

    cli.main(["run", "bars", *dir_args])
    assert "Beta Bar" in capsys.readouterr().out
    cli.main(
        ["query", "filter_category", "--data", example_dir, "--set", "category=gym"]
    )
    assert "Gamma Gym" in capsys.readouterr().out
    cli.main(["queries"])
    assert "rating_by_year: Mean review stars" in capsys.readouterr().out
