"""Tests that streaming tables match batch results regardless of batching, order or restarts."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from starboard import cli
from starboard.models.sentiment import Forest, fit_sentiment_model, predict_stars
from starboard.plans import live, live_sql
from starboard.schemas import REVIEW
from starboard.sources.warehouse import Warehouse
from starboard.streaming.ratings import BusinessRatings
from starboard.streaming.raw_reviews import (
    DeduplicatedReviews,
    ReviewSentiment,
    read_line_stream,
)
from tests import samples
from tests.support import add_rows, assert_matches_sql, assert_rows, write_warehouse

NUM_BATCHES = 3


def _split_into_batches(rows: list) -> list[list]:
    shuffled = random.Random(9).sample(rows, len(rows))
    return [shuffled[start::NUM_BATCHES] for start in range(NUM_BATCHES)]


def _simulate_crash_before_commit(table_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(
        (table_dir / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _make_review(line_no, business_id, stars, date, review_id=None):
    return line_no, review_id or f"r{line_no}", "u", business_id, stars, "text", date


class _StreamingHarness:
    """Append reviews to a test warehouse and run a streaming query against it."""

    def __init__(self, spark, tmp_path, query, **tables):
        self._data = write_warehouse(tmp_path / "data", **tables)
        self.run = lambda: query(spark, self._data, str(tmp_path / "live"))

    def receive(self, *reviews):
        add_rows(self._data, "reviews", reviews)
        return self.run()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            live.stream_business_ratings, live_sql.BUSINESS_RATINGS, id="ratings"
        ),
        pytest.param(
            live.stream_monthly_ratings, live_sql.MONTHLY_RATINGS, id="months"
        ),
        pytest.param(
            live.stream_category_top_ten, live_sql.BEST_RATED_RESTAURANTS, id="top_ten"
        ),
        pytest.param(live.stream_weekly_activity, live_sql.WEEKLY_ACTIVITY, id="weeks"),
        pytest.param(live.stream_review_bursts, live_sql.REVIEW_BURSTS, id="bursts"),
        pytest.param(
            live.stream_ratings_with_edits,
            live_sql.RATINGS_OF_CURRENT_VERSIONS,
            id="edits",
        ),
    ],
)
def test_matches_sql_with_out_of_order_data_and_replayed_batches(
    spark, tmp_path, query, sql
):
    tables = samples.make_edge_case_tables()
    data_dir = write_warehouse(tmp_path / "data", businesses=tables["businesses"])
    for batch_index in range(NUM_BATCHES):
        for name in ("reviews", "tips", "checkins"):
            add_rows(data_dir, name, _split_into_batches(tables[name])[batch_index])
        assert_matches_sql(
            query(spark, data_dir, str(tmp_path / "live")), data_dir, sql
        )
        _simulate_crash_before_commit(tmp_path / "live")


def test_long_running_query_processes_multiple_micro_batches(spark, tmp_path):
    data_dir = write_warehouse(tmp_path / "data")
    table = BusinessRatings(spark, str(tmp_path / "live"))
    query = table.follow(
        Warehouse(spark, data_dir).stream("reviews", 1), interval="0 seconds"
    )
    try:
        for rows in _split_into_batches(samples.make_edge_case_tables()["reviews"]):
            add_rows(data_dir, "reviews", rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.table.has(f"batch-{NUM_BATCHES}")
    assert (
        "rocksdbGetCount"
        in query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert_matches_sql(table.read(), data_dir, live_sql.BUSINESS_RATINGS)


def test_edit_reassigns_review_and_stale_version_is_ignored(spark, tmp_path):
    harness = _StreamingHarness(spark, tmp_path, live.stream_ratings_with_edits)
    assert_rows(
        harness.receive(_make_review(1, "a", 5.0, "2020-01-02 00:00:00", "r")),
        [("a", 1, 5.0)],
    )
    assert_rows(
        harness.receive(_make_review(2, "b", 2.0, "2020-01-02 00:00:00", "r")),
        [("b", 1, 2.0)],
    )
    assert_rows(
        harness.receive(_make_review(3, "a", 1.0, "2020-01-01 00:00:00", "r")),
        [("b", 1, 2.0)],
    )


def test_late_reviews_merge_sessions_and_extend_session_start(spark, tmp_path):
    harness = _StreamingHarness(spark, tmp_path, live.stream_review_bursts)
    review_by_day = {
        day: _make_review(day, "a", float(day), f"2020-01-0{day} 12:00:00")
        for day in range(1, 6)
    }
    review_after_gap = _make_review(9, "a", 1.0, "2020-01-06 12:00:01")
    end = datetime(2020, 1, 5, 12)
    assert_rows(
        harness.receive(
            review_by_day[2], review_by_day[4], review_by_day[5], review_after_gap
        ),
        [],
    )
    assert_rows(
        harness.receive(review_by_day[3]),
        [("a", datetime(2020, 1, 2, 12), end, 4, 3.5)],
    )
    assert_rows(
        harness.receive(review_by_day[1]),
        [("a", datetime(2020, 1, 1, 12), end, 5, 3.0)],
    )


def test_business_drops_out_of_top_ten_and_reenters(spark, tmp_path):
    names = "abcdefghijk"
    listings = [(n, name, name, 3.0, "Restaurants", 1) for n, name in enumerate(names)]
    harness = _StreamingHarness(
        spark, tmp_path, live.stream_category_top_ten, businesses=listings
    )

    def ingest_and_rank(*reviews) -> str:
        return "".join(
            row.name for row in harness.receive(*reviews).orderBy("rank").collect()
        )

    assert (
        ingest_and_rank(
            *(_make_review(n, name, 3.0, "") for n, name in enumerate(names))
        )
        == "abcdefghij"
    )
    assert ingest_and_rank(_make_review(20, "a", 2.0, "")) == "bcdefghijk"
    assert ingest_and_rank(_make_review(21, "c", 1.0, "")) == "bdefghijka"


def _deliver_lines(spark, tmp_path, table):
    lines = [
        line
        for _, feed, line in samples.make_edge_case_tables()["dump_lines"]
        if feed == "review"
    ]
    (tmp_path / "inbox").mkdir()
    for batch_index, batch_lines in enumerate(_split_into_batches(lines)):
        text = "\n".join(batch_lines) + "\n"
        (tmp_path / "inbox" / f"{batch_index}.jsonl").write_text(text, encoding="utf-8")
        table.catch_up(read_line_stream(spark, str(tmp_path / "inbox")))
        _simulate_crash_before_commit(Path(table.folder))
    return lines


def test_ingestion_deduplicates_reviews_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    table = DeduplicatedReviews(spark, str(tmp_path / "live"))
    lines = _deliver_lines(spark, tmp_path, table)
    replay_query = table.follow(
        read_line_stream(spark, str(tmp_path / "inbox")), interval="0 seconds"
    )
    replay_query.processAllAvailable()
    replay_query.stop()
    assert len(replay_query.recentProgress[0]["stateOperators"]) == 1
    assert_matches_sql(table.read(), awkward_dir, live_sql.DISTINCT_EXPORTED_REVIEWS)

    warehouse = Warehouse(spark, awkward_dir)
    valid_df = warehouse.export_lines("review").join(
        warehouse.export_records("review"), "line_no"
    )
    quarantined = table.quarantine().collect()
    expected = Counter(lines) - Counter(row.line for row in valid_df.collect())
    assert (
        Counter(row.line for row in quarantined) == expected
        and max(expected.values()) > NUM_BATCHES
    )
    assert {row.status for row in quarantined} == {"malformed", "incomplete"}
    assert all(row.reason for row in quarantined)


def test_cli_intake_deduplicates_across_runs(spark, tmp_path):
    review = dict(zip(REVIEW.names, _make_review(1, "a", 5.0, "today")[1:]))
    (tmp_path / "inbox").mkdir()
    for name in ("first", "again"):
        (tmp_path / "inbox" / f"{name}.jsonl").write_text(json.dumps(review))
        cli.main(
            [
                "intake",
                "--inbox",
                str(tmp_path / "inbox"),
                "--table",
                str(tmp_path / "live"),
            ]
        )
    assert_rows(
        DeduplicatedReviews(spark, str(tmp_path / "live")).read(),
        [tuple(review.values())],
    )


def test_streaming_sentiment_matches_batch_predictions(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    model = fit_sentiment_model(warehouse.reviews(), Forest(trees=5))
    table = ReviewSentiment(spark, str(tmp_path / "live"), model)
    _deliver_lines(spark, tmp_path, table)
    batch_predictions = predict_stars(model, warehouse.export_records("review"))
    assert_rows(table.read(), batch_predictions.select(*table.read().columns).collect())
