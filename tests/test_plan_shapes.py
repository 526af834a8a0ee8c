"""Physical plan tests that catch scalability regressions small tables would not reveal."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from starboard import workspace
from starboard.plans import categories, features, history, quality, ratings, text, users
from starboard.sources.warehouse import Warehouse
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        categories.approx_distinct_reviewers,
        categories.category_rating_by_year,
        categories.category_summary,
        features.preview_enriched,
        history.business_rating_trend,
        quality.business_figures_audit,
        quality.dropped_review_report,
        ratings.business_engagement,
        ratings.business_review_stats,
        users.ratings_by_user_cluster,
    ],
)
def test_review_text_is_not_shuffled_or_sent_to_python(
    spark, example_dir, plan_of, query
):
    plan = plan_of(query(spark, example_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffle_inputs and not any(
        re.search(r"\btext#", columns) for columns in shuffle_inputs
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|Broadcast|Python|Pandas|Arrow", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        categories.top_ten_every_category,
        categories.trending_businesses,
        text.business_keywords,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, example_dir, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, example_dir))
    )


def test_raw_lines_are_parsed_once_and_feed_filter_is_pushed_down(
    spark, example_dir, plan_of
):
    plan = plan_of(Warehouse(spark, example_dir).export_records("review"))
    assert plan.count("from_json(") == 1
    assert "EqualTo(feed,review)" in plan


def test_tfidf_tokenizes_text_once(spark, example_dir, plan_of):
    assert (
        plan_of(text.review_tfidf(spark, example_dir)).count("regexp_extract_all(") == 1
    )
    assert (
        plan_of(text.tfidf_vocabulary(spark, example_dir)).count("regexp_extract_all(")
        == 1
    )


def test_key_integrity_report_scans_only_id_columns(spark, example_dir, plan_of):
    plan = plan_of(quality.key_integrity_report(spark, example_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schemas) == 7 and all(
        re.fullmatch(r"\w+_id:string", columns) for columns in read_schemas
    )


def test_intermediate_results_are_staged_in_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_scratch_path(spark, "x").startswith(shared_dir)
    assert all(
        shared_dir in path
        for path in workspace.stage_as_parquet(spark.range(3), "x").inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_root_raises_on_cluster_without_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))
