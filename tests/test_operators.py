"""Tests for the generic operators, verified against plain Python on small skewed tables."""

from __future__ import annotations

import logging
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, spark_partition_id

from starboard.operators import cleaning, ordering, ratings
from starboard.operators.features import correlations
from starboard.operators.histograms import histogram
from starboard.operators.history import rating_by_year
from starboard.operators.regression import fit_least_squares
from starboard.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    skew_lookup_join,
    tiled_join,
    prefilter_by_keys,
)
from starboard.sources.warehouse import Warehouse
from tests.support import AS_IF_HUGE, assert_rows, settings


@pytest.fixture(params=[{}, AS_IF_HUGE], ids=["small", "as_if_huge"])
def at_any_size(spark, request):
    with settings(spark, request.param):
        yield


def test_only_hot_keys_and_nulls_are_salted_evenly(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END")
    df = spark.range(600_000).withColumn("key", key)
    counts_df = HotKeys.find(df, ["key"]).split(df).groupBy("key", SALT_COLUMN).count()
    assert counts_df.agg(F.max("count")).first()[0] < 25_000
    assert counts_df.filter(f"key <> 'hot' AND {SALT_COLUMN} > 0").isEmpty()


def test_skew_lookup_join_does_not_drop_or_duplicate_rows(spark, at_any_size):
    keys = ["hot"] * 40 + [None] * 20 + ["cold", "unlisted"]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    values = {"hot": 1, "cold": 2, "unused": 3}
    lookup_df = spark.createDataFrame(list(values.items()), "key string, value int")
    assert_rows(
        skew_lookup_join(df, lookup_df, "key"), [(key, values.get(key)) for key in keys]
    )


def test_prefilter_broadcasts_keys_only_up_to_its_limit(spark):
    df = spark.range(10)
    keys_df = spark.range(3).union(spark.range(3))
    assert_rows(prefilter_by_keys(df, keys_df, "id", max_keys=3), [(0,), (1,), (2,)])
    assert prefilter_by_keys(df, keys_df, "id", max_keys=2) is df


def test_row_numbers_and_running_max_span_partitions(spark, at_any_size):
    rng = random.Random(4)
    pairs = [(n * n - 500, rng.randint(-(10**12), 10**12)) for n in range(400)]
    df = spark.createDataFrame(rng.sample(pairs, len(pairs)), "at bigint, value bigint")
    expected_numbered = [(*pair, n) for n, pair in enumerate(pairs, 1)]
    assert_rows(ordering.number_rows(df, ["at"], "n"), expected_numbered)
    running_maxima = accumulate((value for _, value in pairs), max)
    expected_running_max = [
        (*pair, max_value) for pair, max_value in zip(pairs, running_maxima)
    ]
    assert_rows(ordering.running_max(df, "value", "at", "high"), expected_running_max)


def test_prior_sums_exclude_rows_in_the_same_second(spark, at_any_size):
    rng = random.Random(5)
    seconds = [-86_401, -86_400, -1, 0, 0, 0, 1, 86_399, 86_400, 10**9]
    keys = ["hot"] * 150 + [f"cold{n // 2}" for n in range(40)]
    rows = [(key, rng.choice(seconds), rng.randint(1, 9)) for key in keys]
    df = spark.createDataFrame(rows, "key string, second bigint, x bigint")
    assert_rows(
        ordering.add_prior_sums(df, "key", "second", ["x"]),
        [(k, s, x, sum(y for j, t, y in rows if j == k and t < s)) for k, s, x in rows],
    )


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(6).normal(size=500)
    df = spark.createDataFrame(
        [(v,) for v in [*values.tolist(), None, float("nan")]], "x double"
    )
    counts, edges = (array.tolist() for array in np.histogram(values, 30))
    assert_rows(histogram(df, "x", 30), zip(range(30), edges, edges[1:], counts))


def test_histogram_widens_bin_range_for_constant_column(spark):
    df = spark.createDataFrame([(3.0,)] * 4, "x double")
    bins = histogram(df, "x", 5).orderBy("bin").collect()
    assert [row.n for row in bins] == [0, 0, 4, 0, 0]
    assert (bins[0].bin_lo, bins[-1].bin_hi) == (2.5, 3.5)


def test_review_statistics_handle_missing_values(spark):
    reviews_df = spark.createDataFrame(
        [
            ("a", 4.0, "ab"),
            ("a", None, "cd"),
            ("b", None, "abcd"),
            ("b", float("nan"), None),
        ]
        + [("c", 4.1, "x")] * 7
        + [(None, 5.0, "nobody's")],
        "business_id string, stars double, text string",
    )
    assert_rows(
        ratings.compute_review_statistics(reviews_df),
        [
            ("a", 2, 2.0, None, 2.0, 2.0),
            ("b", 2, 0.0, None, 4.0, 2.0),
            ("c", 7, 4.1, 0.0, 1.0, 1.0),
        ],
    )


def test_least_squares_has_zero_slope_for_constant_feature(spark):
    df = spark.createDataFrame([(3, 1.0), (3, 2.0), (9, None)], "x bigint, y double")
    assert_rows(fit_least_squares(df, "x", "y"), [(2, 3.0, 0.0, 1.5, 0.25)])


def test_correlation_is_null_when_column_varies_only_by_rounding_error(spark):
    df = spark.createDataFrame(
        [(0.1 + 0.2, 1.0, 4.0), (0.3, 2.0, 2.0)], ["a", "b", "c"]
    )
    expected = [("a", "b", 2, None), ("a", "c", 2, None), ("b", "c", 2, -1.0)]
    assert_rows(correlations(df, df.columns), expected)


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(KeyError, match="categories, stars"):
        cleaning.require_columns(spark.range(1), ["categories", "id", "stars"])


def test_strict_clean_tips_rejects_invalid_dates_but_allows_nulls(spark):
    tips_df = spark.createDataFrame(
        [("2020-01-01 00:00:00",), (None,), ("soon",)], "date string"
    )
    assert (
        cleaning.clean_tips(
            tips_df.filter("date IS DISTINCT FROM 'soon'"), strict=True
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="Unreadable tip date: soon"):
        cleaning.clean_tips(tips_df, strict=True).count()


def test_custom_date_formats_apply_to_tips_yearly_ratings_and_strict_mode(spark):
    df = spark.createDataFrame(
        [("31/12/2020", 4.0), ("2021", 2.0)], "date string, stars double"
    )
    day_first = ["dd/MM/yyyy"]
    assert_rows(rating_by_year(df, day_first), [(2020, 1, 4.0)])
    tips_df = cleaning.clean_tips(df, formats=day_first)
    assert_rows(tips_df.select("stars", "bad_date"), [(4.0, False), (2.0, True)])
    assert cleaning.normalize_dates(df, [*day_first, "yyyy"], strict=True).count() == 2
    with pytest.raises(PySparkException, match="Unreadable date: 2021"):
        cleaning.normalize_dates(df, day_first, strict=True).count()


@pytest.mark.parametrize("piece_size", [1, 21, 50])
def test_explode_checkins_is_independent_of_chunk_size(spark, awkward_dir, piece_size):
    checkins_df = Warehouse(spark, awkward_dir).table("checkins")
    assert_rows(
        cleaning.explode_checkins(checkins_df, piece_size),
        cleaning.explode_checkins(checkins_df).collect(),
    )


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_tasks(spark):
    left_df = spark.range(90).select(
        least("id", lit(2)).alias("key"), col("id").alias("a")
    )
    right_df = left_df.filter("a > 0").withColumnRenamed("a", "b")
    joined_df = tiled_join(left_df, right_df, "key", tile_side=8)
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 88 * 88 / 4
