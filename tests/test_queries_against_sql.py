"""Check that every query expressible in SQL matches DuckDB's result on the same tables."""

from __future__ import annotations

import pytest

from starboard.plans import (
    categories,
    categories_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    lines,
    lines_sql,
    live,
    live_sql,
    merging,
    merging_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    text,
    text_sql,
    users,
    users_sql,
)
from tests.support import AS_IF_HUGE, assert_matches_sql, settings

SQL_BY_QUERY = {
    ingest.preprocess_dump: ingest_sql.LINE_ACCOUNTS,
    ingest.ingest_businesses: ingest_sql.EXPORTED_BUSINESSES,
    ingest.ingest_reviews: ingest_sql.EXPORTED_REVIEWS,
    ingest.ingest_users: ingest_sql.EXPORTED_USERS,
    ingest.ingest_tips: ingest_sql.EXPORTED_TIPS,
    ingest.ingest_checkins: ingest_sql.EXPORTED_CHECKIN_COUNTS,
    ingest.rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.strict_dump_read: ingest_sql.STRICT_VALIDATION_RESULTS,
    ingest.dump_field_profile: ingest_sql.FIELD_PROFILE,
    ingest.reviews_csv_round_trip: ingest_sql.REVIEWS_AFTER_CSV,
    ingest.read_review_csv_tolerant: ingest_sql.PERMISSIVE_CSV_REVIEWS,
    cleaning.clean_businesses: cleaning_sql.CLEAN_BUSINESSES,
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.clean_users: cleaning_sql.CLEAN_USERS,
    cleaning.clean_tips: cleaning_sql.CLEAN_TIPS,
    cleaning.normalize_dates: cleaning_sql.NORMALIZED_DATES,
    cleaning.checkin_counts: cleaning_sql.CHECKIN_COUNTS,
    quality.dropped_review_report: quality_sql.DROPPED_REVIEWS,
    quality.key_integrity_report: quality_sql.KEY_INTEGRITY,
    quality.business_figures_audit: quality_sql.BUSINESS_STATS_RECONCILIATION,
    quality.late_review_report: quality_sql.LATENESS_BANDS,
    ratings.business_review_stats: ratings_sql.REVIEW_STATISTICS,
    ratings.rating_histogram: ratings_sql.STARS_HISTOGRAMS,
    ratings.business_engagement: ratings_sql.ENGAGEMENT,
    ratings.bias_adjusted_ratings: ratings_sql.BIAS_ADJUSTED_RATINGS,
    history.rating_by_year: history_sql.RATING_BY_YEAR,
    history.business_rating_trend: history_sql.RATING_TRENDS,
    history.year_end_rating_history: history_sql.YEAR_END_HISTORY,
    history.rating_before_each_review: history_sql.RATING_BEFORE_EACH_REVIEW,
    features.enriched_businesses: features_sql.ENRICHED_BUSINESSES,
    features.preview_enriched: features_sql.FIRST_ENRICHED_BUSINESSES,
    features.global_scalars: features_sql.GLOBAL_SCALARS,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.feature_gap_train_vs_score: features_sql.FEATURE_GAPS,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    categories.filter_category: categories_sql.RESTAURANTS,
    categories.match_category_requests: categories_sql.REQUEST_MATCHES,
    categories.category_summary: categories_sql.CATEGORY_SUMMARY,
    categories.top_ten_every_category: categories_sql.BEST_RATED,
    categories.ranking_backtest: categories_sql.BACKTEST,
    categories.trending_businesses: categories_sql.TRENDING,
    categories.category_rating_histograms: categories_sql.RATING_HISTOGRAMS,
    categories.category_rating_by_year: categories_sql.RATING_BY_YEAR,
    categories.category_stars_fit: categories_sql.STARS_FITS,
    categories.checkin_hours_by_category: categories_sql.BUSY_HOURS,
    text.tfidf_vocabulary: text_sql.VOCABULARY,
    text.review_tfidf: text_sql.TERM_WEIGHTS,
    text.top_terms_by_star: text_sql.TERMS_BY_STAR,
    text.business_keywords: text_sql.BUSINESS_KEYWORDS,
    users.reviewer_profiles: users_sql.USER_PROFILES,
    users.user_kmeans_fixed_start: users_sql.FIXED_START_CLUSTERS,
    users.ratings_by_user_cluster: users_sql.RATINGS_BY_CLUSTER,
    lines.stars_on_review_count_fit: lines_sql.STARS_ON_REVIEW_COUNT,
    lines.checkin_count_fit: lines_sql.CHECKIN_COUNT_ON_ITSELF,
    merging.lookup_business_names: merging_sql.EXPORTED_NAMES,
    merging.upsert_businesses: merging_sql.MERGED_BUSINESSES,
    merging.upsert_reviews: merging_sql.MERGED_REVIEWS,
    merging.incremental_rating_refresh: merging_sql.REFRESHED_RATINGS,
    live.stream_ingest_reviews: live_sql.DISTINCT_EXPORTED_REVIEWS,
    live.stream_business_ratings: live_sql.BUSINESS_RATINGS,
    live.stream_ratings_with_edits: live_sql.RATINGS_OF_CURRENT_VERSIONS,
    live.stream_monthly_ratings: live_sql.MONTHLY_RATINGS,
    live.stream_category_top_ten: live_sql.BEST_RATED_RESTAURANTS,
    live.stream_weekly_activity: live_sql.WEEKLY_ACTIVITY,
    live.stream_review_bursts: live_sql.REVIEW_BURSTS,
}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), medium_dir, SQL_BY_QUERY[query])


def test_matches_sql_on_edge_case_tables_with_hot_keys(spark, awkward_dir, query):
    with settings(spark, AS_IF_HUGE):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])
