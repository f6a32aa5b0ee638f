"""Every job with a plain-SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from almanac.plans import categories, changes, history, index, pages, readership, records, serving, traffic, widgets
from compare_rows import assert_same

CASES = [
    (widgets.monthly_archive_links, widgets.MONTHLY_LINKS_SQL),
    (widgets.author_archive_links, widgets.AUTHOR_LINKS_SQL),
    (widgets.yearly_archive_links, widgets.YEARLY_LINKS_SQL),
    (widgets.daily_archive_links, widgets.DAILY_LINKS_SQL),
    (widgets.weekly_archive_links, widgets.WEEKLY_LINKS_SQL),
    (widgets.postbypost_archive_links, widgets.POSTBYPOST_LINKS_SQL),
    (widgets.alpha_archive_links, widgets.ALPHA_LINKS_SQL),
    (widgets.monthly_archive_dropdown, widgets.MONTHLY_DROPDOWN_SQL),
    (widgets.monthly_archive_links_plain, widgets.MONTHLY_LINKS_PLAIN_SQL),
    (widgets.render_monthly_list, widgets.RENDER_LIST_SQL),
    (widgets.count_badges, widgets.COUNT_BADGES_SQL),
    (widgets.bucket_order_ascending, widgets.BUCKET_ORDER_ASCENDING_SQL),
    (widgets.latest_twelve_months, widgets.LATEST_TWELVE_MONTHS_SQL),
    (records.scan_posts, records.SCAN_POSTS_SQL),
    (records.published_of_type, records.PUBLISHED_OF_TYPE_SQL),
    (records.custom_where, records.CUSTOM_WHERE_SQL),
    (records.drop_undated, records.DROP_UNDATED_SQL),
    (records.period_posts, records.PERIOD_POSTS_SQL),
    (records.archive_monthly, records.ARCHIVE_MONTHLY_SQL),
    (records.archive_yearly, records.ARCHIVE_YEARLY_SQL),
    (records.archive_daily, records.ARCHIVE_DAILY_SQL),
    (records.archive_weekly, records.ARCHIVE_WEEKLY_SQL),
    (records.calendar_keys, records.CALENDAR_KEYS_SQL),
    (records.week_ranges, records.WEEK_RANGES_SQL),
    (records.period_labels, records.PERIOD_LABELS_SQL),
    (records.period_urls, records.PERIOD_URLS_SQL),
    (records.record_urls, records.RECORD_URLS_SQL),
    (records.display_titles, records.DISPLAY_TITLES_SQL),
    (records.list_by_date, records.LIST_BY_DATE_SQL),
    (records.list_by_title, records.LIST_BY_TITLE_SQL),
    (records.custom_join_authors, records.CUSTOM_JOIN_AUTHORS_SQL),
    (records.custom_join_terms, records.CUSTOM_JOIN_TERMS_SQL),
    (records.term_monthly_counts, records.TERM_MONTHLY_COUNTS_SQL),
    (records.monthly_by_author, records.MONTHLY_BY_AUTHOR_SQL),
    (index.archive_index_job, index.ARCHIVE_INDEX_SQL),
    (index.build_archive_index, index.BUILD_ARCHIVE_INDEX_SQL),
    (index.touched_index_slices, index.TOUCHED_INDEX_SLICES_SQL),
    (changes.latest_post_images, changes.LATEST_POST_IMAGES_SQL),
    (traffic.route_paths, traffic.ROUTE_PATHS_SQL),
    (traffic.route_query_links, traffic.ROUTE_QUERY_LINKS_SQL),
    (traffic.route_request_log, traffic.ROUTE_REQUEST_LOG_SQL),
    (traffic.route_precedence, traffic.ROUTE_PRECEDENCE_SQL),
    (traffic.requests_by_rule, traffic.REQUESTS_BY_RULE_SQL),
    (traffic.type_catalog, traffic.TYPE_CATALOG_SQL),
    (traffic.type_catalog_drift, traffic.TYPE_CATALOG_DRIFT_SQL),
    (traffic.paginate_periods, traffic.PAGINATE_PERIODS_SQL),
    (traffic.archive_page, traffic.ARCHIVE_PAGE_SQL),
    (traffic.archive_page_counts, traffic.ARCHIVE_PAGE_COUNTS_SQL),
    (traffic.resolve_request_records, traffic.RESOLVE_REQUEST_RECORDS_SQL),
    (traffic.out_of_range_pages, traffic.OUT_OF_RANGE_PAGES_SQL),
    (traffic.dead_archive_requests, traffic.DEAD_ARCHIVE_REQUESTS_SQL),
    (traffic.url_roundtrip_check, traffic.URL_ROUNDTRIP_CHECK_SQL),
    (traffic.archive_page_urls, traffic.ARCHIVE_PAGE_URLS_SQL),
    (traffic.latest_posts_per_type, traffic.LATEST_POSTS_PER_TYPE_SQL),
    (traffic.posts_validation, traffic.POSTS_VALIDATION_SQL),
    (traffic.dedupe_request_log, traffic.DEDUPE_REQUEST_LOG_SQL),
    (traffic.archive_hits_by_period, traffic.ARCHIVE_HITS_BY_PERIOD_SQL),
    (traffic.top_requested_archives, traffic.TOP_REQUESTED_ARCHIVES_SQL),
    (readership.archive_readership, readership.ARCHIVE_READERSHIP_SQL),
    (readership.archive_visits, readership.ARCHIVE_VISITS_SQL),
    (history.archive_history, history.ARCHIVE_HISTORY_SQL),
    (categories.category_tree_counts, categories.CATEGORY_TREE_COUNTS_SQL),
    (pages.term_archive_pages, pages.TERM_ARCHIVE_PAGES_SQL),
    (pages.changed_archive_pages, pages.CHANGED_ARCHIVE_PAGES_SQL),
    (pages.static_archive_pages, pages.STATIC_ARCHIVE_PAGES_SQL),
    (serving.media_archive_links, serving.MEDIA_ARCHIVE_LINKS_SQL),
    (serving.archive_cache_warm_list, serving.ARCHIVE_CACHE_WARM_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_approx_visitors_within_bound_of_exact(spark, request, folder):
    """Estimates lie within 10% of the exact distinct count (within 1 below 10), on the same groups."""
    from pyspark.sql import functions as F

    path = request.getfixturevalue(folder)
    keys = ["post_type", "grain", "period_start"]
    exact = traffic.archive_hits_by_period(spark, path).select(*keys, F.col("visitors").alias("exact"))
    approx = traffic.approx_archive_visitors(spark, path)
    assert approx.columns == [*keys, "visitors"]
    joined = exact.join(approx, keys, "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("visitors").isNull()).count() == 0
    err = F.abs(F.col("visitors") - F.col("exact"))
    bad = joined.where(
        F.when(F.col("exact") < 10, err > 1).otherwise(err > 0.1 * F.col("exact"))
    )
    assert bad.count() == 0, bad.limit(5).collect()
