"""Every plan against its brute-force version, on the regular and the odd tables."""

import os

import pytest

import brute
import compare
from marketlake.plans import queries as q

KEYS = {
    "prices_upsert": ["ticker", "trade_date"], "daily_bars_parse": ["response_id", "trade_date"],
    "previous_close_parse": ["response_id"], "latest_price_extract": ["response_id"],
    "latest_quote": ["ticker"], "price_lookback": ["ticker", "trade_date"],
    "price_history": ["ticker", "trade_date"], "price_summary": ["ticker"], "price_coverage": ["ticker"],
    "watchlist_price_summary": ["email", "symbol"], "news_flatten": ["fetch_id", "position"],
    "news_quarantine": ["fetch_id", "position"], "ticker_sentiment": ["fetch_id", "position"],
    "embedding_text": ["id"], "fetchable_articles": ["id"], "latest_news_per_ticker": ["ticker", "rank"],
    "article_page_latest": ["id"], "chunk_text": ["article_id", "chunk_index"],
    "new_chunk_rows": ["article_id", "chunk_index"], "news_sync": ["id"], "news_stats": ["ticker"],
    "watchlist_news_digest": ["email", "rank"], "paged_records": ["page_id", "position"],
    "records_sync": ["id"], "recent_records": ["rank"], "watched_tickers": ["symbol"],
    "user_watchlist": ["email", "symbol"], "ticker_normalize": ["raw"],
    "watchlist_request_replay": ["symbol", "email"], "watchlist_request_status": ["request_id"],
    "embedding_dimension_check": ["id"], "chunks_with_articles": ["id"], "chunks_for_ticker": ["id"],
    "semantic_search": ["query_id", "rank"], "semantic_search_ticker": ["query_id", "rank"],
    "semantic_search_dated": ["query_id", "rank"], "research_search_batch": ["query_id", "rank"],
    "chunk_stats": ["ticker"], "table_counts": ["table_name"], "vector_completeness": ["table_name"],
    "table_preview": ["id"],
    "price_request_outcomes": ["ticker", "kind", "from_date", "to_date"],
    "price_quarantine": ["response_id"], "feed_fetch_pages": ["request_id", "page_no"],
    "api_fetch_landing": ["fetch_id", "position"], "price_history_adjusted": ["ticker", "trade_date"],
    "news_price_panel": ["ticker", "trade_date"], "price_gap_requests": ["ticker", "from_date"],
    "ann_index_build_recall": ["query_id"], "news_article_versions": ["id", "version"],
    "landed_field_types": ["source", "path", "type"], "daily_refresh": ["ticker"],
    "fetch_article_pages": ["url"], "site_boilerplate": ["site", "text"],
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(KEYS))
def test_plan_matches_brute_force(spark, root, name, folder):
    d = os.path.join(root, folder)
    actual = compare.as_dicts(getattr(q, name)(spark, d))
    expected = getattr(brute, name)(d)
    problems = compare.diff(actual, expected, KEYS[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", FOLDERS)
def test_research_log_matches_brute_force_apart_from_ids(spark, root, folder):
    d = os.path.join(root, folder)
    actual = compare.as_dicts(q.research_log_append(spark, d))
    expected = brute.research_log_append(d)
    cols = ["kind", "email", "symbol", "title", "body", "created_at", "reason"]
    assert not compare.diff(actual, expected, ["request_id"], cols)
    assert all((a["id"] is None) == (a["reason"] is not None) for a in actual)


@pytest.mark.parametrize("name", ["daily_bars_parse", "prices_upsert", "news_flatten", "watchlist_request_status"])
def test_results_do_not_depend_on_the_session_time_zone(spark, root, name):
    d = os.path.join(root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        actual = compare.as_dicts(getattr(q, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not compare.diff(actual, getattr(brute, name)(d), KEYS[name])
