"""Declared schemas of the raw inputs and of the stored tables.

Every read declares its schema: inference on a batch whose column happens to
be all null would guess the wrong type.
"""

from __future__ import annotations

from pyspark.sql import types as T

VECTOR = T.ArrayType(T.FloatType())

NEWS_ITEMS = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("item", T.StringType(), False),
])

PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("from_date", T.DateType(), False),
    T.StructField("to_date", T.DateType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("html", T.StringType(), True),
])

CHUNK_VECTORS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("article_id", T.StringType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("chunk_index", T.IntegerType(), False),
    T.StructField("chunk_text", T.StringType(), False),
    T.StructField("embedding", VECTOR, False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("embedded_at", T.TimestampType(), False),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("latest_price", T.DecimalType(18, 6), True),
    T.StructField("updated_at", T.TimestampType(), False),
])

WATCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("email", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("action", T.StringType(), False),
    T.StructField("channel", T.StringType(), False),
])

RESEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("email", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("asked_at", T.TimestampType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("query", T.StringType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("published_after", T.TimestampType(), True),
    T.StructField("published_before", T.TimestampType(), True),
    T.StructField("top_k", T.IntegerType(), True),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("query_embedding", VECTOR, True),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("sync_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("cursor", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

RAW_TABLES = {
    "news_items": NEWS_ITEMS,
    "price_responses": PRICE_RESPONSES,
    "article_pages": ARTICLE_PAGES,
    "chunk_vectors": CHUNK_VECTORS,
    "watchlist": WATCHLIST,
    "watch_requests": WATCH_REQUESTS,
    "research_requests": RESEARCH_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "feed_pages": FEED_PAGES,
}

# Planned API requests and recorded replies, from which the fetch jobs land raw tables.
API_TABLES = {
    "api_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("due_at", T.TimestampType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("ticker", T.StringType(), True),
        T.StructField("from_date", T.DateType(), True),
        T.StructField("to_date", T.DateType(), True),
    ]),
    "api_replies": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("cursor", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("replied_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]),
    "site_replies": T.StructType([
        T.StructField("url", T.StringType(), False),
        T.StructField("replied_at", T.TimestampType(), False),
        T.StructField("seconds", T.DoubleType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
    ]),
}

# Stored tables written by the jobs.
NEWS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("article_url", T.StringType(), True),
    T.StructField("publisher_name", T.StringType(), True),
    T.StructField("keywords", T.ArrayType(T.StringType()), True),
    T.StructField("sentiment", T.StringType(), True),
    T.StructField("sentiment_reasoning", T.StringType(), True),
    T.StructField("published_utc", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), False),
    T.StructField("synced_at", T.TimestampType(), False),
])
NEWS_COLUMNS = [f.name for f in NEWS.fields]

PRICES = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("trade_date", T.DateType(), False),
    T.StructField("open_price", T.DoubleType(), True),
    T.StructField("high_price", T.DoubleType(), True),
    T.StructField("low_price", T.DoubleType(), True),
    T.StructField("close_price", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("vwap", T.DoubleType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])
PRICE_COLUMNS = [f.name for f in PRICES.fields]
BAR_MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume", "vwap"]

ARTICLE_VECTORS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("published_utc", T.TimestampType(), True),
    T.StructField("embedding", VECTOR, False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("embedded_at", T.TimestampType(), False),
])

RECORDS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("payload", T.StringType(), False),
    T.StructField("synced_at", T.TimestampType(), False),
])

NOTES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("title", T.StringType(), False),
    T.StructField("note", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
])

REPORTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("title", T.StringType(), False),
    T.StructField("analysis", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
])
