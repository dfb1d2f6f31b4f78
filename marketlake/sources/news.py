"""Parsing of landed news feed responses (one row per returned article)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import jstring, jtext, parse_object, rows_where
from marketlake.functions.text import normalize_ticker, ustrip

INSIGHTS_TYPE = "array<struct<ticker:string,sentiment:string,sentiment_reasoning:string>>"

FLAT_COLUMNS = [
    "fetch_id", "position", "fetched_at", "id", "ticker", "title", "description", "author",
    "article_url", "publisher_name", "keywords", "sentiment", "sentiment_reasoning",
    "published_utc", "payload",
]


def distinct_items(news_items: DataFrame) -> DataFrame:
    """Landed rows once each: rows equal in (fetch_id, position) are copies."""
    return news_items.dropDuplicates(["fetch_id", "position"])


def _parsed(news_items: DataFrame) -> DataFrame:
    """Landed rows with the item parsed once, its id and the normalized ticker."""
    df = news_items.select("fetch_id", "position", "fetched_at", "ticker", "item",
                           parse_object("item").alias("_v"))
    return df.select("*", jstring(F.col("_v"), "$.id").alias("_id"),
                     normalize_ticker("ticker").alias("_ticker"))


def _has_id() -> "F.Column":
    return F.col("_v").isNotNull() & F.col("_id").isNotNull() & (ustrip("_id") != "")


def ticker_sentiment_of(v, ticker) -> "F.Column":
    """The first insight whose ticker equals ``ticker`` exactly (a struct, or null)."""
    insights = F.try_variant_get(v, "$.insights", INSIGHTS_TYPE)
    return F.get(F.filter(insights, lambda i: i["ticker"] == ticker), 0)


INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def parse_instant(c):
    """ISO-8601 text with its zone as a timestamp; unreadable text gives null.

    The cast alone would read a time as today's and a year as its first day.
    """
    return F.when(c.rlike(INSTANT), c.try_cast("timestamp"))


def news_flatten(news_items: DataFrame, dedup: bool = True) -> DataFrame:
    """Landed news items to the news columns; items with bad JSON or no id are left out.

    ``dedup=False`` skips removing repeated landed rows, for callers that pick
    one row per article id anyway.
    """
    src = distinct_items(news_items) if dedup else news_items
    df = _parsed(src)
    v = F.col("_v")
    df = df.select("*", ticker_sentiment_of(v, F.col("_ticker")).alias("_insight"))
    keywords = F.try_variant_get(v, "$.keywords", "array<string>")
    row = F.struct(
        F.col("fetch_id"), F.col("position"), F.col("fetched_at"),
        F.col("_id").alias("id"),
        F.col("_ticker").alias("ticker"),
        F.coalesce(jtext(v, "$.title"), F.lit("")).alias("title"),
        jtext(v, "$.description").alias("description"),
        jtext(v, "$.author").alias("author"),
        jtext(v, "$.article_url").alias("article_url"),
        jtext(v, "$.publisher.name").alias("publisher_name"),
        F.coalesce(keywords, F.array().cast("array<string>")).alias("keywords"),
        F.col("_insight.sentiment").alias("sentiment"),
        F.col("_insight.sentiment_reasoning").alias("sentiment_reasoning"),
        parse_instant(jtext(v, "$.published_utc")).alias("published_utc"),
        F.col("item").alias("payload"),
    )
    return df.select(rows_where(_has_id(), row))


def news_quarantine(news_items: DataFrame, dedup: bool = True) -> DataFrame:
    """Landed items that cannot become articles: ``bad_json`` or ``missing_id``."""
    src = distinct_items(news_items) if dedup else news_items
    df = _parsed(src)
    reason = (F.when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(F.col("_id").isNull() | (ustrip("_id") == ""), F.lit("missing_id")))
    df = df.select("fetch_id", "position", "ticker", "fetched_at", reason.alias("reason"))
    return df.where(F.col("reason").isNotNull())


def ticker_sentiment(news_items: DataFrame) -> DataFrame:
    """Per landed article row, the feed's sentiment for the requested ticker."""
    df = _parsed(distinct_items(news_items))
    df = df.select("*", ticker_sentiment_of(F.col("_v"), F.col("_ticker")).alias("_insight"))
    row = F.struct(F.col("fetch_id"), F.col("position"), F.col("_ticker").alias("ticker"),
                   F.col("_insight.sentiment").alias("sentiment"),
                   F.col("_insight.sentiment_reasoning").alias("sentiment_reasoning"))
    return df.select(rows_where(F.col("_v").isNotNull(), row))
