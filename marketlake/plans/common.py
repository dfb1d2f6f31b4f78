"""Shared building blocks of the plans: raw reads and the derived tables many plans use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import is_valid_ticker, normalize_ticker
from marketlake.operators import news as news_ops
from marketlake.operators import prices as price_ops
from marketlake.operators import watchlist as watch_ops
from marketlake.session import checkpoint_root
from marketlake.sources import news as news_src
from marketlake.sources import prices as price_src
from marketlake.sources.tables import read_raw

# The as-of date of the price plans and the fixed "now" stamped on embeddings.
AS_OF = dt.date(2024, 12, 31)
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def flat_news(spark: SparkSession, data_dir: str, dedup: bool = False) -> DataFrame:
    return news_src.news_flatten(raw(spark, data_dir, "news_items"), dedup=dedup)


def articles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One flattened row per article id, the first landed version.

    With ``columns``, only these and the ones that decide which version is first go
    through the shuffle, not the article's texts.
    """
    flat = flat_news(spark, data_dir)
    if columns:
        flat = flat.select(*dict.fromkeys(["fetch_id", "id", *news_ops.ARRIVAL_ORDER, *columns]))
    return news_ops.articles(flat)


def articles_of(spark: SparkSession, data_dir: str):
    """A function giving the articles of an ``id`` table.

    The landed rows are cut to those ids before one version per article is
    picked, so only the needed articles go through the shuffle.
    """
    flat = flat_news(spark, data_dir)

    def lookup(ids: DataFrame) -> DataFrame:
        return news_ops.articles(flat.join(ids, "id", "left_semi"))
    return lookup


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table as the upsert of every landed range response."""
    bars = price_src.daily_bars_parse(raw(spark, data_dir, "price_responses"), dedup=False)
    return price_ops.prices_upsert(bars)


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table on today's share basis; bars are parsed once and stored, since several steps read them."""
    checkpoint_root(spark)
    bars = price_src.daily_bars_parse(raw(spark, data_dir, "price_responses"))
    return price_ops.price_history_adjusted(bars.checkpoint())


def watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched tickers as a ``ticker`` column."""
    return watch_ops.watched_tickers(raw(spark, data_dir, "watchlist")).select(
        F.col("symbol").alias("ticker"))


def requested_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid tickers typed in the watchlist requests, as a ``ticker`` column."""
    req = raw(spark, data_dir, "watch_requests")
    t = normalize_ticker("symbol")
    return req.select(t.alias("ticker")).where(is_valid_ticker("ticker")).distinct()


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted previous-session prices: ``ticker, fetched_at, response_id, price``."""
    return price_src.latest_price_extract(raw(spark, data_dir, "price_responses")).select(
        "ticker", "fetched_at", "response_id", "price")
