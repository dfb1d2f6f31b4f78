"""News articles: one version per id, first- or last-write-wins tables, rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.changes import keep_earliest, pick_per_key, upsert_latest
from marketlake.schemas import NEWS_COLUMNS

# Order that decides which landed row of an article was written first.
ARRIVAL_ORDER = ["fetched_at", "ticker", "position"]
STORED_ORDER = ["synced_at", "ticker", "position"]  # the same in stored rows

# Stored news rows keep the landed position as well, so the first-write
# choice is the same whatever order batches arrive in.
STORED_NEWS_COLUMNS = NEWS_COLUMNS + ["position"]


def articles(flat: DataFrame) -> DataFrame:
    """One flattened row per article id: the earliest by (fetched_at, ticker, position)."""
    return pick_per_key(flat, ["id"], ARRIVAL_ORDER, latest=False)


def news_rows(flat: DataFrame) -> DataFrame:
    """Flattened landed rows in the stored news shape (``synced_at`` = fetch time)."""
    return flat.select(*[c for c in NEWS_COLUMNS if c != "synced_at"],
                       F.col("fetched_at").alias("synced_at"), "position")


def news_insert_new(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """First write wins: a stored article keeps its earliest version.

    ``changes`` are flattened rows; the result is the stored table with
    ``position``.  Equal to inserting only unseen ids when batches arrive in
    time order, and still right when they do not.
    """
    rows = news_rows(changes)
    order = ["synced_at", "ticker", "position"]
    if current is None:
        return pick_per_key(rows, ["id"], order, latest=False)
    return keep_earliest(current.select(*STORED_NEWS_COLUMNS), rows, ["id"], order)


def news_upsert(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Last write wins: every column of an article, ticker included, from its latest fetch."""
    rows = news_rows(changes)
    order = ["synced_at", "ticker", "position"]
    if current is None:
        return pick_per_key(rows, ["id"], order, latest=True)
    return upsert_latest(current.select(*STORED_NEWS_COLUMNS), rows, ["id"], order)


def latest_news_per_ticker(arts: DataFrame, n: int = 50,
                           published_utc_gte: dt.datetime | None = None) -> DataFrame:
    """Each ticker's newest ``n`` articles (null dates last, ties by id)."""
    df = arts
    if published_utc_gte is not None:
        df = df.where(F.col("published_utc") >= F.lit(published_utc_gte))
    w = Window.partitionBy("ticker").orderBy(F.col("published_utc").desc_nulls_last(), F.col("id"))
    return (df.select("ticker", "id", "title", "published_utc", F.row_number().over(w).alias("rank"))
              .where(F.col("rank") <= n)
              .select("ticker", "rank", "id", "title", "published_utc"))


def embedding_text(arts: DataFrame) -> DataFrame:
    """Title, ``'. '``, description (nulls as empty), outer spaces trimmed; never empty."""
    text = F.trim(F.concat(F.coalesce("title", F.lit("")), F.lit(". "),
                           F.coalesce("description", F.lit(""))))
    return arts.select("id", "ticker", "title", "published_utc", text.alias("text"))


def fetchable_articles(arts: DataFrame) -> DataFrame:
    """Articles whose URL is neither null nor empty."""
    return (arts.where(F.col("article_url").isNotNull() & (F.col("article_url") != ""))
                .select("id", "ticker", "article_url"))


def article_page_latest(arts: DataFrame, pages: DataFrame) -> DataFrame:
    """Each fetchable article with the HTML of its newest successful page fetch.

    Pages are first reduced to one row per URL, so an often refetched URL
    costs one row in the join.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))
    newest = (ok.groupBy("url")
                .agg(F.max(F.struct("fetched_at", "html")).alias("_p"))
                .select(F.col("url").alias("article_url"),
                        F.col("_p.fetched_at").alias("page_fetched_at"),
                        F.col("_p.html").alias("html")))
    return (fetchable_articles(arts).join(newest, "article_url", "left")
            .select("id", "article_url", "page_fetched_at", "html"))


def watched_news(news_items: DataFrame, watched: DataFrame) -> DataFrame:
    """Landed news rows whose normalized ticker is watched (``watched`` has ``symbol``)."""
    from marketlake.functions.text import normalize_ticker
    tick = watched.select(F.col("symbol").alias("_t")).distinct()
    return (news_items.withColumn("_t", normalize_ticker("ticker"))
                      .join(tick, "_t", "left_semi").drop("_t"))


def upsert_latest_news(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge stored-shape news rows, last write winning."""
    return upsert_latest(current.select(*STORED_NEWS_COLUMNS), changes.select(*STORED_NEWS_COLUMNS),
                         ["id"], STORED_ORDER)
