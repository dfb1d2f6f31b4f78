"""The daily jobs: ingest prices, news documents, news embeddings and the record feed.

Each job is a pure plan (``*_rows``) plus a runner that persists it through
the keyed table sink, so a rerun over the same input leaves the tables as
they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import is_valid_ticker, normalize_ticker, split_tickers
from marketlake.operators import audit, embedding, news as news_ops, prices as price_ops
from marketlake.operators import text as text_ops
from marketlake.operators.changes import new_rows_only, pick_per_key
from marketlake.operators.watchlist import watched_tickers
from marketlake.schemas import NEWS_COLUMNS, PRICE_COLUMNS
from marketlake.session import scratch_path
from marketlake.sinks.keyed import KeyedTable
from marketlake.sinks.tables import written
from marketlake.sources import feeds, news as news_src, prices as price_src, replies

DEFAULT_SYNC_TICKERS = "AAPL,MSFT,GOOGL,AMZN,TSLA"


# Prices ---------------------------------------------------------------------

def price_rows(responses: DataFrame, watched: DataFrame) -> DataFrame:
    """Bars of successful range responses for watched tickers, one per (ticker, day).

    ``watched`` has a ``symbol`` column.
    """
    bars = price_src.daily_bars_parse(responses, dedup=False)
    bars = bars.join(watched.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")
    return price_ops.prices_upsert(bars)


def price_history_ingest(spark: SparkSession, watchlist: DataFrame, responses: DataFrame,
                         table: KeyedTable) -> tuple[DataFrame, DataFrame]:
    """Upsert the watched tickers' bars into the price table; return it and its coverage."""
    changes = price_rows(responses, watched_tickers(watchlist))
    table.merge(spark, changes, lambda cur, new: price_ops.prices_upsert_rows(cur, new))
    stored = table.read(spark)
    return stored.select(*PRICE_COLUMNS), price_ops.price_coverage(stored)


# News documents -------------------------------------------------------------

def news_document_rows(news_items: DataFrame, watched: DataFrame) -> DataFrame:
    """First-written version of every article landed for a watched ticker.

    ``watched`` has a ``symbol`` column.  The result keeps ``position`` for
    later first-write comparisons.
    """
    items = news_ops.watched_news(news_items, watched)
    return news_ops.news_insert_new(news_src.news_flatten(items, dedup=False))


def news_document_ingest(spark: SparkSession, watchlist: DataFrame, news_items: DataFrame,
                         table: KeyedTable, quarantine: KeyedTable | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Insert unseen articles of watched tickers; quarantine unusable items.

    Returns the news table and its per-ticker stats.
    """
    watched = watched_tickers(watchlist)
    changes = news_document_rows(news_items, watched)
    table.insert(spark, changes, news_ops.STORED_ORDER)
    if quarantine is not None:
        bad = news_src.news_quarantine(news_ops.watched_news(news_items, watched))
        quarantine.merge(spark, bad, lambda cur, new: pick_per_key(
            cur.unionByName(new), ["fetch_id", "position"], ["fetched_at"]))
    stored = table.read(spark).select(*NEWS_COLUMNS)
    return stored, audit.news_stats(stored)


def news_sync_rows(news_items: DataFrame, tickers: DataFrame) -> DataFrame:
    """Last-write-wins news rows of the listed tickers (``tickers`` has ``symbol``)."""
    items = news_ops.watched_news(news_items, tickers)
    return news_ops.news_upsert(news_src.news_flatten(items, dedup=False))


def sync_ticker_list(spark: SparkSession, tickers: str = DEFAULT_SYNC_TICKERS) -> DataFrame:
    """A comma list of tickers as a ``symbol`` table of valid, normalized entries."""
    df = spark.range(1).select(F.explode(split_tickers(F.lit(tickers))).alias("symbol"))
    return df.where(is_valid_ticker("symbol")).distinct()


def news_sync(spark: SparkSession, news_items: DataFrame, table: KeyedTable,
              tickers: str | DataFrame = DEFAULT_SYNC_TICKERS) -> tuple[DataFrame, int]:
    """Upsert the news of the listed tickers; returns the table and the items seen."""
    listed = sync_ticker_list(spark, tickers) if isinstance(tickers, str) else tickers
    changes = news_sync_rows(news_items, listed)
    seen = news_ops.watched_news(news_items.dropDuplicates(["fetch_id", "position"]), listed).count()
    table.merge(spark, changes, lambda cur, new: news_ops.upsert_latest_news(cur, new))
    return table.read(spark).select(*NEWS_COLUMNS), seen


# Raw records ----------------------------------------------------------------

def record_changes(pages: DataFrame) -> DataFrame:
    """Every item of every page as a record version (``id``, ``payload``, order keys)."""
    items = feeds.paged_records(pages)
    return items.select(F.coalesce("item_id", F.lit("None")).alias("id"), F.col("item").alias("payload"),
                        F.col("fetched_at").alias("synced_at"), "page_id", "position")


def records_rows(pages: DataFrame) -> DataFrame:
    """The records table: one row per item id, the latest (fetched_at, page_id, position) wins."""
    latest = pick_per_key(record_changes(pages), ["id"], ["synced_at", "page_id", "position"])
    return latest.select("id", "payload", "synced_at")


def records_sync(spark: SparkSession, pages: DataFrame, table: KeyedTable) -> tuple[DataFrame, int]:
    """Upsert every page's items into the records table; returns it and the items seen."""
    changes = record_changes(pages)
    seen = changes.count()
    table.merge(spark, changes, lambda cur, new: pick_per_key(
        cur.unionByName(new), ["id"], ["synced_at", "page_id", "position"]))
    return table.read(spark).select("id", "payload", "synced_at"), seen


# The whole daily run --------------------------------------------------------

def changed_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """``ticker, new_bars, changed_bars`` (0 or 1 each) of every landed bar that is at least as recent as the stored one."""
    old = stored.select("ticker", "trade_date", F.col("updated_at").alias("_since"), F.struct(*price_ops.BAR_MEASURES).alias("_old"))
    same = F.struct(*price_ops.BAR_MEASURES).eqNullSafe(F.col("_old"))
    absent = F.col("_since").isNull()
    return (landed.join(old, ["ticker", "trade_date"], "left").where(absent | (F.col("updated_at") >= F.col("_since")))
            .select("ticker", absent.cast("int").alias("new_bars"), (~absent & ~same).cast("int").alias("changed_bars")))


def keep_landed_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored bars with landed ones merged in: the latest wins, and of equally late ones the landed bar."""
    both = stored.withColumn("_landed", F.lit(0)).unionByName(landed.withColumn("_landed", F.lit(1)))
    return pick_per_key(both, ["ticker", "trade_date"], ["updated_at", "_landed", "response_id"]).drop("_landed")


def daily_refresh(spark: SparkSession, watchlist: DataFrame, requests: DataFrame, answers: DataFrame,
                  news: KeyedTable, quarantine: KeyedTable, prices: KeyedTable) -> DataFrame:
    """Carry out the requests for watched tickers, update the news and price tables, and report per ticker.

    Requests that fail bring nothing and stop nothing. The report is stored before the tables
    change. Running it again with the same answers reports no new or changed rows.
    """
    watched = watched_tickers(watchlist)
    asked = (requests.where("kind in ('news', 'range', 'prev')").withColumn("ticker", normalize_ticker("ticker"))
             .join(watched.select(F.col("symbol").alias("ticker")), "ticker", "left_semi"))
    base = scratch_path(spark, "daily-refresh")
    items = written(replies.landed_news(asked, answers), f"{base}/news_items")
    responses = written(replies.landed_prices(asked, answers), f"{base}/price_responses")
    bars = written(price_rows(responses, watched), f"{base}/bars")
    added = new_rows_only(news_document_rows(items, watched), news.read(spark), "id")
    one = F.lit(1)
    events = [watched.select(F.col("symbol").alias("ticker")), asked.select("ticker", one.alias("requests")),
              replies.failed_requests(asked, answers).select("ticker", one.alias("failed")),
              added.select("ticker", one.alias("new_articles")), changed_bars(prices.read(spark), bars)]
    columns = ["requests", "failed", "new_articles", "new_bars", "changed_bars"]
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    report = written(every.groupBy("ticker").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]), f"{base}/report")
    news_document_ingest(spark, watchlist, items, news, quarantine)
    prices.merge(spark, bars, keep_landed_bars)
    return report


# News embeddings ------------------------------------------------------------

def article_chunks(arts: DataFrame, pages: DataFrame, stored_chunks: DataFrame) -> DataFrame:
    """Main text of each unstored article's newest good page, cut into chunk rows."""
    fresh = new_rows_only(arts, stored_chunks.select(F.col("article_id").alias("id")).distinct(), "id")
    with_html = news_ops.article_page_latest(fresh, pages).where(F.col("html").isNotNull())
    texts = text_ops.extract_main_text(with_html.select(F.col("id").alias("article_id"), "html"))
    chunks = text_ops.chunk_text(texts, text_col="text", id_col="article_id")
    return new_rows_only(chunks, stored_chunks, "id")


def _require_single_model(spark: SparkSession, table: KeyedTable, model: str) -> None:
    """A vector table holds one model's vectors; mixing models would make distances meaningless."""
    others = (table.read(spark).select("model_name").where(F.col("model_name") != model)
              .limit(1).collect())
    if others:
        raise ValueError(f"{table.path} holds vectors of {others[0]['model_name']}, not {model}")


def news_embedding_ingest(spark: SparkSession, watchlist: DataFrame, news_items: DataFrame,
                          pages: DataFrame, news_table: KeyedTable, article_vectors: KeyedTable,
                          chunk_vectors: KeyedTable, now: dt.datetime,
                          encoder_factory=embedding.HashingEncoder,
                          stored_chunks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Watched tickers to news rows, article vectors and chunk vectors; reruns add nothing.

    ``stored_chunks`` are chunk vectors kept elsewhere (an earlier store) whose
    articles and ids must not be embedded again.
    """
    model = embedding.encoder_name(encoder_factory)
    for table in (article_vectors, chunk_vectors):
        _require_single_model(spark, table, model)
    news, _ = news_document_ingest(spark, watchlist, news_items, news_table)
    stored_articles = article_vectors.read(spark)
    to_embed = new_rows_only(news_ops.embedding_text(news), stored_articles, "id")
    vectors = embedding.embed_articles(to_embed, now, encoder_factory)
    article_vectors.insert(spark, vectors, ["embedded_at"])
    known = chunk_vectors.read(spark)
    if stored_chunks is not None:
        known = known.unionByName(stored_chunks.select(*known.columns))
    chunks = article_chunks(news, pages, known)
    chunk_rows = embedding.embed_chunks(chunks, news.select(F.col("id").alias("article_id"), "ticker"),
                                        now, encoder_factory)
    chunk_vectors.insert(spark, chunk_rows, ["embedded_at"])
    return {"news": news, "article_vectors": article_vectors.read(spark),
            "chunk_vectors": chunk_vectors.read(spark)}


def embedding_model_switch(chunks: DataFrame, article_vectors: DataFrame, texts: DataFrame, base: str, now: dt.datetime,
                           encoder_factory=embedding.HashingEncoder) -> tuple[DataFrame, DataFrame]:
    """New chunk and article vector tables under ``base``, with all vectors from one encoder.

    ``texts`` are the articles' embedding texts. Article vectors without one can't be computed
    anew; they are listed in ``lost_articles`` and left out.
    """
    model = F.lit(embedding.encoder_name(encoder_factory))

    def renewed(rows: DataFrame, text: str, stored: DataFrame, name: str) -> DataFrame:
        new = {"embedding": embedding.embed_column(F.col(text), encoder_factory), "model_name": model,
               "embedded_at": F.lit(now).cast("timestamp")}
        return written(rows.withColumns(new).select(*stored.columns), f"{base}/{name}")

    new_rows_only(article_vectors.select("id", "ticker", "title"), texts, "id").write.parquet(f"{base}/lost_articles")
    known = article_vectors.join(texts.select("id", F.col("text").alias("_text")), "id")
    return renewed(chunks, "chunk_text", chunks, "chunk_vectors"), renewed(known, "_text", article_vectors, "article_vectors")


__all__ = ["price_rows", "price_history_ingest", "news_document_rows", "news_document_ingest",
           "news_sync_rows", "news_sync", "records_rows", "records_sync", "record_changes",
           "article_chunks", "daily_refresh", "embedding_model_switch", "news_embedding_ingest", "sync_ticker_list"]
