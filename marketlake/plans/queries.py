"""Every query of the package as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
function builds one lazy plan over whole tables and returns its DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import is_valid_ticker, normalize_ticker
from marketlake.operators import audit, embedding, news as news_ops, prices as price_ops
from marketlake.operators import research, search, text as text_ops, versions, watchlist as watch_ops
from marketlake.plans.common import (AS_OF, NOW, adjusted_prices, articles, articles_of, quotes, raw,
                                     requested_tickers, stored_prices, watched)
from marketlake.schemas import ARTICLE_VECTORS, NEWS_COLUMNS, PRICE_COLUMNS, RAW_TABLES
from marketlake.sinks.tables import land, written
from marketlake.sources import feeds, fields, news as news_src, pages, prices as price_src, replies
from marketlake.sources.tables import read_parquet, table_path


# Prices ---------------------------------------------------------------------

def prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per (ticker, trade_date), the latest received version winning."""
    return stored_prices(spark, data_dir).select(*PRICE_COLUMNS)


def daily_bars_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of every successful range response, with response and attempt."""
    return price_src.daily_bars_parse(raw(spark, data_dir, "price_responses"))


def previous_close_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-session responses as latest quotes, or error rows."""
    return price_src.previous_close_parse(raw(spark, data_dir, "price_responses"))


def latest_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade price of each previous-session response by the ordered key rules."""
    return price_src.latest_price_extract(raw(spark, data_dir, "price_responses"))


def price_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, first success, final status and total backoff of every landed price request."""
    return price_src.request_outcomes(raw(spark, data_dir, "price_responses"))


def price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price responses that give no bars or price, with the reason."""
    return price_src.price_quarantine(raw(spark, data_dir, "price_responses"))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent stored bar."""
    return price_ops.latest_quote(stored_prices(spark, data_dir))


def price_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars of the 30 calendar days up to the as-of date."""
    return price_ops.price_lookback(stored_prices(spark, data_dir), AS_OF, 30).select(*PRICE_COLUMNS)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bar history of every ticker typed in the watchlist requests."""
    return price_ops.price_history(stored_prices(spark, data_dir), requested_tickers(spark, data_dir))


def price_history_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored price history on today's share basis."""
    return adjusted_prices(spark, data_dir)


def price_gap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing from watched tickers' stored history; requests that fetch them are written as a plan."""
    tickers = watched(spark, data_dir).where(is_valid_ticker("ticker"))
    base = _stored(spark, "gaps")
    prices = written(stored_prices(spark, data_dir).select("ticker", "trade_date"), f"{base}/days")
    gaps = written(price_ops.price_gaps(prices, tickers), f"{base}/gaps")
    price_ops.gap_requests(gaps, NOW).write.parquet(f"{base}/api_requests.parquet")
    return gaps


def news_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price move, and number and sentiment of articles, for every watched ticker and trading day."""
    from marketlake.plans import jobs
    tickers = watched(spark, data_dir)
    news = jobs.news_document_rows(raw(spark, data_dir, "news_items"), tickers.withColumnRenamed("ticker", "symbol"))
    return price_ops.news_price_panel(adjusted_prices(spark, data_dir).join(tickers, "ticker", "left_semi"), news)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close summary of every watched ticker over the 30-day lookback."""
    return price_ops.price_summary(stored_prices(spark, data_dir), watched(spark, data_dir), AS_OF, 30)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars per watched ticker with first and last dates and the table total."""
    prices = stored_prices(spark, data_dir).join(watched(spark, data_dir), "ticker", "left_semi")
    return price_ops.price_coverage(prices)


def watchlist_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's watched symbols with their 30-day price summary."""
    wl = raw(spark, data_dir, "watchlist")
    pairs = (wl.select("email", normalize_ticker("symbol").alias("symbol"))
               .where(F.col("symbol").isNotNull()).distinct())
    summary = price_ops.price_summary(stored_prices(spark, data_dir),
                                      pairs.select(F.col("symbol").alias("ticker")), AS_OF, 30)
    return (pairs.join(summary.withColumnRenamed("ticker", "symbol"), "symbol", "left")
                 .select("email", "symbol", "record_count", "start_close", "end_close", "change",
                         "change_percent", "highest_close", "lowest_close"))


# News -----------------------------------------------------------------------

def news_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed news items as news columns."""
    return news_src.news_flatten(raw(spark, data_dir, "news_items"))


def news_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed news items that cannot become articles, with the reason."""
    return news_src.news_quarantine(raw(spark, data_dir, "news_items"))


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's sentiment for the requested ticker of every landed article row."""
    return news_src.ticker_sentiment(raw(spark, data_dir, "news_items"))


def embedding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text each article is embedded from."""
    return news_ops.embedding_text(articles(spark, data_dir, "title", "description", "published_utc"))


def fetchable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with a fetchable URL."""
    return news_ops.fetchable_articles(articles(spark, data_dir, "article_url"))


def latest_news_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's 50 newest articles."""
    return news_ops.latest_news_per_ticker(articles(spark, data_dir, "title", "published_utc"), n=50)


def article_page_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetchable article with the HTML of its newest successful fetch."""
    return news_ops.article_page_latest(articles(spark, data_dir, "article_url"), raw(spark, data_dir, "article_pages"))


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 800-character windows of each article's description."""
    arts = articles(spark, data_dir, "description").select(F.col("id").alias("article_id"), "description")
    return text_ops.chunk_text(arts, text_col="description", id_col="article_id")


def new_chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks whose ids are not stored yet."""
    from marketlake.operators.changes import new_rows_only
    rows = new_rows_only(chunk_text(spark, data_dir), raw(spark, data_dir, "chunk_vectors"), "id")
    return rows.select("article_id", "chunk_index", "id", "chunk_text")


def news_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news of every valid ticker of the feed upserted into a news table; the number of items seen is stored beside it."""
    from marketlake.plans import jobs
    from marketlake.streaming.incremental import news_tables
    items = raw(spark, data_dir, "news_items")
    tickers = (items.select(normalize_ticker("ticker").alias("symbol")).where(is_valid_ticker("symbol"))
                    .distinct())
    base = _stored(spark, "news-sync")
    stored, seen = jobs.news_sync(spark, items, news_tables(base)[0], tickers)
    audit.seen_items(spark, seen).write.parquet(f"{base}/seen")
    return stored


def news_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every article that the feed gave, with its time and what changed."""
    return versions.article_versions(news_src.news_flatten(raw(spark, data_dir, "news_items")))


def news_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per ticker of the ingested news table and the latest sync."""
    from marketlake.plans.jobs import news_document_rows
    return audit.news_stats(news_document_rows(raw(spark, data_dir, "news_items"),
                                               watched(spark, data_dir).withColumnRenamed("ticker", "symbol")))


def watchlist_news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five newest articles about the symbols they watch."""
    from pyspark.sql import Window
    wl = raw(spark, data_dir, "watchlist")
    pairs = (wl.select("email", normalize_ticker("symbol").alias("ticker"))
               .where(F.col("ticker").isNotNull()).distinct())
    newest = F.col("published_utc").desc_nulls_last()
    # Rank within each ticker first: no user can see more than the five
    # newest articles of any ticker, so the join below stays small.
    per_ticker = Window.partitionBy("ticker").orderBy(newest, F.col("id"))
    arts = (articles(spark, data_dir, "title", "published_utc", "sentiment").select("id", "ticker", "title", "published_utc", "sentiment")
            .withColumn("_r", F.row_number().over(per_ticker)).where(F.col("_r") <= 5).drop("_r"))
    per_user = Window.partitionBy("email").orderBy(newest, F.col("id"))
    return (pairs.join(arts, "ticker")
                 .withColumn("rank", F.row_number().over(per_user)).where(F.col("rank") <= 5)
                 .select("email", "rank", "id", "ticker", "title", "published_utc", "sentiment"))


# Feeds and records ----------------------------------------------------------

def paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every landed feed page in order, with the cursor chain."""
    return feeds.paged_records(raw(spark, data_dir, "feed_pages")).drop("fetched_at")


def records_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's items upserted into the raw records table; the number of items seen is stored beside it."""
    from marketlake.plans import jobs
    from marketlake.streaming.incremental import record_table
    base = _stored(spark, "records-sync")
    stored, seen = jobs.records_sync(spark, raw(spark, data_dir, "feed_pages"), record_table(base))
    audit.seen_items(spark, seen).write.parquet(f"{base}/seen")
    return stored


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently synced raw records."""
    return audit.recent_records(records_sync(spark, data_dir), n=100)


def landed_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the landed JSON of each raw table with its types and when they were seen."""
    documents = None
    for name, keys, text in [("news_items", ["fetch_id", "position"], "item"), ("price_responses", ["response_id"], "body"),
                             ("feed_pages", ["page_id"], "body")]:
        rows = (raw(spark, data_dir, name).dropDuplicates(keys)
                .select(F.lit(name).alias("source"), F.col(text).alias("text"), "fetched_at"))
        documents = documents.unionByName(rows) if documents else rows
    return fields.field_types(documents).select("source", "path", "type", "documents", "first_seen", "last_seen")


# Watchlists -----------------------------------------------------------------

def watched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized watched symbols."""
    return watch_ops.watched_tickers(raw(spark, data_dir, "watchlist"))


def user_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's stored watchlist with positions and counts."""
    return watch_ops.user_watchlist(raw(spark, data_dir, "watchlist"))


def ticker_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized form and validity of every symbol typed in the requests."""
    return watch_ops.ticker_normalize(raw(spark, data_dir, "watch_requests"))


def watchlist_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist after applying every change request in time order."""
    return watch_ops.watchlist_request_replay(raw(spark, data_dir, "watchlist"),
                                              raw(spark, data_dir, "watch_requests"),
                                              quotes(spark, data_dir))


def watchlist_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status answered to every watchlist change request."""
    return watch_ops.watchlist_request_status(raw(spark, data_dir, "watchlist"),
                                              raw(spark, data_dir, "watch_requests"),
                                              quotes(spark, data_dir))


# Research -------------------------------------------------------------------

def research_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted notes and reports with new serial ids; rejected ones with their reason."""
    base = _stored(spark, "research")
    return research.append_research(spark, raw(spark, data_dir, "research_requests"), f"{base}/notes", f"{base}/reports")


# Vectors and search ---------------------------------------------------------

def embedding_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors whose size does not fit their model, and unknown models."""
    return embedding.embedding_dimension_check(raw(spark, data_dir, "chunk_vectors"))


def chunks_with_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored chunk with its article's metadata (null for orphans)."""
    a = articles(spark, data_dir, "title", "article_url", "published_utc").select(
        F.col("id").alias("article_id"), F.col("ticker").alias("article_ticker"), "title", "article_url", "published_utc")
    c = raw(spark, data_dir, "chunk_vectors").select("id", "article_id", "ticker", "chunk_index",
                                                     "chunk_text")
    return c.join(a, "article_id", "left").select(
        "id", "article_id", "ticker", "chunk_index", "chunk_text", "article_ticker", "title",
        "article_url", "published_utc")


def chunks_for_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunks under their article's ticker; orphans drop out."""
    a = articles(spark, data_dir, "ticker").select(F.col("id").alias("article_id"), "ticker")
    c = raw(spark, data_dir, "chunk_vectors").select("id", "article_id", "chunk_index", "chunk_text")
    return c.join(a, "article_id", "inner").select("ticker", "id", "article_id", "chunk_index",
                                                   "chunk_text")


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k nearest stored chunks of every search request."""
    return search.semantic_search(raw(spark, data_dir, "search_requests"),
                                  raw(spark, data_dir, "chunk_vectors"), articles(spark, data_dir),
                                  articles_of=articles_of(spark, data_dir))


def semantic_search_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest chunks within the request's ticker."""
    return search.semantic_search_ticker(raw(spark, data_dir, "search_requests"),
                                         raw(spark, data_dir, "chunk_vectors"),
                                         articles(spark, data_dir, "title", "article_url", "published_utc"))


def semantic_search_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest chunks among articles published within the request's dates."""
    return search.semantic_search_dated(raw(spark, data_dir, "search_requests"),
                                        raw(spark, data_dir, "chunk_vectors"),
                                        articles(spark, data_dir, "title", "article_url", "published_utc"))


def research_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request with its own ticker and date filters; rejected ones are stored with the reason."""
    requests = raw(spark, data_dir, "search_requests")
    search.rejected_requests(requests).write.parquet(_stored(spark, "rejected-searches"))
    return search.research_search(requests, raw(spark, data_dir, "chunk_vectors"),
                                  articles(spark, data_dir, "title", "article_url", "published_utc"))


def article_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose title and description are nearest each search request, within its ticker and dates."""
    return search.article_vector_search(raw(spark, data_dir, "search_requests"),
                                        read_parquet(spark, table_path(data_dir, "article_vectors"), ARTICLE_VECTORS),
                                        articles(spark, data_dir, "article_url"))


def ann_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell of every indexable chunk vector in a spherical k-means index."""
    from marketlake.operators import ann
    index = ann.build_index(spark, raw(spark, data_dir, "chunk_vectors"))
    return index.assignments(spark)


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate k nearest chunks of every search request through the cell index."""
    from marketlake.operators import ann
    chunks = raw(spark, data_dir, "chunk_vectors")
    index = ann.build_index(spark, chunks)
    return ann.ann_search(spark, raw(spark, data_dir, "search_requests"), chunks,
                          articles_of(spark, data_dir), index)


def ann_index_build_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the truly nearest chunks of each search request the cell index finds."""
    from marketlake.operators import ann
    requests, chunks = raw(spark, data_dir, "search_requests"), raw(spark, data_dir, "chunk_vectors")
    return ann.recall_report(spark, requests, chunks, ann.build_index(spark, chunks))


# Fetching (recorded replies become raw tables) ------------------------------

def feed_fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of each requested feed, followed to the end of its cursors and landed as ``feed_pages``.

    Requests whose chain failed or looped are listed in a table beside it.
    """
    pages, chains = replies.feed_chains(raw(spark, data_dir, "api_requests"), raw(spark, data_dir, "api_replies"))
    base = _stored(spark, "feeds")
    pages = written(pages, f"{base}/fetched")
    land(replies.as_feed_pages(pages), f"{base}/feed_pages", ["page_id"])
    land(chains.where("chain_end != 'complete'"), f"{base}/broken_chains", ["request_id"])
    return pages


def api_fetch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that the planned news requests brought, landed as ``news_items``.

    Answered tries of the price requests land as ``price_responses`` beside it, and requests
    that never succeeded as ``failed_requests``.
    """
    requests, answers = raw(spark, data_dir, "api_requests"), raw(spark, data_dir, "api_replies")
    base = _stored(spark, "landed")
    land(replies.landed_prices(requests, answers), f"{base}/price_responses.parquet", ["response_id"])
    land(replies.failed_requests(requests, answers), f"{base}/failed_requests", ["request_id"])
    return land(replies.landed_news(requests, answers), f"{base}/news_items.parquet", ["fetch_id", "position"])


def fetch_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page that every article URL of the news items leads to; null where fetching fails."""
    urls = news_src.news_flatten(raw(spark, data_dir, "news_items"), dedup=False).select(F.col("article_url").alias("url"))
    return pages.fetched_pages(urls, raw(spark, data_dir, "site_replies"))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu entries and notices that recur on the article pages of a site."""
    return pages.site_boilerplate(written(fetch_article_pages(spark, data_dir), _stored(spark, "pages")))


# Daily jobs (they write their tables under the checkpoint root) ------------

def _stored(spark: SparkSession, name: str):
    from marketlake.session import scratch_path
    return scratch_path(spark, name)


def price_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price job: watched tickers' bars upserted into a fresh price table, with its coverage beside it."""
    from marketlake.plans import jobs
    from marketlake.streaming.incremental import price_table
    base = _stored(spark, "prices")
    stored, coverage = jobs.price_history_ingest(spark, raw(spark, data_dir, "watchlist"),
                                                 raw(spark, data_dir, "price_responses"), price_table(base))
    coverage.write.parquet(f"{base}/coverage")
    return stored


def news_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily news job: first versions of watched tickers' articles in a fresh news table, with their counts beside it."""
    from marketlake.plans import jobs
    from marketlake.streaming.incremental import news_tables
    base = _stored(spark, "news")
    news, quarantine = news_tables(base)
    stored, stats = jobs.news_document_ingest(spark, raw(spark, data_dir, "watchlist"),
                                              raw(spark, data_dir, "news_items"), news, quarantine)
    stats.write.parquet(f"{base}/stats")
    return stored


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run on top of the stored news and prices: what it did and changed for each watched ticker."""
    from marketlake.plans import jobs
    from marketlake.streaming.incremental import news_tables, price_table
    base, watchlist = _stored(spark, "refreshed"), raw(spark, data_dir, "watchlist")
    (news, quarantine), prices = news_tables(base), price_table(base)
    jobs.news_document_ingest(spark, watchlist, raw(spark, data_dir, "news_items"), news, quarantine)
    jobs.price_history_ingest(spark, watchlist, raw(spark, data_dir, "price_responses"), prices)
    return jobs.daily_refresh(spark, watchlist, raw(spark, data_dir, "api_requests"), raw(spark, data_dir, "api_replies"),
                              news, quarantine, prices)


def article_chunk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of fetched pages of unstored articles, cut into chunk rows to embed."""
    from marketlake.plans import jobs
    return jobs.article_chunks(articles(spark, data_dir, "article_url"), raw(spark, data_dir, "article_pages"),
                               raw(spark, data_dir, "chunk_vectors"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of every successfully fetched page; pages without text dropped."""
    pages = raw(spark, data_dir, "article_pages").where(F.col("http_status") == 200)
    return text_ops.extract_main_text(pages).select("url", "fetched_at", "text")


def embed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per article from its embedding text."""
    return embedding.embed_articles(news_ops.embedding_text(articles(spark, data_dir, "title", "description", "published_utc")), NOW)


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per chunk not stored yet."""
    arts = articles(spark, data_dir, "ticker").select(F.col("id").alias("article_id"), "ticker")
    return embedding.embed_chunks(new_chunk_rows(spark, data_dir), arts, NOW)


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question vectors of every search request with a question."""
    req = raw(spark, data_dir, "search_requests").where(F.col("query").isNotNull())
    return embedding.embed_queries(req)


def embedding_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored chunk and article vectors computed anew with the encoder of the questions."""
    from marketlake.plans import jobs
    texts = news_ops.embedding_text(articles(spark, data_dir, "title", "description", "published_utc"))
    chunks, arts = jobs.embedding_model_switch(
        raw(spark, data_dir, "chunk_vectors"), read_parquet(spark, table_path(data_dir, "article_vectors"), ARTICLE_VECTORS),
        texts, _stored(spark, "model-switch"), NOW)
    columns = ["id", "embedding", "model_name"]
    return (chunks.select(F.lit("chunk").alias("source"), *columns)
            .unionByName(arts.select(F.lit("article").alias("source"), *columns)))


def news_embedding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily embedding job: news rows, article vectors and chunk vectors of watched tickers.

    Returns the chunk vectors this run added; stored chunk ids are never re-embedded.
    """
    from marketlake.plans import jobs
    from marketlake.schemas import ARTICLE_VECTORS, CHUNK_VECTORS
    from marketlake.sinks.keyed import KeyedTable
    from marketlake.streaming.incremental import news_tables
    base = _stored(spark, "embedding-job")
    news, _ = news_tables(base)
    arts = KeyedTable(f"{base}/article_vectors", ["id"], ARTICLE_VECTORS)
    chunks = KeyedTable(f"{base}/chunk_vectors", ["id"], CHUNK_VECTORS)
    out = jobs.news_embedding_ingest(spark, raw(spark, data_dir, "watchlist"), raw(spark, data_dir, "news_items"),
                                     raw(spark, data_dir, "article_pages"), news, arts, chunks, NOW,
                                     stored_chunks=raw(spark, data_dir, "chunk_vectors"))
    return out["chunk_vectors"]


# Incremental runs over the landed files -----------------------------------

def news_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news document job run as a stream over the landed news files."""
    from marketlake.streaming import incremental as inc
    base = _stored(spark, "news-stream")
    landing, pattern = inc.landed_table(spark, data_dir, "news_items")
    return inc.news_ingest_incremental(spark, landing, raw(spark, data_dir, "watchlist"), base,
                                       f"{base}/_checkpoint", pattern=pattern)


def price_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price job run as a stream over the landed price responses."""
    from marketlake.streaming import incremental as inc
    base = _stored(spark, "price-stream")
    landing, pattern = inc.landed_table(spark, data_dir, "price_responses")
    return inc.price_ingest_incremental(spark, landing, raw(spark, data_dir, "watchlist"), base,
                                        f"{base}/_checkpoint", pattern=pattern)


def records_sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records sync run as a stream over the landed feed pages."""
    from marketlake.streaming import incremental as inc
    base = _stored(spark, "records-stream")
    landing, pattern = inc.landed_table(spark, data_dir, "feed_pages")
    return inc.records_sync_incremental(spark, landing, base, f"{base}/_checkpoint", pattern=pattern)


def watchlist_requests_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist requests applied as a stream over the landed request files."""
    from marketlake.streaming import incremental as inc
    base = _stored(spark, "watch-stream")
    landing, pattern = inc.landed_table(spark, data_dir, "watch_requests")
    table, _statuses = inc.watchlist_requests_incremental(
        spark, landing, raw(spark, data_dir, "watchlist"), quotes(spark, data_dir), base,
        f"{base}/_checkpoint", pattern=pattern)
    return table


# Audits ---------------------------------------------------------------------

def embedding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored article vectors per ticker and the latest embedding time."""
    return audit.embedding_stats(read_parquet(spark, table_path(data_dir, "article_vectors"), ARTICLE_VECTORS))


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunk vectors per ticker and the latest embedding time."""
    return audit.chunk_stats(raw(spark, data_dir, "chunk_vectors"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    return audit.table_counts({name: raw(spark, data_dir, name) for name in RAW_TABLES})


def vector_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored chunk rows carry a vector."""
    return audit.vector_completeness(raw(spark, data_dir, "chunk_vectors"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten first chunk rows by id, text cut to 50 characters."""
    return audit.table_preview(raw(spark, data_dir, "chunk_vectors"))


