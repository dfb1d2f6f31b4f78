"""Incremental ingestion: landed files -> keyed tables, restartable from a checkpoint.

Each job reads a landing folder with ``readStream`` and a declared schema and
applies every micro-batch with ``foreachBatch`` to a keyed table.  Progress
(which files are done) lives in the streaming checkpoint; the table merges are
idempotent and order-free, so a batch replayed after a crash, files arriving
in any order, or any split into batches all end in the same table as one
batch run over everything.  ``trigger(availableNow=True)`` processes what has
landed and stops, the shape of a scheduled daily run.

Keys never expire here (an article id stays known forever), so the
deduplication state is the stored table itself rather than a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.text import blank_to_null, normalize_ticker, ustrip
from marketlake.operators import news as news_ops
from marketlake.operators import prices as price_ops
from marketlake.operators import watchlist as watch_ops
from marketlake.operators.changes import pick_per_key
from marketlake.plans import jobs
from marketlake.schemas import (FEED_PAGES, NEWS, NEWS_ITEMS, PRICE_RESPONSES, PRICES, RECORDS,
                                WATCH_REQUESTS, WATCHLIST)
from marketlake.sinks.keyed import KeyedTable
from marketlake.sources import news as news_src
from marketlake.sources.tables import is_folder, path_exists, table_path

STORED_NEWS = T.StructType(NEWS.fields + [T.StructField("position", T.IntegerType())])
STORED_PRICES = T.StructType(PRICES.fields + [T.StructField("response_id", T.LongType())])
STORED_RECORDS = T.StructType(RECORDS.fields + [T.StructField("page_id", T.LongType()),
                                                T.StructField("position", T.IntegerType())])
QUARANTINE = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("ticker", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern under which the files of a landed table are found.

    A table is a folder of part files, or a single file beside those of other tables.
    """
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def run_available(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Process every landed file once, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


# News ---------------------------------------------------------------------

def news_tables(base: str, buckets: int = 64) -> tuple[KeyedTable, KeyedTable]:
    return (KeyedTable(f"{base}/news", ["id"], STORED_NEWS, buckets),
            KeyedTable(f"{base}/news_quarantine", ["fetch_id", "position"], QUARANTINE, buckets))


def news_ingest_incremental(spark: SparkSession, landing: str, watchlist: DataFrame, base: str,
                            checkpoint: str, pattern: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert first versions of newly landed articles of watched tickers; returns the news table."""
    news, quarantine = news_tables(base)
    watched = watch_ops.watched_tickers(watchlist)

    def apply(batch: DataFrame, epoch: int) -> None:
        del epoch
        changes = jobs.news_document_rows(batch, watched)
        news.insert(spark, changes, news_ops.STORED_ORDER)
        bad = news_src.news_quarantine(news_ops.watched_news(batch, watched))
        quarantine.merge(spark, bad, lambda cur, new: pick_per_key(
            cur.unionByName(new), ["fetch_id", "position"], ["fetched_at", "ticker", "reason"]))

    run_available(landed_stream(spark, landing, NEWS_ITEMS, pattern, max_files_per_trigger), checkpoint, apply)
    return news.read(spark).select(*[f.name for f in NEWS.fields])


# Prices -------------------------------------------------------------------

def price_table(base: str) -> KeyedTable:
    """Stored bars by month: a day's responses cover 30 days, so they touch two or three partitions."""
    return KeyedTable(f"{base}/prices", ["ticker", "trade_date"], STORED_PRICES,
                      bucket_by=lambda: F.year("trade_date") * 12 + F.month("trade_date"))


def price_ingest_incremental(spark: SparkSession, landing: str, watchlist: DataFrame, base: str,
                             checkpoint: str, pattern: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert bars of newly landed responses; an older fetch never replaces a newer one."""
    table = price_table(base)
    watched = watch_ops.watched_tickers(watchlist)

    def apply(batch: DataFrame, epoch: int) -> None:
        del epoch
        table.merge(spark, jobs.price_rows(batch, watched), price_ops.prices_upsert_rows)

    run_available(landed_stream(spark, landing, PRICE_RESPONSES, pattern, max_files_per_trigger),
                  checkpoint, apply)
    return table.read(spark).select(*[f.name for f in PRICES.fields])


# Raw records --------------------------------------------------------------

def record_table(base: str) -> KeyedTable:
    return KeyedTable(f"{base}/records", ["id"], STORED_RECORDS)


def records_sync_incremental(spark: SparkSession, landing: str, base: str, checkpoint: str,
                             pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the records table current from newly landed feed pages, last write winning."""
    table = record_table(base)
    order = ["synced_at", "page_id", "position"]

    def apply(batch: DataFrame, epoch: int) -> None:
        del epoch
        table.merge(spark, jobs.record_changes(batch),
                    lambda cur, new: pick_per_key(cur.unionByName(new), ["id"], order))

    run_available(landed_stream(spark, landing, FEED_PAGES, pattern, max_files_per_trigger), checkpoint, apply)
    return table.read(spark).select("id", "payload", "synced_at")


# Watchlist requests -------------------------------------------------------

REQUEST_LOG = T.StructType(WATCH_REQUESTS.fields + [T.StructField("key_symbol", T.StringType()),
                                                   T.StructField("key_email", T.StringType())])
WATCH_STATE = T.StructType(WATCHLIST.fields + [T.StructField("present", T.BooleanType())])
STATUS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("key_symbol", T.StringType()), T.StructField("key_email", T.StringType()),
])


def _keyed_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumns({"key_symbol": normalize_ticker("symbol"),
                                 "key_email": blank_to_null(ustrip("email"))})


def watchlist_requests_incremental(spark: SparkSession, landing: str, watchlist: DataFrame,
                                   quotes: DataFrame, base: str, checkpoint: str,
                                   pattern: str | None = None,
                                   max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply newly landed watchlist requests; returns the watchlist and the request statuses.

    Requests land in any order, so each batch re-plays, for the (symbol,
    email) entries it touches only, the stored start row plus every request
    logged for that entry.  The log, the watchlist and the statuses are all
    bucketed by the entry, so a batch rewrites only the buckets it touches.
    """
    log = KeyedTable(f"{base}/request_log", ["request_id"], REQUEST_LOG, bucket_keys=["key_symbol", "key_email"])
    state = KeyedTable(f"{base}/watchlist", ["symbol", "email"], WATCH_STATE)
    statuses = KeyedTable(f"{base}/request_status", ["request_id"], STATUS,
                          bucket_keys=["key_symbol", "key_email"])
    start = watchlist.withColumn("key_symbol", normalize_ticker("symbol")).withColumn("key_email", F.col("email"))
    seeded = f"{base}/_seeded"
    if not path_exists(spark, seeded):
        # Entries no request ever touches keep their stored row.
        initial = watch_ops.normalized_watchlist(watchlist).withColumn("present", F.lit(True))
        state.merge(spark, initial, lambda cur, new: cur.join(new.select("symbol", "email"), ["symbol", "email"],
                                                              "left_anti").unionByName(new))
        spark.range(0).write.mode("overwrite").parquet(seeded)

    def apply(batch: DataFrame, epoch: int) -> None:
        del epoch
        fresh = _keyed_requests(batch).dropDuplicates(["request_id"])
        has_key = F.col("key_symbol").isNotNull() & F.col("key_email").isNotNull()
        keyed = fresh.where(has_key)
        log.merge(spark, keyed, lambda cur, new: pick_per_key(cur.unionByName(new), ["request_id"],
                                                              ["requested_at"]))
        entries = keyed.select("key_symbol", "key_email").distinct()
        logged = log.read(spark).join(entries, ["key_symbol", "key_email"], "left_semi")
        # Requests without a symbol or email change nothing and are answered alone.
        requests = logged.unionByName(fresh.where(~has_key)).select(*[f.name for f in WATCH_REQUESTS.fields])
        starts = start.join(entries, ["key_symbol", "key_email"], "left_semi").select(
            *[f.name for f in WATCHLIST.fields])
        final = watch_ops.watchlist_request_replay(starts, requests, quotes)
        rows = (entries.withColumnRenamed("key_symbol", "symbol").withColumnRenamed("key_email", "email")
                       .join(final.withColumn("present", F.lit(True)), ["symbol", "email"], "left")
                       .select("symbol", "email", "latest_price", "updated_at",
                               F.coalesce("present", F.lit(False)).alias("present")))
        state.merge(spark, rows, lambda cur, new: cur.join(new.select("symbol", "email"), ["symbol", "email"],
                                                           "left_anti").unionByName(new))
        answered = (watch_ops.watchlist_request_status(starts, requests, quotes)
                    .withColumn("key_symbol", F.col("symbol")).withColumn("key_email", F.col("email")))
        statuses.merge(spark, answered, lambda cur, new: cur.join(new.select("request_id"), "request_id",
                                                                  "left_anti").unionByName(new))

    run_available(landed_stream(spark, landing, WATCH_REQUESTS, pattern, max_files_per_trigger),
                  checkpoint, apply)
    table = state.read(spark).where(F.col("present")).select(*[f.name for f in WATCHLIST.fields])
    return table, statuses.read(spark).select(*[f.name for f in STATUS.fields][:6])


