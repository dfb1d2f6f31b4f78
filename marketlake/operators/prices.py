"""Daily price bars: keyed upsert, lookback windows, summaries and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import round2_half_even
from marketlake.operators.changes import pick_per_key, upsert_latest
from marketlake.schemas import BAR_MEASURES, PRICE_COLUMNS

DEFAULT_LOOKBACK_DAYS = 30
MAX_LOOKBACK_DAYS = 365
MAX_BARS = 5000  # of one range response

# Stored price rows also keep the response they came from, so equal fetch
# times are broken the same way in every batch.
STORED_PRICE_COLUMNS = PRICE_COLUMNS + ["response_id"]


def lookback_days(days: int | None) -> int:
    """Calendar days clamped to 1..365, 30 when not given."""
    if days is None:
        return DEFAULT_LOOKBACK_DAYS
    return max(1, min(int(days), MAX_LOOKBACK_DAYS))


def bars_to_price_rows(bars: DataFrame) -> DataFrame:
    """Parsed bars to stored price rows (``updated_at`` = the response's fetch time)."""
    return (bars.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
                .select("ticker", "trade_date", *BAR_MEASURES,
                        F.col("fetched_at").alias("updated_at"), "response_id"))


def prices_upsert(bars: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One bar per (ticker, trade_date): the latest fetched version wins, nulls included.

    ``bars`` are rows of ``daily_bars_parse``; ``current`` is the stored table
    (with ``response_id``).  Replaying any input again changes nothing.
    """
    rows = bars_to_price_rows(bars)
    if current is None:
        return pick_per_key(rows, ["ticker", "trade_date"], ["updated_at", "response_id"])
    return upsert_latest(current.select(*STORED_PRICE_COLUMNS), rows,
                         ["ticker", "trade_date"], ["updated_at", "response_id"])


def price_lookback(prices: DataFrame, as_of: dt.date, days: int | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Bars with ``trade_date`` in ``[as_of - days, as_of]`` (calendar days, clamped)."""
    n = lookback_days(days)
    start = as_of - dt.timedelta(days=n)
    return prices.where(F.col("trade_date").between(F.lit(start), F.lit(as_of)))


def price_summary(prices: DataFrame, tickers: DataFrame, as_of: dt.date,
                  days: int | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Close-price summary per requested ticker over the lookback window.

    ``tickers`` has a ``ticker`` column.  Every requested ticker gets a row; one
    without bars has ``record_count`` 0 and null statistics.
    """
    n = lookback_days(days)
    start = as_of - dt.timedelta(days=n)
    bars = (price_lookback(prices, as_of, n).where(F.col("close_price").isNotNull())
            .join(tickers.select("ticker").distinct(), "ticker", "left_semi"))
    stats = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.min_by("close_price", "trade_date").alias("start_close"),
        F.max_by("close_price", "trade_date").alias("end_close"),
        F.max("close_price").alias("highest_close"),
        F.min("close_price").alias("lowest_close"),
    )
    change = F.col("end_close") - F.col("start_close")
    percent = F.when(F.col("start_close") != 0, change / F.col("start_close") * 100.0)
    out = tickers.select("ticker").distinct().join(stats, "ticker", "left")
    return out.select(
        "ticker",
        F.lit(start).alias("from_date"), F.lit(as_of).alias("to_date"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        "start_date", "end_date", "start_close", "end_close",
        round2_half_even(change).alias("change"),
        round2_half_even(percent).alias("change_percent"),
        "highest_close", "lowest_close",
    )


def latest_quote(prices: DataFrame) -> DataFrame:
    """Each ticker's bar with the latest trade date, all values kept."""
    cols = ["ticker", "trade_date"] + BAR_MEASURES
    return pick_per_key(prices.select(*cols), ["ticker"], ["trade_date"], latest=True)


def price_history(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Stored bars of the requested tickers with their 1-based position by date.

    A ticker has at most one bar per calendar day, so each window partition is
    bounded by the covered time span, not by data volume.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    bars = prices.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return bars.select("ticker", "trade_date", F.row_number().over(w).alias("position"),
                       *BAR_MEASURES)


def price_coverage(prices: DataFrame) -> DataFrame:
    """Bars per ticker with first and last dates, plus the table total on every row."""
    per = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_records"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    total = prices.agg(F.count(F.lit(1)).alias("total_records")).withColumn("_one", F.lit(1))
    # ``total`` is exactly one row, so broadcasting it is always safe.
    return (per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
               .select("ticker", "price_records", "first_date", "last_date", "total_records"))


def combine_bar_batches(*batches: DataFrame) -> DataFrame:
    """First-pass and retried bars together; duplicates remain until the upsert."""
    from marketlake.operators.changes import combine_batches
    return combine_batches(*batches)


def prices_upsert_rows(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge stored-shape price rows: the latest (updated_at, response_id) per key wins."""
    return upsert_latest(current.select(*STORED_PRICE_COLUMNS), changes.select(*STORED_PRICE_COLUMNS),
                         ["ticker", "trade_date"], ["updated_at", "response_id"])


def share_basis(bars: DataFrame) -> DataFrame:
    """What turns the prices of each response into today's: ``ticker, response_id, adjustment``.

    A response reports all its bars on the share basis of the day it was fetched.  Where it
    overlaps the ticker's response before it, the median ratio of their closes shows a split
    in between; ``adjustment`` is the product of these ratios over all later responses.  One
    row per response takes part in the windows, however many bars it has.
    """
    closes = bars.where("ticker is not null").groupBy("ticker", "response_id", "trade_date").agg(
        F.max("close_price").alias("close"), F.max("fetched_at").alias("fetched_at"))
    order = Window.partitionBy("ticker").orderBy("fetched_at", "response_id")
    responses = closes.groupBy("ticker", "response_id").agg(F.max("fetched_at").alias("fetched_at"))
    responses = responses.withColumn("previous_id", F.lag("response_id").over(order))
    before = closes.where("close > 0").select("ticker", F.col("response_id").alias("previous_id"), "trade_date", F.col("close").alias("previous_close"))
    ratios = (closes.where("close > 0").join(responses.drop("fetched_at"), ["ticker", "response_id"])
              .join(before, ["ticker", "previous_id", "trade_date"])
              .groupBy("ticker", "response_id").agg(F.median(F.col("close") / F.col("previous_close")).alias("factor")))
    later = Window.partitionBy("ticker").orderBy(F.desc("fetched_at"), F.desc("response_id")).rowsBetween(Window.unboundedPreceding, -1)
    return responses.join(ratios, ["ticker", "response_id"], "left").select(
        "ticker", "response_id", F.coalesce(F.product(F.coalesce("factor", F.lit(1.0))).over(later), F.lit(1.0)).alias("adjustment"))


def price_history_adjusted(bars: DataFrame) -> DataFrame:
    """The rows of ``prices_upsert`` on today's share basis, so that splits leave no jumps.

    Prices are multiplied by ``adjustment`` and volumes divided by it.  ``bars`` are rows of
    ``daily_bars_parse``; they are read several times, so store them first.
    """
    prices = prices_upsert(bars).join(share_basis(bars), ["ticker", "response_id"])
    adjusted = [(F.col(c) / F.col("adjustment") if c == "volume" else F.col(c) * F.col("adjustment")).alias(c) for c in BAR_MEASURES]
    return prices.select("ticker", "trade_date", *adjusted, "adjustment")


def news_price_panel(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Every bar with its move since the one before and the articles published in between.

    ``prices`` needs ``ticker, trade_date, close_price`` and ``articles`` needs ``ticker,
    published_utc, sentiment``.  News of days without trade count on the next trading day; what
    comes before the first bar or after the last counts nowhere.  Articles are counted by ticker
    and day first, so a ticker has at most two rows a day when days are put in order.
    """
    counts = ["article_count", "positive", "negative", "neutral"]
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("published_utc") / F.lit(86_400_000_000)).cast("int"))
    daily = articles.where("published_utc is not null").groupBy("ticker", day.alias("day")).agg(
        F.count("*").alias("article_count"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in counts[1:]])
    bars = prices.where("close_price is not null").select("ticker", F.col("trade_date").alias("day"), "close_price")
    by_day = Window.partitionBy("ticker").orderBy("day")
    bars = bars.withColumn("previous_close", F.lag("close_price").over(by_day)).withColumn("opens", F.row_number().over(by_day) == 1)
    days = bars.select("ticker", "day", F.col("day").alias("trade_date"), "opens").unionByName(
        daily.select("ticker", "day", *counts), allowMissingColumns=True)
    ahead = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    nearest = F.min(F.when(F.col("trade_date").isNotNull(), F.struct("trade_date", "opens"))).over(ahead)
    news = (days.withColumn("next", nearest).where("article_count is not null and (not next.opens or next.trade_date = day)")
            .groupBy("ticker", F.col("next.trade_date").alias("day")).agg(*[F.sum(c).alias(c) for c in counts]))
    change = F.when(F.col("previous_close") != 0, (F.col("close_price") - F.col("previous_close")) / F.col("previous_close") * 100)
    return bars.join(news, ["ticker", "day"], "left").select(
        "ticker", F.col("day").alias("trade_date"), "close_price", "previous_close", change.alias("change_percent"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def price_gaps(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker misses: ``ticker, from_date, to_date, missing_days``.

    A trading day is one on which any ticker has a bar.  A ticker misses those after its first
    bar on which it has none, and all of them if it has no bar.  Runs are cut after
    ``MAX_BARS`` days, as many as one request returns.
    """
    calendar = prices.select("trade_date").distinct()
    # One row per trading day, so the whole calendar is small whatever the number of tickers.
    days = calendar.withColumn("place", F.row_number().over(Window.orderBy("trade_date")))
    last = F.lit(days.count())
    held = prices.join(tickers, "ticker", "left_semi").join(F.broadcast(days), "trade_date").select("ticker", "place").distinct()
    held = held.unionByName(tickers.join(prices.select("ticker").distinct(), "ticker", "left_anti").withColumn("place", F.lit(0)))
    following = F.lead("place").over(Window.partitionBy("ticker").orderBy("place"))
    runs = (held.withColumn("next", following)
            .select("ticker", (F.col("place") + 1).alias("start"), (F.coalesce("next", last + 1) - 1).alias("stop"))
            .where("start <= stop")
            .withColumn("start_", F.explode(F.sequence("start", "stop", F.lit(MAX_BARS))))
            .select("ticker", F.col("start_").alias("start"), F.least(F.col("start_") + MAX_BARS - 1, "stop").alias("stop")))
    dates = [F.broadcast(days.select(F.col("place").alias(place), F.col("trade_date").alias(name)))
             for place, name in (("start", "from_date"), ("stop", "to_date"))]
    return (runs.join(dates[0], "start").join(dates[1], "stop")
            .select("ticker", "from_date", "to_date", (F.col("stop") - F.col("start") + 1).cast("bigint").alias("missing_days")))


def gap_requests(gaps: DataFrame, due_at: dt.datetime) -> DataFrame:
    """The requests that fetch missing days, in the shape of ``api_requests``; the same gap has the same id."""
    path = F.format_string("/v2/aggs/ticker/%s/range/1/day/%s/%s", "ticker", F.col("from_date").cast("string"), F.col("to_date").cast("string"))
    return gaps.select(F.xxhash64("ticker", "from_date", "to_date").alias("request_id"), F.lit(due_at).alias("due_at"), F.lit("range").alias("kind"),
                       path.alias("path"), "ticker", "from_date", "to_date")
