"""Watchlists: watched tickers, per-user listings, replay of change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import is_valid_ticker, normalize_ticker, ustrip
from marketlake.operators.history import last_before


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct watched symbols, normalized before deduplication; blanks dropped."""
    return (watchlist.select(normalize_ticker("symbol").alias("symbol"))
                     .where(F.col("symbol").isNotNull()).distinct())


def user_watchlist(watchlist: DataFrame) -> DataFrame:
    """Every stored row with its symbol's rank within the user and the user's symbol count.

    Symbols are ranked among those that share their first two characters; the number of
    the user's earlier symbols is added. A user with very many symbols isn't ranked by one task.
    """
    rows = watchlist.select("email", "symbol", "latest_price", "updated_at", F.substring("symbol", 1, 2).alias("_start"))
    user = Window.partitionBy("email")
    counts = (rows.groupBy("email", "_start").agg(F.count(F.lit(1)).alias("_n"))
              .select("email", "_start", F.sum("_n").over(user).alias("symbol_count"),
                      (F.sum("_n").over(user.orderBy("_start")) - F.col("_n")).alias("_earlier")))
    rank = F.row_number().over(Window.partitionBy("email", "_start").orderBy("symbol"))
    return (rows.withColumn("_rank", rank).join(counts, ["email", "_start"])
            .select("email", "symbol", "latest_price", "updated_at",
                    (F.col("_earlier") + F.col("_rank")).cast("int").alias("position"), "symbol_count"))


def ticker_normalize(symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Each distinct raw symbol with its normalized form and whether it is a valid ticker."""
    raw = symbols.select(F.col(column).alias("raw")).distinct()
    norm = normalize_ticker("raw")
    return raw.select("raw", norm.alias("normalized"), is_valid_ticker(norm).alias("valid"))


def normalized_watchlist(watchlist: DataFrame) -> DataFrame:
    """Stored rows with normalized symbols; a repeated (symbol, email) keeps the later update."""
    from marketlake.operators.changes import pick_per_key
    df = (watchlist.select(normalize_ticker("symbol").alias("symbol"), "email", "latest_price", "updated_at")
                   .where(F.col("symbol").isNotNull()))
    return pick_per_key(df, ["symbol", "email"], ["updated_at"], latest=True)



WEB = "web"


def _requests(watch_requests: DataFrame) -> DataFrame:
    """Requests once each, symbol normalized and email stripped.

    ``email`` is null when blank (the request then changes nothing);
    ``email_text`` is the stripped text as answered back.
    """
    from marketlake.functions.text import blank_to_null
    return (watch_requests.dropDuplicates(["request_id"])
            .select("request_id", "requested_at", "action", "channel",
                    normalize_ticker("symbol").alias("symbol"),
                    blank_to_null(ustrip("email")).alias("email"),
                    ustrip("email").alias("email_text")))


def price_as_of(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each request, the newest quote of its symbol fetched at or before it.

    ``quotes`` has ``ticker, fetched_at, response_id, price``. Quotes and requests of a
    symbol are put in one order, a quote first at equal times, and each request looks back.
    Adds ``quote_found`` and ``quote_price``; requests need a symbol.
    """
    asked = requests.select("symbol", F.col("requested_at").alias("_at"), F.lit(1).alias("_side"),
                            F.lit(None).cast("bigint").alias("response_id"), F.struct(*requests.columns).alias("_request"))
    quoted = quotes.where(F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("symbol"), F.col("fetched_at").alias("_at"), F.lit(0).alias("_side"), "response_id",
        F.struct("price").alias("_quote"))
    both = asked.unionByName(quoted, allowMissingColumns=True)
    seen = last_before(both, ["symbol"], F.to_date("_at"), ["_at", "_side", "response_id"], "_quote", "_newest")
    return seen.where(F.col("_side") == 1).select(
        "_request.*", F.col("_newest").isNotNull().alias("quote_found"), F.col("_newest.price").alias("quote_price"))


def _events(watchlist: DataFrame, watch_requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored rows and requests as one ordered event stream per (symbol, email)."""
    req = _requests(watch_requests)
    web_add = (F.col("action") == "add") & (F.col("channel") == WEB)
    priced = price_as_of(req.where(web_add & F.col("symbol").isNotNull() & F.col("email").isNotNull()
                                   & is_valid_ticker("symbol")), quotes)
    req = req.join(priced.select("request_id", "quote_found", "quote_price"), "request_id", "left")
    status = (F.when(F.col("symbol").isNull(), F.lit("symbol is required"))
               .when(F.col("email").isNull(), F.lit("email is required"))
               .when(web_add & ~is_valid_ticker("symbol"), F.lit("invalid_symbol"))
               .when(web_add & ~F.coalesce(F.col("quote_found"), F.lit(False)), F.lit("unknown_symbol"))
               .when(web_add & F.col("quote_price").isNull(), F.lit("no_price")))
    # kind: what the event does to the key's presence (null: nothing).
    kind = (F.when(F.col("_pre_status").isNotNull(), F.lit(None))
             .when(web_add, F.lit("web"))
             .when(F.col("action") == "add", F.lit("tool"))
             .when(F.col("action") == "remove", F.lit("remove")))
    req = (req.withColumn("_pre_status", status).withColumn("kind", kind)
              .select("request_id", "requested_at", "action", "channel", "symbol", "email", "email_text",
                      "_pre_status", "kind",
                      F.col("quote_price").cast("decimal(18,6)").alias("price"),
                      F.lit(1).alias("_seq")))
    start = normalized_watchlist(watchlist).select(
        F.lit(None).cast("bigint").alias("request_id"), F.col("updated_at").alias("requested_at"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("channel"),
        "symbol", "email", F.col("email").alias("email_text"), F.lit(None).cast("string").alias("_pre_status"),
        F.lit("init").alias("kind"),
        F.col("latest_price").alias("price"), F.lit(0).alias("_seq"))
    events = start.unionByName(req)
    keyed = events.where(F.col("symbol").isNotNull() & F.col("email").isNotNull())
    # Stored rows come before all requests, whatever their times.
    day = F.when(F.col("_seq") == 0, F.lit("0001-01-01").cast("date")).otherwise(F.to_date("requested_at"))
    keyed = last_before(keyed, ["symbol", "email"], day, ["_seq", "requested_at", "request_id"], "kind", "_before")
    present = F.coalesce(F.col("_before") != "remove", F.lit(False))
    keyed = keyed.withColumn("_present_before", present)
    unkeyed = events.where(F.col("symbol").isNull() | F.col("email").isNull()).withColumns(
        {"_before": F.lit(None).cast("string"), "_present_before": F.lit(False)})
    return keyed.unionByName(unkeyed)


def watchlist_request_status(watchlist: DataFrame, watch_requests: DataFrame,
                             quotes: DataFrame) -> DataFrame:
    """The answer to every request when all are applied in (requested_at, request_id) order."""
    ev = _events(watchlist, watch_requests, quotes).where(F.col("_seq") == 1)
    status = (F.when(F.col("_pre_status").isNotNull(), F.col("_pre_status"))
               .when(F.col("kind") == "web", F.lit("success"))
               .when(F.col("kind") == "tool",
                     F.when(F.col("_present_before"), F.lit("exists")).otherwise(F.lit("success")))
               .when(F.col("kind") == "remove",
                     F.when(F.col("_present_before"), F.lit("success")).otherwise(F.lit("not_found"))))
    return ev.select("request_id", "symbol", F.col("email_text").alias("email"), "action", "channel",
                     status.alias("status"))


def watchlist_request_replay(watchlist: DataFrame, watch_requests: DataFrame,
                             quotes: DataFrame) -> DataFrame:
    """The watchlist after applying every request in order to the stored rows.

    Web adds insert or refresh a priced row; tool adds insert a row without a
    price only when the key is absent; removes delete the key.
    """
    ev = _events(watchlist, watch_requests, quotes).where(F.col("kind").isNotNull())
    sets = ((F.col("kind") == "init") | (F.col("kind") == "web")
            | ((F.col("kind") == "tool") & ~F.col("_present_before")))
    order = F.struct("_seq", "requested_at", "request_id")
    final = ev.groupBy("symbol", "email").agg(
        F.max_by("kind", order).alias("_last_kind"),
        F.max_by(F.struct(F.col("price").alias("latest_price"), F.col("requested_at").alias("updated_at")),
                 F.when(sets, order)).alias("_value"))
    return (final.where(F.col("_last_kind") != "remove")
                 .select("symbol", "email", "_value.latest_price", "_value.updated_at"))


def watchlist_upsert(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Add symbols or refresh their price and time; within the batch the latest change wins."""
    from marketlake.operators.changes import pick_per_key
    cols = ["symbol", "email", "latest_price", "updated_at"]
    latest = pick_per_key(changes.select(*cols), ["symbol", "email"], ["updated_at"], latest=True)
    return current.select(*cols).join(latest.select("symbol", "email"), ["symbol", "email"],
                                      "left_anti").unionByName(latest)


def watchlist_add(current: DataFrame, adds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add keys only when absent: statuses (``success`` / ``exists``) and the new table.

    ``adds`` has ``request_id, symbol, email, requested_at``; the first request
    for a new key succeeds and later ones see it as existing.
    """
    w = Window.partitionBy("symbol", "email").orderBy("requested_at", "request_id")
    ranked = adds.withColumn("_n", F.row_number().over(w))
    known = current.select("symbol", "email").withColumn("_known", F.lit(True))
    status = (ranked.join(known, ["symbol", "email"], "left")
              .select("request_id", "symbol", "email",
                      F.when(F.col("_known") | (F.col("_n") > 1), F.lit("exists"))
                       .otherwise(F.lit("success")).alias("status")))
    new = (ranked.where(F.col("_n") == 1).join(known, ["symbol", "email"], "left_anti")
                 .select("symbol", "email", F.lit(None).cast("decimal(18,6)").alias("latest_price"),
                         F.col("requested_at").alias("updated_at")))
    return status, current.select("symbol", "email", "latest_price", "updated_at").unionByName(new)


def watchlist_remove(current: DataFrame, removes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete keys: statuses (``success`` / ``not_found``) and the new table."""
    known = current.select("symbol", "email").withColumn("_known", F.lit(True))
    status = (removes.join(known, ["symbol", "email"], "left")
              .select("request_id", "symbol", "email",
                      F.when(F.col("_known"), F.lit("success")).otherwise(F.lit("not_found")).alias("status")))
    table = current.join(removes.select("symbol", "email"), ["symbol", "email"], "left_anti")
    return status, table
