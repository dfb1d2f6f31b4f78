"""Parsing of landed price API responses: daily bar ranges and previous-session quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import jarray, jfield, jnull, jpresent, jstring, jtype, parse_object
from marketlake.functions.text import normalize_ticker

# Bar fields of the feed and the price-table columns they fill.
BAR_FIELDS = [("o", "open_price"), ("h", "high_price"), ("l", "low_price"),
              ("c", "close_price"), ("v", "volume"), ("vw", "vwap")]

NO_DATA_MESSAGE = "No price data returned."

# Keys tried in order for a trade price; the first present key wins even when null.
PRICE_KEYS = ["c", "p", "price", "last_price", "vw"]

NUMERIC = ["BIGINT", "DOUBLE", "DECIMAL", "FLOAT"]


def _successful(responses: DataFrame, kind: str) -> DataFrame:
    return responses.where((F.col("kind") == kind) & (F.col("http_status") == 200))


def _num(v, path: str):
    return F.try_variant_get(v, path, "double")


def daily_bars_parse(responses: DataFrame, dedup: bool = True) -> DataFrame:
    """One typed bar per element of ``results`` of each successful range response.

    Keeps ``response_id``, ``attempt`` and ``fetched_at`` so bars of retried
    requests can be combined later.  Bars repeated across responses all remain.
    """
    src = _successful(responses, "range")
    if dedup:
        src = src.dropDuplicates(["response_id"])
    # A body that is not a JSON object parses to null, whose results explode to nothing.
    df = src.select("response_id", "attempt", "fetched_at", "ticker",
                    F.explode(jarray(parse_object("body"), "$.results")).alias("_e"))
    t_type = jtype(F.col("_e"), "$.t")
    df = df.where(t_type.isin(*NUMERIC))
    t_ms = F.try_variant_get(F.col("_e"), "$.t", "bigint")
    cols = [F.col("response_id"), F.col("attempt"), normalize_ticker("ticker").alias("ticker"),
            # UTC calendar day of the epoch milliseconds, whatever the session time zone.
            F.date_from_unix_date(F.floor(t_ms / F.lit(86_400_000)).cast("int")).alias("trade_date")]
    cols += [_num(F.col("_e"), f"$.{k}").alias(name) for k, name in BAR_FIELDS]
    cols.append(F.col("fetched_at"))
    return df.select(*cols)


def previous_close_parse(responses: DataFrame) -> DataFrame:
    """Each previous-session response as a latest quote, or an error row."""
    src = (_successful(responses, "prev").dropDuplicates(["response_id"])
           .withColumn("_v", parse_object("body")))
    v = F.col("_v")
    results = F.when(jtype(v, "$.results") == "ARRAY", jfield(v, "$.results"))
    src = src.withColumn("_first", F.try_variant_get(results, "$[0]", "variant"))
    first = F.col("_first")
    ok = first.isNotNull()
    cols = [F.col("response_id"), normalize_ticker("ticker").alias("ticker"),
            F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
            F.when(~ok, F.lit(NO_DATA_MESSAGE)).alias("message")]
    cols += [F.when(ok, _num(first, f"$.{k}")).alias(name) for k, name in BAR_FIELDS]
    cols.append(F.when(ok, F.try_variant_get(first, "$.t", "bigint")).alias("timestamp"))
    return src.select(*cols)


def extract_price(v) -> "F.Column":
    """The trade price in a previous-session body by the ordered key rules.

    ``v`` is the body parsed with ``parse_object``.  Null when the body is not a JSON object, when ``status`` holds something
    other than null or ``OK``, or when ``resultsCount`` is 0.  Otherwise the
    value of ``results`` (or the whole body when absent) is used; an array
    gives its first element; from an object the first present key of
    ``c, p, price, last_price, vw`` is read, even when its value is null.
    """
    status_ok = (~jpresent(v, "$.status")) | jnull(v, "$.status") | (
        (jtype(v, "$.status") == "STRING") & (jstring(v, "$.status") == "OK"))
    count_zero = F.coalesce(
        jtype(v, "$.resultsCount").isin(*NUMERIC) & (_num(v, "$.resultsCount") == 0), F.lit(False))
    r = F.when(jpresent(v, "$.results"), jfield(v, "$.results")).otherwise(v)
    r = F.when(jtype(r) == "ARRAY", F.try_variant_get(r, "$[0]", "variant")).otherwise(r)
    price = F.lit(None).cast("double")
    for key in reversed(PRICE_KEYS):
        price = F.when(jpresent(r, f"$.{key}"), _num(r, f"$.{key}")).otherwise(price)
    price = F.when(jtype(r) == "OBJECT", price)
    return F.when(v.isNotNull() & status_ok & ~count_zero, price)


def latest_price_extract(responses: DataFrame) -> DataFrame:
    """The trade price of every successful previous-session response."""
    src = _successful(responses, "prev").dropDuplicates(["response_id"])
    src = src.withColumn("_v", parse_object("body"))
    return src.select("response_id", normalize_ticker("ticker").alias("ticker"), "fetched_at",
                      extract_price(F.col("_v")).alias("price"))


def request_outcomes(responses: DataFrame, backoff_seconds: int = 10) -> DataFrame:
    """How each landed price request went across its attempts.

    A request is one (ticker, kind, from_date, to_date); its attempts are the
    landed responses.  An attempt succeeds with status 200 and a body.  The
    retry policy waits ``attempt * backoff_seconds`` after each failed attempt
    that is followed by another, so ``backoff_seconds`` totals the waits up to
    the first success (or over all attempts when none succeeded).
    """
    src = responses.dropDuplicates(["response_id"]).withColumn("ticker", normalize_ticker("ticker"))
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    per = src.groupBy("ticker", "kind", "from_date", "to_date").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.min(F.when(ok, F.col("attempt"))).alias("first_success_attempt"),
        F.max("attempt").alias("_last_attempt"),
        F.max_by("http_status", F.struct("attempt", "fetched_at", "response_id")).alias("final_status"))
    waited_until = F.coalesce(F.col("first_success_attempt"), F.col("_last_attempt"))
    # Waits follow attempts 1 .. waited_until - 1: backoff * (n - 1) * n / 2.
    waits = (waited_until - 1) * waited_until / 2 * backoff_seconds
    return per.select("ticker", "kind", "from_date", "to_date", "attempts", "first_success_attempt",
                      "final_status", F.col("first_success_attempt").isNotNull().alias("succeeded"),
                      waits.cast("bigint").alias("backoff_seconds"))


def price_quarantine(responses: DataFrame) -> DataFrame:
    """Landed price responses that give no bars or price, with the first reason that applies.

    ``http_<status>`` for a failed attempt, ``no_body``, ``bad_json`` (not a JSON
    object), ``no_results`` (results absent, empty or not an array); a range
    response whose results hold no element with a numeric ``t`` is
    ``no_bars``.  Usable responses do not appear.
    """
    src = responses.dropDuplicates(["response_id"]).withColumn("_v", parse_object("body"))
    v = F.col("_v")
    results = F.when(jtype(v, "$.results") == "ARRAY", F.try_variant_get(v, "$.results", "array<variant>"))
    numeric_t = F.exists(results, lambda e: jtype(e, "$.t").isin(*NUMERIC))
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
               .when(F.col("body").isNull(), F.lit("no_body"))
               .when(v.isNull(), F.lit("bad_json"))
               .when(F.coalesce(F.size(results), F.lit(0)) <= 0, F.lit("no_results"))
               .when((F.col("kind") == "range") & ~numeric_t, F.lit("no_bars")))
    return (src.select("response_id", normalize_ticker("ticker").alias("ticker"), "kind", "attempt",
                       "fetched_at", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
