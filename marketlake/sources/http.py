"""Fetching a table of API requests under a shared rate budget.

Requests are rows; fetching is a ``mapInPandas`` over ``n`` partitions, each
holding ``budget / n`` of the per-minute budget, so the whole job never
exceeds the budget however many tasks run.  Each request gets up to
``max_attempts`` tries, waiting ``attempt * backoff_seconds`` after a
throttled (429), failed (5xx) or broken attempt; one failure never stops the
other requests.  The transport and the clock are injectable, so tests run
without sockets or real waiting.

Task retries repeat HTTP calls, so responses should be landed (written)
before any parsing, and parsing should read the landed table.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import ship_package

RESPONSE_SCHEMA = ("request_id bigint, attempts int, http_status int, body string, error string, "
                   "fetched_at timestamp")
RETRY_STATUSES = {429, 500, 502, 503, 504}


class UrllibTransport:
    """HTTP GET with the standard library; the API key comes from an environment variable."""

    def __init__(self, base_url: str, key_env: str | None = None, key_param: str = "apiKey") -> None:
        self.base_url = base_url.rstrip("/")
        self.key_env = key_env
        self.key_param = key_param

    def get(self, path: str, params: dict, timeout: float) -> tuple[int, str | None]:
        import os
        import urllib.error
        import urllib.parse
        import urllib.request
        query = dict(params)
        url = path if path.startswith(("http://", "https://")) else f"{self.base_url}/{path.lstrip('/')}"
        # The key belongs to the API; pages on other hosts must not see it.
        if self.key_env and os.environ.get(self.key_env) and url.startswith(f"{self.base_url}/"):
            query[self.key_param] = os.environ[self.key_env]
        if query:
            url = f"{url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None


class RealClock:
    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            time.sleep(seconds)


def fetch_one(transport, clock, path: str, params: dict, timeout: float, max_attempts: int,
              backoff_seconds: float, pace: Callable[[], None]) -> dict:
    """Up to ``max_attempts`` tries of one request; returns the last outcome."""
    status, body, error = None, None, None
    attempt = 0
    for attempt in range(1, max_attempts + 1):
        pace()
        try:
            status, body = transport.get(path, params, timeout)
            error = None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < max_attempts:
            clock.sleep(attempt * backoff_seconds)
    return {"attempts": attempt, "http_status": status, "body": body, "error": error,
            "fetched_at": dt.datetime.fromtimestamp(clock.now(), dt.timezone.utc)}


def fetch_requests(requests: DataFrame, transport_factory: Callable[[], object],
                   budget_per_minute: float = 5.0, tasks: int = 1, timeout: float = 30.0,
                   max_attempts: int = 3, backoff_seconds: float = 10.0,
                   clock_factory: Callable[[], object] = RealClock) -> DataFrame:
    """Fetch every row of ``requests`` (``request_id, path, params``; params as JSON text)."""
    ship_package(requests.sparkSession)
    per_task = budget_per_minute / max(tasks, 1)
    interval = 60.0 / per_task if per_task > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, clock = transport_factory(), clock_factory()
        last = [None]

        def pace() -> None:
            if last[0] is not None:
                clock.sleep(last[0] + interval - clock.now())
            last[0] = clock.now()

        for pdf in batches:
            out = []
            for rid, path, params in zip(pdf["request_id"], pdf["path"], pdf["params"]):
                res = fetch_one(transport, clock, path, json.loads(params) if params else {}, timeout,
                                max_attempts, backoff_seconds, pace)
                out.append({"request_id": int(rid), **res})
            yield pd.DataFrame(out, columns=["request_id", "attempts", "http_status", "body", "error",
                                             "fetched_at"])

    fetched = (requests.select("request_id", "path", "params").repartition(tasks)
                       .mapInPandas(run, RESPONSE_SCHEMA))
    return requests.join(fetched, "request_id", "left")


def price_requests(tickers: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """One daily-bars and one previous-close request per ticker (``ticker`` column)."""
    start = as_of - dt.timedelta(days=days)
    rng = tickers.select(
        F.lit("range").alias("kind"), "ticker",
        F.format_string("v2/aggs/ticker/%s/range/1/day/%s/%s", F.col("ticker"), F.lit(str(start)),
                        F.lit(str(as_of))).alias("path"),
        F.lit(json.dumps({"adjusted": "true", "sort": "asc", "limit": 5000})).alias("params"))
    prev = tickers.select(F.lit("prev").alias("kind"), "ticker",
                          F.format_string("v2/aggs/ticker/%s/prev", F.col("ticker")).alias("path"),
                          F.lit(json.dumps({"adjusted": "true"})).alias("params"))
    out = rng.unionByName(prev)
    return out.withColumn("request_id", F.xxhash64("kind", "ticker", "path"))


def news_requests(tickers: DataFrame, limit: int = 50, published_utc_gte: str | None = None) -> DataFrame:
    """One news request per ticker, newest first."""
    params = F.to_json(F.struct(F.col("ticker"), F.lit(limit).alias("limit"), F.lit("published_utc").alias("sort"),
                                F.lit("desc").alias("order"),
                                F.lit(published_utc_gte).cast("string").alias("published_utc.gte")))
    out = tickers.select(F.lit("news").alias("kind"), "ticker", F.lit("v2/reference/news").alias("path"),
                         params.alias("params"))
    return out.withColumn("request_id", F.xxhash64("kind", "ticker", "params"))


def fetch_article_pages(urls: DataFrame, transport_factory: Callable[[], object], tasks: int = 8,
                        timeout: float = 15.0, budget_per_minute: float = 600.0,
                        clock_factory: Callable[[], object] = RealClock) -> DataFrame:
    """Each distinct URL fetched once (one attempt); failures yield a null page."""
    distinct = urls.select(F.col("article_url").alias("url")).distinct().where(F.col("url").isNotNull())
    reqs = distinct.select(F.xxhash64("url").alias("request_id"), F.col("url").alias("path"),
                           F.lit(None).cast("string").alias("params"), "url")
    got = fetch_requests(reqs, transport_factory, budget_per_minute, tasks, timeout, max_attempts=1,
                         clock_factory=clock_factory)
    ok = (F.col("http_status") == 200)
    return got.select("url", "fetched_at", F.coalesce("http_status", F.lit(0)).alias("http_status"),
                      F.when(ok, F.col("body")).alias("html"))
