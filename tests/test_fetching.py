"""Landing recorded replies, and what splits and closed days do to prices and news.  All rows are made up for the test."""

import datetime as dt
import json
import os

from marketlake.operators.prices import news_price_panel, price_history_adjusted
from marketlake.plans import queries as q
from marketlake.schemas import API_TABLES
from marketlake.sinks.tables import land
from marketlake.sources import replies

NOON = dt.datetime(2024, 1, 1, 12)


def tables(spark, asked, answered):
    requests = spark.createDataFrame([(i, NOON, kind, f"/{kind}", "T", None, None) for i, kind in asked], API_TABLES["api_requests"])
    return requests, spark.createDataFrame([(i, c, a, NOON, s, b) for i, c, a, s, b in answered], API_TABLES["api_replies"])


def body(following):
    return json.dumps({"items": [], "next_cursor": following})


def test_long_chains_loops_and_failures(spark):
    length = 3000
    chain = [(1, str(i) if i else "", 1, 200, body(str(i + 1) if i < length - 1 else None)) for i in range(length)]
    loop = [(2, "", 1, 200, body("a")), (2, "a", 1, 200, body("b")), (2, "b", 1, 200, body("a")), (2, "unused", 1, 200, body(""))]
    broken = [(3, "", 1, 503, None), (3, "", 2, 200, body("x")), (3, "x", 1, 200, '{"cut'), (3, "x", 4, 200, body(""))]
    requests, answers = tables(spark, [(i, "feed") for i in range(1, 6)], chain + loop + broken + [(4, "", 1, 404, "{}"), chain[0]])
    pages, chains = replies.feed_chains(requests, answers)
    assert {r.request_id: (r.pages, r.chain_end) for r in chains.collect()} == {
        1: (length, "complete"), 2: (3, "loop"), 3: (1, "failed"), 4: (0, "failed"), 5: (0, "failed")}
    got = {(r.request_id, r.page_no): (r.cursor, r.attempts) for r in pages.collect()}
    assert len(got) == length + 4 and got[1, 0] == (None, 1) and got[1, length - 1] == (str(length - 1), 1) and got[3, 0] == (None, 2)


def test_landed_tables(spark, root, tmp_path):
    news = json.dumps({"results": [{"id": "a"}, {"id": None}, 5]})
    requests, answers = tables(spark, [(1, "news"), (2, "news"), (3, "range"), (4, "prev"), (5, "feed")], [
        (1, "", 1, 429, None), (1, "", 2, 200, news), (1, "", 3, 200, "{}"), (2, "", 1, 200, '{"results": {}}'),
        (3, "", 1, None, None), (3, "", 2, 500, "no"), (3, "", 3, 200, "{}"), (4, "", 1, 500, None), (4, "", 2, 500, None)])
    assert [(r.fetch_id, r.position, r.item) for r in replies.landed_news(requests, answers).orderBy("position").collect()] == [
        (1, 0, '{"id":"a"}'), (1, 1, '{"id":null}'), (1, 2, "5")]
    prices = replies.landed_prices(requests, answers)
    assert sorted((r.kind, r.attempt, r.http_status) for r in prices.collect()) == [
        ("prev", 1, 500), ("prev", 2, 500), ("range", 2, 500), ("range", 3, 200)]
    assert [tuple(r) for r in replies.failed_requests(requests, answers).collect()] == [(4, "prev", "T", 2, 500)]
    path = str(tmp_path / "price_responses.parquet")
    assert land(prices, path, ["response_id"]).count() == land(prices, path, ["response_id"]).count() == 4


def test_existing_queries_run_on_landed_rows(spark, root, tmp_path):
    folder = os.path.join(root, "sf0.1")
    requests, answers = (q.raw(spark, folder, name) for name in ("api_requests", "api_replies"))
    land(replies.landed_prices(requests, answers), str(tmp_path / "price_responses.parquet"), ["response_id"])
    land(replies.landed_news(requests, answers), str(tmp_path / "news_items.parquet"), ["fetch_id", "position"])
    assert q.prices_upsert(spark, str(tmp_path)).count() > 0 and q.news_flatten(spark, str(tmp_path)).count() > 0


def test_a_split_leaves_no_jump(spark):
    day = dt.date(2024, 3, 1)
    bars = []
    for response, (first, share) in enumerate([(0, 1.0), (3, 1.0), (6, 0.25), (9, 0.25)]):  # four for one before the third fetch
        for i in range(first, first + 6):
            price = (100.0 + i) * share
            bars.append((response, 1, "T", day + dt.timedelta(i), price, price, price, price, 1000 / share, None, NOON + dt.timedelta(response)))
    bars = spark.createDataFrame(bars, "response_id long, attempt int, ticker string, trade_date date, open_price double, high_price double, "
                                       "low_price double, close_price double, volume double, vwap double, fetched_at timestamp")
    got = price_history_adjusted(bars).orderBy("trade_date").collect()
    assert [round(r.close_price, 9) for r in got] == [(100 + i) / 4 for i in range(15)]
    assert {r.volume for r in got} == {4000.0} and [r.adjustment for r in got] == [0.25] * 6 + [1.0] * 9
    assert {r.adjustment for r in price_history_adjusted(bars.where("response_id < 2")).collect()} == {1.0}


def test_news_of_closed_days_counts_on_the_next_trading_day(spark):
    friday = dt.date(2024, 3, 1)
    prices = spark.createDataFrame([("T", friday, 10.0), ("T", friday + dt.timedelta(3), 11.0), ("T", friday + dt.timedelta(4), None)],
                                   "ticker string, trade_date date, close_price double")
    said = [("T", dt.datetime(2024, 3, d, 23), s) for d, s in ((1, "positive"), (2, "negative"), (3, "mixed"), (4, "neutral"), (5, "neutral"))]
    articles = spark.createDataFrame(said + [("T", dt.datetime(2024, 2, 29), "positive"), ("U", dt.datetime(2024, 3, 1), "positive"), ("T", None, None)],
                                     "ticker string, published_utc timestamp, sentiment string")
    got = [tuple(r)[3:] for r in news_price_panel(prices, articles).orderBy("trade_date").collect()]
    assert got == [(None, None, 1, 1, 0, 0), (10.0, 10.0, 3, 0, 1, 1)]
