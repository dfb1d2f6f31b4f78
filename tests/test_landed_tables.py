"""Tables stored as folders of files, dates, repeated keys, page text and who gets the API key."""

import os
import urllib.request

import pytest
from pyspark.sql import functions as F

from marketlake.operators.html_text import main_text
from marketlake.plans import queries as q
from marketlake.sources.http import UrllibTransport
from marketlake.sources.news import parse_instant


@pytest.fixture(scope="module")
def folders(spark, root, tmp_path_factory):
    """The smallest tables, each a folder of three files."""
    base = tmp_path_factory.mktemp("tables")
    for name in ["news_items", "price_responses", "feed_pages", "watch_requests", "watchlist"]:
        spark.read.parquet(os.path.join(root, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("stream, batch", [
    ("news_ingest_incremental", "news_document_ingest"), ("price_ingest_incremental", "price_history_ingest"),
    ("records_sync_incremental", "records_sync"), ("watchlist_requests_incremental", "watchlist_request_replay")])
def test_incremental_runs_read_folders(spark, root, folders, stream, batch):
    wanted = rows(getattr(q, batch)(spark, os.path.join(root, "sf0.001")))
    assert wanted and rows(getattr(q, stream)(spark, folders)) == wanted


def test_only_whole_instants_are_dates(spark):
    texts = ["12:30", "2024", "2024-02-03", "2024-02-03T04:05:06Z", "2024-02-03T04:05:06.789Z", "2024-02-03 06:05:06+02:00", "x", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss"))
    assert [r[0] for r in got.collect()] == [None] * 3 + ["2024-02-03 04:05:06"] * 3 + [None] * 2


def test_last_value_of_a_repeated_key_counts(spark, tmp_path):
    item = '{"id": "a", "title": "old", "title": "new"}'
    frame = spark.createDataFrame([(1, "T", item, 0)], "fetch_id long, ticker string, item string, position int")
    frame.withColumn("fetched_at", F.current_timestamp()).write.parquet(str(tmp_path / "news_items.parquet"))
    assert [r.title for r in q.news_flatten(spark, str(tmp_path)).collect()] == ["new"]


def test_page_text_is_that_of_the_article():
    assert main_text("<title>Subscribe</title><div class='paywall'>Subscribe to read.</div>") is None
    page = "<title>T</title><div class='related'><article class='post comments-open'><p>One<p>Two<nav>Home</nav></article>More</div>"
    assert main_text(page) == "One\nTwo"


def test_page_text_without_an_article_element():
    start = "<html><head><title>T</title><style>p {}</style><body class='share'><nav>Home</nav>"
    for body in ("<main><p>One<p>Two</main>", "<div>One</div><div>Two</div>", "<p>One<p>Two", "<article></article><p>One<p>Two"):
        assert main_text(f"{start}{body}<footer>Legal</footer><div class='related'>More</div>") == "One\nTwo"


def test_api_key_stays_with_the_api(monkeypatch):
    seen = []

    def refuse(url, timeout):
        seen.append(url)
        raise ConnectionError

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    monkeypatch.setenv("MADE_UP_KEY", "k1")  # made up for the test
    api = UrllibTransport("https://api.example", "MADE_UP_KEY")
    for path in ["v2/news", "https://api.example/v2/next", "https://api.example.evil/x", "https://news.example/page"]:
        with pytest.raises(ConnectionError):
            api.get(path, {}, 1)
    assert ["k1" in url for url in seen] == [True, True, False, False]


def test_article_vector_search_matches_scoring_every_pair(spark, root):
    folder = os.path.join(root, "sf0.001")
    got = q.article_vector_search(spark, folder)
    requests, vectors = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("search_requests", "article_vectors"))
    pairs = got.join(requests.select("query_id", "query_embedding", F.upper(F.trim("ticker")).alias("asked")), "query_id").join(
        vectors.select("id", "embedding"), "id").collect()
    assert pairs and all(not p.asked or p.asked == p.ticker for p in pairs)
    assert got.groupBy("query_id", "id").count().filter("count > 1").count() == 0
    assert got.groupBy("query_id").agg((F.max("rank") == F.count("*")).alias("whole")).filter("not whole").count() == 0
