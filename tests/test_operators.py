"""Edge cases of the operators on small rows built here (including odd ones)."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import Row

from marketlake.functions.text import is_valid_ticker, normalize_ticker
from marketlake.operators import news as news_ops
from marketlake.operators import prices as price_ops
from marketlake.operators import research, search, text as text_ops, watchlist as watch_ops
from marketlake.operators.changes import pick_per_key
from marketlake.schemas import NEWS_ITEMS, PRICE_RESPONSES
from marketlake.sources import news as news_src
from marketlake.sources import prices as price_src

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 2, 6, 0, tzinfo=UTC)


def test_ticker_rules(spark):
    df = spark.createDataFrame([(" aapl ",), ("brk.b",), ("",), ("A1",), ("BRK.ABC",), ("ABCDEFGHIJK",),
                                (None,), ("　msft\t\n",)], "s string")
    out = {r["s"]: (r["n"], r["v"]) for r in df.select(
        "s", normalize_ticker("s").alias("n"), is_valid_ticker(normalize_ticker("s")).alias("v")).collect()}
    assert out[" aapl "] == ("AAPL", True)
    assert out["brk.b"] == ("BRK.B", True)
    assert out["　msft\t\n"] == ("MSFT", True)
    for bad in ["", "A1", "BRK.ABC", "ABCDEFGHIJK", None]:
        assert out[bad][1] is False


def _responses(spark, bodies, kind="range"):
    rows = [(i + 1, "aapl ", kind, dt.date(2024, 1, 1), dt.date(2024, 1, 31), 1, 200, T0, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PRICE_RESPONSES)


def test_bar_without_vwap_is_null_and_utc_dated(spark):
    body = json.dumps({"results": [{"t": 1704085200000, "o": 1, "h": 2, "l": 0.5, "c": 1.5, "v": 10}]})
    bar = price_src.daily_bars_parse(_responses(spark, [body])).first()
    assert bar["trade_date"] == dt.date(2024, 1, 1)
    assert bar["vwap"] is None and bar["open_price"] == 1.0 and bar["ticker"] == "AAPL"


# Made-up response bodies, some deliberately malformed.
@pytest.mark.parametrize("body,price", [
    ('{"status":"OK","resultsCount":1,"results":[{"c":148.845}]}', 148.845),
    ('{"results":{"p":2}}', 2.0),
    ('{"price":3}', 3.0),
    ('{"results":[{"c":null,"p":2}]}', None),
    ('{"results":[]}', None),
    ('{"status":"DELAYED","results":[{"c":1}]}', None),
    ('{"resultsCount":0,"results":[{"c":1}]}', None),
    ("not json", None),
    ("[1, 2]", None),
])
def test_latest_price_rules(spark, body, price):
    got = price_src.latest_price_extract(_responses(spark, [body], "prev")).first()["price"]
    assert got == price


def test_first_matching_insight_wins(spark):
    item = {"id": "a1", "insights": [{"ticker": "MSFT", "sentiment": "positive"},
                                     {"ticker": "AAPL", "sentiment": "negative"},
                                     {"ticker": "AAPL", "sentiment": "neutral"},
                                     {"ticker": "aapl", "sentiment": "lower"}]}
    df = spark.createDataFrame([(1, "AAPL", T0, 0, json.dumps(item))], NEWS_ITEMS)
    assert news_src.ticker_sentiment(df).first()["sentiment"] == "negative"


def test_embedding_text_without_title_or_description(spark):
    df = spark.createDataFrame([("a", "T", None, None, None)],
                               "id string, ticker string, title string, description string, published_utc timestamp")
    assert news_ops.embedding_text(df).first()["text"] == "."


def test_lookback_days_are_clamped():
    assert price_ops.lookback_days(0) == 1
    assert price_ops.lookback_days(1000) == 365
    assert price_ops.lookback_days(None) == 30


def _bars(spark, closes):
    rows = [("AAA", dt.date(2024, 12, 1) + dt.timedelta(days=i), None, None, None, c, None, None, T0, 1)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, high_price double, "
                                       "low_price double, close_price double, volume double, vwap double, "
                                       "updated_at timestamp, response_id bigint")


def test_price_summary_cases(spark):
    tick = spark.createDataFrame([("AAA",), ("NONE",)], "ticker string")
    rows = {r["ticker"]: r for r in price_ops.price_summary(_bars(spark, [100.0, 120.0, 90.0, 110.0]), tick,
                                                            dt.date(2024, 12, 31)).collect()}
    a = rows["AAA"]
    assert (a["change"], a["change_percent"], a["highest_close"], a["lowest_close"]) == (10.0, 10.0, 120.0, 90.0)
    assert rows["NONE"]["record_count"] == 0 and rows["NONE"]["change"] is None
    zero = price_ops.price_summary(_bars(spark, [0.0, 5.0]), tick, dt.date(2024, 12, 31)).where("ticker='AAA'").first()
    assert zero["change_percent"] is None and zero["change"] == 5.0


def test_half_even_rounding(spark):
    from marketlake.functions.numeric import round2_half_even
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round2_half_even("x")).collect()]
    assert got == [0.12, 0.14, 2.5]


def _chunks(spark, text):
    df = spark.createDataFrame([("a", text)], "article_id string, text string")
    return [(r["chunk_index"], r["chunk_text"]) for r in text_ops.chunk_text(df).orderBy("chunk_index").collect()]


@pytest.mark.parametrize("n,count", [(0, 0), (800, 1), (801, 2), (1500, 2), (1501, 3)])
def test_chunk_counts(spark, n, count):
    assert len(_chunks(spark, "x" * n)) == count


def test_blank_window_keeps_its_index(spark):
    got = _chunks(spark, "a" * 700 + " " * 800 + "b" * 100)
    assert [i for i, _ in got] == [0, 2]


def test_chunk_edges_strip_unicode_whitespace_and_count_code_points(spark):
    text = "\t" + "é" * 798 + "😀" + "\n" + "z" * 10
    got = _chunks(spark, text)
    assert got[0][1] == "é" * 798 + "😀"
    assert got[1][0] == 1


def test_first_and_last_write_of_an_article(spark):
    item = json.dumps({"id": "same", "title": "t"})
    df = spark.createDataFrame([(1, "AAPL", T0, 0, item), (2, "MSFT", T0 + dt.timedelta(hours=1), 0, item)],
                               NEWS_ITEMS)
    flat = news_src.news_flatten(df)
    assert news_ops.news_insert_new(flat).first()["ticker"] == "AAPL"
    assert news_ops.news_upsert(flat).first()["ticker"] == "MSFT"


def _wl(spark, rows):
    return spark.createDataFrame(rows, "symbol string, email string, latest_price decimal(18,6), updated_at timestamp")


def test_upsert_refreshes_and_add_reports_exists(spark):
    from decimal import Decimal
    cur = _wl(spark, [("AAPL", "u@x", Decimal("1.0"), T0)])
    new = _wl(spark, [("AAPL", "u@x", Decimal("2.0"), T0 + dt.timedelta(days=1))])
    assert watch_ops.watchlist_upsert(cur, new).first()["latest_price"] == Decimal("2.0")
    adds = spark.createDataFrame([(1, "AAPL", "u@x", T0), (2, "MSFT", "u@x", T0), (3, "MSFT", "u@x", T0)],
                                 "request_id bigint, symbol string, email string, requested_at timestamp")
    status, table = watch_ops.watchlist_add(cur, adds)
    st = {r["request_id"]: r["status"] for r in status.collect()}
    assert st == {1: "exists", 2: "success", 3: "exists"}
    assert table.count() == 2


def test_remove_absent_key(spark):
    cur = _wl(spark, [("AAPL", "u@x", None, T0)])
    rem = spark.createDataFrame([(1, "MSFT", "u@x")], "request_id bigint, symbol string, email string")
    status, table = watch_ops.watchlist_remove(cur, rem)
    assert status.first()["status"] == "not_found" and table.count() == 1


def test_research_reasons_in_order(spark):
    rows = [(1, T0, "note", "u@x", None, "  ", "\n"), (2, T0, "report", "u@x", None, "t", None),
            (3, T0, "note", " ", "aapl", "t", "b"), (4, T0, "note", "u@x", " aapl ", " t ", "\nbody\n")]
    df = spark.createDataFrame(rows, "request_id bigint, submitted_at timestamp, kind string, email string, "
                                     "symbol string, title string, body string")
    out = {r["request_id"]: r for r in research.research_log_append(df, max_note_id=41).collect()}
    assert out[1]["reason"] == "title is required"
    assert out[2]["reason"] == "analysis is required"
    assert out[3]["reason"] == "email is required"
    assert out[4]["reason"] is None and out[4]["id"] > 41
    assert (out[4]["symbol"], out[4]["title"], out[4]["body"]) == ("AAPL", "t", "body")


def test_research_ids_rise_with_submission_order(spark, root):
    import os
    d = os.path.join(root, "odd")
    from marketlake.plans import queries as q
    log = [r for r in q.research_log_append(spark, d).collect() if r["id"] is not None]
    for kind in ("note", "report"):
        rows = sorted((r for r in log if r["kind"] == kind), key=lambda r: (r["created_at"], r["request_id"]))
        ids = [r["id"] for r in rows]
        assert ids == sorted(ids) and len(set(ids)) == len(ids)


def _search_inputs(spark):
    chunks = spark.createDataFrame([
        ("c1", "a1", "T", 0, "x", [1.0, 0.0], "m", T0), ("c2", "a1", "T", 1, "y", [0.0, 1.0], "m", T0),
        ("c3", "a2", "T", 0, "z", [-1.0, 0.0], "m", T0), ("c4", "orphan", "T", 0, "w", [0.0, 0.0], "m", T0),
        ("c5", "orphan", "T", 1, "v", [1.0, 0.0, 0.0], "m", T0)],
        "id string, article_id string, ticker string, chunk_index int, chunk_text string, "
        "embedding array<float>, model_name string, embedded_at timestamp")
    arts = spark.createDataFrame([("a1", "AAA", "t1", "u1", T0), ("a2", "BBB", "t2", "u2", T0 + dt.timedelta(days=9))],
                                 "id string, ticker string, title string, article_url string, published_utc timestamp")
    return chunks, arts


def _requests(spark, rows):
    return spark.createDataFrame(rows, "query_id bigint, query string, ticker string, published_after timestamp, "
                                       "published_before timestamp, top_k int, query_embedding array<float>")


def test_cosine_distances_rank_nulls_last(spark):
    chunks, arts = _search_inputs(spark)
    req = _requests(spark, [(1, "q", None, None, None, 10, [1.0, 0.0]), (2, "q", None, None, None, 0, [1.0, 0.0]),
                            (3, " ", None, None, None, 5, [1.0, 0.0]), (4, "q", None, None, None, 50, None)])
    got = search.semantic_search(req, chunks, arts).orderBy("query_id", "rank").collect()
    q1 = [(r["chunk_id"], r["distance"]) for r in got if r["query_id"] == 1]
    assert [c for c, _ in q1] == ["c1", "c2", "c3", "c4", "c5"]
    assert [round(d, 9) if d is not None else None for _, d in q1] == [0.0, 1.0, 2.0, None, None]
    assert [r["chunk_id"] for r in got if r["query_id"] == 2] == ["c1"]
    assert not [r for r in got if r["query_id"] in (3, 4)]
    orphan = [r for r in got if r["chunk_id"] == "c4"][0]
    assert orphan["title"] is None


def test_ticker_and_date_filters_apply_before_ranking(spark):
    chunks, arts = _search_inputs(spark)
    req = _requests(spark, [(1, "q", " bbb", None, None, 5, [1.0, 0.0]),
                            (2, "q", None, T0 + dt.timedelta(days=1), None, 5, [1.0, 0.0]),
                            (3, "q", None, T0 + dt.timedelta(days=5), T0, 5, [1.0, 0.0])])
    got = search.research_search(req, chunks, arts).collect()
    assert [r["chunk_id"] for r in got if r["query_id"] == 1] == ["c3"]
    assert [r["chunk_id"] for r in got if r["query_id"] == 2] == ["c3"]
    assert not [r for r in got if r["query_id"] == 3]


def test_search_does_not_depend_on_blocking(spark, root):
    import os
    from marketlake.plans import queries as q
    d = os.path.join(root, "sf0.001")
    args = (q.raw(spark, d, "search_requests"), q.raw(spark, d, "chunk_vectors"), q.articles(spark, d))
    one = sorted((r["query_id"], r["rank"], r["chunk_id"]) for r in search.semantic_search(*args).collect())
    many = sorted((r["query_id"], r["rank"], r["chunk_id"]) for r in search.semantic_search(*args, slots=5, blocks=3).collect())
    assert one == many and one


def test_scoring_memory_does_not_grow_with_the_questions():
    import tracemalloc
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(5)

    def table(n, id_name, ids, vec, **more):
        vectors = pa.ListArray.from_arrays(np.arange(0, 8 * n + 1, 8, dtype="int32"), pa.array(rng.random(8 * n, dtype="float32")))
        return pa.table({id_name: ids, vec: vectors} | more)

    def peak(n):
        none = pa.nulls(n, pa.int64())
        questions = table(n, "query_id", pa.array(range(n)), "qvec", k=pa.array([5] * n, pa.int32()), f_ticker=pa.nulls(n, pa.string()),
                          f_after=none, f_before=none)
        tracemalloc.start()
        rows = sum(len(part) for part in search.score_cell(questions, chunks))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == 5 * n
        return most

    n = 5000
    chunks = table(n, "chunk_id", pa.array([f"c{i}" for i in range(n)]), "cvec", a_ticker=pa.nulls(n, pa.string()),
                   a_published=pa.nulls(n, pa.int64()), a_exists=pa.array([False] * n))
    assert peak(8000) < 1.2 * peak(2000) < 200e6


def test_scoring_needs_little_memory_beside_the_vectors():
    import tracemalloc
    import numpy as np
    import pyarrow as pa
    rng, dim, n = np.random.default_rng(8), 16, 4096
    vectors = pa.ListArray.from_arrays(np.arange(n + 1, dtype="int32") * dim, pa.array(rng.random(dim * n, dtype="float32")))
    none = pa.nulls(n, pa.int64())
    questions = pa.table({"query_id": range(n), "k": pa.array([10] * n, pa.int32()), "qvec": vectors,
                          "f_ticker": ["A", "B"] * (n // 2), "f_after": pa.array([5] * n, pa.int64()), "f_before": none})
    chunks = pa.record_batch({"chunk_id": [f"c{i:04}" for i in range(n)], "cvec": vectors, "a_ticker": ["A", "B"] * (n // 2),
                              "a_published": pa.array(range(n), pa.int64()), "a_exists": pa.array([True] * n)})
    for score in (lambda: search.score_batches(questions, iter([chunks])), lambda: search.score_cell(questions, pa.Table.from_batches([chunks]))):
        tracemalloc.start()
        found = pa.Table.from_batches(score())
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == 10 * n and most < 24e6


def test_scored_chunks_are_let_go_batch_by_batch():
    import numpy as np
    import pyarrow as pa
    rng, dim, n = np.random.default_rng(6), 64, 2000

    def vectors(count):
        return pa.ListArray.from_arrays(np.arange(count + 1, dtype="int32") * dim, pa.array(rng.random(dim * count, dtype="float32")))

    none = pa.nulls(3, pa.int64())
    questions = pa.table({"query_id": [1, 2, 3], "k": pa.array([5, 1, 10], pa.int32()), "qvec": vectors(3),
                          "f_ticker": pa.nulls(3, pa.string()), "f_after": none, "f_before": none})
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for b in range(12):
            held.append(pa.total_allocated_bytes() - before)
            ids = pa.array([f"c{b * n + i:06}" for i in range(n)])
            yield pa.record_batch({"chunk_id": ids, "cvec": pa.concat_arrays([vectors(n), vectors(0)]), "a_ticker": pa.nulls(n, pa.string()),
                                   "a_published": pa.nulls(n, pa.int64()), "a_exists": pa.array([False] * n)})

    found = pa.Table.from_batches(search.score_batches(questions, batches()))
    assert max(held) < 3 * n * dim * 4
    rng = np.random.default_rng(6)
    vectors(3)
    whole = pa.Table.from_batches(search.score_cell(questions, pa.Table.from_batches(batches())))
    assert found["query_id"].to_pylist() == [1] * 5 + [2] + [3] * 10
    assert found["chunk_id"].to_pylist() == whole["chunk_id"].to_pylist()


def test_questions_are_streamed_past_the_chunks_of_a_slot(spark, monkeypatch):
    chunks, arts = _search_inputs(spark)
    req = _requests(spark, [(i, "q", "bbb" if i % 3 == 0 else None, T0 if i % 5 == 0 else None, None, 3, [1.0, i / 7]) for i in range(40)])
    few = sorted(search.research_search(req, chunks, arts).collect())
    monkeypatch.setattr(search, "BROADCAST_QUESTION_BYTES", 0)
    many = search.research_search(req, chunks, arts)
    assert "CoGroup" not in many._jdf.queryExecution().toString()
    assert [r[:4] for r in sorted(many.collect())] == [r[:4] for r in few] and few


def test_pick_per_key_is_idempotent(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "b")], "k string, o int, v string")
    once = pick_per_key(df, ["k"], ["o"]).collect()
    twice = pick_per_key(df.unionByName(df), ["k"], ["o"]).collect()
    assert once == twice and once[0]["v"] == "b"


def test_main_text_prefers_article_and_drops_boilerplate():
    from marketlake.operators.html_text import main_text
    html = ("<html><nav>Menu</nav><div class='ad-banner'>Buy</div><article><h1>Title</h1><p>First &amp; more"
            "<p>Second<script>var s = '</p>';</script></article><footer>Legal</footer>\t\n")
    text = main_text(html)
    assert text == "Title\nFirst & more\nSecond"
    assert main_text("<html><nav>only nav</nav></html>") is None
    assert main_text(None) is None


def test_every_page_is_parsed_once(spark):
    from marketlake.operators.text import extract_main_text
    pages = spark.createDataFrame([("a", "<p>Some text</p>"), ("b", "<nav>Menu</nav>"), ("c", None)], "url string, html string")
    found = extract_main_text(pages).select("url", "text")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.collect()] == [("a", "Some text")]


def test_page_texts_are_handed_on_a_few_at_a_time():
    import pyarrow as pa
    from marketlake.operators.text import page_texts
    parts = [part.to_pylist() for part in page_texts(iter([pa.array([f"<p>Page {i}</p>" for i in range(1000)]), pa.array([None])]))]
    assert max(map(len, parts)) <= 100
    assert sum(parts, []) == [f"Page {i}" for i in range(1000)] + [None]


def test_hashing_encoder_is_unit_and_deterministic():
    import numpy as np
    from marketlake.operators.embedding import HashingEncoder
    enc = HashingEncoder()
    a, b = enc.encode_one("Shares rally"), enc.encode_one("shares   RALLY")
    assert np.allclose(a, b) and abs(np.linalg.norm(a) - 1) < 1e-6 and len(a) == 384
    assert not enc.encode_one("").any()


def test_write_table_counts_and_skips_empty(spark):
    from marketlake.sinks.tables import write_table
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    assert write_table(spark.range(5), path) == 5
    assert write_table(spark.range(0), path) == 0
    assert spark.read.parquet(path).count() == 5


def test_conform_schema_names_the_broken_rule(spark):
    from pyspark.sql import types as T
    from marketlake.sources.conform import conform_schema
    schema = T.StructType([T.StructField("id", T.StringType(), False), T.StructField("n", T.IntegerType()),
                           T.StructField("tag", T.StringType(), False)])
    df = spark.createDataFrame([("a", "1"), (None, "2"), ("b", "x")], "id string, n string")
    out = {r["n"]: r["reject_reason"] for r in conform_schema(df, schema, {"tag": "none"}).collect()}
    assert out[1] is None and out[2] == "id is required" and out[None] == "n is not a int"


class _FakeClock:
    def __init__(self):
        self.t = 0.0
        self.sleeps = []

    def now(self):
        return self.t

    def sleep(self, s):
        if s > 0:
            self.sleeps.append(s)
            self.t += s


def test_retry_waits_grow_with_the_attempt():
    from marketlake.sources.http import fetch_one

    class Flaky:
        def __init__(self):
            self.codes = [429, 429, 200]

        def get(self, path, params, timeout):
            return self.codes.pop(0), '{"ok": true}'

    clock = _FakeClock()
    res = fetch_one(Flaky(), clock, "p", {}, 30, 3, 10, lambda: None)
    assert res["attempts"] == 3 and res["http_status"] == 200 and clock.sleeps == [10, 20]


def test_fetch_requests_keeps_going_after_failures(spark):
    import sys
    from pyspark import cloudpickle
    from marketlake.sources.http import fetch_requests
    # The fake transport lives in this test module, which the workers cannot import.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    class Offline:
        def get(self, path, params, timeout):
            if path == "down":
                raise OSError("no route")
            return 200, "{}"

    reqs = spark.createDataFrame([(1, "up", None), (2, "down", None), (3, "up", "{}")],
                                 "request_id bigint, path string, params string")
    got = {r["request_id"]: r for r in fetch_requests(reqs, Offline, budget_per_minute=6000, tasks=2,
                                                      clock_factory=_FakeClock).collect()}
    assert got[1]["http_status"] == 200 and got[3]["http_status"] == 200
    assert got[2]["http_status"] is None and got[2]["attempts"] == 3 and "no route" in got[2]["error"]


def test_chunks_cover_every_non_blank_character(spark):
    from hypothesis import given, settings, strategies as st
    import brute

    alphabet = st.sampled_from(list("ab \t\n") + ["é", "😀", "　", " "])
    texts = st.lists(st.text(alphabet=alphabet, min_size=0, max_size=2200), min_size=1, max_size=8)

    @settings(max_examples=8, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(str(i), t) for i, t in enumerate(values)], "article_id string, text string")
        got = {(r["article_id"], r["chunk_index"]): r["chunk_text"] for r in text_ops.chunk_text(df).collect()}
        want = {(str(i), j): c for i, t in enumerate(values) for j, c in brute.chunk_windows(t)}
        assert got == want

    check()


def test_cosine_distance_expression(spark):
    from marketlake.functions.vectors import cosine_distance
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 2.0]), ([1.0, 0.0], [-3.0, 0.0]),
                                ([1.0, 0.0], [0.0, 0.0]), ([1.0, 0.0], [1.0, 0.0, 0.0])],
                               "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine_distance("a", "b")).collect()]
    assert got[:3] == [0.0, 1.0, 2.0] and got[3:] == [None, None]


def test_existing_and_new_ids_split_the_batch(spark):
    from marketlake.operators.changes import existing_ids, new_rows_only
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    stored = spark.createDataFrame([("b",), ("z",)], "id string")
    assert [r["id"] for r in existing_ids(rows, stored).collect()] == ["b"]
    assert sorted(r["id"] for r in new_rows_only(rows, stored).collect()) == ["a", "c"]
