"""The daily jobs and their incremental runs: results, reruns, batch splits and restarts."""

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

import brute
import compare
from marketlake.plans import queries as q
from marketlake.streaming import incremental as inc

JOB_KEYS = {
    "price_history_ingest": ["ticker", "trade_date"],
    "news_document_ingest": ["id"],
    "news_ingest_incremental": ["id"],
    "price_ingest_incremental": ["ticker", "trade_date"],
    "records_sync_incremental": ["id"],
    "watchlist_requests_incremental": ["symbol", "email"],
}


@pytest.mark.parametrize("name", sorted(JOB_KEYS))
def test_job_matches_brute_force(spark, root, name):
    d = os.path.join(root, "sf0.001")
    actual = compare.as_dicts(getattr(q, name)(spark, d))
    problems = compare.diff(actual, getattr(brute, name)(d), JOB_KEYS[name])
    assert not problems, "\n".join(problems)


def _land(table, folder, name, parts, order_col):
    """Write ``table`` into ``folder`` as ``parts`` files, newest rows first."""
    rows = table.sort_by([(order_col, "descending")])
    n = rows.num_rows
    step = max(1, -(-n // parts))
    paths = []
    for i in range(parts):
        chunk = rows.slice(i * step, step)
        if chunk.num_rows:
            p = os.path.join(folder, f"{name}-{i:03d}.parquet")
            pq.write_table(chunk, p)
            paths.append(p)
    return paths


def _stream_twice(spark, root, name, order_col, run):
    """Land the table in parts (late rows first), run, land the rest, run again from the checkpoint."""
    d = os.path.join(root, "odd")
    table = pq.read_table(os.path.join(d, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="run-")
    first, second = os.path.join(work, "stage1"), os.path.join(work, "landing")
    os.makedirs(first)
    os.makedirs(second)
    paths = _land(table, first, name, 4, order_col)
    base = os.path.join(work, "tables")
    ckpt = os.path.join(work, "checkpoint")
    for p in paths[:2]:
        os.rename(p, os.path.join(second, os.path.basename(p)))
    run(second, base, ckpt)
    for p in paths[2:]:
        os.rename(p, os.path.join(second, os.path.basename(p)))
    return d, run(second, base, ckpt)


def test_news_stream_restarts_to_batch_result(spark, root):
    def run(landing, base, ckpt):
        wl = q.raw(spark, os.path.join(root, "odd"), "watchlist")
        return inc.news_ingest_incremental(spark, landing, wl, base, ckpt, max_files_per_trigger=1)
    d, result = _stream_twice(spark, root, "news_items", "fetched_at", run)
    problems = compare.diff(compare.as_dicts(result), brute.news_document_ingest(d), ["id"])
    assert not problems, "\n".join(problems)


def test_price_stream_restarts_to_batch_result(spark, root):
    def run(landing, base, ckpt):
        wl = q.raw(spark, os.path.join(root, "odd"), "watchlist")
        return inc.price_ingest_incremental(spark, landing, wl, base, ckpt, max_files_per_trigger=1)
    d, result = _stream_twice(spark, root, "price_responses", "fetched_at", run)
    problems = compare.diff(compare.as_dicts(result), brute.price_history_ingest(d), ["ticker", "trade_date"])
    assert not problems, "\n".join(problems)


def test_records_stream_restarts_to_batch_result(spark, root):
    def run(landing, base, ckpt):
        return inc.records_sync_incremental(spark, landing, base, ckpt, max_files_per_trigger=1)
    d, result = _stream_twice(spark, root, "feed_pages", "fetched_at", run)
    problems = compare.diff(compare.as_dicts(result), brute.records_sync(d), ["id"])
    assert not problems, "\n".join(problems)


def test_watchlist_stream_restarts_to_batch_result(spark, root):
    odd = os.path.join(root, "odd")

    def run(landing, base, ckpt):
        table, statuses = inc.watchlist_requests_incremental(
            spark, landing, q.raw(spark, odd, "watchlist"), q.quotes(spark, odd), base, ckpt,
            max_files_per_trigger=1)
        return table, statuses
    d, (table, statuses) = _stream_twice(spark, root, "watch_requests", "requested_at", run)
    problems = compare.diff(compare.as_dicts(table), brute.watchlist_request_replay(d), ["symbol", "email"])
    problems += compare.diff(compare.as_dicts(statuses), brute.watchlist_request_status(d), ["request_id"])
    assert not problems, "\n".join(problems)


def test_price_job_rerun_changes_nothing(spark, root):
    from marketlake.plans import jobs
    from marketlake.sinks.keyed import KeyedTable
    d = os.path.join(root, "sf0.001")
    table = KeyedTable(tempfile.mkdtemp(prefix="run-") + "/prices", ["ticker", "trade_date"], inc.STORED_PRICES)
    wl, resp = q.raw(spark, d, "watchlist"), q.raw(spark, d, "price_responses")
    first, _ = jobs.price_history_ingest(spark, wl, resp, table)
    first = compare.as_dicts(first)
    second, coverage = jobs.price_history_ingest(spark, wl, resp, table)
    assert not compare.diff(compare.as_dicts(second), first, ["ticker", "trade_date"])
    assert sum(r["price_records"] for r in compare.as_dicts(coverage)) == len(first)


def test_embedding_job_rerun_adds_nothing(spark, root):
    import datetime as dt
    from marketlake.plans import jobs
    from marketlake.schemas import ARTICLE_VECTORS, CHUNK_VECTORS
    from marketlake.sinks.keyed import KeyedTable
    d = os.path.join(root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-")
    news, _ = inc.news_tables(base + "/news")
    arts = KeyedTable(base + "/article_vectors", ["id"], ARTICLE_VECTORS)
    chunks = KeyedTable(base + "/chunk_vectors", ["id"], CHUNK_VECTORS)
    args = (spark, q.raw(spark, d, "watchlist"), q.raw(spark, d, "news_items"), q.raw(spark, d, "article_pages"),
            news, arts, chunks)
    first = jobs.news_embedding_ingest(*args, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    counts = {k: v.count() for k, v in first.items()}
    second = jobs.news_embedding_ingest(*args, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert {k: v.count() for k, v in second.items()} == counts
    assert counts["article_vectors"] == counts["news"] > 0
    stamps = {r["embedded_at"].date() for r in second["chunk_vectors"].select("embedded_at").collect()}
    assert stamps <= {dt.date(2025, 1, 1)}


def test_news_sync_job_counts_items_and_skips_invalid_tickers(spark, root):
    from marketlake.plans import jobs
    from marketlake.sinks.keyed import KeyedTable
    d = os.path.join(root, "odd")
    items = q.raw(spark, d, "news_items")
    table = KeyedTable(tempfile.mkdtemp(prefix="run-") + "/news", ["id"], inc.STORED_NEWS)
    listed = jobs.sync_ticker_list(spark, " aapl, ,msft,BAD1,toolongticker")
    assert sorted(r["symbol"] for r in listed.collect()) == ["AAPL", "MSFT"]
    tickers = sorted({r["ticker"] for r in brute.news_sync(d)})[:3]
    stored, seen = jobs.news_sync(spark, items, table, ",".join(tickers))
    landed = [r for r in brute.distinct_by(brute.rows(d, "news_items"), "fetch_id", "position")
              if brute.norm(r["ticker"]) in tickers]
    best = {}
    for f in brute.news_flatten(d, dedup=False):
        if f["ticker"] in tickers:
            k = (f["fetched_at"], f["ticker"], f["position"])
            if f["id"] not in best or k > best[f["id"]][0]:
                best[f["id"]] = (k, f)
    assert seen == len(landed)
    got = {r["id"]: r["ticker"] for r in stored.collect()}
    assert got == {i: f["ticker"] for i, (_, f) in best.items()}


def test_embedding_job_refuses_a_table_of_another_model(spark, root):
    import datetime as dt
    from marketlake.plans import jobs
    from marketlake.schemas import ARTICLE_VECTORS, CHUNK_VECTORS
    from marketlake.sinks.keyed import KeyedTable
    d = os.path.join(root, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-")
    chunks = KeyedTable(base + "/chunk_vectors", ["id"], CHUNK_VECTORS)
    chunks.merge(spark, q.raw(spark, d, "chunk_vectors"), lambda cur, new: new)
    news, _ = inc.news_tables(base + "/news")
    arts = KeyedTable(base + "/article_vectors", ["id"], ARTICLE_VECTORS)
    with pytest.raises(ValueError, match="holds vectors of"):
        jobs.news_embedding_ingest(spark, q.raw(spark, d, "watchlist"), q.raw(spark, d, "news_items"),
                                   q.raw(spark, d, "article_pages"), news, arts, chunks,
                                   dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))


def test_keyed_merge_rewrites_only_touched_buckets(spark):
    from pyspark.sql import types as T
    from marketlake.operators.changes import upsert_latest
    from marketlake.sinks.keyed import KeyedTable
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(tempfile.mkdtemp(prefix="run-") + "/t", ["k"], schema, buckets=8)
    first = spark.createDataFrame([(f"key{i}", i) for i in range(200)], schema)
    merge = lambda cur, new: upsert_latest(cur, new, ["k"], ["v"])
    table.merge(spark, first, merge)

    def files():
        out = {}
        for base, _dirs, names in os.walk(table.path):
            for n in names:
                if n.endswith(".parquet"):
                    out[os.path.relpath(os.path.join(base, n), table.path)] = os.path.basename(base)
        return out

    before = files()
    change = spark.createDataFrame([("key7", 1000)], schema)
    table.merge(spark, change, merge)
    after = files()
    rewritten = {b for f, b in after.items() if f not in before}
    assert len(rewritten) == 1
    assert all(f in after for f, b in before.items() if b not in rewritten)
    rows = {r["k"]: r["v"] for r in table.read(spark).collect()}
    assert len(rows) == 200 and rows["key7"] == 1000 and rows["key8"] == 8
    table.merge(spark, change, merge)
    assert {r["k"]: r["v"] for r in table.read(spark).collect()} == rows


def test_insert_appends_new_keys_and_rewrites_only_for_earlier_versions(spark, tmp_path):
    from marketlake.sinks.keyed import KeyedTable
    schema = "k string, at int, v string"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    table = KeyedTable(str(tmp_path / "t"), ["k"], frame([]).schema, buckets=4)

    def files():
        return {n for _, _, names in os.walk(table.path) for n in names if n.endswith(".parquet")}

    table.insert(spark, frame([(f"key{i}", 5, "first") for i in range(40)] + [("key0", 6, "later")]), ["at"])
    before = files()
    new = frame([("new", 7, "x"), ("key1", 9, "later"), ("key2", 5, "same time")])
    for _ in range(2):
        table.insert(spark, new, ["at"])
        assert before < files() and len(files() - before) == 1
    table.insert(spark, frame([("key3", 1, "earlier")]), ["at"])
    got = {r.k: r.v for r in table.read(spark).collect()}
    assert table.read(spark).count() == len(got) == 41 and got["key3"] == "earlier" and set(got[f"key{i}"] for i in range(3)) == {"first"}


def test_a_days_prices_read_and_write_only_their_months(spark, tmp_path):
    import datetime as dt
    table, noon = inc.price_table(str(tmp_path)), dt.datetime(2024, 1, 1, 12)
    bars = lambda month, n: spark.createDataFrame([("T", dt.date(2024, m, 3), *[1.0] * 6, noon, n) for m in month], inc.STORED_PRICES)
    from marketlake.operators.prices import prices_upsert_rows
    table.merge(spark, bars(range(1, 13), 1), prices_upsert_rows)
    before = {base: names for base, _, names in os.walk(table.path)}
    seen = []
    table.merge(spark, bars([6], 2), lambda current, new: seen.append(current._jdf.queryExecution().toString()) or prices_upsert_rows(current, new))
    changed = [os.path.basename(base) for base, _, names in os.walk(table.path) if "bucket=" in base and names != before[base]]
    assert changed == [f"bucket={2024 * 12 + 6}"]
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = " + str(2024 * 12 + 6), seen[0])


def test_a_second_daily_refresh_changes_nothing(spark, root, tmp_path):
    from marketlake.plans import jobs
    from marketlake.plans.common import raw
    d, base = os.path.join(root, "odd"), str(tmp_path)
    (news, quarantine), prices = inc.news_tables(base), inc.price_table(base)
    inputs = [raw(spark, d, name) for name in ("watchlist", "api_requests", "api_replies")]
    first, second = [jobs.daily_refresh(spark, *inputs, news, quarantine, prices).collect() for _ in range(2)]
    assert sum(r["new_articles"] for r in first) and sum(r["new_bars"] for r in first)
    assert not any(r["new_articles"] or r["new_bars"] or r["changed_bars"] for r in second)


def test_a_switched_model_gives_every_known_text_its_vector(spark, root):
    from marketlake.operators.embedding import HashingEncoder
    d, encoder = os.path.join(root, "odd"), HashingEncoder()
    texts = {("chunk", r["id"]): r["chunk_text"] for r in brute.rows(d, "chunk_vectors")}
    known = {r["id"]: r["text"] for r in brute.embedding_text(d)}
    texts |= {("article", r["id"]): known[r["id"]] for r in brute.rows(d, "article_vectors") if r["id"] in known}
    got = {(r["source"], r["id"]): r for r in q.embedding_model_switch(spark, d).collect()}
    assert got.keys() == texts.keys() and {r["model_name"] for r in got.values()} == {encoder.name}
    for key, text in list(texts.items())[::20]:
        assert got[key]["embedding"] == pytest.approx(list(encoder.encode_one(text)), abs=1e-6)
