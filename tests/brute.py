"""Brute-force, row-by-row Python versions of the queries, written from their rules.

They read the same Parquet tables with pyarrow and loop in plain Python, so
they share no code with the Spark plans they check.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from html import unescape
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
TICKER = re.compile(r"^[A-Z]{1,10}(\.[A-Z]{1,2})?$")
UTC = dt.timezone.utc
AS_OF = dt.date(2024, 12, 31)


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def strip(s):
    return None if s is None else s.strip(WS)


def norm(s):
    if s is None:
        return None
    s = s.strip(WS).upper()
    return s or None


def obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def distinct_by(rs, *keys):
    seen, out = set(), []
    for r in rs:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def id_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


# Prices -------------------------------------------------------------------

BAR = [("o", "open_price"), ("h", "high_price"), ("l", "low_price"), ("c", "close_price"),
       ("v", "volume"), ("vw", "vwap")]


def daily_bars_parse(d):
    out = []
    for r in distinct_by(rows(d, "price_responses"), "response_id"):
        if r["kind"] != "range" or r["http_status"] != 200:
            continue
        b = obj(r["body"])
        if b is None:
            continue
        res = b.get("results")
        if not isinstance(res, list):
            continue
        for e in res:
            if not isinstance(e, dict):
                continue
            t = e.get("t")
            if num(t) is None:
                continue
            row = {"response_id": r["response_id"], "attempt": r["attempt"], "ticker": norm(r["ticker"]),
                   "trade_date": dt.datetime.fromtimestamp(int(t) / 1000, UTC).date()}
            for k, c in BAR:
                row[c] = num(e.get(k))
            row["fetched_at"] = r["fetched_at"]
            out.append(row)
    return out


def prices_upsert(d):
    best = {}
    for b in daily_bars_parse(d):
        if b["ticker"] is None:
            continue
        key = (b["ticker"], b["trade_date"])
        order = (b["fetched_at"], b["response_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, b)
    out = []
    for (tk, day), (_, b) in best.items():
        row = {"ticker": tk, "trade_date": day}
        for _, c in BAR:
            row[c] = b[c]
        row["updated_at"] = b["fetched_at"]
        out.append(row)
    return out


def latest_price_extract(d):
    out = []
    for r in distinct_by(rows(d, "price_responses"), "response_id"):
        if r["kind"] != "prev" or r["http_status"] != 200:
            continue
        b = obj(r["body"])
        price = None
        if b is not None and (b.get("status") in (None, "OK")) and not (
                "resultsCount" in b and num(b["resultsCount"]) == 0):
            x = b["results"] if "results" in b else b
            if isinstance(x, list):
                x = x[0] if x else None
            if isinstance(x, dict):
                for k in ["c", "p", "price", "last_price", "vw"]:
                    if k in x:
                        price = num(x[k])
                        break
        out.append({"response_id": r["response_id"], "ticker": norm(r["ticker"]),
                    "fetched_at": r["fetched_at"], "price": price})
    return out


def previous_close_parse(d):
    out = []
    for r in distinct_by(rows(d, "price_responses"), "response_id"):
        if r["kind"] != "prev" or r["http_status"] != 200:
            continue
        b = obj(r["body"])
        res = b.get("results") if b else None
        row = {"response_id": r["response_id"], "ticker": norm(r["ticker"])}
        if isinstance(res, list) and res and isinstance(res[0], dict):
            e = res[0]
            row.update(status="ok", message=None)
            for k, c in BAR:
                row[c] = num(e.get(k))
            t = e.get("t")
            row["timestamp"] = int(t) if num(t) is not None else None
        else:
            row.update(status="error", message="No price data returned.")
            for _, c in BAR:
                row[c] = None
            row["timestamp"] = None
        out.append(row)
    return out


def rint2(x):
    if x is None:
        return None
    return round(x * 100) / 100   # Python round is half-even on x * 100


def price_summary_for(prices, tickers, days=30):
    days = max(1, min(days, 365))
    start = AS_OF - dt.timedelta(days=days)
    out = []
    for tk in tickers:
        bars = sorted((p for p in prices if p["ticker"] == tk and start <= p["trade_date"] <= AS_OF
                       and p["close_price"] is not None), key=lambda p: p["trade_date"])
        row = {"ticker": tk, "from_date": start, "to_date": AS_OF, "record_count": len(bars)}
        if bars:
            s, e = bars[0]["close_price"], bars[-1]["close_price"]
            ch = e - s
            row.update(start_date=bars[0]["trade_date"], end_date=bars[-1]["trade_date"], start_close=s,
                       end_close=e, change=rint2(ch), change_percent=rint2(ch / s * 100) if s != 0 else None,
                       highest_close=max(b["close_price"] for b in bars),
                       lowest_close=min(b["close_price"] for b in bars))
        else:
            row.update(start_date=None, end_date=None, start_close=None, end_close=None, change=None,
                       change_percent=None, highest_close=None, lowest_close=None)
        out.append(row)
    return out


def watched(d):
    return sorted({norm(r["symbol"]) for r in rows(d, "watchlist")} - {None})


def price_summary(d):
    return price_summary_for(prices_upsert(d), watched(d))


def latest_quote(d):
    best = {}
    for p in prices_upsert(d):
        if p["ticker"] not in best or p["trade_date"] > best[p["ticker"]]["trade_date"]:
            best[p["ticker"]] = p
    return [{k: v for k, v in p.items() if k != "updated_at"} for p in best.values()]


def price_lookback(d):
    start = AS_OF - dt.timedelta(days=30)
    return [p for p in prices_upsert(d) if start <= p["trade_date"] <= AS_OF]


def price_coverage(d):
    w = set(watched(d))
    ps = [p for p in prices_upsert(d) if p["ticker"] in w]
    out = {}
    for p in ps:
        o = out.setdefault(p["ticker"], {"ticker": p["ticker"], "price_records": 0, "first_date": p["trade_date"],
                                         "last_date": p["trade_date"]})
        o["price_records"] += 1
        o["first_date"] = min(o["first_date"], p["trade_date"])
        o["last_date"] = max(o["last_date"], p["trade_date"])
    for o in out.values():
        o["total_records"] = len(ps)
    return list(out.values())


# News ---------------------------------------------------------------------

def parse_time(s):
    if not isinstance(s, str):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(UTC)


def sentiment(item, ticker):
    ins = item.get("insights")
    if isinstance(ins, list):
        for i in ins:
            if isinstance(i, dict) and i.get("ticker") == ticker:
                return i.get("sentiment"), i.get("sentiment_reasoning")
    return None, None


def news_flatten(d, dedup=True):
    src = rows(d, "news_items")
    if dedup:
        src = distinct_by(src, "fetch_id", "position")
    out = []
    for r in src:
        it = obj(r["item"])
        if it is None:
            continue
        i = id_text(it.get("id"))
        if i is None or not i.strip(WS):
            continue
        tk = norm(r["ticker"])
        s, sr = sentiment(it, tk)
        pub = it.get("publisher")
        kw = it.get("keywords")
        out.append({
            "fetch_id": r["fetch_id"], "position": r["position"], "fetched_at": r["fetched_at"], "id": i,
            "ticker": tk, "title": it.get("title") if it.get("title") is not None else "",
            "description": it.get("description"), "author": it.get("author"),
            "article_url": it.get("article_url"),
            "publisher_name": pub.get("name") if isinstance(pub, dict) else None,
            "keywords": kw if isinstance(kw, list) else [],
            "sentiment": s, "sentiment_reasoning": sr,
            "published_utc": parse_time(it.get("published_utc")), "payload": r["item"]})
    return out


def articles(d):
    best = {}
    for f in news_flatten(d, dedup=False):
        k = (f["fetched_at"], f["ticker"] or "", f["position"])
        if f["id"] not in best or k < best[f["id"]][0]:
            best[f["id"]] = (k, f)
    return [f for _, f in best.values()]


def news_quarantine(d):
    out = []
    for r in distinct_by(rows(d, "news_items"), "fetch_id", "position"):
        it = obj(r["item"])
        reason = None
        if it is None:
            reason = "bad_json"
        else:
            i = id_text(it.get("id"))
            if i is None or not i.strip(WS):
                reason = "missing_id"
        if reason:
            out.append({"fetch_id": r["fetch_id"], "position": r["position"], "ticker": r["ticker"],
                        "fetched_at": r["fetched_at"], "reason": reason})
    return out


def ticker_sentiment(d):
    out = []
    for r in distinct_by(rows(d, "news_items"), "fetch_id", "position"):
        it = obj(r["item"])
        if it is None:
            continue
        tk = norm(r["ticker"])
        s, sr = sentiment(it, tk)
        out.append({"fetch_id": r["fetch_id"], "position": r["position"], "ticker": tk, "sentiment": s,
                    "sentiment_reasoning": sr})
    return out


def embedding_text(d):
    return [{"id": a["id"], "ticker": a["ticker"], "title": a["title"], "published_utc": a["published_utc"],
             "text": ((a["title"] or "") + ". " + (a["description"] or "")).strip(" ")} for a in articles(d)]


def fetchable_articles(d):
    return [{"id": a["id"], "ticker": a["ticker"], "article_url": a["article_url"]} for a in articles(d)
            if a["article_url"] is not None and a["article_url"] != ""]


def latest_news_per_ticker(d, n=50):
    by = {}
    for a in articles(d):
        by.setdefault(a["ticker"], []).append(a)
    out = []
    for tk, arts in by.items():
        arts.sort(key=lambda a: (a["published_utc"] is None,
                                 -(a["published_utc"].timestamp()) if a["published_utc"] else 0, a["id"]))
        for i, a in enumerate(arts[:n]):
            out.append({"ticker": tk, "rank": i + 1, "id": a["id"], "title": a["title"],
                        "published_utc": a["published_utc"]})
    return out


def chunk_windows(text, size=800, overlap=100):
    step = size - overlap
    out = []
    if not text:
        return out
    i = 0
    while True:
        piece = text[i * step:i * step + size]
        s = piece.strip(WS)
        if s:
            out.append((i, s))
        if i * step + size >= len(text):
            break
        i += 1
    return out


def chunk_text(d):
    out = []
    for a in articles(d):
        for i, s in chunk_windows(a["description"]):
            out.append({"article_id": a["id"], "chunk_index": i, "id": f"{a['id']}_{i}", "chunk_text": s})
    return out


def new_chunk_rows(d):
    stored = {c["id"] for c in rows(d, "chunk_vectors")}
    return [c for c in chunk_text(d) if c["id"] not in stored]


def article_page_latest(d):
    pages = {}
    for p in rows(d, "article_pages"):
        if p["http_status"] == 200 and p["html"]:
            k = (p["fetched_at"], p["html"])
            if p["url"] not in pages or k > pages[p["url"]]:
                pages[p["url"]] = k
    out = []
    for a in fetchable_articles(d):
        k = pages.get(a["article_url"])
        out.append({"id": a["id"], "article_url": a["article_url"], "page_fetched_at": k[0] if k else None,
                    "html": k[1] if k else None})
    return out


def news_sync(d):
    valid = lambda t: t is not None and TICKER.match(t)
    best = {}
    for f in news_flatten(d, dedup=False):
        if not valid(f["ticker"]):
            continue
        k = (f["fetched_at"], f["ticker"], f["position"])
        if f["id"] not in best or k > best[f["id"]][0]:
            best[f["id"]] = (k, f)
    out = []
    for _, f in best.values():
        r = {c: f[c] for c in ["id", "ticker", "title", "description", "author", "article_url", "publisher_name",
                                "keywords", "sentiment", "sentiment_reasoning", "published_utc", "payload"]}
        r["synced_at"] = f["fetched_at"]
        out.append(r)
    return out


def news_document_ingest(d):
    w = set(watched(d))
    best = {}
    for f in news_flatten(d, dedup=False):
        if f["ticker"] not in w:
            continue
        k = (f["fetched_at"], f["ticker"], f["position"])
        if f["id"] not in best or k < best[f["id"]][0]:
            best[f["id"]] = (k, f)
    out = []
    for _, f in best.values():
        r = {c: f[c] for c in ["id", "ticker", "title", "description", "author", "article_url", "publisher_name",
                                "keywords", "sentiment", "sentiment_reasoning", "published_utc", "payload"]}
        r["synced_at"] = f["fetched_at"]
        out.append(r)
    return out


def news_stats(d):
    out = {}
    for n in news_document_ingest(d):
        o = out.setdefault(n["ticker"], {"ticker": n["ticker"], "article_count": 0, "last_sync": n["synced_at"]})
        o["article_count"] += 1
        o["last_sync"] = max(o["last_sync"], n["synced_at"])
    return list(out.values())


# Feeds --------------------------------------------------------------------

def paged_records(d):
    out = []
    for p in rows(d, "feed_pages"):
        b = obj(p["body"])
        if b is None or not isinstance(b.get("items"), list):
            continue
        nc = b.get("next_cursor")
        nc = nc if isinstance(nc, str) and nc != "" else None
        for i, e in enumerate(b["items"]):
            out.append({"page_id": p["page_id"], "sync_id": p["sync_id"], "path": p["path"], "page_no": p["page_no"],
                        "position": i, "item_id": id_text(e.get("id")) if isinstance(e, dict) else None,
                        "item": json.dumps(e), "next_cursor": nc, "_fetched_at": p["fetched_at"]})
    return out


def records_sync(d):
    best = {}
    for r in paged_records(d):
        i = r["item_id"] if r["item_id"] is not None else "None"
        k = (r["_fetched_at"], r["page_id"], r["position"])
        if i not in best or k > best[i][0]:
            best[i] = (k, r)
    return [{"id": i, "payload": r["item"], "synced_at": r["_fetched_at"]} for i, (_, r) in best.items()]


def recent_records(d, n=100):
    rs = sorted(records_sync(d), key=lambda r: (-r["synced_at"].timestamp(), r["id"]))[:n]
    return [{"rank": i + 1, **r} for i, r in enumerate(rs)]


# Watchlists ---------------------------------------------------------------

def watched_tickers(d):
    return [{"symbol": s} for s in watched(d)]


def user_watchlist(d):
    wl = rows(d, "watchlist")
    by = {}
    for r in wl:
        by.setdefault(r["email"], []).append(r)
    out = []
    for e, rs in by.items():
        rs.sort(key=lambda r: r["symbol"])
        for i, r in enumerate(rs):
            out.append({**r, "position": i + 1, "symbol_count": len(rs)})
    return out


def ticker_normalize(d):
    out = []
    for raw in {r["symbol"] for r in rows(d, "watch_requests")}:
        n = norm(raw)
        out.append({"raw": raw, "normalized": n, "valid": bool(n and TICKER.match(n))})
    return out


def _replay(d):
    state = {}
    for r in rows(d, "watchlist"):
        s = norm(r["symbol"])
        if s is None:
            continue
        k = (s, r["email"])
        if k not in state or r["updated_at"] > state[k][1]:
            state[k] = (r["latest_price"], r["updated_at"])
    quotes = sorted(((q["ticker"], q["fetched_at"], q["response_id"], q["price"]) for q in latest_price_extract(d)),
                    key=lambda q: (q[1], q[2]))
    reqs = sorted(distinct_by(rows(d, "watch_requests"), "request_id"),
                  key=lambda r: (r["requested_at"], r["request_id"]))
    statuses = []
    import decimal
    for r in reqs:
        s = norm(r["symbol"])
        e = strip(r["email"]) or None
        st = None
        if s is None:
            st = "symbol is required"
        elif e is None:
            st = "email is required"
        else:
            k = (s, e)
            if r["action"] == "add" and r["channel"] == "web":
                if not TICKER.match(s):
                    st = "invalid_symbol"
                else:
                    cands = [q for q in quotes if q[0] == s and q[1] <= r["requested_at"]]
                    if not cands:
                        st = "unknown_symbol"
                    elif cands[-1][3] is None:
                        st = "no_price"
                    else:
                        price = decimal.Decimal(repr(cands[-1][3])).quantize(decimal.Decimal("0.000001"),
                                                                             rounding=decimal.ROUND_HALF_UP)
                        state[k] = (price, r["requested_at"])
                        st = "success"
            elif r["action"] == "add":
                if k in state:
                    st = "exists"
                else:
                    state[k] = (None, r["requested_at"])
                    st = "success"
            else:
                if k in state:
                    del state[k]
                    st = "success"
                else:
                    st = "not_found"
        statuses.append({"request_id": r["request_id"], "symbol": s, "email": strip(r["email"]), "action": r["action"],
                         "channel": r["channel"], "status": st})
    final = [{"symbol": k[0], "email": k[1], "latest_price": v[0], "updated_at": v[1]} for k, v in state.items()]
    return final, statuses


def watchlist_request_replay(d):
    return _replay(d)[0]


def watchlist_request_status(d):
    return _replay(d)[1]


# Research -----------------------------------------------------------------

def research_reasons(d):
    out = {}
    for r in distinct_by(rows(d, "research_requests"), "request_id"):
        t, b, e = strip(r["title"]) or None, strip(r["body"]) or None, strip(r["email"]) or None
        reason = None
        if t is None:
            reason = "title is required"
        elif b is None:
            reason = "note is required" if r["kind"] == "note" else "analysis is required"
        elif e is None:
            reason = "email is required"
        out[r["request_id"]] = (reason, r, t, b, e)
    return out


# Vectors and search -------------------------------------------------------

MODELS = {
    "sentence-transformers/all-MiniLM-L6-v2": 384, "sentence-transformers/all-MiniLM-L12-v2": 384,
    "sentence-transformers/all-mpnet-base-v2": 768,
    "sentence-transformers/paraphrase-multilingual-mpnet-base-v2": 768, "BAAI/bge-small-en-v1.5": 384,
    "BAAI/bge-base-en-v1.5": 768, "BAAI/bge-large-en-v1.5": 1024, "text-embedding-3-small": 1536,
    "text-embedding-3-large": 3072,
}


def embedding_dimension_check(d):
    out = []
    for c in rows(d, "chunk_vectors"):
        exp = MODELS.get(c["model_name"])
        dim = len(c["embedding"])
        st = "unknown_model" if exp is None else ("wrong_size" if dim != exp else "ok")
        out.append({"id": c["id"], "model_name": c["model_name"], "dimension": dim, "expected_dim": exp,
                    "status": st})
    return out


def cosine(a, b):
    if a is None or b is None or len(a) != len(b):
        return None
    na = math.sqrt(sum(float(x) * float(x) for x in a))
    nb = math.sqrt(sum(float(x) * float(x) for x in b))
    if na == 0 or nb == 0:
        return None
    return 1 - sum(float(x) * float(y) for x, y in zip(a, b)) / (na * nb)


def search(d, use_ticker, use_dates, only=None):
    arts = {a["id"]: a for a in articles(d)}
    chunks = rows(d, "chunk_vectors")
    out = []
    for q in rows(d, "search_requests"):
        if only and not only(q):
            continue
        if not strip(q["query"]) or q["query_embedding"] is None:
            continue
        k = max(1, min(q["top_k"] if q["top_k"] is not None else 5, 10))
        tk = norm(q["ticker"]) if use_ticker else None
        cands = []
        for c in chunks:
            a = arts.get(c["article_id"])
            if tk is not None and (a is None or a["ticker"] != tk):
                continue
            if use_dates and (q["published_after"] is not None or q["published_before"] is not None):
                if a is None or a["published_utc"] is None:
                    continue
                if q["published_after"] is not None and a["published_utc"] < q["published_after"]:
                    continue
                if q["published_before"] is not None and a["published_utc"] > q["published_before"]:
                    continue
            cands.append((cosine(q["query_embedding"], c["embedding"]), c, a))
        cands.sort(key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0, x[1]["id"]))
        for i, (dist, c, a) in enumerate(cands[:k]):
            out.append({"query_id": q["query_id"], "rank": i + 1, "chunk_id": c["id"], "article_id": c["article_id"],
                        "ticker": a["ticker"] if a else None, "title": a["title"] if a else None,
                        "article_url": a["article_url"] if a else None,
                        "published_utc": a["published_utc"] if a else None, "chunk_text": c["chunk_text"],
                        "distance": dist})
    return out


def semantic_search(d):
    return search(d, False, False)


def semantic_search_ticker(d):
    return search(d, True, False, only=lambda q: bool(strip(q["ticker"])))


def semantic_search_dated(d):
    return search(d, False, True, only=lambda q: q["published_after"] is not None or q["published_before"] is not None)


def research_search_batch(d):
    return search(d, True, True)


def chunks_with_articles(d):
    arts = {a["id"]: a for a in articles(d)}
    out = []
    for c in rows(d, "chunk_vectors"):
        a = arts.get(c["article_id"])
        out.append({"id": c["id"], "article_id": c["article_id"], "ticker": c["ticker"], "chunk_index": c["chunk_index"],
                    "chunk_text": c["chunk_text"], "article_ticker": a["ticker"] if a else None,
                    "title": a["title"] if a else None, "article_url": a["article_url"] if a else None,
                    "published_utc": a["published_utc"] if a else None})
    return out


def chunks_for_ticker(d):
    arts = {a["id"]: a for a in articles(d)}
    return [{"ticker": arts[c["article_id"]]["ticker"], "id": c["id"], "article_id": c["article_id"],
             "chunk_index": c["chunk_index"], "chunk_text": c["chunk_text"]}
            for c in rows(d, "chunk_vectors") if c["article_id"] in arts]


def chunk_stats(d):
    out = {}
    for c in rows(d, "chunk_vectors"):
        o = out.setdefault(c["ticker"], {"ticker": c["ticker"], "chunk_count": 0, "last_embedded": c["embedded_at"]})
        o["chunk_count"] += 1
        o["last_embedded"] = max(o["last_embedded"], c["embedded_at"])
    return list(out.values())


TABLES = ["news_items", "price_responses", "article_pages", "chunk_vectors", "watchlist", "watch_requests",
          "research_requests", "search_requests", "feed_pages"]


def table_counts(d):
    return [{"table_name": t, "row_count": len(rows(d, t))} for t in TABLES]


def vector_completeness(d):
    cs = rows(d, "chunk_vectors")
    return [{"table_name": "chunk_vectors", "total_rows": len(cs),
             "with_embedding": sum(c["embedding"] is not None for c in cs)}]


def table_preview(d):
    cs = sorted(rows(d, "chunk_vectors"), key=lambda c: c["id"])[:10]
    return [{"id": c["id"], "article_id": c["article_id"], "ticker": c["ticker"], "chunk_index": c["chunk_index"],
             "chunk_text": c["chunk_text"][:50]} for c in cs]


def watchlist_price_summary(d):
    pairs = sorted({(r["email"], norm(r["symbol"])) for r in rows(d, "watchlist") if norm(r["symbol"])})
    summ = {s["ticker"]: s for s in price_summary_for(prices_upsert(d), sorted({p[1] for p in pairs}))}
    cols = ["record_count", "start_close", "end_close", "change", "change_percent", "highest_close", "lowest_close"]
    return [{"email": e, "symbol": s, **{c: summ[s][c] for c in cols}} for e, s in pairs]


def price_history(d):
    req = {norm(r["symbol"]) for r in rows(d, "watch_requests")}
    req = {t for t in req if t and TICKER.match(t)}
    by = {}
    for p in prices_upsert(d):
        if p["ticker"] in req:
            by.setdefault(p["ticker"], []).append(p)
    out = []
    for tk, ps in by.items():
        ps.sort(key=lambda p: p["trade_date"])
        for i, p in enumerate(ps):
            out.append({"ticker": tk, "trade_date": p["trade_date"], "position": i + 1,
                        **{c: p[c] for _, c in BAR}})
    return out


def watchlist_news_digest(d):
    arts = articles(d)
    by_user = {}
    for r in rows(d, "watchlist"):
        s = norm(r["symbol"])
        if s:
            by_user.setdefault(r["email"], set()).add(s)
    out = []
    for e, syms in by_user.items():
        cands = [a for a in arts if a["ticker"] in syms]
        cands.sort(key=lambda a: (a["published_utc"] is None,
                                  -(a["published_utc"].timestamp()) if a["published_utc"] else 0, a["id"]))
        for i, a in enumerate(cands[:5]):
            out.append({"email": e, "rank": i + 1, "id": a["id"], "ticker": a["ticker"], "title": a["title"],
                        "published_utc": a["published_utc"], "sentiment": a["sentiment"]})
    return out


def price_history_ingest(d):
    w = set(watched(d))
    return [p for p in prices_upsert(d) if p["ticker"] in w]


def price_ingest_incremental(d):
    return price_history_ingest(d)


def news_ingest_incremental(d):
    return news_document_ingest(d)


def records_sync_incremental(d):
    return records_sync(d)


def watchlist_requests_incremental(d):
    return watchlist_request_replay(d)


def price_request_outcomes(d):
    groups = {}
    for r in distinct_by(rows(d, "price_responses"), "response_id"):
        k = (norm(r["ticker"]), r["kind"], r["from_date"], r["to_date"])
        groups.setdefault(k, []).append(r)
    out = []
    for (tk, kind, f, t), rs in groups.items():
        ok = [r["attempt"] for r in rs if r["http_status"] == 200 and r["body"] is not None]
        first = min(ok) if ok else None
        last = max(rs, key=lambda r: (r["attempt"], r["fetched_at"], r["response_id"]))
        until = first if first is not None else max(r["attempt"] for r in rs)
        out.append({"ticker": tk, "kind": kind, "from_date": f, "to_date": t,
                    "attempts": len({r["attempt"] for r in rs}), "first_success_attempt": first,
                    "final_status": last["http_status"], "succeeded": first is not None,
                    "backoff_seconds": sum(a * 10 for a in range(1, until))})
    return out


def research_log_append(d):
    out = []
    for rid, (reason, r, t, b, e) in research_reasons(d).items():
        ok = reason is None
        sym = norm(r["symbol"]) if ok else None
        out.append({"request_id": rid, "kind": r["kind"], "email": strip(r["email"]), "symbol": sym,
                    "title": t if ok else None, "body": b if ok else None,
                    "created_at": r["submitted_at"] if ok else None, "reason": reason})
    return out


def price_quarantine(d):
    out = []
    for r in distinct_by(rows(d, "price_responses"), "response_id"):
        b = obj(r["body"])
        res = b.get("results") if b else None
        reason = None
        if r["http_status"] != 200:
            reason = f"http_{r['http_status']}"
        elif r["body"] is None:
            reason = "no_body"
        elif b is None:
            reason = "bad_json"
        elif not isinstance(res, list) or not res:
            reason = "no_results"
        elif r["kind"] == "range" and not any(isinstance(e, dict) and num(e.get("t")) is not None for e in res):
            reason = "no_bars"
        if reason:
            out.append({"response_id": r["response_id"], "ticker": norm(r["ticker"]), "kind": r["kind"],
                        "attempt": r["attempt"], "fetched_at": r["fetched_at"], "reason": reason})
    return out


def fetched(d, request_id, cursor, by_page):
    """The tries of one page: those made, and the successful one or None."""
    made = []
    for attempt in (1, 2, 3):
        reply = by_page.get((request_id, cursor, attempt))
        if reply is None:
            continue
        made.append(reply)
        if reply["http_status"] == 200 and obj(reply["body"]) is not None:
            return made, reply
    return made, None


def replies_by_page(d):
    return {(r["request_id"], r["cursor"], r["attempt"]): r for r in rows(d, "api_replies")}


def feed_fetch_pages(d):
    by_page, out = replies_by_page(d), []
    for q in rows(d, "api_requests"):
        if q["kind"] != "feed":
            continue
        cursor, chain, used, end = "", [], set(), None
        while end is None:
            _, reply = fetched(d, q["request_id"], cursor, by_page)
            if reply is None:
                end = "failed"
                break
            used.add(cursor)
            chain.append({"request_id": q["request_id"], "page_no": len(chain), "path": q["path"], "cursor": cursor or None,
                          "attempts": reply["attempt"], "fetched_at": reply["replied_at"], "body": reply["body"]})
            cursor = obj(reply["body"]).get("next_cursor")
            end = "complete" if not cursor else "loop" if cursor in used else None
        out += [{**page, "chain_end": end} for page in chain]
    return out


def api_fetch_landing(d):
    by_page, out = replies_by_page(d), []
    for q in rows(d, "api_requests"):
        _, reply = fetched(d, q["request_id"], "", by_page)
        if q["kind"] == "news" and reply is not None:
            results = obj(reply["body"]).get("results")
            for i, item in enumerate(results if isinstance(results, list) else []):
                out.append({"fetch_id": q["request_id"], "ticker": q["ticker"], "fetched_at": reply["replied_at"], "position": i,
                            "item": json.dumps(item)})
    return out


def price_history_adjusted(d):
    responses = {}
    for b in daily_bars_parse(d):
        if b["ticker"] is not None:
            responses.setdefault(b["ticker"], {}).setdefault((b["fetched_at"], b["response_id"]), {})[b["trade_date"]] = b
    out = []
    for ticker, known in responses.items():
        order, adjustment, later = sorted(known), {}, 1.0
        for i in range(len(order) - 1, -1, -1):
            adjustment[order[i]] = later
            if i:
                now, before = known[order[i]], known[order[i - 1]]
                ratios = sorted(now[t]["close_price"] / before[t]["close_price"] for t in now.keys() & before.keys()
                                if (now[t]["close_price"] or 0) > 0 and (before[t]["close_price"] or 0) > 0)
                if ratios:
                    later *= (ratios[(len(ratios) - 1) // 2] + ratios[len(ratios) // 2]) / 2
        for day in {t for bars in known.values() for t in bars}:
            source = max(r for r in order if day in known[r])
            row = {"ticker": ticker, "trade_date": day, "adjustment": adjustment[source]}
            for _, c in BAR:
                v = known[source][day][c]
                row[c] = None if v is None else v / adjustment[source] if c == "volume" else v * adjustment[source]
            out.append(row)
    return out


def news_price_panel(d):
    tickers, bars = set(watched(d)), {}
    for p in price_history_adjusted(d):
        if p["ticker"] in tickers and p["close_price"] is not None:
            bars.setdefault(p["ticker"], []).append((p["trade_date"], p["close_price"]))
    news = {}
    for n in news_document_ingest(d):
        if n["published_utc"] is not None:
            news.setdefault(n["ticker"], []).append((n["published_utc"].date(), n["sentiment"]))
    out = []
    for ticker, days in bars.items():
        days.sort()
        for i, (day, close) in enumerate(days):
            previous = days[i - 1] if i else None
            said = [s for t, s in news.get(ticker, []) if (t > previous[0] if previous else t == day) and t <= day]
            out.append({"ticker": ticker, "trade_date": day, "close_price": close, "previous_close": previous and previous[1],
                        "change_percent": (close - previous[1]) / previous[1] * 100 if previous and previous[1] else None,
                        "article_count": len(said), **{s: said.count(s) for s in ("positive", "negative", "neutral")}})
    return out


def price_gap_requests(d):
    stored, out = {}, []
    for p in prices_upsert(d):
        stored.setdefault(p["ticker"], set()).add(p["trade_date"])
    calendar = sorted({day for days in stored.values() for day in days})
    for ticker in filter(TICKER.match, set(watched(d))):
        days = stored.get(ticker, set())
        missing, run = [day for day in calendar if day not in days and (not days or day > min(days))], []
        for day in calendar + [None]:
            if day in missing:
                run.append(day)
            elif run:
                out.append({"ticker": ticker, "from_date": run[0], "to_date": run[-1], "missing_days": len(run)})
                run = []
    return out


def ann_index_build_recall(d):
    found = {}
    for r in semantic_search(d):
        found.setdefault(r["query_id"], 0)
        found[r["query_id"]] += r["distance"] is not None
    return [{"query_id": i, "expected": n} for i, n in found.items()]


def news_article_versions(d):
    by_id, out = {}, []
    for r in news_flatten(d):
        by_id.setdefault(r["id"], []).append(r)
    for i, fetched_rows in by_id.items():
        known = []
        for r in sorted(fetched_rows, key=lambda r: (r["fetched_at"], r["fetch_id"], r["position"])):
            item = obj(r["payload"])
            if known and obj(known[-1]["payload"]) == item:
                known[-1]["fetches"] += 1
                continue
            old = obj(known[-1]["payload"]) if known else item
            if known:
                known[-1]["valid_to"] = r["fetched_at"]
            changed = sorted(k for k in old.keys() | item.keys() if (k in old) != (k in item) or old[k] != item[k])
            known.append({"id": i, "version": len(known) + 1, "valid_from": r["fetched_at"], "valid_to": None, "fetches": 1,
                          "changed": changed, "payload": r["payload"]})
        out += known
    return out


def paths(value, path=""):
    kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "number" if isinstance(value, (int, float))
            else "string" if isinstance(value, str) else "array" if isinstance(value, list) else "object")
    yield path, kind
    if kind == "object":
        for k, v in value.items():
            yield from paths(v, path + "." + k if path else k)
    if kind == "array":
        for v in value:
            yield from paths(v, path + "[]")


def landed_field_types(d):
    seen = {}
    for source, keys, text in [("news_items", ["fetch_id", "position"], "item"), ("price_responses", ["response_id"], "body"),
                               ("feed_pages", ["page_id"], "body")]:
        for r in distinct_by(rows(d, source), *keys):
            try:
                found = set(paths(json.loads(r[text])))
            except (TypeError, ValueError):
                continue
            for path, kind in found:
                seen.setdefault((source, path, kind), []).append(r["fetched_at"])
    return [{"source": s, "path": p, "type": t, "documents": len(times), "first_seen": min(times), "last_seen": max(times)}
            for (s, p, t), times in seen.items()]


def daily_refresh(d):
    tickers, by_page = set(watched(d)), replies_by_page(d)
    report = {t: {"ticker": t, "requests": 0, "failed": 0, "new_articles": 0, "new_bars": 0, "changed_bars": 0} for t in tickers}
    articles_before = {r["id"] for r in news_document_ingest(d)}
    bars = {(r["ticker"], r["trade_date"]): r for r in price_history_ingest(d)}
    before, landed = dict(bars), []
    for q in sorted(rows(d, "api_requests"), key=lambda q: q["request_id"]):
        ticker = norm(q["ticker"])
        if q["kind"] not in ("news", "range", "prev") or ticker not in tickers:
            continue
        report[ticker]["requests"] += 1
        _, reply = fetched(d, q["request_id"], "", by_page)
        if reply is None:
            report[ticker]["failed"] += 1
            continue
        results = obj(reply["body"]).get("results")
        for i, item in enumerate(results if isinstance(results, list) else []):
            if q["kind"] == "news" and isinstance(item, dict) and strip(id_text(item.get("id")) or ""):
                landed.append((reply["replied_at"], ticker, i, id_text(item["id"])))
            if q["kind"] == "range" and isinstance(item, dict) and num(item.get("t")) is not None:
                day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(item["t"]))).date()
                old = bars.get((ticker, day))
                if old is None or old["updated_at"] <= reply["replied_at"]:
                    bars[ticker, day] = {"updated_at": reply["replied_at"], **{c: num(item.get(k)) for k, c in BAR}}
    for _, ticker, _, i in sorted(landed):
        if i not in articles_before:
            articles_before.add(i)
            report[ticker]["new_articles"] += 1
    for (ticker, day), bar in bars.items():
        if (ticker, day) not in before:
            report[ticker]["new_bars"] += 1
        elif any(bar[c] != before[ticker, day][c] for _, c in BAR):
            report[ticker]["changed_bars"] += 1
    return list(report.values())


def fetch_article_pages(d):
    answers, out = {r["url"]: r for r in rows(d, "site_replies")}, []
    for url in {r["article_url"] for r in news_flatten(d)} - {None}:
        at, page = url, {"http_status": None, "html": None}
        for _ in range(31):
            r = answers.get(at)
            if r is None or r["http_status"] is None or r["seconds"] is None or r["seconds"] > 15:
                break
            if r["http_status"] not in (301, 302, 303, 307, 308) or not r["location"]:
                page = {"http_status": r["http_status"], "html": r["html"] if r["http_status"] < 400 else None}
                break
            at = urljoin(at, r["location"])
        out.append({"url": url, **page})
    return out


def site_boilerplate(d):
    pages, seen = {}, {}
    for r in fetch_article_pages(d):
        if r["html"] is None:
            continue
        site = urlsplit(r["url"]).hostname
        pages[site] = pages.get(site, 0) + 1
        shown = re.sub(r"(?is)<!--.*?-->|<(script|style|title)\b.*?</\1\s*>", lambda m: "<x>" if m[1] else "", r["html"])
        for text in {" ".join(unescape(t).split()) for t in re.split(r"<[/!a-zA-Z][^>]*>", shown)} - {""}:
            seen[site, text] = seen.get((site, text), 0) + 1
    return [{"site": s, "text": t, "page_count": n, "site_pages": pages[s], "share": n / pages[s]}
            for (s, t), n in seen.items() if n > 1]
