"""DuckDB SQL stating what several queries return, over the raw tables as views.

Each constant is written from the query's rules, independently of the Spark
plan, and ``tests/test_reference_sql.py`` compares the two.
"""

from __future__ import annotations

# The Unicode whitespace code points stripped from text (those of Python's str.isspace()).
WHITESPACE_CODE_POINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS) + ")"


def _norm(col: str) -> str:
    return f"nullif(upper(trim({col}, {WS})), '')"


NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _num(doc: str, key: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{key}') IN {NUMERIC_JSON} "
            f"THEN CAST(json_extract({doc}, '$.{key}') AS DOUBLE) END")


WATCHED_TICKERS_SQL = f"""
SELECT DISTINCT s AS symbol
FROM (SELECT {_norm('symbol')} AS s FROM watchlist)
WHERE s IS NOT NULL
"""

USER_WATCHLIST_SQL = """
SELECT email, symbol, latest_price, updated_at,
       CAST(row_number() OVER (PARTITION BY email ORDER BY symbol) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY email) AS symbol_count
FROM watchlist
"""

TICKER_NORMALIZE_SQL = f"""
SELECT raw, normalized,
       coalesce(regexp_full_match(normalized, '[A-Z]{{1,10}}(\\.[A-Z]{{1,2}})?'), false) AS valid
FROM (SELECT DISTINCT symbol AS raw, {_norm('symbol')} AS normalized FROM watch_requests)
"""

CHUNK_STATS_SQL = """
SELECT ticker, count(*) AS chunk_count, max(embedded_at) AS last_embedded
FROM chunk_vectors GROUP BY ticker
"""

VECTOR_COMPLETENESS_SQL = """
SELECT 'chunk_vectors' AS table_name, count(*) AS total_rows, count(embedding) AS with_embedding
FROM chunk_vectors
"""

TABLE_PREVIEW_SQL = """
SELECT id, article_id, ticker, chunk_index, substring(chunk_text, 1, 50) AS chunk_text
FROM chunk_vectors ORDER BY id LIMIT 10
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["news_items", "price_responses", "article_pages", "chunk_vectors", "watchlist", "watch_requests",
              "research_requests", "search_requests", "feed_pages"])

EMBEDDING_DIMENSION_CHECK_SQL = """
WITH models(model_name, expected_dim) AS (VALUES
    ('sentence-transformers/all-MiniLM-L6-v2', 384),
    ('sentence-transformers/all-MiniLM-L12-v2', 384),
    ('sentence-transformers/all-mpnet-base-v2', 768),
    ('sentence-transformers/paraphrase-multilingual-mpnet-base-v2', 768),
    ('BAAI/bge-small-en-v1.5', 384),
    ('BAAI/bge-base-en-v1.5', 768),
    ('BAAI/bge-large-en-v1.5', 1024),
    ('text-embedding-3-small', 1536),
    ('text-embedding-3-large', 3072))
SELECT c.id, c.model_name, CAST(len(c.embedding) AS INTEGER) AS dimension,
       CAST(m.expected_dim AS INTEGER) AS expected_dim,
       CASE WHEN m.expected_dim IS NULL THEN 'unknown_model'
            WHEN len(c.embedding) <> m.expected_dim THEN 'wrong_size' ELSE 'ok' END AS status
FROM chunk_vectors c LEFT JOIN models m ON c.model_name = m.model_name
"""

_BARS = f"""
responses AS (
    SELECT DISTINCT ON (response_id) response_id, ticker, attempt, fetched_at, body
    FROM price_responses
    WHERE kind = 'range' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
elements AS (
    SELECT response_id, attempt, fetched_at, {_norm('ticker')} AS ticker,
           unnest(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                       THEN json_extract(body, '$.results[*]') ELSE [] END) AS e
    FROM responses
),
bars AS (
    SELECT response_id, attempt, ticker,
           CAST(epoch_ms(CAST(json_extract(e, '$.t') AS BIGINT)) AS DATE) AS trade_date,
           {_num('e', 'o')} AS open_price, {_num('e', 'h')} AS high_price, {_num('e', 'l')} AS low_price,
           {_num('e', 'c')} AS close_price, {_num('e', 'v')} AS volume, {_num('e', 'vw')} AS vwap,
           fetched_at
    FROM elements
    WHERE json_type(e, '$.t') IN {NUMERIC_JSON}
),
prices AS (
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, vwap,
           fetched_at AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                       ORDER BY fetched_at DESC, response_id DESC) AS rn
          FROM bars WHERE ticker IS NOT NULL)
    WHERE rn = 1
)"""

DAILY_BARS_PARSE_SQL = f"WITH {_BARS}\nSELECT * FROM bars"

PRICES_UPSERT_SQL = f"WITH {_BARS}\nSELECT * FROM prices"

PRICE_LOOKBACK_SQL = f"""WITH {_BARS}
SELECT * FROM prices WHERE trade_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

LATEST_QUOTE_SQL = f"""WITH {_BARS}
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, vwap
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM prices)
WHERE rn = 1
"""

PRICE_COVERAGE_SQL = f"""WITH {_BARS},
watched AS (SELECT DISTINCT {_norm('symbol')} AS ticker FROM watchlist),
kept AS (SELECT p.* FROM prices p JOIN watched w USING (ticker))
SELECT ticker, count(*) AS price_records, min(trade_date) AS first_date, max(trade_date) AS last_date,
       (SELECT count(*) FROM kept) AS total_records
FROM kept GROUP BY ticker
"""

PRICE_SUMMARY_SQL = f"""WITH {_BARS},
watched AS (SELECT DISTINCT t AS ticker FROM (SELECT {_norm('symbol')} AS t FROM watchlist) WHERE t IS NOT NULL),
win AS (SELECT * FROM prices
        WHERE trade_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' AND close_price IS NOT NULL),
stats AS (
    SELECT ticker, count(*) AS record_count, min(trade_date) AS start_date, max(trade_date) AS end_date,
           arg_min(close_price, trade_date) AS start_close, arg_max(close_price, trade_date) AS end_close,
           max(close_price) AS highest_close, min(close_price) AS lowest_close
    FROM win GROUP BY ticker)
SELECT w.ticker, DATE '2024-12-01' AS from_date, DATE '2024-12-31' AS to_date,
       coalesce(s.record_count, 0) AS record_count, s.start_date, s.end_date, s.start_close, s.end_close,
       round_even((s.end_close - s.start_close) * 100, 0) / 100 AS change,
       CASE WHEN s.start_close <> 0
            THEN round_even((s.end_close - s.start_close) / s.start_close * 100 * 100, 0) / 100 END
           AS change_percent,
       s.highest_close, s.lowest_close
FROM watched w LEFT JOIN stats s USING (ticker)
"""

REFERENCE_SQL = {
    "watched_tickers": WATCHED_TICKERS_SQL,
    "user_watchlist": USER_WATCHLIST_SQL,
    "ticker_normalize": TICKER_NORMALIZE_SQL,
    "chunk_stats": CHUNK_STATS_SQL,
    "vector_completeness": VECTOR_COMPLETENESS_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "embedding_dimension_check": EMBEDDING_DIMENSION_CHECK_SQL,
    "daily_bars_parse": DAILY_BARS_PARSE_SQL,
    "prices_upsert": PRICES_UPSERT_SQL,
    "price_lookback": PRICE_LOOKBACK_SQL,
    "latest_quote": LATEST_QUOTE_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "price_summary": PRICE_SUMMARY_SQL,
}
