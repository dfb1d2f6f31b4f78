"""The Spark plans against the DuckDB SQL that states what they return."""

import os

import duckdb
import pytest

import compare
from marketlake.plans import queries as q
from marketlake.plans.reference_sql import REFERENCE_SQL
from marketlake.schemas import RAW_TABLES

KEYS = {
    "watched_tickers": ["symbol"], "user_watchlist": ["email", "symbol"], "ticker_normalize": ["raw"],
    "chunk_stats": ["ticker"], "vector_completeness": ["table_name"], "table_preview": ["id"],
    "table_counts": ["table_name"], "embedding_dimension_check": ["id"],
    "daily_bars_parse": ["response_id", "trade_date"], "prices_upsert": ["ticker", "trade_date"],
    "price_lookback": ["ticker", "trade_date"], "latest_quote": ["ticker"], "price_coverage": ["ticker"],
    "price_summary": ["ticker"],
}


def _duck(d):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_plan_matches_reference_sql(spark, root, name, folder):
    d = os.path.join(root, folder)
    cur = _duck(d).execute(REFERENCE_SQL[name])
    cols = [c[0] for c in cur.description]
    expected = [dict(zip(cols, row)) for row in cur.fetchall()]
    actual = compare.as_dicts(getattr(q, name)(spark, d))
    problems = compare.diff(actual, expected, KEYS[name])
    assert not problems, "\n".join(problems)
