"""Physical plans keep the properties that matter at scale."""

import os

from marketlake.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunking_runs_without_python(spark, root):
    plan = _plan(q.chunk_text(spark, os.path.join(root, "sf0.001")))
    assert "Python" not in plan and "Generate" in plan


def test_each_document_is_parsed_once(spark, root):
    d = os.path.join(root, "sf0.001")
    for name in ["news_flatten", "ticker_sentiment", "daily_bars_parse", "latest_price_extract", "paged_records"]:
        assert _plan(getattr(q, name)(spark, d)).count("parseJson") == 1, name


def test_stored_chunks_are_dropped_before_the_encoder(spark, root):
    plan = _plan(q.embed_chunks(spark, os.path.join(root, "sf0.001")))
    encoder = plan.find("ArrowEvalPython")
    anti = plan.find("LeftAnti")
    assert encoder >= 0 and anti > encoder  # the anti join sits below (is an input of) the encoder


def test_scan_prunes_columns(spark, root):
    plan = _plan(q.chunk_stats(spark, os.path.join(root, "sf0.001")))
    assert "embedding" not in plan.split("ReadSchema")[1].split("\n")[0]


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_no_unpartitioned_window_over_whole_tables(spark, root):
    d = os.path.join(root, "sf0.001")
    for name in ["latest_news_per_ticker", "watchlist_news_digest", "price_history", "semantic_search",
                 "watchlist_request_status", "user_watchlist", "research_log_append"]:
        plan = getattr(q, name)(spark, d)._jdf.queryExecution().sparkPlan()
        windows = [n for n in _nodes(plan) if n.nodeName() == "Window"]
        assert all(not w.partitionSpec().isEmpty() for w in windows), name
