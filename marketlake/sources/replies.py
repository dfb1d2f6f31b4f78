"""Landing what an API answered: recorded replies to planned requests become the raw tables.

Each page of a request gets up to ``MAX_TRIES`` tries.  The first one that brings a JSON object
with status 200 counts; later ones are never made, so their replies are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import jarray, json_text, jstring, parse_object
from marketlake.session import checkpoint_root

MAX_TRIES = 3
PAGE = ["request_id", "cursor"]


def _succeeded() -> Column:
    return (F.col("http_status") == 200) & parse_object("body").isNotNull()


def tries_made(replies: DataFrame) -> DataFrame:
    """The replies up to each page's first success, copies once, with ``succeeded``."""
    known = replies.where(F.col("attempt") <= MAX_TRIES).withColumn("succeeded", F.coalesce(_succeeded(), F.lit(False)))
    first = known.where("succeeded").groupBy(*PAGE).agg(F.min("attempt").alias("first"))
    return (known.join(first, PAGE, "left").where("first is null or attempt <= first").drop("first")
            .dropDuplicates([*PAGE, "attempt"]))


def landed_news(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The articles that news requests brought, in the shape of ``news_items``."""
    tries = tries_made(replies.where("cursor = ''")).where("succeeded")
    asked = requests.where("kind = 'news'").select("request_id", "ticker")
    items = tries.join(asked, "request_id").select(
        F.col("request_id").alias("fetch_id"), "ticker", F.col("replied_at").alias("fetched_at"),
        F.posexplode(jarray(parse_object("body"), "$.results")).alias("position", "item"))
    return items.withColumn("item", json_text("item"))


def landed_prices(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every answered try of the price requests, failed ones too, in the shape of ``price_responses``."""
    asked = requests.where("kind in ('range', 'prev')").select("request_id", "ticker", "kind", "from_date", "to_date")
    tries = tries_made(replies.where("cursor = ''")).where("http_status is not null")
    # The same try has the same id whenever it lands.
    return tries.join(asked, "request_id").select(
        (F.col("request_id") * (MAX_TRIES + 1) + F.col("attempt")).alias("response_id"), "ticker", "kind", "from_date", "to_date",
        "attempt", "http_status", F.col("replied_at").alias("fetched_at"), "body")


def failed_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """News and price requests that never succeeded, with the tries made and the last status."""
    outcome = tries_made(replies.where("cursor = ''")).groupBy("request_id").agg(
        F.max("succeeded").alias("succeeded"), F.max("attempt").alias("attempts"), F.max_by("http_status", "attempt").alias("last_status"))
    return (requests.where("kind in ('news', 'range', 'prev')").join(outcome, "request_id", "left")
            .where("not coalesce(succeeded, false)")
            .select("request_id", "kind", "ticker", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))


def reached_pages(links: DataFrame) -> DataFrame:
    """``request_id, cursor, page_no`` of the pages that follow from each request's first one.

    ``links`` has ``request_id, cursor, next_cursor``, the latter null where no page follows.
    Every round doubles the step that pages know the way for, so a chain of n pages takes about
    log2(n) rounds, and one that leads back to an earlier page ends when nothing new is found.
    """
    checkpoint_root(links.sparkSession)
    steps = links.select(*PAGE, "next_cursor").where("next_cursor is not null").checkpoint()
    found = links.where("cursor = ''").select(*PAGE, F.lit(0).alias("page_no")).checkpoint()
    stride, known = 1, found.count()
    while known:
        ahead = found.join(steps, PAGE).select("request_id", F.col("next_cursor").alias("cursor"), (F.col("page_no") + stride).alias("page_no"))
        found = found.unionByName(ahead).groupBy(*PAGE).agg(F.min("page_no").alias("page_no")).checkpoint()
        now = found.count()
        if now == known:
            break
        further = steps.select("request_id", F.col("cursor").alias("next_cursor"), F.col("next_cursor").alias("further"))
        steps = steps.join(further, ["request_id", "next_cursor"]).select(*PAGE, F.col("further").alias("next_cursor")).checkpoint()
        stride, known = 2 * stride, now
    return found


def feed_chains(requests: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages of every feed request and how its chain of pages ended.

    A chain is ``complete`` when a page names no next one, a ``loop`` when it names one that the
    chain has already, and ``failed`` when all tries for the next one fail.  Returns the pages
    (``request_id, page_no, path, cursor, attempts, fetched_at, body, chain_end``) and
    ``request_id, path, pages, chain_end`` of every request, those without a page included.
    """
    asked = requests.where("kind = 'feed'").select("request_id", "path")
    # Only links take part in the search; the bodies of pages that are reached join them at the end.
    pages = tries_made(replies.join(asked, "request_id", "left_semi")).where("succeeded")
    named = jstring(parse_object("body"), "$.next_cursor")
    links = pages.select(*PAGE, F.when(named != "", named).alias("named"))
    exists = links.select("request_id", F.col("cursor").alias("named"), F.col("cursor").alias("next_cursor"))
    links = links.join(exists, ["request_id", "named"], "left").checkpoint()
    reached = reached_pages(links)
    last = F.when(F.col("named").isNull(), "complete").when(F.col("next_cursor").isNull(), "failed")
    ends = (links.join(reached, PAGE).groupBy("request_id")
            .agg(F.count("*").alias("pages"), F.coalesce(F.max(last), F.lit("loop")).alias("chain_end")))
    chains = asked.join(ends, "request_id", "left").select(
        "request_id", "path", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("chain_end", F.lit("failed")).alias("chain_end"))
    rows = pages.join(reached, PAGE).join(chains.select("request_id", "path", "chain_end"), "request_id").select(
        "request_id", "page_no", "path", F.when(F.col("cursor") != "", F.col("cursor")).alias("cursor"), F.col("attempt").alias("attempts"),
        F.col("replied_at").alias("fetched_at"), "body", "chain_end")
    return rows, chains


def as_feed_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages in the shape of the raw table ``feed_pages``; the same page has the same id whenever it lands."""
    return pages.select(F.xxhash64("request_id", "page_no").alias("page_id"), F.col("request_id").alias("sync_id"), "path", "page_no",
                        "cursor", "fetched_at", "body")
