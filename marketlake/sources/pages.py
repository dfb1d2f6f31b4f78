"""Article pages from the recorded answers of publishers' sites, and the boilerplate that a site's pages share."""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root, ship_package

TIMEOUT_SECONDS = 15
MAX_REDIRECTS = 30
REDIRECTS = [301, 302, 303, 307, 308]


def redirect_target() -> Column:
    """Where an answer's ``location`` leads from its ``url``; null if it is no redirect."""
    to, scheme, host = F.col("location"), F.regexp_extract("url", r"^[^:/]+:", 0), F.regexp_extract("url", r"^[^:/]+://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"^[^:/]+://[^/?#]*(/[^?#]*/|/)?", 0)
    resolved = (F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), to).when(to.startswith("//"), F.concat(scheme, to))
                .when(to.startswith("/"), F.concat(host, to)).otherwise(F.concat(folder, to)))
    return F.when(F.col("http_status").isin(REDIRECTS) & (to != ""), resolved)


def fetched_pages(urls: DataFrame, answers: DataFrame) -> DataFrame:
    """Each distinct ``url`` once with the ``http_status`` and ``html`` it leads to.

    Redirects are followed up to ``MAX_REDIRECTS``. No answer, one that takes longer than
    ``TIMEOUT_SECONDS``, an error or a loop gives no page. Each round doubles the length of the
    steps, so long chains take a handful of joins.
    """
    checkpoint_root(urls.sparkSession)
    timely = answers.where((F.col("seconds") <= TIMEOUT_SECONDS) & F.col("http_status").isNotNull()).dropDuplicates(["url"])
    steps = (timely.select("url", redirect_target().alias("to"), F.lit(1).alias("redirects"))
             .where(F.col("to").isNotNull()).checkpoint())
    for _ in range(MAX_REDIRECTS.bit_length()):
        further = steps.select(F.col("url").alias("to"), F.col("to").alias("_to"), F.col("redirects").alias("_more"))
        steps = steps.join(further, "to", "left").select(
            "url", F.coalesce("_to", "to").alias("to"),
            F.least(F.col("redirects") + F.coalesce("_more", F.lit(0)), F.lit(MAX_REDIRECTS + 1)).alias("redirects")).checkpoint()
    ends = (urls.select("url").where("url is not null").distinct().join(steps, "url", "left")
            .where(F.coalesce("redirects", F.lit(0)) <= MAX_REDIRECTS)
            .select("url", F.coalesce("to", "url").alias("_end")))
    pages = timely.select(F.col("url").alias("_end"), "http_status", F.when(F.col("http_status") < 400, F.col("html")).alias("html"))
    found = ends.join(pages, "_end").select("url", "http_status", "html")
    return urls.select("url").where("url is not null").distinct().join(found, "url", "left")


class _Pieces(HTMLParser):
    """Texts between one tag and the next, those of scripts, styles and titles left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: set[str] = set()
        self.open: list[str] = []
        self.silent: str | None = None

    def end_piece(self) -> None:
        text = " ".join("".join(self.open).split())
        self.open.clear()
        if text:
            self.found.add(text)

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        if self.silent is None and tag in ("script", "style", "title"):
            self.silent = tag

    def handle_endtag(self, tag):
        self.end_piece()
        if tag == self.silent:
            self.silent = None

    def handle_data(self, data):
        if self.silent is None:
            self.open.append(data)


def page_pieces(html: str) -> list[str]:
    """The distinct pieces of text of a page, each with single spaces."""
    parser = _Pieces()
    parser.feed(html)
    parser.close()
    parser.end_piece()
    return sorted(parser.found)


def site_boilerplate(pages: DataFrame) -> DataFrame:
    """Texts that stand on at least two pages of a site, with the share of its pages that have them.

    ``pages`` has each ``url`` once. The site is the URL's host. Menus and notices have a high
    share; a text that stands on one page never appears.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("array<string>")
    def pieces(html: pd.Series) -> pd.Series:
        return html.map(page_pieces)

    site = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    known = pages.where("html is not null").select(site.alias("site"), "html")
    sizes = known.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (known.select("site", F.explode(pieces("html")).alias("text"))
            .groupBy("site", "text").agg(F.count("*").alias("page_count")).where("page_count >= 2")
            .join(sizes, "site")
            .select("site", "text", "page_count", "site_pages", (F.col("page_count") / F.col("site_pages")).alias("share")))
