"""Article text: main-text extraction from HTML and fixed-size overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import ustrip
from marketlake.session import ship_package
from marketlake.sources.tables import spread

CHUNK_SIZE = 800
CHUNK_OVERLAP = 100
# Pages whose texts are held before they are handed on.
PAGES_HELD = 64


def chunk_text(df: DataFrame, text_col: str = "text", id_col: str = "article_id",
               size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Windows of ``size`` code points every ``size - overlap``, stripped of whitespace.

    Windows stop after the first that reaches the end of the text.  Blank
    windows give no row but keep their index.  Pure built-in expressions:
    ``sequence`` + ``explode`` + ``substring``, so it runs in whole-stage code.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must satisfy 0 <= overlap < size")
    step = size - overlap
    n = F.length(F.col(text_col))
    last = F.ceil(F.greatest(n - F.lit(size), F.lit(0)) / F.lit(step)).cast("int")
    starts = F.when(n > 0, F.sequence(F.lit(0), last))
    exploded = df.select(F.col(id_col).alias("article_id"), F.col(text_col).alias("_text"),
                         F.posexplode(starts).alias("chunk_index", "_w"))
    piece = ustrip(F.substring(F.col("_text"), F.col("_w") * step + 1, size))
    out = exploded.select("article_id", F.col("chunk_index").cast("int").alias("chunk_index"),
                          piece.alias("chunk_text"))
    out = out.where(F.col("chunk_text") != "")
    return out.select("article_id", "chunk_index",
                      F.concat_ws("_", "article_id", F.col("chunk_index").cast("string")).alias("id"),
                      "chunk_text")


def page_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of every page, ``PAGES_HELD`` at a time."""
    from marketlake.operators.html_text import main_text
    for pages in batches:
        for lo in range(0, len(pages), PAGES_HELD):
            yield pa.array([main_text(page.as_py()) for page in pages.slice(lo, PAGES_HELD)], pa.string())


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Page HTML to body text; pages without text are dropped.

    The parser runs in an Arrow UDF that reads one page at a time (one small
    helper per page) and hands texts on a few at a time; Spark distributes the pages.
    """
    @F.arrow_udf("string")
    def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from page_texts(batches)

    # Otherwise the filter on the text would parse every page a second time, in workers of its own.
    _extract = _extract.asNondeterministic()
    ship_package(pages.sparkSession)
    # Parsing HTML in Python is the costly part: give it every core.
    out = spread(pages).withColumn(out_col, _extract(F.col(html_col)))
    return out.where(F.col(out_col).isNotNull() & (F.col(out_col) != ""))
