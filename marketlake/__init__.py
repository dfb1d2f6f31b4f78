"""marketlake: market prices and financial news as Spark DataFrame operators.

Raw feed responses, landed web pages and user requests go in; typed price bars,
news tables, chunked and embedded article text, watchlists, research logs and
cosine top-k search results come out.  Every operator takes and returns
DataFrames so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
