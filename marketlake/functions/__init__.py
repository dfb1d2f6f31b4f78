"""Column expressions shared by the operators (all JVM-side built-ins)."""

from marketlake.functions.text import (
    UNICODE_WHITESPACE, TICKER_PATTERN, ustrip, normalize_ticker, is_valid_ticker,
    blank_to_null, split_tickers, chars_prefix,
)
from marketlake.functions.json import (
    parse_object, jfield, jstring, jtext, rows_where, jdouble, jlong, jpresent, jnull, jarray, jtype, json_text,
)
from marketlake.functions.numeric import round2_half_even, clamp
from marketlake.functions.vectors import cosine_distance, vector_norm, vector_to_text
