"""Finding credentials in whole texts.

A keyword automaton passes over each text once; regular expressions run only from the
places it reports, so text without a keyword costs a single scan.  Tokens whose format
embeds a checksum are reported only when the checksum agrees.
"""

from __future__ import annotations

import binascii
import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.session import ship_package

ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
# Prefixes of tokens that end in six base-62 digits of the CRC-32 of their middle part.
CHECKED = re.compile(rb"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(rb"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----")
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
    "private_key": ["-----begin "],
}
KINDS = ["assign", "access", "hex", "checked", "private_key"]  # the order of spans with the same start
BASE = KINDS[:3]
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(middle: bytes) -> bytes:
    """The CRC-32 of ``middle`` as six base-62 digits."""
    value, digits = binascii.crc32(middle), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit:digit + 1] + digits
    return digits


def _match(kind: str, data: bytes, at: int) -> tuple[int, bool] | None:
    """The end of a match that starts at a keyword, and whether it is a finding."""
    if kind == "assign":
        return (m.end(), len(m[1]) >= 8) if (m := ASSIGN.match(data, at)) else None
    if kind == "access":
        return (m.end(), m.end() - at >= 16) if (m := ACCESS.match(data, at)) else None
    if kind == "checked":
        return (m.end(), True) if (m := CHECKED.match(data, at)) and checksum(m[1]) == m[2] else None
    return (m.end(), True) if (m := PRIVATE_KEY.match(data, at)) else None


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``start, end, kind`` in characters, by start and then by kind; no two of a kind overlap."""
    data = text.encode("utf-8", "surrogatepass")
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in automaton.iter(data.lower().decode("latin-1")))
    found, free = [(m.start(), m.end(), "hex") for m in HEX.finditer(data)], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= free[kind] and (m := _match(kind, data, start)):
            free[kind] = m[0]
            if m[1]:
                found.append((start, m[0], kind))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    if found and len(text) != len(data):
        places = sorted({p for s in found for p in s[:2]})
        chars, last, n = {}, 0, 0
        for p in places:
            n += len(data[last:p].decode("utf-8", "surrogatepass"))
            chars[p], last = n, p
        found = [(chars[a], chars[b], kind) for a, b, kind in found]
    return found


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text, as counts and as spans ``kind:start:end`` in characters.

    Kinds: ``assign`` (a password, secret, token or key given a value of 8 or more
    characters), ``access`` (cloud access key ids), ``hex`` (32 or more hexadecimal
    digits), ``checked`` (tokens with a valid embedded checksum) and ``private_key``.
    ``base_sha256`` digests the spans of the first three kinds, so that runs can be
    compared without showing where secrets are.  A null or empty text has none; rows
    with equal ids are scanned one by one; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            counts, digests, spans = {k: [] for k in BASE}, [], []
            for text in batch.column(1):
                found = find_secrets(text.as_py() or "", automaton)
                for kind in BASE:
                    counts[kind].append(sum(s[2] == kind for s in found))
                digests.append(sha256(_joined([s for s in found if s[2] in BASE]).encode()).hexdigest())
                spans.append(_joined(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[k], pa.int64()) for k in BASE), pa.array(digests, pa.string()),
                 pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
