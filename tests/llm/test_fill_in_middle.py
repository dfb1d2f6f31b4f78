"""Moving the middle of texts to their end."""

from hashlib import sha256

import pytest
import zstandard

from marketlake.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "naïve 日本語 🙂 text", "has <M> inside", "<P", "long text " * 30_000, "é🙂" * 70_000] + [f"text {i} " * i for i in range(60)]


def expected(doc_id, text):
    """The rules applied to whole strings."""
    h = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [7, 1 << 16])
def test_rearranged_texts(monkeypatch, size):
    monkeypatch.setattr(fim, "FRAME", size)
    for doc_id, text in enumerate(t for t in TEXTS if size > 7 or len(t or "") < 1000):
        form, prefix, middle, made = fim.arrange(text or "", doc_id, 90, 20, 1)
        stream = b"".join(made.frames)
        out = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read().decode()
        assert (form, prefix, middle, out) == expected(doc_id, text or "")
        assert "".join(fim.restore(made, form)) == (text or "")
        assert (made.ends or [0])[-1] == len(out)


def test_table(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(None, "no id at all", "clash", -1), (3, TEXTS[3], "clash", -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, row long")
    got = {r.row: r for r in fim.frame_digests(fim.fill_in_middle(docs)).collect()}
    for doc_id, text, _, row in rows:
        form, prefix, middle, out = expected(doc_id, text or "")
        r = got[row]
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars) == (doc_id, len(text or ""), form, prefix, middle)
        assert r.output_sha256 == sha256(out.encode()).hexdigest() and r.restored_sha256 == sha256((text or "").encode()).hexdigest()
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fim.frame_digests(fim.fill_in_middle(docs.limit(0))).count() == 0
