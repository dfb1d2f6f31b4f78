"""Deduplication operators against row-by-row versions."""

import hashlib
import random
import re

import numpy as np
import pytest

from marketlake.llm.components import connected_components
from marketlake.llm.embedding_dedup import embedding_dedup, encode, estimate, lowest_estimate, rotation
from marketlake.llm.exact_dedup import exact_dedup
from marketlake.llm.line_dedup import line_dedup
from marketlake.llm.ngram_join import COUNTER_BITS, first_columns, may_link, ngram_join, shared_counts, sketch
from marketlake.llm.shingles import shingle_set, word_hashes

DOCS = "doc_id long, text string, digest string"


def components(ids, links):
    """The smallest id that each id reaches."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_exact_dedup_matches_grouping_by_text(spark):
    texts = [None, "", " \t", "a b", "ab", "a  b", "c", "c", "é\x0b", "é", "x" * 50_000, "\xa0"] + ["same"] * 300
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    got = {r.doc_id: r for r in exact_dedup(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size) == (min(members)[1], len(members))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
            assert got[i].kept == (i == min(members)[1])
    assert exact_dedup(spark.createDataFrame([], DOCS)).count() == 0


def test_line_dedup_keeps_the_first_place_of_a_passage(spark):
    passage = "The first line of a passage.\nThe second line of a passage.\nThe third line of a passage.\nThe fourth line of it."
    rows = [(1, f"Alone one.\n{passage}\nAlone two.", "x"), (2, f"Own start here.\n{passage}\n  Own end here.", "x"),
            (3, passage, "x"), (4, None, "x"), (5, "", "x"), (6, "Short.\nShort.", None), (7, "A.\nB.\nC.", "x"), (8, "A.\nB.\nC.", "x")]
    got = {r.doc_id: r for r in line_dedup(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[2].text == "Own start here.\nOwn end here."
    assert got[3].text == "" and got[3].n_repeated == 2
    for i in (1, 4, 5, 6, 7, 8):  # the last two repeat, but are too short to be a passage
        assert (got[i].text, got[i].n_repeated) == (rows[i - 1][1], 0)
    assert got[1].digest == "x"
    assert line_dedup(spark.createDataFrame([], DOCS)).count() == 0


def test_line_dedup_finds_passages_inside_long_sentences(spark):
    rng = random.Random(3)

    def words(n, letters="abcdefghij", blank=" "):
        return blank.join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))

    rows = []
    for i, passage in enumerate([words(60), words(60), words(60, "天地玄黄宇宙洪荒日月盈昃", "")]):
        rows += [(2 * i + k, f"{words(20)} {passage} {words(20)}", passage) for k in (0, 1)]
    got = {r.doc_id: r for r in line_dedup(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, passage in rows:
        assert (got[i].text == text) == (i % 2 == 0)
        if i % 2:
            start, end = text.split(passage)
            assert got[i].text.startswith(start.strip()) and got[i].text.endswith(end.strip())
            assert len(text) - len(got[i].text) > len(passage) / 2


def test_line_dedup_finds_passages_of_short_lines(spark):
    column = "\n".join(str(n * n) for n in range(40))
    rows = [(1, column, "x"), (2, f"Own start.\n{column}\nOwn end.", "x"), (3, "7\n" * 1000, "x"), (4, "0\n1\n4\n9", "x")]
    got = {r.doc_id: r for r in line_dedup(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].text, got[2].text) == (column, "Own start.\nOwn end.")
    assert got[3].text == "7" and got[4].text == rows[3][1]


def test_line_dedup_tells_texts_with_one_id_apart(spark):
    passage = "The first line of a passage.\nThe second line of a passage.\nThe third line of a passage."
    own = {(i, k): "\n".join(f"Row {i} {k} has line {n} alone." for n in range(3)) for i in (None, 5) for k in "ab"}
    rows = [(i, f"{passage}\n{text}" if k == "a" else f"{text}\n{passage}", "x") for (i, k), text in own.items()]
    got = [r.text for r in line_dedup(spark.createDataFrame(rows, DOCS)).collect()]
    assert sum(passage in t for t in got) == 1
    assert sorted(t.replace(passage, "").strip() for t in got) == sorted(own.values())


def test_word_hashes_do_not_depend_on_place_or_case():
    a, b = word_hashes(b"one Two  three"), word_hashes(b"\n\tzero ONE two\x0bTHREE")
    assert a.tolist() == b[1:].tolist() and len(set(b.tolist())) == 4
    long = ("word " * 400_000).encode()
    assert len(word_hashes(long)) == 400_000 and len(set(word_hashes(long).tolist())) == 1


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_rows_meet_and_pass_the_sketches(percent):
    rng = np.random.default_rng(percent)
    common = rng.integers(0, 256, 1 << COUNTER_BITS).astype(np.uint8)
    for _ in range(1500):
        size = int(rng.integers(1, 400))
        both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        spare = int(size * 100 / percent) - size  # the union may have this many more
        split = int(rng.integers(0, spare + 1))
        more = rng.integers(0, 1 << 63, spare, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        a, b = (np.unique(np.concatenate((both, part))) for part in (more[:split], more[split:]))
        assert set(first_columns(a, common, percent)) & set(first_columns(b, common, percent))
        found = list(may_link(np.array([len(a), len(b)]), [sketch(a, percent), sketch(b, percent)], percent))
        assert [(start, reached.tolist()) for start, reached in found] == [(0, [1])]


def test_sketches_tell_unrelated_rows_apart():
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for size in (300, 310, 320, 330)]
    rows.append(rows[1][5:])
    found = list(may_link(np.array([len(r) for r in rows]), [sketch(r, 80) for r in rows], 80))
    assert [(start, reached.tolist()) for start, reached in found] == [(1, [4])]


def test_shared_counts_match_set_intersections():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 6000, n).astype(np.uint64)) for n in (1, 5, 300, 3000, 4000)]
    wanted = [[len(np.intersect1d(a, b)) for b in rows] for a in rows]
    got = shared_counts(rows)
    assert all(got[i, j] == wanted[i][j] for i in range(5) for j in range(5) if i != j)


def test_ngram_join_matches_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(100, None, "x"), (101, " \n", "x"), (102, "one", "x"), (103, "One", "x"), (104, "one two", "x")]
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([4, 40, 150]))]
        for k in range(rng.choice([1, 1, 3])):
            text = list(base)
            for _ in range(k):
                text[rng.randrange(len(text))] = "edit"
            rows.append((200 + 4 * i + k, " ".join(text), "x"))
    rows += rows[-5:] * 3  # repeated rows change nothing
    sets = {i: set(shingle_set((t or "").encode(), 3).tolist()) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    wanted = components(sets, links)
    got = {r.doc_id: r for r in ngram_join(spark.createDataFrame(rows, DOCS), words=3, percent=90).collect()}
    assert {i: r.component_id for i, r in got.items()} == wanted and links
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert ngram_join(spark.createDataFrame([], DOCS)).count() == 0


def test_estimates_of_near_vectors_reach_the_bound():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((500, 64))
    b = a + 0.17 * rng.standard_normal(a.shape)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    codes, factors = encode(b)
    near = (a * b).sum(axis=1) >= 0.98
    guesses = np.diag(estimate(a @ rotation(64), codes, factors))
    assert near.sum() > 50 and (guesses[near] >= lowest_estimate(0.98, factors)[near]).all()
    assert abs((guesses - (a * b).sum(axis=1)).mean()) < 0.01


def test_embedding_dedup_matches_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(40):
        base = rng.standard_normal(16)
        rows += [(len(rows) + k, [float(x) for x in base + 0.04 * k * rng.standard_normal(16)], i % 3) for k in range(4)]
    n = len(rows)
    rows += [(n, rows[0][1], 0), (n + 1, rows[0][1], 1), (n + 2, rows[0][1], None), (n + 3, None, 0), (n + 4, [0.0] * 16, 0),
             (n + 5, [float("nan")] * 16, 0), (n + 6, [None] * 16, 0), (n + 7, [], 0), (n + 8, [1.0, 2.0], 0), (n + 9, [2.0, 4.0], 0)]
    usable = {i: (label, np.array(v)) for i, v, label in rows[:n + 2] + rows[n + 8:]}

    def cosine(a, b):
        return a @ b / np.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else 0

    links = [(a, b) for a in usable for b in usable if a < b and usable[a][0] == usable[b][0]
             and cosine(usable[a][1], usable[b][1]) >= 0.98]
    wanted = components([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup(frame).collect()}
    assert {i: r.component_id for i, r in got.items()} == wanted
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in wanted}
    assert embedding_dedup(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 100 + k) for k in range(200)] + [(7, 7), (130, 5)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = components({i for pair in links for i in pair}, links)
    assert got == {i: c for i, c in wanted.items() if i != 7}


def test_large_counts_of_shared_ngrams_can_be_multiplied():
    row = np.arange(200_001, dtype=np.uint64)
    assert (shared_counts([row, row]) * 190.0)[0, 1] == 200_001 * 190
