"""Scoring, scanning, mixing, encoding and sharding of texts."""

import os

import pytest
from pyspark.sql import functions as F

from marketlake.llm import queries
from marketlake.llm.license_scan import license_scan
from marketlake.llm.mixing import mix_sources
from marketlake.llm.secret_scan import checksum, secret_scan
from marketlake.llm.sentencepiece_codec import decode_pieces, encode_pieces
from marketlake.llm.sharding import shard_by_bytes
from marketlake.llm.toxicity import toxicity

DOCS = "doc_id long, text string, score string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)


def test_license_labels(spark):
    texts = [None, "", "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "Released under CC BY-NC 4.0 and CC BY.", "All Rights Reserved. GNU General Public License, version 3",
             "the general public, license", "ALL\nRIGHTS\tRESERVED " * 200, "éall rights reserved", "license reserved by cc"]
    got = {r.doc_id: r for r in license_scan(docs(spark, texts)).collect()}
    assert [got[i].labels for i in range(7)] == [
        "", "", "apache-2.0", "mit", "cc-by,cc-by-nc-4.0", "gpl,gpl-3,reserved", "gpl"]
    assert (got[7].n_base, got[7].first_word, got[7].last_word, got[7].n_words) == (200, 0, 597, 600)
    assert (got[8].n_base, got[8].first_word) == (0, None) and got[9].labels == ""
    assert (got[4].n_base, got[4].first_word, got[4].last_word) == (2, 2, 8)


def test_license_short_forms(spark):
    wanted = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT": "gpl-2,mit", "SPDX-License-Identifier: (MIT OR ISC OR Zlib) AND Apache-2.0": "apache-2.0,isc,mit,zlib",
        "Apache-2.0": "apache-2.0", "BSD-3-Clause": "bsd-3-clause", "MPL-2.0": "mpl-2.0", "under the Apache 2.0 license": "apache-2.0",
        "Apache 2 License": "apache-2.0", "GPLv2": "gpl-2", "LGPLv2.1+": "lgpl-2.1", "AGPLv3": "agpl-3", "MPLv2": "mpl-2.0",
        "SPDX-License-Identifier: MIT OR ISC OR Zlib OR Apache-2.0 OR Vim OR Ruby OR W3C OR MPL-2.0 OR BSL-1.0 OR Unlicense OR NCSA OR QPL\nSPDX-License-Identifier: PHP-3.0":
            "apache-2.0,boost-1.0,isc,mit,mpl-2.0,ncsa,php-3.0,qpl,ruby,unlicense,vim,w3c,zlib",
        "he came mit Apache and Ruby 2.0": ""}
    got = {r.doc_id: r.labels for r in license_scan(docs(spark, list(wanted))).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_secrets(spark):
    middle = b"a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # all credentials here are made up for the test
    good, bad = (f"ghp_{middle.decode()}{c}" for c in (checksum(middle).decode(), "000000"))
    texts = [None, "", "é password = 'abcd.efgh' PASSWORD:short", "AKIA" + "A1" * 6 + " AKIAX akia" + "a" * 20,
             "f" * 32 + "g" + "0" * 31, good, bad, "api_key=api_key=12345678", "-----BEGIN RSA PRIVATE KEY-----"]
    got = {r.doc_id: r for r in secret_scan(docs(spark, texts)).collect()}
    assert [got[i].spans for i in range(9)] == [
        "", "", "assign:2:23", "access:0:16", "hex:0:32", "checked:0:40", "", "assign:0:24",
        "private_key:0:31"]
    assert got[7].n_assign == 1 and got[2].n_assign == 1


def test_mix_reaches_targets(spark, root):
    table = queries.documents(spark, os.path.join(root, "sf0.01"))
    got = mix_sources(table).join(table.select("doc_id", "source"), "doc_id")
    assert got.filter("taken > 2 * size or taken < 0").count() == 0
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target, r
    odd = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "a b c", "a"), (4, "x y", None)], "doc_id long, text string, source string")
    assert {r.doc_id: r.size for r in mix_sources(odd).collect()} == {1: 0, 2: 0, 3: 3, 4: 2}
    assert mix_sources(odd.limit(0)).count() == 0


def test_pieces_are_those_of_the_library(spark, root):
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "a  b", "   x \n\n", "日本語 🙂🙂", "\x00", "aaaaaaa", " " * 50, "x" * 3000, None]
    texts += [r.text for r in queries.documents(spark, os.path.join(root, "sf0.001")).collect()]
    encoded = encode_pieces(docs(spark, texts))
    got = {r.doc_id: r for r in decode_pieces(encoded, text_col="decoded").collect()}
    for i, text in enumerate(texts):
        assert got[i].piece_ids == (None if text is None else sp.encode(text)), text
        assert got[i].decoded == text
    assert got[0].score == "clash" and encode_pieces(docs(spark, [])).count() == 0


def test_toxicity_on_held_out_documents(spark, root):
    folder = os.path.join(root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out and toxic is not null").collect()
    hits = sum(r.predicted == r.toxic for r in rows)
    # With some 300 toxic examples, stems of the rarer languages are still unknown.
    assert hits >= 0.97 * len(rows) and sum(r.predicted for r in rows if r.toxic) >= 0.8 * sum(r.toxic for r in rows)


def test_toxicity_of_odd_rows(spark):
    rows = docs(spark, [None, "", "x"])
    labelled = spark.createDataFrame([(1, "bad", 1), (2, None, 0), (3, "y", None)], "doc_id long, text string, toxic int")
    for known in (labelled, labelled.limit(0)):
        got = toxicity(rows, known).collect()
        assert len(got) == 3 and all(0 <= r.score <= 1 and r.neighbours == [] for r in got)


@pytest.mark.parametrize("texts", [["same"] * 50 + [f"text {i} " * (i % 7 + 1) for i in range(400)], [None, "", "a"], []])
def test_shards_are_even_and_keep_copies_together(spark, texts):
    got = shard_by_bytes(docs(spark, texts), shards=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    where, places, sizes = {}, {}, [0] * 4
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 1
        assert where.setdefault(text, r.shard) == r.shard
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    if len(texts) > 100:
        assert max(sizes) <= 1.1 * sum(sizes) / 4 and min(sizes) >= 0.9 * sum(sizes) / 4


def test_pipeline(spark, root):
    import corpus_pipeline
    got = corpus_pipeline.run(spark, os.path.join(root, "sf0.001"))
    assert got.count() > 0 and got.filter("size(piece_ids) = 0").count() == 0


def test_pipeline_keeps_rows_with_null_and_repeated_ids(spark):
    import corpus_pipeline
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])] + [(8, "the same words in every row " * 3)] * 20
    table = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_copies(spark, table, "").collect()
    assert sorted(r.text for r in left) == sorted({t for _, t in rows})
    mixed = corpus_pipeline.mix(spark, table, "").collect()
    assert {r.doc_id for r in mixed} == {None, 7, 8} and len(rows) <= len(mixed) <= 2 * len(rows)
