"""Packing token ids and writing them to files."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm.simple8b import group_starts, pack, unpack
from marketlake.llm.token_files import read_token_files, token_index, write_token_files
from marketlake.session import scratch_path

TEXTS = [None, "", " \n\t", "The End. The end, of it. it's don't", "a b\x1cc ΑΣ. İ 日本語。é.́ 12.5", "x<|endoftext|>y <|ENDOFTEXT|> Z.",
         "word " * 5000, "q" * 3000, "same", "same"]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**32 - 1)), max_size=60), max_size=8), st.integers(1, 60))
def test_packing_gives_the_ids_back(texts, times):
    sizes = np.array([len(t) * times for t in texts], np.int64)
    ids = np.array([i for t in texts for i in t * times], np.uint32)
    start, end = group_starts(sizes)
    words, counts, escapes, _ = pack(ids, start, end)
    assert (unpack(words, counts, end - start, escapes) == ids).all()


def ids_of(texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [np.array([*known.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]


@pytest.mark.parametrize("per_file", [3, 50_000])
def test_files_hold_what_the_library_gives(spark, root, per_file):
    texts = TEXTS + [r.text for r in queries.documents(spark, os.path.join(root, "sf0.001")).collect()]
    table = spark.createDataFrame([(len(texts) - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, record string")
    path = scratch_path(spark, "tokens")
    write_token_files(table.repartition(3), path, docs_per_file=per_file)
    stored = {r.doc_id: bytes(r.ids) for r in read_token_files(spark, path).collect()}
    got = {r.doc_id: r for r in token_index(spark, path).collect()}
    start = 0
    for doc_id, ids in zip(range(1, len(texts) + 1), reversed(ids_of(texts))):
        assert stored[doc_id] == ids.tobytes(), texts[len(texts) - doc_id]
        assert got[doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_rows_without_an_id_come_first_and_repeated_ones_stay(spark):
    table = spark.createDataFrame([(5, "b"), (None, "c d"), (5, "b"), (-1, None)], "key long, body string")
    path = scratch_path(spark, "tokens")
    write_token_files(table, path, "key", "body")
    assert sorted(token_index(spark, path).select("start", "doc_id", "n_tokens").collect()) == [(0, None, 3), (3, -1, 1), (4, 5, 2), (6, 5, 2)]
    empty = scratch_path(spark, "tokens")
    write_token_files(table.limit(0), empty, "key", "body")
    assert token_index(spark, empty).count() == 0
