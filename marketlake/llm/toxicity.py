"""Scoring texts for toxicity by their nearest labelled examples.

Terms that tell the two labels apart are counted over all labelled texts.  A bounded
sample of labelled texts, as TF-IDF vectors over those terms, forms an inverted index in
blocks.  For each block and term the index knows the largest weight, so most blocks are
ruled out before a single example in them is compared, and the neighbours are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import cut
from marketlake.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)  # leading letters that count as terms of their own, for inflected words
BLOCK = 32
DOUBT = 0.1  # the vote of a clean text far away, so that a few faint neighbours decide nothing
SCORE = "score double, neighbours array<struct<doc_id:{},toxic:int,cosine:double>>"


def terms(text: str) -> Counter:
    """The words of a text and their stems (``vequ-``), with counts."""
    found: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        found[word] += n
        for k in STEMS:
            if len(word) > k:
                found[word[:k] + "-"] += n
    return found


@dataclass
class Vocabulary:
    place: dict[str, int]
    idf: np.ndarray

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length TF-IDF weights of a text's terms; both empty if it has none."""
        place, found = self.place, {}
        for word, n in Counter(WORD.findall(text.lower())).items():
            for term in (word, *[word[:k] + "-" for k in STEMS if len(word) > k]):
                if (i := place.get(term)) is not None:
                    found[i] = found.get(i, 0) + n
        at = np.fromiter(found, np.int64, len(found))
        weight = (1 + np.log(np.fromiter(found.values(), np.float64, len(found)))) * self.idf[at]
        return at, weight / math.sqrt(weight @ weight) if len(at) else weight


class NearestExamples:
    """Exact cosine neighbours among labelled texts, their votes and what a vote is worth."""

    def __init__(self, vocabulary: Vocabulary, examples: pd.DataFrame, neighbours: int) -> None:
        vectors = [(*vocabulary.vector(t), i, y) for i, t, y in zip(examples["doc_id"], examples["text"], examples["toxic"])]
        vectors = [v for v in vectors if len(v[0])]
        vectors.sort(key=lambda v: (int(v[0][v[1].argmax()]), v[2]))  # alike examples share a block
        self.vocabulary, self.k = vocabulary, neighbours
        self.ids, self.labels = [v[2] for v in vectors], np.array([v[3] for v in vectors], np.int64)
        blocks = max(1, -(-len(vectors) // BLOCK))
        # For every term, block by block, the weight it has in each example.
        self.index = np.zeros((len(vocabulary.idf), blocks, BLOCK), np.float32)
        for n, (at, weight, _, _) in enumerate(vectors):
            self.index[at, n // BLOCK, n % BLOCK] = weight
        self.most = self.index.max(axis=2) if len(vocabulary.idf) else np.zeros((0, blocks), np.float32)
        self.levels, self.values, self.silent = np.array([0.0]), np.array([0.0]), 0.0

    def nearest(self, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the ``k`` nearest examples, nearest first; ties by place."""
        bounds = weight @ self.most[at]
        cosines, places = np.empty(0), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(places) >= self.k and bounds[block] < cosines[-1] - 1e-6:
                break
            cosines = np.concatenate((cosines, weight @ self.index[at, block]))
            places = np.concatenate((places, np.arange(block * BLOCK, (block + 1) * BLOCK)))
            best = np.lexsort((places, -cosines))[: self.k]
            best = best[cosines[best] > 0]
            cosines, places = cosines[best], places[best]
        return cosines, places

    def vote(self, text: str) -> tuple[float | None, list[tuple]]:
        """The share of toxic neighbours, weighted by closeness; None without a neighbour."""
        at, weight = self.vocabulary.vector(text)
        cosines, places = self.nearest(at, weight) if len(at) else (np.empty(0), [])
        if not len(places):
            return None, []
        closeness = cosines ** 2
        return (float(closeness @ self.labels[places] / (closeness.sum() + DOUBT)),
                [(self.ids[p], int(self.labels[p]), float(c)) for p, c in zip(places, cosines)])

    def calibrate(self, rows: pd.DataFrame) -> None:
        """Learn how often a text with a given vote is toxic, as a rising step function."""
        votes = [(self.vote(t)[0], y) for t, y in zip(rows["text"], rows["toxic"])]
        silent = [y for v, y in votes if v is None]
        self.silent = (sum(silent) + 0.1) / (len(silent) + 1)
        steps: list[tuple] = []  # toxic texts, all texts, lowest and highest vote
        for v, y in sorted((v, y) for v, y in votes if v is not None):
            steps.append((y, 1, v, v))
            while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
                (a, b, low, _), (c, d, _, high) = steps[-2:]
                steps[-2:] = [(a + c, b + d, low, high)]
        if steps:
            self.levels = np.array([v for s in steps for v in s[2:]])
            self.values = np.array([(s[0] + 0.5) / (s[1] + 1) for s in steps for _ in "ab"])
        else:
            self.levels, self.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def score(self, vote: float | None) -> float:
        # The vote itself breaks ties between texts on the same step.
        return self.silent if vote is None else float(0.98 * np.interp(vote, self.levels, self.values) + 0.02 * vote)


def _count_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part, counts = batch.iloc[start:start + 1000], (Counter(), Counter())
            for text, toxic in zip(part["text"], part["toxic"]):
                counts[toxic].update(terms(text).keys())
            if every := list(counts[0] | counts[1]):
                yield pd.DataFrame({"term": every, "clean": [counts[0][t] for t in every], "toxic": [counts[1][t] for t in every]})


def telling_terms(labelled: DataFrame, most: int, least: int = 5) -> tuple[pd.DataFrame, int]:
    """The ``most`` terms that tell most surely that a text is toxic, from all labelled texts.

    Such a term stands in toxic texts more than twice as often as in clean ones, and too often for chance.
    """
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    bad, good = total["toxic"], total["n"] - total["toxic"]
    if not bad or not good:
        return pd.DataFrame({"term": [], "n": []}), total["n"]
    counts = (labelled.select("text", "toxic").mapInPandas(_count_terms, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    n = F.col("clean") + F.col("toxic")

    def part(seen: Column, size: int) -> Column:
        expected = n * (size / (bad + good))
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    # Log-likelihood ratio; the more terms there are, the more it takes to rule out chance.
    evidence = 2 * (part(F.col("clean"), good) + part(F.col("toxic"), bad))
    leaning = F.col("toxic") / bad > 2 * F.col("clean") / good
    counts = cut(counts.filter(n >= least))
    chance = 2 * math.log(max(counts.count(), 2))
    chosen = (counts.withColumn("evidence", evidence).filter((F.col("evidence") > chance) & leaning)
              .orderBy(F.desc("evidence"), "term").limit(most))
    return chosen.select("term", n.alias("n")).toPandas(), total["n"]


def fit_examples(labelled: DataFrame, max_terms: int = 2000, max_examples: int = 2048, max_calibration: int = 4096,
                 neighbours: int = 15) -> NearestExamples:
    """Learn from ``doc_id, text, toxic`` rows.

    Terms are counted over all of these.  At most ``max_examples``, half of each label, become
    neighbours and ``max_calibration`` others calibrate the votes, both picked by a hash
    of the id, so the index has a fixed size that fits every task.
    """
    labelled = cut(labelled)
    chosen, total = telling_terms(labelled, max_terms)
    vocabulary = Vocabulary({t: i for i, t in enumerate(chosen["term"])},
                            np.log(1 + total / np.maximum(chosen["n"].to_numpy(np.float64), 1)))
    draw = F.xxhash64(F.lit("example"), "doc_id")
    half = F.pmod(draw, F.lit(2))

    def texts_of(rows: DataFrame, most: int) -> pd.DataFrame:
        # Only ids are sorted; texts are fetched for those picked.
        picked = rows.select("doc_id").orderBy(draw, "doc_id").limit(most)
        return labelled.join(F.broadcast(picked), "doc_id", "left_semi").toPandas().sort_values("doc_id", ignore_index=True)

    examples = pd.concat([texts_of(labelled.filter((half == 0) & (F.col("toxic") == y)), max_examples // 2) for y in (0, 1)])
    model = NearestExamples(vocabulary, examples, neighbours)
    model.calibrate(texts_of(labelled.filter(half == 1), max_calibration))
    return model


def toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with ``score`` and ``neighbours``: how likely every text is to be labelled toxic, and why.

    ``labelled`` has ``doc_id, text, toxic``; rows with a null label are left out.  The score
    is a calibrated probability from the nearest labelled examples, which are listed with
    their labels and cosines.  Only the text decides it.  A text without any telling term
    has no neighbours and gets the rate of such texts; so do null and empty ones, and every
    text if one of the labels has no rows.  Columns named ``score`` or ``neighbours`` are
    replaced, all others are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = labelled.filter("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                                           F.col("toxic").cast("int").alias("toxic"))
    model = spark.sparkContext.broadcast(fit_examples(labelled, **settings))

    @F.pandas_udf(SCORE.format(labelled.schema["doc_id"].dataType.simpleString()))
    def judge(texts: pd.Series) -> pd.DataFrame:
        votes = [model.value.vote(t or "") for t in texts]
        return pd.DataFrame({
            "score": [model.value.score(v) for v, _ in votes],
            "neighbours": [[{"doc_id": i, "toxic": y, "cosine": c} for i, y, c in near] for _, near in votes]})

    judged = docs.withColumn("__judged", judge(F.col(text_col)))
    return judged.withColumns({"score": F.col("__judged.score"), "neighbours": F.col("__judged.neighbours")}).drop("__judged")
