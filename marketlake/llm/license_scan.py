"""Finding licence and rights notices in whole texts.

Each text becomes an array of words.  Places of keywords are picked from it first; only
there are the signatures of that keyword tried, on the few words around it.  All of it
happens within the row, so nothing is shuffled or joined.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.license_rules import rules, spdx_names

# Phrases whose every place is counted, whatever else is found there.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 32  # words around a keyword that signatures see; the longest has fewer
LEVELS = 3
# An SPDX expression joins names of a few words each; one followed by more words than that is the last.
SPDX, MARK, JOINT, NAME_WORDS = "spdx", "spdx license identifier ", " (?:or(?! later)|and) ", 10


def _rules_by_keyword() -> dict[str, list[dict]]:
    by: dict[str, list[dict]] = {}
    for rule in rules():
        by.setdefault(rule.pop("keyword"), []).append(rule)
    by.setdefault("licence", []).extend(
        r | {"pattern": r["pattern"].replace("license", "licence", 1)} for r in by["license"])
    return by


def _window(words: Column, start: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, F.lit(SPAN)), " ")


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text, with the places of three common phrases.

    Words are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.  A
    detection inside another of the same or a higher priority is suppressed, so
    "Apache License, Version 2.0" gives ``apache-2.0`` and not ``apache``; the labels of
    the phrases in ``BASE`` and of SPDX expressions, read to their end, always stay.  ``score`` is the confidence of the best
    detection.  A null or empty text has no words and no labels; rows with equal ids are
    scanned one by one; other columns are ignored.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    """
    by = _rules_by_keyword()
    rule = "array<struct<lead:int,pattern:string,priority:int,weight:double,label:string>>"
    table = F.from_json(F.lit(json.dumps(by)), f"map<string,{rule}>")
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    plain = F.trim(F.regexp_replace(lower, NOT_WORD, " "))
    words, keywords = F.col("words"), sorted([*by, SPDX])
    names = F.from_json(F.lit(json.dumps(spdx_names())), "array<struct<pattern:string,label:string>>")

    def tried(hit: Column) -> Column:
        """The detections at one keyword: first and last word, and the signature."""
        def detection(r: Column) -> Column:
            start = hit.place - r.lead
            match = F.when(start >= 0, F.call_function("regexp_extract", _window(words, start), r.pattern, F.lit(0))).otherwise("")
            return F.struct(start.alias("start"), match.alias("match"), r.alias("rule"))
        return F.filter(F.transform(F.element_at(table, hit.word), detection), lambda d: d.match != "")

    def expressed(place: Column, i: Column) -> Column:
        """The licences of the SPDX expression that may start here; it ends before the next one at the latest."""
        end = F.coalesce(F.get("marks", i + 1), F.size(words))
        text = F.array_join(F.slice(words, place + 1, end - place), " ")
        parts = F.when(text.startswith(MARK), F.split(F.substring(text, len(MARK) + 1, F.length(text)), JOINT)).otherwise(F.array())
        last = F.array_position(F.transform(parts, lambda p: F.size(F.split(p, " ")) > NAME_WORDS), True)
        return F.transform(F.slice(parts, F.lit(1), F.when(last > 0, last.cast("int")).otherwise(F.size(parts))), lambda part: F.get(
            F.filter(names, lambda n: F.call_function("regexp_like", part, n.pattern)), F.lit(0)).label)

    def phrase(hit: Column) -> Column:
        """The phrase of BASE whose last word, or else only keyword, stands here."""
        choice = F.lit(None).cast("struct<start:int,label:string>")
        for text, label in BASE.items():
            parts = text.split(" ")
            lead = max(i for i, w in enumerate(parts) if w in by)
            start = hit.place - lead
            choice = F.when((hit.word == parts[lead]) & (start >= 0) & (
                F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.lit(len(parts))), " ") == text),
                F.struct(start.alias("start"), F.lit(label).alias("label"))).otherwise(choice)
        return choice

    found = docs.select(F.col(id_col).alias("doc_id"), plain.alias("plain")).select(
        "doc_id", F.when(F.col("plain") == "", F.array().cast("array<string>")).otherwise(F.split("plain", " ")).alias("words"))
    found = found.select("doc_id", "words", F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(keywords), F.struct(i.alias("place"), w.alias("word")))),
        lambda h: h.isNotNull()).alias("hits"))
    found = found.withColumn("marks", F.transform(F.filter("hits", lambda h: h.word == SPDX), lambda h: h.place))
    found = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.filter(F.transform("hits", phrase), lambda p: p.isNotNull()).alias("base"),
        F.flatten(F.transform(F.filter("hits", lambda h: h.word != SPDX), tried)).alias("detections"),
        F.array_compact(F.flatten(F.transform("marks", expressed))).alias("expressed"))

    spans = F.array_sort(F.transform("detections", lambda d: F.struct(
        d.start.alias("start"), (-(d.start + F.size(F.split(d.match, " ")))).alias("minus_end"),
        (-d.rule.priority).alias("minus_priority"), d.rule.label.alias("label"), d.rule.weight.alias("weight"))))
    # Walk by start; ends[p] is the furthest end so far of any detection of priority p or more.
    state = F.struct(F.array_repeat(F.lit(-1), LEVELS).alias("ends"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"))

    def keep_outer(s: Column, d: Column) -> Column:
        end, inside = -d.minus_end, F.element_at(s.ends, -d.minus_priority) >= -d.minus_end
        return F.struct(
            F.transform(s.ends, lambda e, i: F.when(i < -d.minus_priority, F.greatest(e, end)).otherwise(e)).alias("ends"),
            F.when(inside, s.labels).otherwise(F.array_union(s.labels, F.array(d.label))).alias("labels"),
            F.when(inside, s.score).otherwise(F.greatest(s.score, d.weight)).alias("score"))

    kept = F.aggregate(spans, state, keep_outer)
    return (found.withColumn("kept", kept)
            .withColumn("own", F.array_sort(F.array_distinct(F.transform("base", lambda p: p.label))))
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(F.transform("base", lambda p: p.start)).cast("long").alias("first_word"),
                    F.array_max(F.transform("base", lambda p: p.start)).cast("long").alias("last_word"),
                    F.array_join("own", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(F.array_union("own", "kept.labels"), "expressed")), ",").alias("labels"),
                    F.when(F.size("expressed") > 0, 1.0).otherwise(F.col("kept.score")).alias("score")))
