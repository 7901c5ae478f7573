"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from meteora.llm import phrases


def expected(rows, longest, least, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", small):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    found = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            inside = any(len(other) > len(phrase) and n >= least and n >= a and any(
                other[i : i + len(phrase)] == phrase for i in range(len(other))) for other, n in f.items())
            if len(phrase) > 1 and a >= least and not inside:
                cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_ONCE", 300)
    draw = random.Random(6)
    words = ["New", "york", "city", "ÉTÉ", "a", "a", "x\x1cy", "日本", "of"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(draw.randrange(40)))
        rows.append((draw.choice(["en", "en", "sv", None, ""]), text + "New York City hall" * (i % 3)))
    rows += [("en", None), (None, ""), ("en", "b a " * 3000), ("de", "too rare"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit("x"), "n": F.lit(1), "id": F.lit(2)})
    found = phrases.collocations(docs, least=12, best=25).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, 12, 25)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_large_counts_are_scored_exactly(spark):
    counts = {"a": 10**12 + 7, "n": 10**16 + 1, "l": 10**13 + 3, "r": 10**13 + 9}
    row = spark.range(1).select(phrases.cohesion(*(F.lit(v) for v in counts.values()))).first()
    assert row[0] == 1000 * counts["a"] * counts["n"] // (counts["l"] * counts["r"])


def test_parts_of_phrases_grow_with_the_text_and_not_with_the_tasks(spark, monkeypatch):
    looked_up = []
    parts = phrases._parts

    def counted(relation, frequent):
        found = parts(relation, frequent)
        looked_up.append(found.count())
        return found

    monkeypatch.setattr(phrases, "_parts", counted)
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([("en", " ".join(words))] * 400, "lang string, text string").repartition(8)
    found, _ = phrases.frequent_phrases(docs, longest=3)
    assert {(r["phrase"], r["n"]) for r in found.filter("words = 3").collect()} == {(" ".join(words[i : i + 3]), 400) for i in range(38)}
    assert sum(looked_up) < 39 + 38
