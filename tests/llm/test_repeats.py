"""Removal of repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meteora.llm import repeats


def expected(rows, width):
    texts = [(i, "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ")) for i, text in rows]
    texts = [(i, [w for w in words if w]) for i, words in texts]
    seen = Counter(tuple(words[p : p + width]) for _, words in texts for p in range(len(words) - width + 1))
    found = []
    for i, words in texts:
        gone = {q for p in range(len(words) - width + 1) if seen[tuple(words[p : p + width])] > 1 for q in range(p, p + width)}
        found.append((i, len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone)))
    return sorted(found, key=str)


def made_up(seed, n, words=40):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def test_equals_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH", 5000)
    passages = [made_up(s, n) for s, n in ((1, 35), (2, 34), (3, 60), (4, 200))]
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice([*passages, made_up(100 + i, 30), made_up(200 + i, 3)]) for _ in range(draw.randrange(6)))) for i in range(80)]
    rows += [(100, None), (100, ""), (None, passages[3]), (101, "ha " * 36), (102, "ho " * 35), (103, "a b " * 40), (104, "\x1c\x85  x\ty\n" * 20)]
    rows += [(105, made_up(5, 20_000, 10**6)), (106, made_up(5, 20_000, 10**6)[7:]), (107, made_up(6, 300, 2)), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"row": F.lit("x"), "id": F.lit(1), "spans": F.lit(2)})
    found = repeats.remove_repeats(docs).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 35)
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_equal_windows_fix_equal_symbols():
    draw = np.random.default_rng(3)
    passage = draw.integers(1, 12, 35).astype(np.uint64)
    found = set()
    for _ in range(50):
        before = draw.integers(1, 12, draw.integers(1, 30)).astype(np.uint64)
        text = np.concatenate([before, passage, draw.integers(1, 12, 20).astype(np.uint64), [np.uint64(0)]])
        symbols = repeats.recompress(text)
        chosen = repeats.fixed_symbols(symbols, np.array([len(before)]), 35)[0]
        found.add((symbols.names[chosen], symbols.starts[chosen] - len(before)) if chosen >= 0 else None)
    assert len(found) == 1 and found != {None}
