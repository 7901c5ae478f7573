"""Merkle manifests against a plain recomputation."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from meteora.llm import merkle, queries


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes: list[str], at: int | None = None):
    """Root of the tree over ``nodes`` and the siblings of the one at ``at``, level by level."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            run = at // 16 * 16
            siblings.append((nodes[run:at], nodes[at + 1 : run + 16]))
            at //= 16
        nodes = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows):
    """Result rows of ``queries.document_proofs`` for rows of (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [sorted(((r[0] is not None, r[0] or 0, leaf(r)), r) for r in groups[k]) for k in keys]
    subroots = [climb([key[2] for key, _ in tree])[0] for tree in trees]
    found = []
    for t, tree in enumerate(trees):
        root, above = climb(subroots, t)
        for at, (_, row) in enumerate(tree):
            way = climb([key[2] for key, _ in tree], at)[1] + above
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                changed = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf(changed)
            for before, after in way:
                folded = digest([*before, folded, *after])
            proof = digest(x for before, after in way for x in before + after)
            found.append((row[0], leaf(row), subroots[t], root, proof, folded, folded == root))
    return found


def table(spark, folder, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    docs = spark.createDataFrame(rows, schema).withColumns({"leaf": F.lit("x"), "tree": F.lit(1), "part": F.lit(2)})
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_proofs_equal_a_plain_recomputation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_PART", 100)
    monkeypatch.setattr(merkle, "ALIGNED", 16)
    draw = random.Random(4)
    sizes = {"a": 700, "b": 16, "c": 17, "": 1, "é": 2, "Z": 300, None: 5} | {f"host {i}": 1 for i in range(40)}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    draw.shuffle(sources)
    rows = [(i, s, draw.choice(["en", None]), i % 7, f"Text É {i}" * (i % 3)) for i, s in enumerate(sources)]
    rows += [(None, None, None, None, None), (None, "a", None, None, "No id"), (5, "a", "en", 1, None), rows[0], rows[0], (10, "b", "x", 0, "A" * 50_000)]
    found = queries.document_proofs(spark, table(spark, tmp_path, rows)).collect()
    assert in_order(found) == in_order(expected(rows))
    assert {r["verified"] for r in found} == {True, False}


def test_tables_of_one_row_and_of_none(spark, tmp_path):
    one = [(5, "a", "en", 3, "abc")]
    assert in_order(queries.document_proofs(spark, table(spark, tmp_path / "one", one)).collect()) == in_order(expected(one))
    assert queries.document_proofs(spark, table(spark, tmp_path / "none", [])).collect() == []


def test_leaves_are_proved_with_the_fewest_nodes():
    # Leaves 0 and 1 of 40: 14 others of their run, and the two other runs.
    missing = set(merkle.missing_nodes({(7, 0), (7, 1)}, {7: 40}))
    assert missing == {(7, 0, p) for p in range(2, 16)} | {(7, 1, 1), (7, 1, 2)}
    assert not set(merkle.missing_nodes({(7, p) for p in range(40)}, {7: 40}))
