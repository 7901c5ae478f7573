"""Suggestions against SQL, and influence against a direct solution of its equation."""

from __future__ import annotations

import numpy as np
import pytest

from meteora.operators import network

PROFILE = "user_id string, name string, likes array<string>"


def solved(people: list[tuple]) -> dict[str, float]:
    """Each user's influence from the full matrix of likes."""
    ids = sorted({p[0] for p in people})
    share = np.zeros((len(ids), len(ids)))
    for user, _, likes in people:
        liked = sorted({ids.index(i) for i in likes or [] if i in ids and i != user})
        share[liked or slice(None), ids.index(user)] = 1 / (len(liked) or len(ids))
    scores = np.linalg.solve(np.eye(len(ids)) - 0.85 * share, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, scores))


def test_influence_solves_its_equation(spark):
    draw = np.random.default_rng(3)
    names = [f"u{i}" for i in range(120)]
    # Made-up users: some like nobody, themselves, one person twice, a popular one, or somebody without a profile.
    people = [(n, n, [str(x) for x in draw.choice(names, draw.integers(0, 6))] + ["u0"] * int(draw.integers(0, 3))) for n in names]
    people += [("a", "a", ["a", "gone"]), ("b", "b", None), ("c", "c", [None, "b"]), ("ring1", "r", ["ring2"]), ("ring2", "r", ["ring1"])]
    found = {r["user_id"]: r["score"] for r in network.influence(spark.createDataFrame(people, PROFILE)).collect()}
    assert found == pytest.approx(solved(people), rel=1e-6) and sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("people", [[], [("a", "a", None), ("b", "b", [])], [("a", "a", ["b"]), ("b", "b", ["a"])]])
def test_influence_of_few_users(spark, people):
    found = {r["user_id"]: r["score"] for r in network.influence(spark.createDataFrame(people, PROFILE)).collect()}
    assert found == pytest.approx({p[0]: 1 / len(people) for p in people}, rel=1e-6)
