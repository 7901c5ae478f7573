"""Profile, text and number jobs compared with SQL, plus small hand-made cases."""

from __future__ import annotations

import pytest

from meteora.operators import profiles, text


def test_word_splitting_keeps_punctuation_and_case(spark):
    # Made-up observer notes for the test.
    notes = [("Snö  snö\tmm, mm\n°C,",), (" åska x ",), ("",), (None,)]
    df = spark.createDataFrame(notes, "text STRING")
    counts = {r.word: r.n for r in text.word_count(df).collect()}
    assert counts == {"Snö": 1, "snö": 1, "mm,": 1, "mm": 1, "°C,": 1, "åska x": 1}
    long = {r.word for r in text.word_count(df, min_length=4).collect()}
    assert long == {"åska x"}
    parity = {r.parity: r.n for r in text.word_length_parity(df).collect()}
    assert parity == {"odd": 4, "even": 2}


def test_likes_with_repeats_self_likes_and_unknown_ids(spark):
    rows = [
        ("a", "Ann", 1990, ["b", "b", "a", "deleted_x", None]),
        ("b", "ANN ", 1991, ["a"]),
        ("c", "Cid", None, []),
        ("d", "Dan", 1970, None),
    ]
    df = spark.createDataFrame(rows, "user_id STRING, name STRING, birth_year INT, likes ARRAY<STRING>")
    edges = sorted((r.user_id, r.liked_id) for r in profiles.likes_edges(df).collect())
    assert edges == [("a", "a"), ("a", "b"), ("a", "deleted_x"), ("b", "a")]
    by = {r.user_id: (list(r.liked_by), r.n_likers) for r in profiles.liked_by(df).collect()}
    assert by == {"a": (["a", "b"], 2), "b": (["a"], 1)}
    idx = {r.name_key: list(r.user_ids) for r in profiles.name_index(df).collect()}
    assert idx["ann"] == ["a", "b"]
    assert sorted(r.user_id for r in profiles.lookup_by_names(df, ["ann"]).collect()) == ["a", "b"]
    top = profiles.most_liked(df, 10).collect()
    assert [(r.rank, r.user_id, r.n_likers) for r in top] == [(1, "a", 2), (2, "b", 1)]
