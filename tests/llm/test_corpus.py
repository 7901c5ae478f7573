"""Corpus operators on small made-up rows, against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meteora.llm import bpe, contamination, huffman, language, ordinal, quotes, simhash, tokenfile, toxicity, voronoi, warc
from meteora.llm.components import connected_components

WORDS = "river stone cloud lamp green walk paper seven north glass honey table quick amber frost".split()


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_documents(spark, rows):
    """Rows (id, text) with columns whose names the operators also use inside."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"id": F.lit("x"), "fingerprint": F.lit(None).cast("string"), "score": F.lit(1), "ids": F.lit(2)}
    )


ODD = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, "  two  spaces \n \n here "), (4, "é 日本語 \U0001f600 it's"), (5, prose(5, 9000))]


def test_components_match_brute_force(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 450)]
    parent = list(range(500))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    found = dict(connected_components(spark.createDataFrame([*links, (None, 1)], "a int, b int")).collect())
    assert found == {x: top(x) for link in links for x in link if top(x) != x}


def test_near_duplicates(spark):
    base = prose(1, 400)
    rows = ODD + [(10, base), (11, base), (12, base.replace("river", "RIVER") + " end"), (13, prose(2, 400))]
    found = simhash.near_duplicates(odd_documents(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = [(r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in found]
    reach = {i: {i} for i, _, _ in prints if i is not None}
    for _ in prints:
        for a, x, _ in prints:
            for b, y, _ in prints:
                if a and b and (x ^ y).bit_count() <= 2:
                    reach[a] |= reach[b]
    assert all(c == min(reach[i]) for i, _, c in prints if i is not None)
    assert {i: c for i, _, c in prints}[11] == 10 and {i: c for i, _, c in prints}[2] == 1
    assert simhash.near_duplicates(odd_documents(spark, [])).count() == 0


def test_linked_fingerprints_find_every_pair_within_two_bits(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in list(values)[:40]} | {0, 1, 3, 7, (1 << 64) - 1}
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint bigint, node int")).collect()
    own = dict((i, v & ((1 << 64) - 1)) for v, i in rows)
    assert all((own[a] ^ own[b]).bit_count() <= 2 for a, b in links)
    linked = dict(connected_components(spark.createDataFrame(links, "a int, b int")).collect())
    for i, x in own.items():
        for j, y in own.items():
            if i < j and (x ^ y).bit_count() <= 2:
                assert linked.get(i, i) == linked.get(j, j)


def test_byte_bpe_equals_the_tokenizer_and_decodes_to_the_text(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    expected = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + [(6, "-" * 777 + "ab" * 150), (7, "a\n \nb "), (8, "x\x1cy \x85 z")]
    docs = odd_documents(spark, rows)
    encoded = bpe.encode_texts(docs, path)
    found = sorted((str(i), np.frombuffer(ids, "<u4").tolist()) for i, ids in encoded.collect())
    assert found == sorted((str(i), expected.encode_ordinary(t or "")) for i, t in rows)
    assert sorted((str(i), bytes(d)) for i, d in bpe.decode_ids(encoded, path).collect()) == sorted(
        (str(i), (t or "").encode()) for i, t in rows
    )


def test_code_lengths_are_optimal_and_limited():
    assert huffman.code_lengths(np.array([5, 0, 9])).tolist() == [1, 0, 1]
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert huffman.code_lengths(counts).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    limited = huffman.code_lengths(counts, max_bits=4)
    assert limited.max() == 4 and sum(2.0 ** -limited.astype(float)) == 1


def test_token_files_give_back_all_ids_in_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        index = tokenfile.write_token_files(odd_documents(spark, ODD), f.read(), end_id=2)
    found = sorted(tokenfile.read_token_files(index).collect(), key=lambda r: r["start"])
    assert [r["id"] for r in found] == sorted((i for i, _ in ODD), key=lambda i: -1 if i is None else i)
    texts, start = dict(ODD), 0
    for row in found:
        ids = tokenizer.encode(texts[row["id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_words_encoded_together_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(8)
    pieces = ["a", "Ġ", "it's", "12", "\n", "\t", "\x1c", "\x85", "\u200b", "\u3000", "é", "日本", "!?", "<|endoftext|>", " ", " ", " "]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(3000)]
    with open(path, encoding="utf-8") as f:
        found = tokenfile._encoder(f.read()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_archive_stores_equal_pages_once_and_finds_them_by_url(spark):
    same = "<html>" + prose(7, 300)
    rows = [(1, "http://www.a.org/x?q=1#top", same), (2, "https://b.a.org/", same), (3, None, None), (4, "http://a.org/x?q=1", "é"),
            (5, "http://b.a.org/y", same), (None, "http://c.net/", "short"), (6, "http://c.net/\nz", "short")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("key", F.lit(0))
    index = warc.write_index(warc.write_archive(pages))
    found = {r["id"]: r for r in warc.read_records(warc.find_captures(pages, index)).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 5, 2: 5, 3: None, 4: None, 5: None, 6: None, None: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i]["payload"] == (None if i in (1, 2) else data)
    one = warc.find_captures(spark.createDataFrame([("https://a.org/x?q=1",)], "url string"), index)
    assert sorted(r["id"] for r in one.collect()) == [1, 4]
    assert warc.write_index(warc.write_archive(pages.limit(0))) == []


def test_exact_search_with_ties_copies_and_bad_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=4).round(1).tolist()) for i in range(120)] + [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(120, 180)]
    bad = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan"), 0.0, 0.0, 0.0]), (203, [1.0])]
    table = spark.createDataFrame(vectors + bad, "vec_id bigint, embedding array<double>").withColumn("cell", F.lit("x"))
    found = voronoi.top_inner_products(table, "id % 10 = 0", k=3).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    expected = set()
    for q in range(0, 180, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert voronoi.top_inner_products(table.limit(0), "id % 10 = 0", k=3).count() == 0


def test_exact_search_counts_repeated_rows_once(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(20)]
    rows = vectors + [vectors[19]] * 10 + [(18, [30.0, 1.0]), (18, [29.0, 1.0])]
    found = voronoi.top_inner_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "id = 1", k=3)
    unit = 256 * 256
    assert sorted(map(tuple, found.collect())) == [(1, 1, 18, 31 * unit), (1, 2, 19, 20 * unit), (1, 3, 17, 18 * unit)]


def test_contained_items(spark):
    item, short = prose(20, 40), "just three words"
    cut = " ".join(item.split()[:36])
    docs = [*ODD, (30, f"{prose(21, 3000)} {item.upper()} {prose(22, 500)}"), (31, f"{prose(23, 50)}, {cut}"), (32, prose(24, 60)),
            (33, "Just three, words!"), (34, " ".join(item.split()[:30]))]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, " ,. "), (None, item)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in contamination.contained_items(odd_documents(spark, docs), items).collect()}
    assert found == {(30, 1): 1.0, (31, 1): round(32 / 36, 3), (33, 2): 1.0}
    assert contamination.contained_items(odd_documents(spark, docs), items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "地球围绕太阳转动需要多少天"
    docs = [(1, "So: what is two plus two?"), (2, "What is two, plus or minus"), (3, f"他问，{chinese}？没有人知道。"), (4, "地球很大，太阳更大。"),
            (5, "What is two"), (6, "两加二"), (7, "二加两 and 加二"), (8, "what")]
    items = spark.createDataFrame([(1, "What is two plus"), (2, chinese), (3, "加二"), (4, "two two two two two two")], "item_id int, text string")
    found = contamination.contained_items(odd_documents(spark, docs), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 2), (6, 3), (7, 3)}


def test_contained_items_match_brute_force(spark):
    draw = random.Random(12)
    few = ["a", "B", "c1", "水", "火"]
    text = lambda most: " ".join(draw.choices(few, k=draw.randrange(1, most)))
    items, docs = [(i, text(14)) for i in range(40)], [(i, text(60)) for i in range(120)]
    docs += [(200 + i, item.rpartition(" ")[0]) for i, item in items]

    def shingles(words: list[str], width: int) -> set[tuple]:
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    expected = {}
    for i, item in items:
        words = item.lower().split()
        own = shingles(words, min(5, len(words)))
        for d, doc in docs:
            share = len(own & shingles(doc.lower().split(), min(5, len(words)))) / len(own)
            if share >= 0.8:
                expected[d, i] = share
    found = contamination.contained_items(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found.collect()} == expected
    assert {1.0} < set(expected.values())


def test_quotation_links(spark):
    # Made-up mail.
    rows = [
        (1, "m", 1, "Shall we meet on Friday?\nBring the maps."),
        (2, "m", 2, "Yes.\n\nOn Monday A wrote:\n> Shall we meet  on friday?"),
        (3, "m", 3, "Fine\n> Yes.\n> > Shall we meet on Friday?"),
        (4, "m", 4, "> Bring the maps.\nWhich ones?"),
        (5, "other", 5, "> Bring the maps.\nSame words, another mailbox"),
        (6, None, None, None),
        (None, "m", 7, "no id"),
    ]
    messages = spark.createDataFrame(rows, "message_id int, mailbox string, sent int, text string").withColumn("level", F.lit(0))
    found = {r["message_id"]: tuple(r)[1:] for r in quotes.link_quotations(messages).collect()}
    assert found == {
        1: (1, None, 0, "Shall we meet on Friday?\nBring the maps."),
        2: (1, 1, 1, "Yes."),
        3: (1, 2, 2, "Fine"),
        4: (1, 1, 1, "Which ones?"),
        5: (5, None, 0, "Same words, another mailbox"),
        6: (6, None, 0, None),
    }


def test_languages(spark):
    texts = {"en": "the river and the green stone were there", "de": "der grüne fluss und die steine waren hier"}
    rows = [(i, texts[tag], tag if i % 3 else None, f"{tag}.site.org") for i in range(40) for tag in texts]
    rows += [(100, None, None, "de.site.org"), (101, "", None, None), (102, "\x01\x02ȀȁȂ☃☄★☆♔" * 30, None, None)]
    table = spark.createDataFrame(rows, "id int, text string, declared string, host string")
    found = language.identify_languages(table).collect()
    assert len(found) == len(rows)
    named = {r["id"]: r["language"] for r in found}
    assert named[100] == "de" and named[102] == language.UNKNOWN and named[101] in texts
    assert sum(r["language"] == "en" for r in found if r["id"] < 100) == 40
    assert language.identify_languages(table.limit(0)).count() == 0


def test_page_parts(spark):
    # Made-up pages.
    rows = [("http://me@WWW.A.org:80/x", '<HTML class=a lang="de-CH"><style>p {}</style><p>Guten&nbsp;Tag</p><!-- no -->'), ("nothing", "<p>x"), (None, None)]
    pages = spark.createDataFrame(rows, "url string, html string")
    html = F.col("html")
    found = pages.select(language.url_host(F.col("url")), language.declared_language(html), F.trim(language.visible_text(html)))
    assert [tuple(r) for r in found.collect()] == [("www.a.org", "de", "Guten Tag"), (None, None, "x"), (None, None, None)]


def test_rare_languages_are_learned_or_taken_from_the_declaration(spark):
    english, greek = "the river and the green stone were there ", "το ποτάμι και η πράσινη πέτρα ήταν εκεί "
    rows = [(i, english * 3, "en", "site.org") for i in range(1200)]
    rows += [(2000, greek * 20, "el", "a.org"), (2001, greek * 5, None, "b.org"), (2002, "o rio e a pedra verde", "pt", "c.org")]
    table = spark.createDataFrame(rows, "id int, text string, declared string, host string")
    found = {r["id"]: r for r in language.identify_languages(table).collect()}
    assert [found[i]["language"] for i in (0, 2000, 2001, 2002)] == ["en", "el", "el", "pt"]
    assert 0.9 < found[2002]["probability"] <= 1
    undeclared = language.identify_languages(table.withColumn("declared", F.lit(None).cast("string")))
    assert {(r["language"], r["probability"]) for r in undeclared.collect()} == {(None, None)}


@pytest.mark.parametrize("from_files", [False, True])
def test_pipeline_filters_judge_rows_without_ids_and_with_repeated_ones(spark, sf001, tmp_path, from_files):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    same = prose(40, 300)
    rows = [(1, same), (1, same), (None, same), (2, prose(41, 300)), (2, item), (None, item), (None, prose(42, 300))]
    docs = spark.createDataFrame([(*r, "en", "a.org") for r in rows], "doc_id bigint, text string, lang string, source string")
    if from_files:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    texts = lambda found: sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert once.columns == docs.columns
    assert texts(once) == sorted([(1, same), (2, rows[3][1]), (2, item), (0, rows[6][1])])
    clean = corpus_pipeline.drop_contaminated(spark, docs, sf001)
    assert texts(clean) == sorted((i or 0, t) for i, t in rows if t != item)
    # Made-up noise without an id.
    noisy = docs.union(spark.createDataFrame([(None, "\x01\x02ȀȁȂ☃☄★☆♔" * 30, None, None)], docs.schema))
    assert texts(corpus_pipeline.drop_unknown_languages(spark, noisy, sf001)) == texts(docs)
    greek = spark.createDataFrame([(9, "το ποτάμι και η πράσινη πέτρα ήταν εκεί " * 9, None, None)], docs.schema)
    assert texts(corpus_pipeline.drop_unknown_languages(spark, docs.union(greek), sf001)) == texts(docs.union(greek))


@pytest.fixture(scope="module")
def labelled(spark):
    """Labelled documents of the test tables as (text, quality, toxic), every third one held out."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").orderBy("doc_id")
    rows = [(t or "", q, x) for t, q, x in rows.select("text", "quality", "toxic").collect()]
    return [r for i, r in enumerate(rows) if i % 3], rows[::3]


def test_toxicity_on_held_out_texts(labelled, spark):
    known, held_out = labelled
    model = toxicity.fit([t for t, _, _ in known], [x for _, _, x in known])
    docs = odd_documents(spark, [(i, t) for i, (t, _, _) in enumerate(held_out)] + [(-1, None), (None, "")])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    called = [i for i in range(len(held_out)) if scores[i] >= 0.7]
    right = sum(held_out[i][2] for i in called)
    assert right / len(called) > 0.85 and right / sum(x for _, _, x in held_out) > 0.7
    assert scores[-1] == scores[None] < 0.5
    # An insult with signs or a letter put in stays closer to the plain one than usual words are.
    plain, signs, letter, usual = model.margins(["idiot", "i.d.i.o.t", "idxiot", "thing"])
    assert plain == signs > letter > usual


def test_grades_on_held_out_texts(labelled, spark):
    known, held_out = labelled
    grade = lambda rows: np.array([0 if not q else 2 - x for _, q, x in rows])
    model = ordinal.fit([t.encode() for t, _, _ in known], grade(known))
    assert (np.diff(model.thresholds) > 0).all()
    docs = odd_documents(spark, [(i, t) for i, (t, _, _) in enumerate(held_out)] + [(-1, None)])
    found = {r["doc_id"]: r for r in ordinal.grade(docs, model, 1.0).collect()}
    expected = np.array([found[i]["expected_grade"] for i in range(len(held_out))])
    means = [expected[grade(held_out) == g].mean() for g in range(3)]
    assert means[0] + 0.5 < means[1] < means[2]
    assert all(r["tails"][0] >= r["tails"][1] for r in found.values())
