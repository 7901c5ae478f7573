"""Phrases whose words keep each other's company, mined as relations of occurrences.

A relation holds every place where a frequent phrase of one length begins, sorted by
piece and place: one column of 64-bit phrase numbers for each document, zero where no
such phrase begins and between two pieces.  Two neighbouring places of the relation
for k words join to a phrase of k + 1 words.  Spark counts these phrases, and only the
places of frequent ones go into the next relation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteora.llm.parts import BATCH_BYTES, batches_of
from meteora.session import drop_scratch, store

#: Stands for a missing language.
NO_LANGUAGE = "und"
#: Bits of the filter that tells tasks which phrases are frequent; its size is the same for every corpus.
FILTER_BITS = 26
#: Places of phrases that are counted together in a task.
PHRASES_AT_ONCE = 2_000_000
#: One in so many places of a phrase also tells which two shorter phrases it is made of.
SHOWN = 16
#: Places that are joined at a time, so that they stay in the processor's cache.
CHUNK = 1 << 14
#: Different words that a task remembers.
WORDS_HELD = 200_000
#: Parts of a language's phrases that are ranked apart before the best of all are.
RANKED_APART = 64

#: Pieces end at these; the byte 255 that replaces them is in no UTF-8 text.
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\xff" * 10 + b" ")


def words_and_ends(text: str) -> list[bytes]:
    """The words of a text with A-Z in small letters, and ``\\xff`` between its pieces."""
    return text.encode().lower().translate(_MARKS).replace(b"\xff", b" \xff ").split(b" ")


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every word."""

    def rows_of(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(b"", None)
            found.pop(b"\xff", None)
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), words, pa.array(found.values(), pa.int64())], ["lang", "phrase", "n"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for langs, texts in batches_of(batches, BATCH_BYTES):
            for lang, text in zip(langs.to_pylist(), texts):
                counts.setdefault(lang, Counter()).update(words_and_ends(text or ""))
            if sum(map(len, counts.values())) > WORDS_HELD:
                yield from rows_of(counts)
                counts = {}
        yield from rows_of(counts)

    rows = docs.mapInArrow(run, "lang string, phrase string, n bigint")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class Frequent:
    """Fixed-size filter of phrase numbers.  It lets every frequent phrase pass, and a few others."""

    def __init__(self, phrases: DataFrame) -> None:
        bits = phrases.select(F.shiftrightunsigned("id", 64 - FILTER_BITS).alias("bit"))
        rows = bits.groupBy(F.expr("bit div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def keep(self, numbers: np.ndarray) -> np.ndarray:
        """The numbers with zero in place of those that can't be frequent."""
        kept = np.empty_like(numbers)
        for start in range(0, len(numbers), CHUNK):
            part = numbers[start : start + CHUNK]
            bit = part >> np.uint64(64 - FILTER_BITS)
            kept[start : start + CHUNK] = part * (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
        return kept


def _places_of_words(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """The relation of frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = {}
        for langs, texts in batches_of(batches, BATCH_BYTES):
            rows = []
            for lang, text in zip(langs.to_pylist(), texts):
                numbers = known.setdefault(lang, {b"\xff": 0})
                words = [w for w in words_and_ends(text or "") if w]
                if new := set(words).difference(numbers):
                    seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)
                    numbers.update((w, xxhash.xxh64_intdigest(w, seed=seed)) for w in new)
                places = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
                rows.append(np.append(frequent.keep(places), np.uint64(0)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["places"])
            if sum(map(len, known.values())) > WORDS_HELD:
                known = {}

    return docs.mapInArrow(run, "places binary")


def _numbers(column: pa.Array) -> np.ndarray:
    """All values of a binary column as one array of phrase numbers."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset :][: len(column) + 1]
    return np.frombuffer(data, np.uint64, (ends[-1] - ends[0]) // 8, ends[0]) if len(column) else np.zeros(0, np.uint64)


def _joined(places: np.ndarray) -> np.ndarray:
    """Numbers of the phrases one word longer: each place joined with the next one of its piece."""
    found = np.zeros_like(places)
    for start in range(0, len(places) - 1, CHUNK):
        left, right = places[start : start + CHUNK], places[start + 1 : start + CHUNK + 1]
        left = left[: len(right)]
        mixed = (right >> np.uint64(31)) + (right << np.uint64(33))
        mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
        mixed += left * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x165667B19E3779F9)
        mixed ^= mixed >> np.uint64(29)
        mixed *= (left != 0) & (right != 0)
        found[start : start + len(right)] = mixed
    return found


def _count_joined(relation: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every phrase one word longer, with the phrases without its last and its first word.

    These two, ``left`` and ``right``, come from places drawn at random, so their number grows
    with the text and not with the tasks.  They are null for a phrase that no draw hit.
    """
    names = ["id", "n", "left", "right"]

    def count(blocks: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)
        blocks.clear()
        ids.sort()
        first = np.flatnonzero(np.diff(ids, prepend=np.uint64(0)))
        columns = [pa.array(ids[first].view(np.int64)), pa.array(np.diff(first, append=len(ids)), pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(first), pa.int64())] * 2], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[np.ndarray] = []
        draw = np.random.default_rng(0)
        for batch in batches:
            places = _numbers(batch.column(0))
            ids = _joined(places)
            at = np.flatnonzero(ids)
            blocks.append(ids[at])
            if len(at):
                at = np.unique(draw.choice(at, -(-len(at) // SHOWN)))
                shown = [pa.array(c.view(np.int64)) for c in (ids[at], places[at], places[at + 1])]
                yield pa.RecordBatch.from_arrays([shown[0], pa.array(np.zeros(len(at), np.int64)), *shown[1:]], names)
            if sum(map(len, blocks)) > PHRASES_AT_ONCE:
                yield count(blocks)
        yield count(blocks)

    rows = relation.mapInArrow(run, "id bigint, n bigint, left bigint, right bigint")
    return rows.groupBy("id").agg(F.sum("n").alias("n"), F.max("left").alias("left"), F.max("right").alias("right"))


def _parts(relation: DataFrame, frequent: Frequent) -> DataFrame:
    """``id``, ``left`` and ``right`` of the frequent phrases one word longer: the phrases without its last and its first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            places = _numbers(batch.column(0))
            ids = frequent.keep(_joined(places))
            at = np.flatnonzero(ids)
            at = at[~np.isin(ids[at], known)]
            new, first = np.unique(ids[at], return_index=True)
            known = np.append(known, new) if len(known) < WORDS_HELD else new
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.view(np.int64)) for c in (new, places[at], places[at + 1])], ["id", "left", "right"]
            )

    return relation.mapInArrow(run, "id bigint, left bigint, right bigint").distinct()


def _extend(relation: DataFrame, frequent: Frequent) -> DataFrame:
    """The relation of the frequent phrases that are one word longer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            places = frequent.keep(_joined(_numbers(column)))
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
            offsets = pa.py_buffer((ends - ends[0]).astype(np.int32)) if len(column) else column.buffers()[1]
            yield pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.binary(), len(column), [None, offsets, pa.py_buffer(places)])], ["places"]
            )

    return relation.mapInArrow(run, "places binary")


def frequent_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times in their language, and each language's number of words.

    Occurrences may overlap, and none reaches across a mark or a line end.  Null texts
    hold no words; a null language is its own, ``und``.  Returns (``lang``, ``phrase``,
    ``words``, ``n``) and (``lang``, ``total``).  Two words or phrases count as one
    only if 64-bit hashes of theirs are equal.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts, counts_path = store(_count_words(docs), "word-counts")
    totals, _ = store(counts.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    level = counts.filter(F.col("n") >= least).withColumn("id", F.xxhash64("lang", "phrase"))
    level, _ = store(level, "phrases")
    drop_scratch(spark, counts_path)
    frequent = Frequent(level)
    relation, path = store(_places_of_words(docs, frequent), "places", "zstd")
    found = level.withColumn("words", F.lit(1))
    for words in range(2, longest + 1):
        # Phrases that only passed the filter have no row in the last level, so these joins drop what holds them.
        left = level.select(F.col("id").alias("left"), "lang", F.substring_index("phrase", " ", 1).alias("_first"))
        right = level.select(F.col("id").alias("right"), F.col("phrase").alias("_rest"))
        counts, _ = store(_count_joined(relation).filter(F.col("n") >= least), "phrase-counts")
        frequent = Frequent(counts)
        longer, missed = counts.filter("left is not null"), counts.filter("left is null").select("id", "n")
        if not missed.isEmpty():
            longer = longer.unionByName(missed.join(_parts(relation, Frequent(missed)), "id"))
        longer = longer.join(left, "left").join(right, "right")
        level, _ = store(longer.select("lang", F.concat_ws(" ", "_first", "_rest").alias("phrase"), "n", "id"), "phrases")
        found = found.unionByName(level.withColumn("words", F.lit(words)))
        if words < longest:
            shorter = path
            relation, path = store(_extend(relation, frequent), "places", "zstd")
            drop_scratch(spark, shorter)
    drop_scratch(spark, path)
    return found.select("lang", "phrase", "words", "n"), totals


def cohesion(a: Column, n: Column, l: Column, r: Column) -> Column:
    """floor(1000 a n / (l r)), exact for products of up to 38 digits."""
    a, n, l, r = (c.cast("decimal(18, 0)") for c in (a, n, l, r))
    return F.call_function("div", a * n * F.lit(1000).cast("decimal(4, 0)"), l * r)


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, best: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of each language whose words occur together more often than apart.

    A phrase of a occurrences, cut into parts of l and r, scores floor(1000 a n / (l r)),
    where n counts the language's words; its lowest cut counts, the earliest of equal
    ones.  A phrase that only ever occurs inside a longer one is left out.  Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to
    more occurrences, then to the phrase that sorts first.  A language without
    frequent phrases has no rows.
    """
    phrases, totals = frequent_phrases(docs, longest, least, text_col, lang_col)
    longer = phrases.filter("words > 1")
    inside = longer.filter("words > 2").select(
        "lang", "n", F.expr("explode(flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), "
                            "i -> array_join(slice(split(phrase, ' '), i, k), ' ')))))").alias("phrase")
    )
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("_around"))
    alone = longer.join(inside, ["lang", "phrase"], "left").filter("_around is null or _around < n").drop("_around")

    cuts = alone.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({
        "_left": F.expr("substring_index(phrase, ' ', cut)"), "_right": F.expr("substring_index(phrase, ' ', cut - words)"),
    })
    part = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.withColumnRenamed("n", "a").join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"])
    cuts = cuts.join(totals.withColumnRenamed("total", "n"), "lang")
    cuts = cuts.withColumn("score", cohesion(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("_cut"))
    scored = lowest.select("lang", "phrase", "_cut.*").drop("cut")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    few = scored.withColumn("rank", F.row_number().over(apart)).filter(F.col("rank") <= best)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
