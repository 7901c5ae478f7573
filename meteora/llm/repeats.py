"""Removing passages that repeat anywhere in a corpus, found by recompression.

Recompression writes a text in ever longer symbols.  First a run of equal words becomes
one symbol; then, round by round, half of all symbols open a pair and half close one,
and each opening symbol joins a closing one that follows it.  A symbol's name is a hash
of its parts, so the whole corpus uses the same names.  Equal passages get equal symbols
but at their ends, where the text around them has a say; how far that reaches is kept
for each symbol.

A window of words can only repeat if the symbols that it fixes repeat.  So Spark counts one
such symbol for each window, then compares the windows whose symbol is shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteora.llm.parts import batches_of
from meteora.session import drop_scratch, store

#: Rounds of pairing; symbols then have about five words.
ROUNDS = 6
#: Bytes of text that a task works on at a time.
BATCH = 500_000
#: Words whose hash a task remembers.
WORDS_HELD = 200_000
#: Windows that are looked at together, so that they stay in the processor's cache.
CHUNK = 1 << 14
#: Symbols of fewer words are chosen for a window only if there is no longer one.
LONG = 4


class Symbols(NamedTuple):
    """Symbols in text order: hashed name, first word, words, and the span of words that fixes them."""

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + np.atleast_1d(np.asarray(b, np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x165667B19E3779F9)
    return mixed ^ mixed >> np.uint64(29)


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols of hashed words; zeros stand between texts and stay apart."""
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
    sizes = np.diff(starts, append=len(words))
    names = words[starts]
    runs = (sizes > 1) & (names != 0)
    names[runs] = _mix(names[runs], sizes[runs].astype(np.uint64))
    left, right = starts - 1, starts + sizes + 1
    for number in range(rounds):
        opens = _mix(names, number + 1) >> np.uint64(63) == 0
        text = names != 0
        paired = np.append(opens[:-1] & ~opens[1:] & text[:-1] & text[1:], False)
        second = np.append(False, paired[:-1])
        # An opening symbol depends on what follows it, a closing one that stays alone on what comes before.
        right = np.where(opens, np.append(right[1:], len(words) + 1), right)
        left = np.where(~opens & ~second, np.append(-1, left[:-1]), left)
        at = np.flatnonzero(paired)
        names, sizes = names.copy(), sizes.copy()
        names[at] = _mix(names[at], names[at + 1])
        sizes[at] += sizes[at + 1]
        names, starts, sizes, left, right = (c[~second] for c in (names, starts, sizes, left, right))
    return Symbols(names, starts, sizes, left, right)


def fixed_symbols(symbols: Symbols, windows: np.ndarray, width: int) -> np.ndarray:
    """For each window, given by its first word, the index of one symbol that its words fix, or -1.

    Windows of equal words get equal symbols at equal places.
    """
    chosen = np.full(len(windows), -1)
    rank = (symbols.names >> np.uint64(1)) | (symbols.sizes < LONG).astype(np.uint64) << np.uint64(63)
    rank = np.append(rank, np.uint64(2**64 - 1))
    for start in range(0, len(windows), CHUNK):
        part = windows[start : start + CHUNK]
        first = np.searchsorted(symbols.left, part, "left")
        end = np.searchsorted(symbols.right, part + width, "right")
        best, least = np.full(len(part), -1), np.full(len(part), 2**64 - 1, dtype=np.uint64)
        for step in range(max(int((end - first).max(initial=0)), 0)):
            at = np.where(first + step < end, first + step, len(rank) - 1)
            better = rank[at] < least
            best[better], least[better] = at[better], rank[at[better]]
        chosen[start : start + CHUNK] = best
    return chosen


def _hashes(words: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each window's first one on."""
    found = np.empty(len(windows), dtype=np.uint64)
    for start in range(0, len(windows), CHUNK):
        part = windows[start : start + CHUNK]
        total = np.zeros(len(part), dtype=np.uint64)
        for step in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[part + step]
        found[start : start + CHUNK] = _mix(total, width)
    return found


class WordHashes(dict):
    """Hashes of words, each worked out when it is first asked for; never zero."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word) or 1
        return found


class _Texts:
    """Hashed words of some texts, one after the other with a zero behind each, and their windows."""

    def __init__(self, texts: list[str | None], known: WordHashes, width: int) -> None:
        split = [(text or "").encode().split() for text in texts]
        if len(known) > WORDS_HELD:
            known.clear()
        self.counts = np.array([len(words) for words in split], dtype=np.int64)
        self.starts = np.cumsum(self.counts + 1) - self.counts - 1
        self.words = np.zeros(int(self.counts.sum()) + len(split), dtype=np.uint64)
        for words, start in zip(split, self.starts):
            self.words[start : start + len(words)] = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        windows = np.maximum(self.counts - width + 1, 0)
        self.owner = np.repeat(np.arange(len(split)), windows)
        self.windows = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + self.starts[self.owner]


def _symbol_places(docs: DataFrame, width: int) -> DataFrame:
    """``name``, ``row`` and ``place`` (first word) of the symbols chosen for the windows of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for rows, values in batches_of(batches, BATCH):
            texts = _Texts(values, known, width)
            symbols = recompress(texts.words)
            chosen = fixed_symbols(symbols, texts.windows, width)
            new = np.flatnonzero((chosen >= 0) & (np.diff(chosen, prepend=-2) != 0))
            at, first = np.unique(chosen[new], return_index=True)
            owner = texts.owner[new[first]]
            columns = [symbols.names[at].view(np.int64), rows.to_numpy()[owner], symbols.starts[at] - texts.starts[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["name", "row", "place"])

    return docs.mapInArrow(run, "name bigint, row bigint, place bigint")


def _single(rows: DataFrame, key: str) -> DataFrame:
    """For each ``row``, the ``places`` of the keys that occur once; the count keeps one place of each key, never all."""
    once = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min("place").alias("place")).filter("n = 1")
    return once.groupBy("row").agg(F.collect_list("place").alias("places"))


def _open_windows(docs: DataFrame, width: int) -> DataFrame:
    """Windows whose symbol is shared, or that fix none: ``row``, their first words and their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            done = 0
            for rows, values in batches_of(iter([batch]), BATCH):
                single = batch.column(2)[done : done + len(rows)]
                done += len(rows)
                texts = _Texts(values, known, width)
                symbols = recompress(texts.words)
                chosen = fixed_symbols(symbols, texts.windows, width)
                counts = np.array([len(s) if s.is_valid else 0 for s in single], dtype=np.int64)
                places = single.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(texts.starts, counts)
                unique = np.zeros(len(texts.words) + 1, dtype=bool)
                unique[places] = True
                left = np.flatnonzero((chosen < 0) | ~unique[symbols.starts[chosen]]) if len(chosen) else chosen
                windows, owner = texts.windows[left], texts.owner[left]
                hashes = _hashes(texts.words, windows, width)
                ends = np.searchsorted(owner, np.arange(len(rows) + 1))
                within = (windows - texts.starts[owner]).astype(np.int64)
                held = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.take(pa.array(held)),
                        pa.array([within[ends[i] : ends[i + 1]].tobytes() for i in held], pa.binary()),
                        pa.array([hashes[ends[i] : ends[i + 1]].tobytes() for i in held], pa.binary()),
                    ],
                    ["row", "windows", "hashes"],
                )

    return docs.mapInArrow(run, "row bigint, windows binary, hashes binary")


def _spread(found: DataFrame) -> DataFrame:
    """One row for each open window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, windows, hashes in zip(*batch.columns):
                places = np.frombuffer(windows.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(hashes.as_buffer(), np.int64)), pa.array(np.full(len(places), row.as_py())), pa.array(places)],
                    ["hash", "row", "place"],
                )

    return found.mapInArrow(run, "hash bigint, row bigint, place bigint")


def _spans(found: DataFrame, width: int) -> DataFrame:
    """``row`` and the spans of words that its repeated windows cover, as (first, end) pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for row, windows, single in zip(*batch.columns):
                places = np.frombuffer(windows.as_buffer(), np.int64)
                if single.is_valid:
                    places = places[~np.isin(places, single.values.to_numpy())]
                if len(places):
                    first = np.flatnonzero(np.diff(places, prepend=-width - 1) > width)
                    ends = places[np.append(first[1:], len(places)) - 1] + width
                    rows.append(row.as_py())
                    spans.append(np.column_stack([places[first], ends]).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, pa.list_(pa.int64()))], ["row", "spans"])

    return found.mapInArrow(run, "row bigint, spans array<bigint>")


def remove_repeats(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every word out that lies in ``width`` consecutive words which start anywhere else, too.

    Words end at ASCII white space.  Windows are judged on the whole texts as given, so
    all copies of a passage go, in the same text or in others, and repeated rows take
    each other out.  Returns a row for each document: ``id_col``, ``n_words``,
    ``n_removed`` and ``kept``, the other words with one space between them.  A null
    text has no words.  Windows count as equal if their 64-bit hashes are.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    numbered, path = store(numbered, "numbered", "zstd")
    texts = numbered.select("row", "text")
    # What is joined to the texts grows with the corpus, so it is never broadcast.
    lonely, lonely_path = store(_single(_symbol_places(texts, width), "name"), "single-symbols")
    open_windows = _open_windows(texts.join(lonely.hint("merge"), "row", "left").select("row", "text", "places"), width)
    open_windows, windows_path = store(open_windows, "open-windows", "zstd")
    drop_scratch(spark, lonely_path)
    single = _single(_spread(open_windows), "hash")
    spans, _ = store(_spans(open_windows.drop("hashes").join(single, "row", "left"), width), "repeated-spans")
    drop_scratch(spark, windows_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode().split()
                left = words
                if gone:
                    edges = [0, *gone, len(words)]
                    left = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_removed", "kept"])

    joined = numbered.join(spans.hint("merge"), "row", "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string")
