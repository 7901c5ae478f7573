"""Encoding texts part by part, so that each distinct part is tokenized once in a worker."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts whose ids a worker remembers from one batch to the next.
REMEMBERED = 250_000
#: Bytes of text that a task works on at a time; words and lists take many times as much.
BATCH_BYTES = 4_000_000
#: A space before white space or the end, where a text can't be cut at every space.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class PartEncoder:
    """Joins the ids of a text's parts, which ``encode_many`` finds for each distinct part.

    Byte-level BPE never merges across a space that a word follows: the space
    belongs to the word.  So a text is cut before those spaces.  Texts with other
    spaces (before white space or at the end) are encoded whole.  ``encode_words``
    gets the new parts, each with its space in front; without it they are texts
    like others.
    """

    def __init__(
        self, encode_many: Callable[[list[str]], list[bytes]], encode_words: Callable[[list[str]], list[bytes]] | None = None
    ) -> None:
        self.encode_many = encode_many
        self.encode_words = encode_words or encode_many
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:  # what came first is what comes often
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        heads, tails = [], []
        for text in texts:
            head, *tail = [text] if LOOSE_SPACE.search(text) else text.split(" ")
            heads.append(head)
            tails.append(tail)
        found = [list(map(self.known.get, tail)) for tail in tails]
        gaps = [k for k, ids in enumerate(found) if None in ids]
        new = list({part for k in gaps for part, ids in zip(tails[k], found[k]) if ids is None})
        self.known.update(zip(new, self.encode_words([" " + part for part in new]), strict=True))
        for k in gaps:
            found[k] = list(map(self.known.__getitem__, tails[k]))
        return [head + b"".join(ids) for head, ids in zip(self.encode_many(heads), found)]


def batches_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list]]:
    """The first column and the values of the second, up to about ``size`` bytes at a time.

    A value longer than that comes alone.
    """
    for batch in batches:
        values = batch.column(1)
        ends = np.cumsum([len(v.as_buffer()) if v.is_valid else 0 for v in values])
        start = 0
        while start < len(values):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.column(0)[start:stop], values[start:stop].to_pylist()
            start = stop


def training_sample(rows: DataFrame, size: int, id_col: str) -> pa.Table:
    """About ``size`` rows, and never more, chosen by a hash of their id and handed to the driver."""
    total = rows.select(id_col).count()
    share = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(1_000_000 * size / max(total, 1))
    return rows.filter(share).limit(size).toArrow()
