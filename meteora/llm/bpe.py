"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meteora.llm.parts import BATCH_BYTES, REMEMBERED, PartEncoder, batches_of

#: The split pattern that the rank files were made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of the words that one query merges, and tokens that one query decodes.
BLOCK = 400_000
#: Words with more bytes merge all occurrences of a pair in one round.
LONG_WORD = 64

#: Each round replaces the leftmost pair of lowest rank in every word that still has one.
#: Rank and both positions, below 128 each, are packed into one number, so the lowest comes first.
MERGE_WORDS = """
WITH RECURSIVE state AS (
    SELECT 0 AS round, word, pos, id FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, pos, id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
            FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)
        ), lowest AS (
            SELECT word, min((m.id::BIGINT * 128 + pos) * 128 + next_pos) AS pair
            FROM pairs p JOIN merges m ON p.id = m.left_id AND p.next_id = m.right_id
            GROUP BY word
        )
        SELECT round + 1, s.word, s.pos, CASE WHEN s.pos = pair // 128 % 128 THEN (pair // 16384)::INT ELSE s.id END
        FROM state s JOIN lowest USING (word)
        WHERE s.pos <> pair % 128
    )
)
SELECT word, list(id ORDER BY pos) AS ids
FROM state SEMI JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""

#: One round for long words: every second hit in a run of overlapping hits stays, counted from the left.
MERGE_ROUND = """
CREATE OR REPLACE TEMP TABLE long_next AS
WITH pairs AS (
    SELECT s.word, s.pos, s.id, s.next_pos, m.id AS merged, min(m.id) OVER (PARTITION BY word) AS lowest
    FROM (
        SELECT *, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
        FROM long_state WINDOW w AS (PARTITION BY word ORDER BY pos)
    ) s LEFT JOIN merges m ON s.id = m.left_id AND s.next_id = m.right_id
), runs AS (
    SELECT *, coalesce(merged = lowest, false) AS hit,
        count(*) FILTER (WHERE merged IS DISTINCT FROM lowest OR merged IS NULL)
            OVER (PARTITION BY word ORDER BY pos) AS run
    FROM pairs
), chosen AS (
    SELECT *, hit AND count(*) FILTER (WHERE hit) OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1 AS joins
    FROM runs
)
SELECT word, pos, CASE WHEN joins THEN merged ELSE id END AS id
FROM (SELECT *, lag(joins, 1, false) OVER (PARTITION BY word ORDER BY pos) AS joined FROM chosen)
WHERE NOT joined
"""

#: The tokens of each text, in order.
DECODE = """
SELECT doc, list(piece ORDER BY pos) AS pieces
FROM tokens JOIN vocabulary USING (id)
GROUP BY doc ORDER BY doc
"""


def _blocks(items: list[bytes], size: int) -> Iterator[list[bytes]]:
    block, held = [], 0
    for item in items:
        block.append(item)
        held += len(item)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


class Codec:
    """Encoder and decoder of one rank file (lines of base64 bytes and rank)."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        ranks = self.ranks
        # \s is Unicode white space, as in the tokenizer; this library's own \s holds more.
        self.find = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        merges = np.array(
            [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks],
            dtype=np.int32,
        ).reshape(-1, 3)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", left_id=merges[:, 0], right_id=merges[:, 1], id=merges[:, 2])
        self._table("vocabulary", id=pa.array(list(ranks.values()), pa.int32()), piece=pa.array(list(ranks), pa.binary()))
        self.words: dict[str, bytes] = {}
        #: Ids of each text as little-endian 32-bit integers, without special tokens.
        self.encode = PartEncoder(self._encode_many).encode

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of words that are not in the vocabulary as a whole."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        if sizes[0] <= LONG_WORD:
            self._table("letters", word=word, pos=pos, id=ids)
            found = self.db.sql(MERGE_WORDS).to_arrow_table()
        else:
            self._table("long_state", word=word, pos=pos, id=ids)
            before = None
            while (now := self.db.sql("SELECT count(*) FROM long_state").fetchall()[0][0]) != before:
                before = now
                self.db.execute(MERGE_ROUND)
                self.db.execute("CREATE OR REPLACE TEMP TABLE long_state AS SELECT * FROM long_next")
            found = self.db.sql(
                "SELECT word, list(id ORDER BY pos) AS ids FROM long_state GROUP BY word ORDER BY word"
            ).to_arrow_table()
        lists = found["ids"].combine_chunks()
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _learn(self, words: set[str]) -> None:
        """Put the ids of new words, as little-endian 32-bit integers, into ``words``."""
        new = []
        for text in words:
            word = text.encode()
            if (whole := self.ranks.get(word)) is not None:
                self.words[text] = whole.to_bytes(4, "little")
            else:
                new.append(word)
        for part in ([w for w in new if len(w) <= LONG_WORD], [w for w in new if len(w) > LONG_WORD]):
            for block in _blocks(part, BLOCK):
                for word, ids in zip(block, self._merge(block)):
                    self.words[word.decode()] = ids.astype("<u4").tobytes()

    def _encode_many(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, matching the split pattern over all of it."""
        if len(self.words) > REMEMBERED:  # what came first is what comes often
            self.words = dict(islice(self.words.items(), REMEMBERED // 2))
        matches = [self.find(t) for t in texts]
        self._learn(set(chain.from_iterable(matches)).difference(self.words))
        words = self.words
        return [b"".join([words[w] for w in m]) for m in matches]

    def decode(self, encoded: Iterable[bytes]) -> list[bytes]:
        """Bytes of each list of ids."""
        texts: list[bytes] = []
        for block in _blocks(list(encoded), BLOCK * 4):
            sizes = np.array([len(e) // 4 for e in block])
            doc = np.repeat(np.arange(len(block), dtype=np.int32), sizes)
            ids = np.frombuffer(b"".join(block), "<u4").astype(np.int32)
            self._table("tokens", doc=doc, pos=np.arange(len(ids), dtype=np.int32), id=ids)
            found = self.db.sql(DECODE).to_arrow_table()
            pieces = found["pieces"].combine_chunks()
            ends, values = pieces.offsets.to_numpy(), pieces.values
            starts = np.frombuffer(values.buffers()[1], np.int32)[values.offset :]
            data = values.buffers()[2]
            out = [b""] * len(block)
            for d, a, b in zip(found["doc"].to_pylist(), starts[ends[:-1]], starts[ends[1:]]):
                out[d] = data[a:b].to_pybytes() if b > a else b""
            texts += out
        return texts


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str = PATTERN) -> Codec:
    """One codec for each worker process and rank file, so tasks share what it remembers."""
    return Codec(rank_file, pattern)


def encode_texts(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN
) -> DataFrame:
    """``id_col`` and ``ids`` of every whole text: token ids as little-endian 32-bit integers.

    Words, the matches of ``pattern``, start as one token for each byte.  Token
    rows join the merge table and each word's leftmost pair of lowest rank is
    replaced until none is left.  A null text counts as empty and has no ids.
    """
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(batches, BATCH_BYTES):
            ids = codec(rank_file, pattern).encode([t or "" for t in texts])
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], [id_col, "ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and ``data``, the bytes that every row's token ids stand for; null ids count as none."""
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in batches_of(batches, BATCH_BYTES):
            data = codec(rank_file).decode([i or b"" for i in ids])
            yield pa.RecordBatch.from_arrays([keys, pa.array(data, pa.binary())], [id_col, "data"])

    schema = T.StructType([encoded.schema[id_col], T.StructField("data", T.BinaryType())])
    return encoded.select(id_col, ids_col).mapInArrow(run, schema)


def token_digests(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes), both in
    lower-case hexadecimal, and with ``keep_ids`` also the ``ids``.
    """
    with open(rank_path, "rb") as f:
        rank_file = f.read()

    def sha256(values: list[bytes]) -> pa.Array:
        return pa.array([hashlib.sha256(v).hexdigest() for v in values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(batches, BATCH_BYTES):
            own = codec(rank_file)
            ids = own.encode([t or "" for t in texts])
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            columns = [keys, counts, sha256(ids), sha256(own.decode(ids)), *([pa.array(ids, pa.binary())] if keep_ids else [])]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(fields)])
    names = schema.names
    return docs.select(id_col, text_col).mapInArrow(run, schema)
