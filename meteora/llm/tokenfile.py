"""Token ids of a corpus in Huffman-coded files that can be read from any block.

Documents lie in ascending id order across the files.  A file holds the code
length of every token id, then blocks.  A block holds whole documents: their ids
and token counts, the bit offset of every 256th token, and the packed codes.  An
index table has one row for each block with its file, position and first token.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from meteora.llm.huffman import STRIDE, HuffmanCode, code_lengths
from meteora.llm.parts import BATCH_BYTES, PartEncoder, batches_of
from meteora.session import drop_scratch, scratch_path, store

#: Tokens after which a block ends.
BLOCK_TOKENS = 1 << 17
#: Texts that the tokenizer gets in one call; its results take far more memory than the ids.
ENCODED_AT_ONCE = 2000
#: New words that the tokenizer gets as one text; every text has a fixed cost.
WORDS_AT_ONCE = 500
#: Documents, tokens, checkpoints and bytes of codes in a block.
BLOCK_HEAD = struct.Struct("<4q")

INDEX = "part int, block int, file string, offset bigint, length bigint, docs bigint, tokens bigint, lengths binary"


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PartEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode_many(texts: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(texts), ENCODED_AT_ONCE):
            block = tokenizer.encode_batch_fast(texts[start : start + ENCODED_AT_ONCE], add_special_tokens=False)
            found += [np.array(e.ids, dtype="<u4").tobytes() for e in block]
        return found

    # Byte-level vocabularies write a space as this letter.  A word has one space, at its start.
    starts_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    starts_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        found = []
        for ids in encode_many(["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]):
            starts = (np.flatnonzero(starts_word[np.frombuffer(ids, "<u4")]) * 4).tolist()
            found += [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
        return found

    return PartEncoder(encode_many, encode_words)


@functools.lru_cache(maxsize=2)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, dtype=np.uint8))


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``ids`` (little-endian 32-bit integers) of every whole text, with ``end_id`` at the end."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(batches, BATCH_BYTES):
            ids = [i + end for i in _encoder(tokenizer_json).encode([t or "" for t in texts])]
            yield pa.RecordBatch.from_arrays([keys.cast(pa.int64()), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, "id bigint, ids binary")


def token_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole table; tasks count first, so few rows are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[rows["id"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def _pack(tokens: DataFrame, lengths: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_code(lengths).encode(np.frombuffer(i.as_buffer(), "<u4")) for i in batch.column(1)]
            counts = [len(i.as_buffer()) // 4 for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array([p[0] for p in packed], pa.binary()),
                    pa.array([p[1].tobytes() for p in packed], pa.binary()),
                ],
                ["id", "tokens", "codes", "checkpoints"],
            )

    return tokens.mapInArrow(run, "id bigint, tokens bigint, codes binary, checkpoints binary")


def _block(rows: list[tuple]) -> bytes:
    """Bytes of a block of (id, tokens, codes, checkpoints) rows; every document starts at a full byte."""
    sizes = np.array([len(r[2]) for r in rows], dtype=np.uint64)
    starts = (np.cumsum(sizes) - sizes) * np.uint64(8)
    checkpoints = b"".join((np.frombuffer(r[3], "<u8") + s).tobytes() for r, s in zip(rows, starts))
    codes = b"".join(r[2] for r in rows)
    ids = np.array([r[0] if r[0] is not None else 0 for r in rows], dtype="<i8")
    missing = np.array([r[0] is None for r in rows], dtype=np.uint8)
    counts = np.array([r[1] for r in rows], dtype="<i8")
    head = BLOCK_HEAD.pack(len(rows), int(counts.sum()), len(checkpoints) // 8, len(codes))
    return b"".join([head, ids.tobytes(), missing.tobytes(), counts.tobytes(), checkpoints, codes])


def _unblock(data: bytes, code: HuffmanCode) -> Iterator[tuple[int | None, np.ndarray]]:
    docs, _, stops, size = BLOCK_HEAD.unpack_from(data)
    at = BLOCK_HEAD.size
    ids = np.frombuffer(data, "<i8", docs, at)
    missing = np.frombuffer(data, np.uint8, docs, at + 8 * docs)
    counts = np.frombuffer(data, "<i8", docs, at + 9 * docs)
    checkpoints = np.frombuffer(data, "<u8", stops, at + 17 * docs)
    # Documents are decoded side by side: each has its own checkpoints.
    spans = -(-counts // STRIDE)
    tokens = code.decode(data[at + 17 * docs + 8 * stops :][:size], checkpoints, int(stops) * STRIDE)
    firsts = (np.cumsum(spans) - spans) * STRIDE
    for doc, gone, first, count in zip(ids.tolist(), missing, firsts, counts):
        yield (None if gone else doc), tokens[first : first + count]


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every whole text and write the ids to files below the session's shared folder.

    ``tokenizer_json`` is the content of a ``tokenizers`` file for byte-level BPE.
    ``end_id`` follows each document.  Null texts count as empty.  Ids are
    integers; documents with a null id come first.  Code lengths follow from the
    counts of all ids in the corpus.  Returns the index table.
    """
    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    tokens, tokens_path = store(tokenize(docs, tokenizer_json, end_id, id_col, text_col), "tokens", "zstd")
    lengths = code_lengths(token_counts(tokens, vocabulary)).tobytes()
    packed, packed_path = store(_pack(tokens, lengths), "packed")
    drop_scratch(spark, tokens_path)
    folder = scratch_path(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # A repeated task writes a file of its own; the index names that of the task that ended well.
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        files, path = pyarrow.fs.FileSystem.from_uri(name)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        found: list[tuple] = []
        with files.open_output_stream(path) as out:
            out.write(lengths)
            rows, held = [], 0
            for row in _rows_and_end(batches):
                if rows and (row is None or held >= BLOCK_TOKENS):
                    data = _block(rows)
                    found.append((part, len(found), name, out.tell(), len(data), len(rows), held, lengths))
                    out.write(data)
                    rows, held = [], 0
                if row is not None:
                    rows.append(row)
                    held += row[1]
        columns = list(zip(*found)) or [()] * 8
        types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = [f.split()[0] for f in INDEX.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ordered = packed.repartitionByRange("id").sortWithinPartitions("id")
    index, _ = store(ordered.mapInArrow(write, INDEX), "token-index")
    drop_scratch(spark, packed_path)
    return index


def _rows_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))
    yield None


def read_token_files(index: DataFrame) -> DataFrame:
    """Read all blocks of an index: ``id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are little-endian 32-bit integers.  Each block is read by itself, so
    a part of the index reads a part of the corpus.
    """
    spark = index.sparkSession
    parts = index.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()  # one row for each file
    before, total = {}, 0
    for part, tokens in parts:
        before[part] = total
        total += tokens
    firsts = spark.createDataFrame(list(before.items()) or [(0, 0)], "part int, before bigint")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = F.sum("tokens").over(earlier)
    blocks = index.withColumn("start", F.coalesce(in_file, F.lit(0))).join(F.broadcast(firsts), "part")
    blocks = blocks.select("file", "offset", "length", "lengths", (F.col("start") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, offset, length, lengths, start in (r for r in _rows_and_end(batches) if r):
            files, path = pyarrow.fs.FileSystem.from_uri(name)
            with files.open_input_file(path) as f:
                data = f.read_at(length, offset)
            ids, starts, tokens = [], [], []
            for doc, own in _unblock(data, _code(lengths)):
                ids.append(doc)
                starts.append(start)
                tokens.append(own.astype("<u4").tobytes())
                start += len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
                ["id", "start", "ids"],
            )

    spread = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "offset")
    return spread.mapInArrow(read, "id bigint, start bigint, ids binary")
