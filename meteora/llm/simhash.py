"""SimHash fingerprints and the near-duplicate groups that they form."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.llm.components import connected_components
from meteora.llm.skew import lookup
from meteora.session import drop_scratch, store

BITS = 64
#: The lower and the upper bit of all two-bit segments.
LOWER, UPPER = 0x5555555555555555, -0x5555555555555556
#: Shingles whose bits are unpacked at a time.
CHUNK = 1 << 15


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``words`` words, as a signed 64-bit integer.

    A-Z count as a-z and ASCII white space separates words.  A text with fewer
    words is one shingle; one without words has fingerprint zero.  A bit is set
    if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles: Iterator[bytes] = iter((b" ".join(tokens),))
        count = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        count = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, CHUNK):
        rows = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id_col`` and the ``fingerprint`` (bigint) of every row's whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _flipped(prints: DataFrame) -> DataFrame:
    """Every row once with its fingerprint as ``value`` and once for each bit with that bit flipped (``mask``)."""
    masks = F.array(*(F.lit(m).cast("long") for m in (0, *(1 << i for i in range(63)), -(1 << 63))))
    out = prints.select("*", F.explode(masks).alias("mask"))
    return out.withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("mask")))


def _cells(prints: DataFrame) -> DataFrame:
    """``fingerprint`` with the ``cell`` of its segments' bit counts and with each cell one step away.

    A cell packs the counts (0, 1 or 2) of the 32 two-bit segments into 64 bits.
    Flipping one bit moves a fingerprint by one step.  Where both bits of a segment
    are equal, both flips lead to the same cell and one is enough.
    """
    value, own = F.col("value"), F.col("fingerprint")
    differ = own.bitwiseXOR(F.shiftrightunsigned(own, 1))
    upper = F.col("mask").bitwiseAND(F.lit(UPPER)) != 0
    needed = ~upper | (differ.bitwiseAND(F.shiftrightunsigned("mask", 1)) != 0)
    one = value.bitwiseXOR(F.shiftrightunsigned(value, 1)).bitwiseAND(F.lit(LOWER))
    two = value.bitwiseAND(F.shiftleft(value, 1)).bitwiseAND(F.lit(UPPER))
    return _flipped(prints).filter(needed).select("fingerprint", one.bitwiseOR(two).alias("cell"))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints differ in two bits or fewer.

    ``prints`` has one row for each ``fingerprint`` with its ``node``.
    Fingerprints map to the bit counts of their 2-bit segments; the Manhattan
    distance of those counts never exceeds the number of differing bits.  So
    two fingerprints within two bits have a grid cell in common among their own
    cells and those one step away.  Only fingerprints that share a cell go on to
    the exact check: two of them differ in at most two bits exactly if some
    value is within one bit of both.  All fingerprints around such a value (65
    at most) are linked to the smallest node among them, not pair by pair.
    """
    spark = prints.sparkSession
    near = _cells(prints)
    shared, shared_path = store(
        near.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .filter("low <> high").select("cell"),
        "cells",
    )
    kept = near.join(shared, "cell", "left_semi").select("fingerprint").distinct()
    candidates = prints.join(kept, "fingerprint", "left_semi")
    around = _flipped(candidates).select("node", F.col("value").alias("middle"))
    groups = around.groupBy("middle").agg(F.collect_list("node").alias("nodes")).filter(F.size("nodes") > 1)
    links, links_path = store(
        groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a <> b").distinct(), "near"
    )
    drop_scratch(spark, shared_path)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of two differing bits or fewer.

    Returns for each row ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached.  Empty and null texts
    have fingerprint zero and link like others.  Repeated rows come back
    repeated; a row without an id gets the component of its equals, or null if
    none of them has an id.
    """
    rows, _ = store(simhash(docs, id_col, text_col, words).toDF("_id", "fingerprint"), "fingerprints")
    prints, prints_path = store(rows.groupBy("fingerprint").agg(F.min("_id").alias("node")), "prints")
    components = connected_components(linked_fingerprints(prints.filter("node is not null")))
    table, _ = store(
        prints.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "components",
    )
    drop_scratch(docs.sparkSession, prints_path)
    return lookup(rows, table, "fingerprint").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
