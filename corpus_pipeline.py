"""From raw documents to token ids: the stages that make a corpus fit for training.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps, with the
columns of ``documents``; the last one returns the token ids.  ``folder`` holds the
side tables.  Filters judge every row by itself, so ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.llm.bpe import token_digests
from meteora.llm.contamination import contained_items
from meteora.llm.language import UNKNOWN, identify_languages, is_readable
from meteora.llm.queries import TOXIC, tokenizer_path, toxicity_model
from meteora.llm.simhash import near_duplicates
from meteora.llm.toxicity import score
from meteora.session import drop_scratch, store
from meteora.sources.tables import read_table


#: Column with the number of a row within one stage.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row that stays the same however often they are read.

    Rows of Parquet files are numbered by file and place, so no copy is needed; other
    rows are written once.
    """
    try:
        files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    except AnalysisException:  # not read from files
        return store(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered", "zstd")[0]
    numbers = docs.sparkSession.createDataFrame([(path, i << 40) for i, path in enumerate(files)], "_path string, _first bigint")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    # One row for each file.
    return placed.join(F.broadcast(numbers), "_path").select(*docs.columns, (F.col("_first") + F.col("_index")).alias(ROW))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered documents that are not among the rejected ones; the short list is written first, so its size is known."""
    numbers, _ = store(rejected.select(ROW).distinct(), "rejected")
    return rows.join(numbers, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, fitted on the labelled ones, finds toxic."""
    rows = _numbered(docs)
    scores = score(rows, toxicity_model(spark, folder, docs), ROW)
    return _without(rows, scores.filter(F.col("score") >= TOXIC))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are noise: their text fits no known language and is mostly signs.

    Readable text in a language that the corpus has too little of to learn stays.
    The source stands for the host.
    """
    rows = _numbered(docs)
    key = F.struct(ROW, is_readable(F.col("text")).alias("readable"))
    found = identify_languages(rows.select(key.alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")))
    return _without(rows, found.filter((F.col("language") == UNKNOWN) & ~F.col("id.readable")).select(f"id.{ROW}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, those without an id last."""
    rows = _numbered(docs)
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), ROW)
    found = near_duplicates(rows.select(order.alias("place"), "text"), "place")
    return _without(rows, found.filter("place <> component_id").select(f"place.{ROW}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered(docs)
    return _without(rows, contained_items(rows, read_table(spark, folder, "benchmark"), ROW))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests that show what they decode to."""
    return token_digests(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one reads what the one before it wrote."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        docs, path = store(stage(spark, docs, folder), name)
        if before:
            drop_scratch(spark, before)
        before = path
    return docs
