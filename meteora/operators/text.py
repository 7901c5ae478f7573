"""Word statistics over free text.

Words are the non-empty pieces left after splitting at ASCII whitespace;
punctuation and case are kept.  Counting is a plain aggregation on the word,
partially aggregated before the shuffle, so frequent words cost one row per
task.  Texts are processed whole, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = r"[ \t\n\r\f\x0B]+"


def words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``word``."""
    pieces = F.explode(F.split(F.col(text_col), ASCII_WHITESPACE, -1)).alias("word")
    return docs.where(F.col(text_col).isNotNull()).select(pieces).where(F.col("word") != "")


def word_count(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """Occurrences of every distinct word of at least ``min_length`` code points: word, n."""
    w = words(docs, text_col)
    if min_length > 1:
        w = w.where(F.length("word") >= min_length)
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_length_parity(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Word occurrences of even and of odd length: parity ('even' or 'odd'), n."""
    parity = F.when(F.length("word") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return words(docs, text_col).groupBy(parity.alias("parity")).agg(F.count(F.lit(1)).alias("n"))
