"""Conversations rebuilt from the passages that messages quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.llm.skew import lookup
from meteora.session import drop_scratch, store

#: Quote marks at the start of a line.
MARKS = r"^(?:[ \t]*>)+"
#: Lines that announce a quotation.
ANNOUNCES = r"(?i)^on .{1,200} wrote:\s*$"


def quoted_lines(text: Column) -> Column:
    """Every line of a message with its quote ``level`` (0: the author's own) and its ``line`` without the marks."""
    return F.transform(
        F.split(text, r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS + "[ \t]?", "").alias("line"),
        ),
    )


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", scope_col: str = "mailbox", time_col: str = "sent", text_col: str = "text"
) -> DataFrame:
    """Link every message to the one it quotes and order conversations by replies.

    Passages are lines.  They are compared by a hash of their letters and digits in
    lower case, within one ``scope_col``.  The original of a passage is the earliest
    message that wrote it itself.  A message answers the earlier message from which it
    quotes the most characters, taking its lowest quote level that has an original.

    Returns ``id_col``, ``conversation_id`` (the message that began it),
    ``parent_id`` (null for that one), ``depth`` (replies from the beginning) and
    ``body``, the author's own lines.  Sorting by conversation, depth and time gives
    each message after the one that it answers.  A null text has the body null and
    links to nothing.  Rows without an id are left out and of repeated ids the
    first by time and text stays.
    """
    spark = messages.sparkSession
    first = F.min(F.struct(F.col(time_col).alias("sent"), F.col(text_col).alias("text"), F.col(scope_col).alias("scope")))
    rows = messages.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(first.alias("m"))
    own, own_path = store(rows.select("id", "m.sent", "m.scope", quoted_lines(F.col("m.text")).alias("lines")), "messages")
    words = F.lower(F.regexp_replace("part.line", r"[^\p{L}\p{N}]+", " "))
    passages = (
        own.select("id", "sent", "scope", F.explode("lines").alias("part"))
        .select("id", "sent", "part.level", F.length("part.line").alias("size"), F.trim(words).alias("words"), "scope")
        .filter("words <> ''")
        .withColumn("passage", F.xxhash64("scope", "words"))
    )
    origin = F.min(F.struct("sent", "id")).alias("origin")
    originals, originals_path = store(passages.filter("level = 0").groupBy("passage").agg(origin), "originals")
    quoted, quoted_path = store(passages.filter("level > 0").select("id", "sent", "level", "size", "passage"), "quoted")
    votes = (
        lookup(quoted, originals, "passage").filter(F.col("origin") < F.struct("sent", "id"))
        .groupBy("id", "level", "origin").agg(F.sum("size").alias("size"))
    )
    best = F.min(F.struct("level", -F.col("size"), "origin")).alias("best")
    up, up_path = store(votes.groupBy("id").agg(best).select("id", F.col("best.origin.id").alias("parent")), "parents")
    roots, roots_path = _roots(up)
    joined = own.join(up, "id", "left").join(roots, "id", "left")
    body = F.filter("lines", lambda p: (p["level"] == 0) & ~F.rlike(p["line"], F.lit(ANNOUNCES)))
    result, _ = store(
        joined.select(
            F.col("id").alias(id_col),
            F.coalesce("root", "id").alias("conversation_id"),
            F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.trim(F.array_join(F.transform(body, lambda p: p["line"]), "\n"), F.lit("\n ")).alias("body"),
        ),
        "conversations",
    )
    drop_scratch(spark, own_path, originals_path, quoted_path, up_path, roots_path)
    return result


def _roots(parents: DataFrame) -> tuple[DataFrame, str]:
    """The first message above each one that has a parent, and the steps to it.

    Every round doubles the steps that are known, so long reply chains take few rounds.
    """
    spark = parents.sparkSession
    known, path = store(parents.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth")), "roots")
    while True:
        above = known.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further, new_path = store(lookup(known, above, "root"), "roots")
        moved = further.filter("next is not null").limit(1).count()
        drop_scratch(spark, path)
        path = new_path
        if not moved:
            return further.select("id", "root", "depth"), path
        known, path = store(
            further.select("id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
            "roots",
        )
        drop_scratch(spark, new_path)
