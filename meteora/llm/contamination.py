"""Search for short test items inside long documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.session import drop_scratch, store

#: Words in a shingle, and the share of an item's shingles that a document must hold.
WORDS = 5
THRESHOLD = 0.8
#: Scripts that put no spaces between words, as a part of a character class.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; case, punctuation and spacing don't count.

    In scripts that put no spaces between words, every letter is a word.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[{UNSPACED}]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+"), F.lit(0))


def _shingles(words: str, width: Column, make) -> Column:
    """``make`` of the words from each position on; fewer words than ``width`` are one shingle."""
    size = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(size - width, F.lit(0)))
    return F.when(size > 0, F.transform(starts, make)).otherwise(F.array())


def shingle_hashes(words: str, width: int = WORDS) -> Column:
    """64-bit hash of every shingle, repeats included."""
    return _shingles(words, F.lit(width), lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(width))))


def shingle_texts(words: str, width: str) -> Column:
    """Every shingle as text; the column ``width`` holds its number of words."""
    return _shingles(words, F.col(width), lambda i: F.array_join(F.slice(F.col(words), i + 1, F.col(width)), " "))


def _smallest(hashes: str) -> Column:
    """MinHash sketch of an item: so many of its smallest hashes that no match can miss all of them."""
    size = F.size(hashes)
    return F.slice(F.array_sort(hashes), 1, size - F.ceil(size * F.lit(THRESHOLD)).cast("int") + 1)


def contained_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold at least ``THRESHOLD`` of the five-word shingles of an item.

    An item of fewer than five words is one shingle of its own length, so documents
    that hold it anywhere match.  Items are partitioned by shingle length and by size in
    powers of two, as the share of hashes in a sketch, and so the highest hash that
    can match, depend on the size.  A document is sampled at those hashes: it
    keeps its shingle hashes up to the highest one of the partitions whose items it
    is long enough to hold.  If a document holds 80% of an item, one of the item's
    ``n - ceil(0.8 n) + 1`` smallest hashes is in the sample, so the join of sketches
    and samples finds every match.  The shingles of these candidates are then
    compared as text.

    Returns ``doc_id``, ``item_id`` and ``containment``, one row for each match.
    Items without words and rows without an id match nothing.  Repeated rows count once.
    """
    spark = docs.sparkSession
    sizes = items.select(F.col(item_id).alias("item"), normal_words(F.col(text_col)).alias("words")).filter(
        "item is not null and size(words) > 0"
    ).withColumn("width", F.least(F.size("words"), F.lit(WORDS)))
    hashed = sizes.withColumn("hashes", F.array_distinct(shingle_hashes("words")))
    sketches, sketches_path = store(
        hashed.select("item", "width", F.size("hashes").alias("size"), F.explode(_smallest("hashes")).alias("hash")), "sketches"
    )
    # One row for each shingle length and power of two.
    parts = (
        sketches.groupBy("width", F.floor(F.log2("size"))).agg(F.min("size").alias("least"), F.max("hash").alias("ceiling")).collect()
    )

    def sample(width: int) -> Column:
        room = F.size("words") - width + 1
        ceilings = [F.when(room >= p["least"] * THRESHOLD, p["ceiling"]) for p in parts if p["width"] == width]
        return F.filter(shingle_hashes("words", width), lambda h: h <= F.array_max(F.array(*ceilings)))

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).filter("doc is not null and text is not null")
    samples = [sample(width) for width in sorted({p["width"] for p in parts})]
    sampled = texts.select("doc", normal_words(F.col("text")).alias("words")).select(
        "doc", F.explode(F.concat(F.array().cast("array<bigint>"), *samples)).alias("hash")
    )
    pairs, pairs_path = store(sampled.join(sketches, "hash").select("doc", "item").distinct(), "candidates")
    own = sizes.select("item", "width", F.array_distinct(shingle_texts("words", "width")).alias("item_shingles"))
    checked = (
        texts.join(pairs, "doc").select("doc", "item", normal_words(F.col("text")).alias("words"))
        .join(own, "item")
        .select("doc", "item", "item_shingles", shingle_texts("words", "width").alias("doc_shingles"))
        .select("doc", "item", (F.size(F.array_intersect("item_shingles", "doc_shingles")) / F.size("item_shingles")).alias("containment"))
    )
    found, _ = store(
        checked.filter(F.col("containment") >= THRESHOLD).groupBy("doc", "item").agg(F.max("containment").alias("containment")),
        "contained",
    )
    drop_scratch(spark, sketches_path, pairs_path)
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "containment")
