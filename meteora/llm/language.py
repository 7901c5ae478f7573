"""Language identification that weighs the text against what is known about its origin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.llm.grams import hashed, mean_weights
from meteora.llm.parts import BATCH_BYTES, batches_of
from meteora.llm.skew import lookup
from meteora.session import drop_scratch, store

#: Byte sequences of this width are hashed to two to the power of ``BITS`` counts.
WIDTH, BITS = 3, 15
#: Byte sequences in the texts that declare a language from which on it is learned, however large the table is.
LEAST_SEQUENCES = 500
#: Rows that the wider group counts for in a host's prior.
STRENGTH = 10.0
#: The language of texts that fit none better than bytes drawn at random.
UNKNOWN = "und"


def declared_language(html: Column) -> Column:
    """Primary subtag of the ``lang`` attribute of the html element, in lower case; null without one."""
    tag = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    return F.when(tag != "", tag)


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def is_readable(text: Column) -> Column:
    """Whether at least half of the visible characters are letters or digits of any script; true without a text."""
    visible = F.length(F.regexp_replace(text, r"\s+", ""))
    signs = F.length(F.regexp_replace(text, r"[\s\p{L}\p{M}\p{N}]+", ""))
    return F.coalesce(2 * signs <= visible, F.lit(True))


def url_host(url: Column) -> Column:
    """Host name of a URL in lower case; null without one."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _sequence_counts(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Declared languages with enough text, and how often every hashed byte sequence occurs in the texts of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for names, texts in batches_of(batches, BATCH_BYTES):
            here, own = np.unique(names.to_pylist(), return_inverse=True)
            counts = np.zeros((len(here), 1 << BITS), dtype=np.int64)
            for owner, codes in hashed([t.lower().encode() for t in texts], WIDTH, BITS):
                counts += np.bincount(own[owner] << BITS | codes, minlength=counts.size).reshape(counts.shape)
            for name, more in zip(here.tolist(), counts):
                total[name] = total[name] + more if name in total else more.copy()
        for name, counts in total.items():
            code = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(code), pa.string()), pa.array(code), pa.array(counts[code])], ["declared", "code", "n"]
            )

    known = rows.filter(F.col("declared").isNotNull() & F.col("text").isNotNull()).select("declared", "text")
    counts = known.mapInArrow(run, "declared string, code bigint, n bigint").groupBy("declared", "code").agg(F.sum("n").alias("n"))
    found = counts.toArrow().combine_chunks()
    codes, n = found["code"].to_numpy(), found["n"].to_numpy()
    declared = pa.concat_arrays([pa.array([], found["declared"].type), *found["declared"].chunks]).dictionary_encode()
    names, own = declared.dictionary.to_pylist(), declared.indices.to_numpy()
    sizes = dict(zip(names, np.bincount(own, weights=n, minlength=len(names))))
    languages = sorted(name for name in names if sizes[name] >= LEAST_SEQUENCES)
    number = {name: i for i, name in enumerate(languages)}
    row = np.array([number.get(name, -1) for name in names], dtype=int)[own]
    out = np.zeros((len(languages), 1 << BITS))
    out[row[row >= 0], codes[row >= 0]] = n[row >= 0]
    return languages, out


def _likelihoods(rows: DataFrame, weights: np.ndarray, languages: list[str]) -> DataFrame:
    """Log-likelihood of every text in each language and the first guess, from text and declaration alone."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in batches_of(batches, BATCH_BYTES):
            mean, count = mean_weights([(t or "").lower().encode() for t in texts], shared.value, WIDTH)
            # Sequences overlap, so only every third one is evidence of its own.
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array((mean * count[:, None] / WIDTH).tolist(), pa.list_(pa.float64()))], ["origin", "fit"]
            )

    origin = F.struct("id", "declared", "host").alias("origin")
    schema = T.StructType([T.StructField("origin", rows.select(origin).schema["origin"].dataType), T.StructField("fit", T.ArrayType(T.DoubleType()))])
    fits = rows.select(origin, "text").mapInArrow(run, schema).select("origin.*", "fit")
    names = F.array(*(F.lit(n) for n in languages))
    place = F.array_position(names, F.coalesce("declared", F.lit(""))).cast("int") - 1
    nudged = F.transform("fit", lambda x, i: x + F.when(i == place, 2.0).otherwise(0.0))
    return fits.withColumns({"place": place, "guess": F.array_position(nudged, F.array_max(nudged)).cast("int") - 1})


def _counts(rows: DataFrame, key: str, size: int) -> tuple[DataFrame, str]:
    """Rows of every first guess for each value of ``key``, as one array."""
    sums = [F.count_if(F.col("guess") == k) for k in range(size)]
    return store(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.array(*sums).alias(f"{key}_counts")), key)


def identify_languages(rows: DataFrame) -> DataFrame:
    """The most probable language of every row and its posterior probability.

    ``rows`` has ``id``, ``text``, ``declared`` (language by markup or metadata)
    and ``host``; any of them may be null.  Languages and their byte statistics
    are learned from all texts with a declaration; a language needs
    ``LEAST_SEQUENCES`` byte sequences.  Four kinds of evidence are multiplied:

    * the likelihood of the text's byte sequences,
    * how often texts of a language declare what this one declares,
    * how often they come from this address suffix (the last label of the host),
    * the share of each language on the host, which leans on the share in the
      domain, which leans on the share of all rows.  A row's own first guess is
      taken out of these counts.

    Returns ``id``, ``language`` and ``probability``.  Texts that random bytes
    would explain better get ``und``; null and empty texts are judged by their
    origin.  A row that declares a language with too little text to learn keeps
    it, as probable as declarations are right among the learned languages.  If no
    language can be learned, nothing is judged: rows get what they declare, or
    null, and the probability is null.
    """
    spark = rows.sparkSession
    languages, counts = _sequence_counts(rows)
    if not languages:
        return rows.select("id", F.col("declared").alias("language"), F.lit(None).cast("double").alias("probability"))
    size = len(languages) + 1
    chance = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * (1 << BITS))
    weights = np.vstack([np.log(chance), np.full((1, 1 << BITS), -BITS * np.log(2))]).T.astype(np.float32)
    guessed = _likelihoods(rows, weights, languages)
    labels = F.split("host", r"\.")
    parts = {
        "suffix": F.when(F.size(labels) > 1, F.element_at(labels, -1)),
        "domain": F.when(F.size(labels) > 1, F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")),
    }
    seen, seen_path = store(guessed.withColumns(parts), "guesses")
    table = np.zeros((size, size))  # by first guess and declaration, the last one being none
    for guess, place, n in seen.groupBy("guess", "place").count().collect():
        table[guess, -1 if place is None else place] += n
    paths = [seen_path]
    for key in ("suffix", "domain", "host"):
        values, path = _counts(seen, key, size)
        seen, seen_path = store(lookup(seen, values, key), f"with-{key}")
        paths += [path, seen_path]
    names = [*languages, UNKNOWN]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_language = table.sum(axis=1)
        share = (of_language + 1) / (of_language.sum() + size)
        by_declaration = np.log((table + 0.5) / (of_language[:, None] + 0.5 * size))
        reliable = float(np.trace(table[:-1, :-1]) / max(1, table[:, :-1].sum()))
        for batch in batches:
            column = {n: batch.column(n) for n in batch.schema.names}
            n = len(batch)
            own = np.eye(size)[np.array(column["guess"].to_pylist(), dtype=int).reshape(-1)] if n else np.zeros((0, size))

            def others(key: str) -> np.ndarray:
                there = [x or [0] * size for x in column[f"{key}_counts"].to_pylist()]
                return np.maximum(np.array(there, dtype=float).reshape(n, size) - own, 0)

            prior = np.broadcast_to(share, (n, size))
            for key in ("domain", "host"):
                counts = others(key)
                prior = (counts + STRENGTH * prior) / (counts.sum(axis=1, keepdims=True) + STRENGTH)
            suffix = others("suffix")
            usual = suffix.sum(axis=1, keepdims=True) / max(1, of_language.sum())
            by_suffix = np.log((suffix + STRENGTH * usual + 1e-9) / (of_language + STRENGTH))
            place = np.array([-1 if p is None else p for p in column["place"].to_pylist()], dtype=int)
            fit = np.array(column["fit"].to_pylist(), dtype=float).reshape(n, size)
            score = fit + np.log(prior) + by_suffix + by_declaration[:, place].T
            odds = np.exp(score - score.max(axis=1, keepdims=True))
            declared = column["declared"].to_pylist()
            rare = np.array([p < 0 and d is not None for p, d in zip(place, declared)], dtype=bool)
            language = [d if r else names[b] for d, r, b in zip(declared, rare, score.argmax(axis=1))]
            probability = np.where(rare, reliable, 1 / odds.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [column["id"], pa.array(language, pa.string()), pa.array(probability)], ["id", "language", "probability"]
            )

    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("language string, probability double")])
    result, _ = store(seen.mapInArrow(run, schema), "languages")
    drop_scratch(spark, *paths)
    return result


def page_languages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``identify_languages`` of web pages: visible text, declared markup language and host."""
    html = F.col(html_col)
    rows = pages.select(
        F.col(id_col).alias("id"),
        visible_text(html).alias("text"),
        declared_language(html).alias("declared"),
        url_host(F.col(url_col)).alias("host"),
    )
    return identify_languages(rows).withColumnRenamed("id", id_col)
