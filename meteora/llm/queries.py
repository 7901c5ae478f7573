"""Named jobs over the corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.llm.bpe import token_digests
from meteora.llm.contamination import contained_items
from meteora.llm.language import page_languages
from meteora.llm.merkle import build_manifest, prove_leaves, row_digest
from meteora.llm.phrases import collocations
from meteora.llm.repeats import remove_repeats
from meteora.llm.simhash import near_duplicates
from meteora.llm.tokenfile import read_token_files, write_token_files
from meteora.llm.toxicity import ToxicityModel, score, train
from meteora.llm.voronoi import top_inner_products
from meteora.llm.warc import find_captures, read_records, write_archive, write_index
from meteora.session import store
from meteora.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.7


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to Huffman-coded files and report each document as read back."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        index = write_token_files(read_table(spark, folder, "documents"), f.read(), end_id=2)
    return read_token_files(index).select(
        F.col("id").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_bpe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the captures, look up every page's URL and report the records found."""
    pages = read_table(spark, folder, "pages")
    index = write_index(write_archive(pages))
    captures, _ = store(find_captures(pages, index), "found")
    return read_records(captures).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector id."""
    return top_inner_products(read_table(spark, folder, "embeddings"), "id % 50 = 0", k=5)


def page_language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable language of every page, from text, markup, address and host."""
    return page_languages(read_table(spark, folder, "pages"))


def toxicity_model(spark: SparkSession, folder: str, documents: DataFrame) -> ToxicityModel:
    """Model fitted on the labelled documents that are not held out (two in three)."""
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id")).select("doc_id", "toxic")
    return train(documents.select("doc_id", "text").join(labels, "doc_id"))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for measuring: a third of them, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the label of held-out ones was not used for the model."""
    documents = read_table(spark, folder, "documents")
    scores = score(documents, toxicity_model(spark, folder, documents))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document; a fifth of them are checked with their capitals turned into small letters."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(["doc_id", "source", "lang", "n_chars", small]))
    manifest = build_manifest(
        read_table(spark, folder, "documents"), "source", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"],
        doc_id=F.col("doc_id"), altered=altered,
    )
    return prove_leaves(manifest, manifest.leaves, claim="altered", keep="doc_id")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in passages of 35 words that repeat, and a digest of the others."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
