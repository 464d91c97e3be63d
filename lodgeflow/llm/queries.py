"""The operators applied to a folder of input tables.

Every function takes a session and the folder, reads whole tables and returns
one row for each of their rows or findings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.bpe import encoded
from lodgeflow.llm.clusters import cluster_vectors
from lodgeflow.llm.html import extracted
from lodgeflow.llm.language import fit_languages, language_of
from lodgeflow.llm.mixing import mix
from lodgeflow.llm.near_vectors import near_duplicate_vectors
from lodgeflow.llm.passages import repeated_passages
from lodgeflow.llm.quality import fit_quality, quality_of
from lodgeflow.llm.repeated_bytes import without_repeated_bytes
from lodgeflow.llm.simhash import near_duplicates
from lodgeflow.llm.tables import read_table
from lodgeflow.llm.top_k import top_k
from lodgeflow.llm.whitening import whitened_vectors

TOKENIZER_FILE = "word_bpe_49k.json"

# Relative weights that the sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)

SHARDS = 16
GOOD_QUALITY = 0.3


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _remainder(id_col: str, parts: int) -> Column:
    """A fixed fold of each id, from 0 to below ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by whole-number inner product, of every fiftieth embedding."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    found = top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens and digests of its tokens and of the text they decode to."""
    tokens = encoded(F.col("text"), tokenizer_path())
    return read_table(spark, tables_dir, "documents").select("doc_id", tokens.alias("t")).select(
        "doc_id", "t.n_tokens", F.sha2("t.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 3) == 1
    filters = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(filters, F.col("text")).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in an earlier document too."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), 0.9)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    labelled = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(labelled, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that stand more than once."""
    left = without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the 16 leading principal components.

    Deviations beyond the range of a long are null.
    """
    whitened = whitened_vectors(read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster after three rounds, with a digest of the cluster's centroid."""
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("centroid_sha256", centroid).drop("centroid")
