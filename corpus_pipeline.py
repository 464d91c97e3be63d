"""From raw documents to tokens for training.

The stages run in order, each over all documents that the one before it kept:
documents without a known language go, one document of each group of
near-duplicates stays, passages that an earlier document has are cut, sources
are mixed to their weights, and the mix is encoded.

Rows may share a doc_id or have none, so the first stage gives each one a
``row_id`` of its own, by which the others tell rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.bpe import encoded
from lodgeflow.llm.language import UNKNOWN, fit_languages, language_of
from lodgeflow.llm.mixing import mixed_copies
from lodgeflow.llm.passages import repeated_passages, without_repeats
from lodgeflow.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from lodgeflow.llm.simhash import near_duplicates
from lodgeflow.llm.tables import dealt, read_table, stored


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_id`` in the order of their ids, those without one last."""
    placed = docs.withColumn("__place", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), "__place").drop("__place")
    return ordered.withColumn("row_id", F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has letters and belongs to a language learnt from the labelled ones.

    A document without a language gets the one that was found.
    """
    filters, docs = fit_languages(docs), numbered(docs)
    found = docs.withColumn("__found", language_of(filters, F.col("text")))
    known = found.where((F.col("__found.lang") != UNKNOWN) & (F.col("__found.score") > 0))
    return known.withColumn("lang", F.coalesce("lang", "__found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    others = near_duplicates(docs, id_col="row_id").where("row_id != component_id").select("row_id")
    return docs.join(dealt(others), "row_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one has; those left without a word go."""
    cut = without_repeats(docs, repeated_passages(docs, id_col="row_id"), id_col="row_id")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many words as there are, with sources in proportion to their weights, in the order of the mix."""
    return mixed_copies(docs, SOURCE_WEIGHTS, id_col="row_id", shuffle_cols=["doc_id", "text"])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens and the text that these decode to."""
    tokens = encoded(F.col("text"), tokenizer_path())
    return docs.select("doc_id", "lang", "source", tokens.alias("t")).select("doc_id", "lang", "source", "t.*")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents in ``tables_dir``; each one's result is stored for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
