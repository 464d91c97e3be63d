"""Language identification with bit-sliced Bloom filters of letter sequences.

One table holds the filters of all languages: each position has a bit for
every language, so one look-up per hash gives all languages that contain a
sequence at once.  A text's language is the one with the largest share of its
sequences, after the share that false positives add is taken off.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.sampling import labelled_sample
from lodgeflow.llm.tables import stored
from lodgeflow.llm.words import text_pieces

UNKNOWN = "und"

# Letters and neighbours in one sequence.
SEQUENCE = 4

# Positions of each language's filter, as a power of two, and look-ups per sequence.
FILTER_BITS = 20
HASHES = 2

# A language's filter holds a sequence whose rate there is at least this share of its highest rate.
RATE_SHARE = 0.5

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """``table``: for each filter position the languages' bits, eight languages to a byte."""

    languages: list[str]
    table: np.ndarray

    def false_rates(self) -> np.ndarray:
        """Each language's chance to seem to contain a sequence that it lacks."""
        filled = np.unpackbits(self.table, axis=1, bitorder="little")[:, : len(self.languages)].mean(axis=0)
        return filled**HASHES


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def sequences(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the text's letter sequences, a bounded piece at a time.

    A sequence is ``SEQUENCE`` characters whose inner ones are letters; in
    place of its first or last it may have a word boundary.  A word of one
    letter gives the letter between its boundaries.
    """
    for piece in text_pieces(text):
        codes = np.frombuffer(f" {piece.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32).astype(np.uint64)
        inner = letter[1:-2] & (letter[2:-1] | ~letter[:-3])
        mixed = codes[:-3]
        for i in range(1, SEQUENCE):
            mixed = mixed * _MIX + codes[i: len(codes) - SEQUENCE + 1 + i]
        mixed = mixed[inner]
        yield (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _shift(i: int) -> int:
    return 64 - FILTER_BITS * (i + 1)


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 2_000
) -> LanguageFilters:
    """Filters learnt from about ``per_language`` documents of each language.

    Null texts and languages teach nothing.  The driver receives the filters
    themselves: one row for each position that is filled, however large the
    sample is.
    """
    sample = labelled_sample(docs.where(F.col(text_col).isNotNull()), lang_col, id_col, per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for hashes in sequences(text.as_py()):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())],
                        names=["lang", "hash", "n"],
                    )

    texts = sample.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
    counts = stored(
        texts.mapInArrow(count, "lang string, hash long, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n")),
        "language_sequences",
    )
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    table = np.zeros((1 << FILTER_BITS, -(-len(languages) // 8)), np.uint8)
    if languages:
        facts = {lang: F.struct(F.lit(i).alias("at"), F.lit(float(totals[lang])).alias("total")) for i, lang in enumerate(languages)}
        fact = F.create_map(*[x for lang, f in facts.items() for x in (F.lit(lang), f)])[F.col("lang")]
        rated = counts.where("n > 1").select("hash", fact["at"].alias("at"), (F.col("n") / fact["total"]).alias("rate"))
        top = F.max("rate").over(Window.partitionBy("hash"))
        held = rated.withColumn("top", top).where(F.col("rate") >= RATE_SHARE * F.col("top"))
        position = F.explode(F.array(*[
            F.shiftrightunsigned("hash", _shift(i)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for i in range(HASHES)
        ]))
        bits = held.select(
            position.alias("position"), F.expr("at div 8").alias("slice"), F.expr("shiftleft(1, at % 8)").alias("bit")
        ).groupBy("position", "slice").agg(F.bit_or("bit").alias("bits")).toPandas()
        table[bits["position"].to_numpy(np.int64), bits["slice"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return LanguageFilters(languages, table)


def language_of(filters: LanguageFilters, text: Column) -> Column:
    """The text's language and how sure it is, as a struct of ``lang`` and ``score``.

    ``score`` is the language's part, from 0 to 1, of what all languages score
    together.  Ties go to the first language by name.  A null text, or one
    without a letter, has language ``und`` and score 0; so has every text when
    no language was learnt.
    """

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        false_rates = filters.false_rates()
        for batch in batches:
            found = [_identify(text.as_py(), filters, false_rates) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=["lang", "score"],
            )

    return identify(text.cast("string"))


def _identify(text: str | None, filters: LanguageFilters, false_rates: np.ndarray) -> tuple[str, float]:
    total, hits = 0, np.zeros(len(filters.languages))
    for hashes in sequences(text):
        total += len(hashes)
        masks = np.uint8(255)
        for i in range(HASHES):
            masks = masks & filters.table[(hashes >> np.uint64(_shift(i))) & np.uint64((1 << FILTER_BITS) - 1)]
        for part in range(masks.shape[1]):
            seen = np.bincount(masks[:, part], minlength=256) @ _BYTE_BITS
            hits[8 * part: 8 * part + 8] += seen[: len(hits) - 8 * part]
    if not total or not len(hits):
        return UNKNOWN, 0.0
    shares = np.clip((hits / total - false_rates) / np.maximum(1 - false_rates, 1e-9), 0, 1)
    best = int(np.argmax(shares))
    return filters.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0
