"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents.  A document's virtual finish
time is the number of words that its source has sent by then, divided by the
source's target.  Taking documents in order of that time serves all sources in
proportion to their targets, and the mix ends where the word budget does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.histogram import boundaries
from lodgeflow.llm.tables import dealt, stored

WORD = r"[^\x20\x09-\x0D]+"

# Parts of a source that are summed apart from each other.
QUEUE_BINS = 4096

# Finish times in a mix are near 1; later than this they no longer matter.
LATEST = 1 << 20
_TICKS = 1 << 40


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Each source's share of all words.

    ``sizes`` has a row for each document with ``source`` and ``size``.
    Sources in code point order, null last, take ``weights`` in turn.  A target
    stops at ``most_copies`` times the source's size, and what is over goes to
    the others by weight until no target is above its limit.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("full_at", most_copies * F.col("source_size") / F.col("weight")),
        "mix_sources",
    )
    # Sources fill up in order of ``full_at``; the level at which the first one isn't full shares out the rest.
    total = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum(most_copies * F.col("source_size")).over(earlier), F.lit(0))
    left = F.lit(total["weight"]) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = sources.select("full_at", ((F.lit(total["size"]) - used) / left).alias("level"))
    level = levels.where("level <= full_at").agg(F.min_by("level", "full_at")).first()[0]
    target = F.least(most_copies * F.col("source_size").cast("double"), F.col("weight") * F.lit(level))
    return stored(sources.select("source", "source_size", target.alias("target")), "mix_targets")


def mix(
    docs: DataFrame, weights: Sequence[float], most_copies: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    shuffle_cols: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` in words, ``source_size``, ``target``,
    ``copies`` from 0 to ``most_copies`` and ``finish``, the first copy's
    virtual finish time; later copies follow ``round`` after each other.  The
    budget is the number of words in ``docs``.  A source's queue starts again
    when it has sent all its documents.

    A source is shuffled by a hash of ``shuffle_cols``, or else of the id.

    Null and empty texts have size 0 and are taken with their neighbours.  A
    null source is a source.  Reruns take the same documents, whatever the
    partitions; equal rows are taken alike or one after the other.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    shuffled = F.xxhash64(F.lit("mix"), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in shuffle_cols or [id_col]])
    sized = stored(
        docs.select(
            id_col, F.col(source_col).cast("string").alias("source"), size.alias("size"), shuffled.alias("turn"),
            F.pmod(shuffled, F.lit(QUEUE_BINS)).alias("bin"),
        ),
        "mix_sizes",
    )
    targets = source_targets(sized, weights, most_copies)
    in_order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(in_order), F.lit(0))).drop("bin_size").alias("b")
    within = Window.partitionBy("source", "bin").orderBy("turn", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = sized.withColumn("sent", F.sum("size").over(within)).alias("q").join(
        bins, F.expr("q.source <=> b.source AND q.bin = b.bin")
    ).select("q.*", (F.col("sent") + F.col("before")).alias("words"))
    timed = stored(
        queued.alias("q").join(targets.alias("t"), F.expr("q.source <=> t.source")).select(
            id_col, "size", "source_size", "target",
            F.coalesce(F.try_divide("words", "target"), F.lit(0.0)).alias("finish"),
            F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0)).alias("round"),
        ),
        "mix_times",
    )
    copies = timed.select("size", F.explode(F.array(*[_tick(i) for i in range(most_copies)])).alias("tick"))
    budget = timed.agg(F.sum("size")).first()[0] or 0
    end = boundaries(copies, "tick", "size", [budget])[0]
    taken = sum(((_tick(i) < end).cast("int") for i in range(most_copies)), F.lit(0))
    return timed.withColumn("copies", taken)


def _tick(copy: int) -> Column:
    """When the queue has sent a document's copy, in whole ticks."""
    return (F.least(F.col("finish") + copy * F.col("round"), F.lit(float(LATEST))) * _TICKS).cast("long")


def mixed_copies(
    docs: DataFrame, weights: Sequence[float], most_copies: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    shuffle_cols: Sequence[str] = (),
) -> DataFrame:
    """The documents that the mix takes, one row for each copy, in the order of the mix.

    Ids are unique.  Documents without an id are left out; see ``mix`` for the rest.
    """
    taken = mix(docs, weights, most_copies, id_col, text_col, source_col, shuffle_cols).where("copies > 0").select(
        F.col(id_col).alias("__id"), F.col("finish").alias("__finish"), F.col("round").alias("__round"), F.col("copies").alias("__copies")
    )
    copies = docs.join(dealt(taken), F.col(id_col) == F.col("__id")).withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return copies.orderBy(F.col("__finish") + F.col("__copy") * F.col("__round"), "__id").select(*docs.columns)
