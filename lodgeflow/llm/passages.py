"""Passages that documents repeat, found by chaining shared word sequences.

Every few successive words of a document are a seed, which matches the first
document that has it and the last one before its own.  Longer runs of words are
matched in the same way, as other documents can hold them than those that hold
the seeds in them.
Matches of two documents that keep their order are chained, with a cost for
gaps, and each chain is aligned word by word, so a passage is found with some
of its words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.packs import from_planes, planes
from lodgeflow.llm.tables import dealt, parallelism, stored
from lodgeflow.llm.words import text_pieces

SEED_WORDS = 5

# Of a phrase that a document repeats over and over, each seed is enough once in so many words.
WINDOW = 16

# Equal words in a row that are matched as a whole, besides runs as long as a passage.
RUN_WORDS = 20

# Matches with the same shift that stand no farther apart form one stretch.
STEP_WORDS = 22

# A chain from its first match to its last has so many words at least.
CHAIN_WORDS = 10

# Seeds that a task sorts at once, and those that are packed together before they are dealt out.
PART_SEEDS = 1 << 20
PACK_SEEDS = 1 << 19

# Bytes kept of a hash; the part that it is dealt to tells more of it.  Of a
# part's seeds, one in 4,000 looks equal to another by chance, too few for a chain.
_SEED_BYTES = 4
_RUN_BYTES = 6

# Words between two stretches of one chain, and what each costs beside a matched word.
GAP_WORDS = 2 * WINDOW
GAP_COST = 0.25

# Changes of shift that are tried beyond a chain's ends, the first of them none.
_DRIFTS = np.array([0, -3, -2, -1, 1, 2, 3])

# Words added to both ends of a chain before it is aligned.
MARGIN = 64

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)

# White space is blank and the characters from tab to carriage return; A-Z compare as a-z.
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the prime and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, p, np.uint64)) for p in (_PRIME, inverse))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 text begins and ends."""
    blank = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, found from running sums over the text's bytes."""
    found = [np.empty(0, np.uint64)]
    for piece in text_pieces(text, 1 << 17):
        data = piece.encode("utf-8", "surrogatepass")
        starts, ends = word_bounds(data)
        powers, inverses = _powers(max(10, len(data).bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[np.frombuffer(data, np.uint8)] * powers[: len(data)])])
        found.append(_mixed((sums[ends] - sums[starts]) * inverses[starts]))
    return np.concatenate(found)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a word sequence and their positions."""
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    mixed = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        mixed = mixed * _PRIME + words[i: i + count]
    mixed = _mixed(mixed)
    at = np.arange(count)
    if len(np.unique(mixed)) < count:
        at = np.sort(np.unique(mixed + (at // WINDOW).astype(np.uint64) * _MIX, return_index=True)[1])
    return mixed[at], at


def word_codes(text: Column) -> Column:
    """Two bytes of each word's hash, as the strings of bytes ``words`` and ``more``."""

    @F.arrow_udf("words binary, more binary")
    def run(texts: pa.Array) -> pa.Array:
        codes = [(word_hashes(text.as_py()) >> np.uint64(48)).astype("<u2").view(np.uint8) for text in texts]
        parts = [pa.array([code[i::2].tobytes() for code in codes], pa.binary()) for i in (1, 0)]
        return pa.StructArray.from_arrays(parts, ["words", "more"])

    return run(text.cast("string"))


def _by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that has rows, with their numbers."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield i, order[cuts[i]: cuts[i + 1]]


def _packs(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray, parts: int, size: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Hashes of ``size`` bytes with their documents and positions, one pack for each part that they are dealt to."""
    kept = (hashes // np.uint64(parts)).astype("<u8")
    for i, rows in _by_part((hashes % np.uint64(parts)).astype(np.int32), parts):
        short = kept[rows].view(np.uint8).reshape(-1, 8)[:, :size]
        yield i, short.tobytes(), planes(doc[rows].astype(np.int64)), planes(at[rows].astype(np.int32))


_PACK = "part int, hashes binary, docs binary, places binary"
_PACK_TYPES = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
_MATCH = "part int, docs binary, first_docs binary, places binary, first_places binary, kinds binary"
_MATCH_NAMES = [column.split()[0] for column in _MATCH.split(", ")]

# A match whose seed its document repeats, and one with another document than the first.
_REPEATED, _LATER = 1, 2

_CHAIN = "doc long, first_doc long, starts array<int>, first_starts array<int>, ends array<int>"
_CHAIN_TYPES = [pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 3]
_CHAIN_NAMES = ["doc", "first_doc", "starts", "first_starts", "ends"]


def _seed_packs(parts: int):
    """Turns documents' word codes into packs of seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, high, low in zip(*(column.to_pylist() for column in batch.columns)):
                codes = np.frombuffer(high, np.uint8).astype(np.uint64) << np.uint64(8) | np.frombuffer(low, np.uint8)
                found, at = seeds(_mixed(codes + np.uint64(1)))
                held.append((found, np.full(len(found), doc), at))
                size += len(found)
                if size >= PACK_SEEDS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        columns = zip(*_packs(*map(np.concatenate, zip(*held)), parts, _SEED_BYTES))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PACK_TYPES)], names=["part", "hashes", "docs", "places"])

    return run


def _holders(parts: int):
    """Turns the packs of one part into packs of matches, dealt to parts by document.

    Each place of a hash that several documents have matches the first document
    and the last one before its own.  The first document's own places are among
    them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for short, docs, places in zip(*(column.to_pylist() for column in batch.columns)):
                doc, at = from_planes(docs, np.int64), from_planes(places, np.int32)
                wide = np.zeros((len(doc), 8), np.uint8)
                wide[:, : len(short) // len(doc)] = np.frombuffer(short, np.uint8).reshape(len(doc), -1)
                held.append((wide.view("<u8").ravel(), doc, at))
        if not held:
            return
        seed, doc, at = map(np.concatenate, zip(*held))
        del held
        columns = holder_matches(seed, doc, at)
        # Neighbouring matches of one document pack into few bytes.
        order = np.lexsort((columns[2], columns[0]))
        part = (_mixed(columns[0].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)[order]
        rows = [
            (i, *(planes(column[r]) for column in columns[:4]), columns[4][r].tobytes())
            for i, r in ((i, order[r]) for i, r in _by_part(part, parts))
        ]
        if rows:
            types = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_MATCH_NAMES)

    return run


def holder_matches(seed: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents, those they match, the places in both, and the kinds of the matches."""
    order = np.argsort(seed, kind="stable")
    seed = seed[order]
    alone = np.append(True, seed[1:] != seed[:-1]) & np.append(seed[1:] != seed[:-1], True)
    order, seed = order[~alone], seed[~alone]
    doc, at = doc[order], at[order]
    order = np.lexsort((at, doc, seed))
    seed, doc, at = seed[order], doc[order], at[order]
    new = np.append(True, seed[1:] != seed[:-1])[: len(seed)]
    new_doc = new | np.append(True, doc[1:] != doc[:-1])[: len(seed)]
    begin, holder = np.flatnonzero(new), np.flatnonzero(new_doc)
    first = begin[np.cumsum(new) - 1]
    own = np.cumsum(new_doc) - 1
    before = np.maximum(holder[np.maximum(own - 1, 0)], first)
    shared = np.repeat(np.logical_or.reduceat(new_doc & ~new, begin) if len(begin) else new, np.diff(np.append(begin, len(seed))))
    repeated = (np.bincount(own)[own] > 1).astype(np.uint8) * np.uint8(_REPEATED)
    other = np.flatnonzero((doc != doc[first]) & (doc[before] != doc[first]))
    shared = np.flatnonzero(shared)
    rows, to = np.concatenate([shared, other]), np.concatenate([first[shared], before[other]])
    kind = repeated[rows] | np.repeat(np.array([0, _LATER], np.uint8), [len(shared), len(other)])
    return doc[rows], doc[to], at[rows], at[to], kind


def _matches(packs: DataFrame, parts: int) -> DataFrame:
    """Matches of equal hashes, all of a document's in one part."""
    dealt_out = packs.repartitionById(parts, F.col("part")).select("hashes", "docs", "places")
    found = dealt_out.mapInArrow(_holders(parts), _MATCH)
    # A document's matches are twice as many as its own words at most.
    return found.repartitionById(parts, F.col("part")).drop("part")


def shared_runs(
    doc: np.ndarray, first_doc: np.ndarray, at: np.ndarray, first_at: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of ``words`` words whose every seed is shared, with their documents and positions.

    Runs whose seeds all match one passage of one document are left out: their
    equals match it, too.  Matches are ordered by document and position.  Equal
    seeds have the same first place, so equal runs have the same hash.
    """
    count = words - SEED_WORDS + 1
    if len(doc) < count:
        return np.empty(0, np.uint64), doc[:0], at[:0]
    mixed = _mixed(_mixed(first_doc.astype(np.uint64)) + first_at.astype(np.uint64))
    width = 1
    while width < count:
        step = min(width, count - width)
        mixed = _mixed(mixed[:-step] * _PRIME + mixed[step:])
        width += step
    last = count - 1
    whole = (doc[last:] == doc[: len(doc) - last]) & (at[last:] - at[: len(at) - last] == last)
    shift = at - first_at
    turns = np.cumsum(np.append(False, (first_doc[1:] != first_doc[:-1]) | (shift[1:] != shift[:-1])))
    whole &= turns[last:] > turns[: len(turns) - last]
    return mixed[whole] + np.uint64(words), doc[: len(whole)][whole], at[: len(whole)][whole]


def repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in an earlier document too.

    A row says that the ``n_words`` words of document ``id_col`` from number
    ``start_word`` on, counted from 0, repeat the passage that begins at word
    ``first_start_word`` of ``first_id``, with at least ``similarity`` of them
    equal.  Documents are ordered by id.  A passage can have rows for several
    earlier documents; one that lies inside another passage of its document
    has none.  An exact repeat is found whichever documents hold parts of it.
    A changed one is found by the words between its changes; it is missed if
    all of these also stand both in a document before the one that it repeats
    and in one between the two.  Words are compared by one byte of their hashes, so one of 256
    changed words counts as equal.  A run of one short phrase is looked for
    only where its first document begins to repeat it, and may be missed
    elsewhere.

    Null and empty texts and rows without an id give nothing; neither do
    repeats within one document, or rows that share an id.  Other columns are
    left out.
    """
    known = stored(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("doc"), word_codes(F.col(text_col)).alias("w"))
        .select("doc", "w.*").where(F.length("words") >= min_words),
        "passage_words",
    )
    total = known.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(parallelism(docs.sparkSession), -(-total // PART_SEEDS))
    by_seed = stored(
        _matches(known.select("doc", "words", "more").mapInArrow(_seed_packs(parts), _PACK), parts)
        .mapInArrow(_chained(SEED_WORDS, min_words, parts), f"{_CHAIN}, {_PACK}, run_words int"),
        "passage_seed_chains",
    )
    chains = by_seed.where("doc IS NOT NULL").select(*_CHAIN_NAMES)
    runs = by_seed.where("part IS NOT NULL")
    for length in _run_lengths(min_words):
        longer = _matches(runs.where(F.col("run_words") == length).select("part", "hashes", "docs", "places"), parts)
        chains = chains.unionByName(longer.mapInArrow(_chained(length, min_words), f"{_CHAIN}, {_PACK}, run_words int").select(*_CHAIN_NAMES))
    chains = stored(_without_inner_runs(chains), "passage_chains")
    words = known.select("doc", "words")
    there = words.select(F.col("doc").alias("first_doc"), F.col("words").alias("first_words"))
    with_first = dealt(chains).join(there, "first_doc").withColumn("first_words", _part("first_words", "first_starts"))
    both = dealt(with_first).join(words, "doc").withColumn("words", _part("words", "starts"))
    found = both.select("doc", "first_doc", "starts", "first_starts", "ends", "words", "first_words").mapInArrow(
        _aligned(min_words, similarity),
        "doc long, start_word int, n_words int, first_id long, first_start_word int, similarity double",
    )
    end = F.col("start_word") + F.col("n_words")
    earlier = Window.partitionBy("doc").orderBy("start_word", F.desc("n_words"), "first_id", "first_start_word")
    reached = F.max(end).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    outer = found.withColumn("reached", F.coalesce(reached, F.lit(-1))).where(F.col("reached") < end).drop("reached")
    return outer.withColumnRenamed("doc", id_col)


def _run_lengths(min_words: int) -> list[int]:
    return sorted({length for length in (RUN_WORDS, min_words) if SEED_WORDS < length <= min_words})


def _without_inner_runs(chains: DataFrame) -> DataFrame:
    """The chains but for those inside a single stretch of the same two documents and shift."""
    start, end = F.element_at("starts", 1), F.element_at("ends", -1)
    one = F.size("starts") == 1
    same = Window.partitionBy("doc", "first_doc", start - F.element_at("first_starts", 1))
    before = same.orderBy(start, F.desc(end), F.size("starts")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.when(one, end)).over(before), F.lit(-1))
    return chains.withColumn("reached", reached).where(~one | (F.col("reached") < end)).drop("reached")


def _part(words: str, starts: str) -> Column:
    """The words around a chain: from MARGIN before its first match to MARGIN after its last."""
    begin = F.greatest(F.element_at(starts, 1) - MARGIN, F.lit(0))
    end = F.element_at(starts, -1) + (F.element_at("ends", -1) - F.element_at("starts", -1)) + MARGIN
    return F.substring(F.col(words), begin + 1, end - begin)


def _chained(words: int, min_words: int, parts: int = 0):
    """Turns matches of ``words`` words into chains that may belong to a long enough passage.

    With ``parts``, packs of the longer runs whose seeds are all shared follow.
    Where a document repeats a phrase over and over, its seeds all match one
    place, so a chain with such a seed is kept however short it is.
    """
    least = min(CHAIN_WORDS, min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [
            (*(from_planes(c, kind) for c, kind in zip(row, (np.int64, np.int64, np.int32, np.int32))), np.frombuffer(row[4], np.uint8))
            for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))
        ]
        if not held:
            return
        doc, first_doc, at, first_at, kind = map(np.concatenate, zip(*held))
        del held
        chains = chain_matches(doc, first_doc, at, first_at, kind & _REPEATED, words, least, min_words)
        while some := list(islice(chains, 1 << 14)):
            yield table(some, [])
        if parts:
            first = np.flatnonzero(kind & _LATER == 0)
            order = first[np.lexsort((at[first], doc[first]))]
            for length in _run_lengths(min_words):
                runs = shared_runs(doc[order], first_doc[order], at[order], first_at[order], length)
                yield table([], [(*p, length) for p in _packs(*runs, parts, _RUN_BYTES)])

    def table(chains: list, packs: list) -> pa.RecordBatch:
        sides = [(chains, _CHAIN_TYPES, packs), (packs, [*_PACK_TYPES, pa.int32()], chains)]
        columns = []
        for own, types, others in sides:
            values = list(zip(*own)) or [[None] * len(others)] * len(types)
            columns += [pa.array(v, t) for v, t in zip(values, types)]
        return pa.RecordBatch.from_arrays(columns, names=[*_CHAIN_NAMES, "part", "hashes", "docs", "places", "run_words"])

    return run


def chain_matches(
    doc: np.ndarray, first_doc: np.ndarray, at: np.ndarray, first_at: np.ndarray, repeated: np.ndarray,
    words: int, least: int, min_words: int,
) -> Iterator[tuple[int, int, list[int], list[int], list[int]]]:
    """Chains of matches: both documents, and where the chain's stretches start in each and end in the later one.

    Matches the same distance apart in both documents form a stretch.  One that
    lies inside a passage of equal words adds nothing, whichever document that
    one repeats; the others are chained.  Chains shorter than ``least`` words
    are left out unless their document repeats a seed among them.
    """
    later = doc > first_doc
    doc, first_doc, at, first_at, repeated = (x[later] for x in (doc, first_doc, at, first_at, repeated))
    if not len(doc):
        return
    shift = at - first_at
    order = np.lexsort((at, shift, first_doc, doc))
    doc, first_doc, at, first_at, shift = doc[order], first_doc[order], at[order], first_at[order], shift[order]
    step = np.diff(at)
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(first_doc) != 0) | (np.diff(shift) != 0) | (step > max(STEP_WORDS, words))
    begin = np.flatnonzero(new)
    finish = np.append(begin[1:], len(doc)) - 1
    repeated = np.maximum.reduceat(repeated[order], begin)
    holes = np.add.reduceat(~new & (np.append(0, step) > words), begin)
    doc, first_doc, start, first_start, end = doc[begin], first_doc[begin], at[begin], first_at[begin], at[finish] + words
    outer = _not_inside(doc, start, end, (holes == 0) & (end - start >= min_words))
    doc, first_doc, start, first_start, end, repeated = (x[outer] for x in (doc, first_doc, start, first_start, end, repeated))
    pair = np.ones(len(doc), bool)
    pair[1:] = (np.diff(doc) != 0) | (np.diff(first_doc) != 0)
    cuts = np.flatnonzero(pair)
    # Most pairs of documents share a few words only.
    long_enough = np.maximum.reduceat(end, cuts) - np.minimum.reduceat(start, cuts) >= least
    wanted = long_enough | (np.maximum.reduceat(repeated, cuts) > 0)
    for i, j in zip(cuts[wanted].tolist(), np.append(cuts[1:], len(doc))[wanted].tolist()):
        for members in best_chains(start[i:j], first_start[i:j], end[i:j]) if j - i > 1 else [[0]]:
            members = [i + m for m in members]
            if end[members[-1]] - start[members[0]] >= least or repeated[members].any():
                yield int(doc[i]), int(first_doc[i]), start[members].tolist(), first_start[members].tolist(), end[members].tolist()


def _not_inside(doc: np.ndarray, start: np.ndarray, end: np.ndarray, sure: np.ndarray) -> np.ndarray:
    """The stretches that lie inside no ``sure`` one of the same document; of equal sure ones the first."""
    order = np.lexsort((~sure, -end, start, doc))
    # Ends of a later document lie beyond all those before it.
    base = np.cumsum(np.diff(doc[order], prepend=doc[order][:1]) != 0) * (end.max(initial=0) + 1)
    reached = np.maximum.accumulate(np.where(sure[order], end[order] + base, base))
    return np.sort(order[np.append(True, (end[order] + base)[1:] > reached[:-1])[: len(order)]])


def best_chains(start: np.ndarray, first_start: np.ndarray, end: np.ndarray) -> list[list[int]]:
    """Stretches joined into chains that keep their order in both documents.

    A stretch follows the earlier one that gives it the highest score: words
    matched less the cost of the gaps.  Scores wait in a Fenwick tree by where
    their stretch ends in the first document, so each stretch looks up the best
    one before it in logarithmic time.
    """
    length = end - start
    first_end = first_start + length
    places = np.unique(first_end)
    slot = np.searchsorted(places, first_end) + 1
    reach = np.searchsorted(places, first_start + SEED_WORDS, side="right")
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(places) + 1)
    score, before = length.astype(float), np.full(len(start), -1)
    by_end, waiting = np.argsort(end, kind="stable"), 0
    for i in np.argsort(start, kind="stable").tolist():
        # Neighbouring stretches may share the words of one seed.
        while waiting < len(by_end) and end[by_end[waiting]] <= start[i] + SEED_WORDS:
            j = int(by_end[waiting])
            waiting += 1
            if j == i:
                continue
            entry, node = (score[j] + GAP_COST * (end[j] + first_end[j]), j), int(slot[j])
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        best, node = (-np.inf, -1), int(reach[i])
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - GAP_COST * (start[i] + first_start[i])
        j = best[1]
        if gain > 0 and start[i] - end[j] <= GAP_WORDS and first_start[i] - first_end[j] <= GAP_WORDS:
            score[i] += gain
            before[i] = j
    chains, used = [], np.zeros(len(start), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(chain[::-1])
    return chains


def _aligned(min_words: int, similarity: float):
    """Turns chains with the words around them into passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, first_doc, starts, first_starts, ends, words, first_words in zip(*(c.to_pylist() for c in batch.columns)):
                begin, first_begin = max(0, starts[0] - MARGIN), max(0, first_starts[0] - MARGIN)
                equal, partner = align(
                    np.frombuffer(words, np.uint8), np.frombuffer(first_words, np.uint8),
                    [s - begin for s in starts], [s - first_begin for s in first_starts],
                )
                for i, j in similar_stretches(equal, similarity):
                    if j - i >= min_words:
                        found.append((doc, begin + i, j - i, first_doc, first_begin + int(partner[i]), float(equal[i:j].mean())))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]
            names = ["doc", "start_word", "n_words", "first_id", "first_start_word", "similarity"]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def align(words: np.ndarray, first_words: np.ndarray, starts: list[int], first_starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which words equal their partner in the first document, and each word's partner.

    Stretches lie on their own shift between the documents.  Between two of
    them the shift changes where that makes the most words equal.
    """
    at = np.arange(len(words))
    partner = at - (starts[0] - first_starts[0])
    for i in range(1, len(starts)):
        old, new = starts[i - 1] - first_starts[i - 1], starts[i] - first_starts[i]
        low, high = starts[i - 1], max(starts[i], starts[i - 1])
        span = at[low:high]
        gained = np.cumsum(_equal(words, first_words, span, span - old)) - np.cumsum(_equal(words, first_words, span, span - new))
        turn = low + (int(np.argmax(gained)) + 1 if len(gained) and gained.max() > 0 else 0)
        partner[turn:] = at[turn:] - new
    # Beyond the last seed on either side, too few words are left for another one.
    for side in (at[starts[-1]:], at[: starts[0] + SEED_WORDS][::-1]):
        partner[side] = _drifted(words, first_words, side, partner[side])
    return _equal(words, first_words, at, partner), partner


def _drifted(words: np.ndarray, first_words: np.ndarray, at: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """Partners for the words from a stretch outwards, after the change of shift that makes most of them equal.

    The shift stays unless a change makes as many more words equal as a seed has.
    """
    turned = partner + _DRIFTS[:, None]
    equal = np.cumsum(_equal(words, first_words, at, turned), axis=1)
    total = equal[0] + equal[:, -1:] - equal
    drift, turn = np.unravel_index(int(total.argmax()), total.shape)
    if total[drift, turn] < equal[0, -1] + SEED_WORDS:
        return partner
    return np.append(partner[: turn + 1], turned[drift, turn + 1:])


def _equal(words: np.ndarray, first_words: np.ndarray, at: np.ndarray, partner: np.ndarray) -> np.ndarray:
    inside = (partner >= 0) & (partner < len(first_words))
    return inside & (first_words.take(partner, mode="clip") == words[at])


def similar_stretches(equal: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Stretches that begin and end with equal words, of which at least ``similarity`` are equal.

    An equal word adds to a running score and another takes off as much as
    keeps the score above zero at that similarity; a stretch ends at its
    highest score.
    """
    cost = similarity / (1 - similarity) if similarity < 1 else np.inf
    edges = np.flatnonzero(np.diff(equal)) + 1
    cuts = [0, *edges.tolist(), len(equal)]
    start, score, best, best_end = 0, 0.0, 0.0, 0
    for i, j in zip(cuts[:-1], cuts[1:]):
        if equal[i] if i < len(equal) else False:
            if not score:
                start = i
            score += j - i
            if score > best:
                best, best_end = score, j
            continue
        score -= cost * (j - i)
        if score <= 0 or best - score > cost * GAP_WORDS:
            if best:
                yield start, best_end
            score, best = 0.0, 0.0
    if best:
        yield start, best_end


def without_repeats(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the words that ``passages`` gives, as ``repeated_passages`` returns them.

    The first document keeps each passage.  Documents of which no word is left
    are dropped; those that lose nothing keep their text as it is.
    """
    cuts = stored(
        passages.groupBy(id_col).agg(F.collect_set(F.struct("start_word", "n_words")).alias("__cuts")), "passage_cuts"
    ).withColumnRenamed(id_col, "__doc")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([
            text if not found else remove_words(text, [(s["start_word"], s["n_words"]) for s in found])
            for text, found in zip(texts.to_pylist(), spans.to_pylist())
        ], pa.string())

    joined = docs.join(dealt(cuts), F.col(id_col).cast("long") == F.col("__doc"), "left")
    lost = F.col("__cuts").isNotNull()
    # Only texts that lose words go through Python.
    left = cut(F.when(lost, F.col(text_col).cast("string")), F.col("__cuts"))
    kept = joined.withColumn("__left", left).where(~lost | (F.length("__left") > 0))
    return kept.withColumn(text_col, F.coalesce("__left", text_col)).select(*docs.columns)


def remove_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words and the white space after them."""
    data = text.encode("utf-8", "surrogatepass")
    starts, _ = word_bounds(data)
    edges = np.append(starts, len(data))
    kept, at = [], 0
    for start, count in sorted(spans):
        kept.append(data[at: max(at, edges[start])])
        at = max(at, int(edges[min(start + count, len(starts))]))
    left = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
    return left if left.strip() else ""
