"""Long byte strings that stand more than once in a corpus, and texts without them.

Every position of every text begins a string of ``least`` bytes.  To find the
equal ones, strings are sorted into groups from their most significant bytes
on, a pass for each depth, and only as deep as ``least``.  The most significant
bytes of a string are those of the short piece within it whose hash is the
smallest; its neighbours mostly share that piece, so a run of neighbouring
strings is sorted as one.  A group of one run leaves at once.  Runs that are
equal from end to end are repeated.  The others are cut into shorter runs by a
longer piece in the next pass, and in the last one, the piece is the string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.packs import from_planes, planes
from lodgeflow.llm.tables import dealt, parallelism, stored

# Strings that are hashed at once, and runs that a task sorts at once.
CHUNK = 1 << 18
HELD_RUNS = 1 << 19

_PRIMES = np.uint64(0x100000001B3), np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2 * CHUNK - 1)

# Bytes kept of a piece's hash.  Chance equality costs a look at the next depth, no more.
_PIECE_BYTES = 5

# What is known of a run whose piece is sent on to be compared with those of other tasks.
_ALONE, _REPEATED, _MIXED = 0, 1, 2

_PACK = "part int, pieces binary, spans binary, docs binary, twins binary, starts binary, sizes binary, states binary"
_FOUND = "doc long, twin int, start int, size int, repeated boolean, open boolean"


def piece_counts(least: int) -> list[int]:
    """How many pieces a string of ``least`` bytes has in each pass: fewer and longer ones, the last time one."""
    counts, count = [], 1 << max(0, (2 * least // 3).bit_length() - 1)
    while count > 8:
        counts.append(count)
        count //= 8
    return [*counts, 1]


@cache
def _powers(prime: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(prime, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, p, np.uint64)) for p in (np.uint64(prime), inverse))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def string_runs(data: np.ndarray, offsets: np.ndarray, least: int, pieces: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings that share their piece of smallest hash.

    ``data`` holds texts one after another, cut at ``offsets``.  For each run:
    its text, where it starts in ``data``, how many strings it has, the hash
    of the piece, and one of all its bytes and the piece's place in them.
    """
    piece = least - pieces + 1
    for a in range(0, len(data) - least + 1, CHUNK):
        part = data[a: a + CHUNK + least - 1].astype(np.uint64) + np.uint64(1)
        count = len(part) - least + 1
        sums, inverses = [], []
        for prime in _PRIMES:
            powers, inverse = _powers(int(prime), CHUNK + least)
            sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers[: len(part)])]))
            inverses.append(inverse)
        hashes = _mixed((sums[0][piece:] - sums[0][:-piece]) * inverses[0][: len(part) - piece + 1])
        # The place breaks ties, so equal strings have the same piece.
        smallest, width = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
        while width < pieces:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        first, last = np.searchsorted(offsets, [a, a + count - 1], side="right") - 1
        text = np.repeat(np.arange(first, last + 1), np.diff(np.clip(offsets[first: last + 2], a, a + count)))
        whole = np.arange(a, a + count) + least <= offsets[text + 1]
        new = np.ones(count, bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], count)
        begin, end = begin[whole[begin]], end[whole[begin]]
        at = (smallest[begin] & _PLACE).astype(np.int64)
        span = (sums[1][end + least - 1] - sums[1][begin]) * inverses[1][begin]
        shape = (at - begin).astype(np.uint64) << np.uint64(32) | (end - begin).astype(np.uint64)
        yield text[begin], begin + a, end - begin, hashes[at], _mixed(span + _mixed(shape))


def judged(piece: np.ndarray, span: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which runs are repeated from end to end, and which need a longer piece.

    Where runs with the same piece differ, one of each kind stays open, so that
    the others find their equals in it.  The third and fourth result say which
    run stands for its piece, and what is known of the piece.
    """
    order = np.lexsort((span, piece))
    new = np.ones(len(order), bool)
    new[1:] = piece[order][1:] != piece[order][:-1]
    new_span = new.copy()
    new_span[1:] |= span[order][1:] != span[order][:-1]
    group, kind = np.cumsum(new) - 1, np.cumsum(new_span) - 1
    size, spans = np.bincount(group), np.bincount(group, new_span)
    mixed = ((spans > 1) | (np.bincount(group, state[order] == _MIXED) > 0))[group]
    repeated = (np.bincount(kind)[kind] > 1) | (state[order] == _REPEATED)
    columns = repeated, mixed & (new_span | ~repeated), new, np.where(mixed, _MIXED, np.where(size[group] > 1, _REPEATED, _ALONE))
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return tuple(column[back] for column in columns)


def _packs(least: int, pieces: int, parts: int):
    """Turns texts into packs of runs, dealt to parts by their piece.

    A task sorts its own runs first and sends each piece on once, so a piece
    that very many texts share has no more runs in its part than there are
    tasks.  What is known of the others goes with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc, twin, at = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            texts = batch.column(3)
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(data or b"", np.uint8)
            for text, start, count, piece, span in string_runs(data[offsets[0]: offsets[-1]], offsets - offsets[0], least, pieces):
                held.append((piece, span, doc[text], twin[text], (start - offsets[text] + offsets[0] + at[text]).astype(np.int32), count.astype(np.int32)))
                size += len(text)
                if size >= HELD_RUNS:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield packed(*map(np.concatenate, zip(*held)))

    def packed(piece: np.ndarray, span: np.ndarray, *places: np.ndarray) -> pa.RecordBatch:
        repeated, still_open, first, state = judged(piece, span, np.zeros(len(piece), np.int8))
        sent, done = np.flatnonzero(first), np.flatnonzero((~first | (state == _MIXED)) & (repeated | still_open))
        rows = [
            (i, (piece[s] // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PIECE_BYTES].tobytes(), span[s].tobytes(), *columns(places, s), state[s].astype(np.uint8).tobytes())
            for i, s in by_part(sent, (piece[sent] % np.uint64(parts)).astype(np.int64))
        ]
        known = (repeated + 2 * still_open).astype(np.uint8)
        rows += [(i, b"", b"", *columns(places, s), known[s].tobytes()) for i, s in by_part(done, done * parts // len(piece))]
        types = [pa.int32(), *[pa.binary()] * 7]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in _PACK.split(", ")])

    def by_part(rows: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            yield i, rows[order[cuts[i]: cuts[i + 1]]]

    def columns(places: tuple[np.ndarray, ...], rows: np.ndarray) -> list[bytes]:
        doc, twin, start, size = (p[rows] for p in places)
        return [planes(doc), twin.tobytes(), planes(start), planes(size)]

    return run


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns the packs of one part into the runs that are repeated or still open."""
    held = []
    for batch in batches:
        for piece, span, doc, twin, start, size, state in zip(*(c.to_pylist() for c in batch.columns)):
            state = np.frombuffer(state, np.uint8)
            places = from_planes(doc, np.int64), np.frombuffer(twin, np.int32), from_planes(start, np.int32), from_planes(size, np.int32)
            if not piece:
                yield from rows(places, state & 1 > 0, state & 2 > 0)
                continue
            wide = np.zeros((len(state), 8), np.uint8)
            wide[:, :_PIECE_BYTES] = np.frombuffer(piece, np.uint8).reshape(-1, _PIECE_BYTES)
            held.append((wide.view("<u8").ravel(), np.frombuffer(span, np.uint64), state, *places))
    if held:
        piece, span, state, *places = map(np.concatenate, zip(*held))
        del held
        repeated, still_open, _, _ = judged(piece, span, state)
        own = state != _MIXED
        yield from rows(places, repeated & own, still_open & own)


def rows(places: tuple[np.ndarray, ...], repeated: np.ndarray, still_open: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Batches of the runs that are one or the other."""
    kept = np.flatnonzero(repeated | still_open)
    for i in range(0, len(kept), 1 << 16):
        some = kept[i: i + (1 << 16)]
        columns = [*(p[some] for p in places), repeated[some], still_open[some]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])


def _open_pieces(least: int):
    """Turns texts with their open runs into the pieces of text that these cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, twin, at, data, runs in zip(*(c.to_pylist() for c in batch.columns)):
                start = np.array([r["start"] for r in runs])
                end = start + [r["size"] for r in runs]
                inside = (start >= at) & (end + least - 1 <= at + len(data))
                for i, j in merged(start[inside], end[inside]):
                    found.append((doc, twin, i, data[i - at: j - at + least - 1]))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "twin", "at", "data"])

    return run


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The stretches that overlapping or touching ones make up."""
    order = np.argsort(start, kind="stable")
    start, reached = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reached[:-1])[: len(start)])
    return list(zip(start[new].tolist(), reached[np.append(new[1:], len(start)) - 1].tolist())) if len(start) else []


def _cut(text: Column, cuts: Column) -> Column:
    """The bytes that the cuts leave, and how many bytes go in how many stretches; null without cuts."""

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def run(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for data, found in zip(texts.to_pylist(), cuts.to_pylist()):
            if found is None:
                stretches, data = [], None
            else:
                stretches = merged(*(np.array([c[side] for c in found]) for side in ("start", "end")))
            edges = [0, *(edge for stretch in stretches for edge in stretch), None]
            kept.append(data and b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2])))
            removed.append(sum(j - i for i, j in stretches))
            spans.append(len(stretches))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return run(text, cuts)


def without_repeated_bytes(docs: DataFrame, least: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that a string of ``least`` bytes covers which also starts elsewhere.

    Elsewhere is any other place in any text, in the same one too, and
    overlapping strings count.  No copy stays, not even the first.  Strings
    are bytes of UTF-8 and do not reach from one text into another.

    Returns ``id_col`` and, for its text, ``n_bytes``, ``n_removed``, the
    number of stretches removed as ``n_spans`` and the rest in binary as
    ``kept``, which may begin or end within a character.  There is one row for
    each row of ``docs``, those with a null or repeated id included; a null
    text counts as empty.  Repeated rows are texts of their own, so their
    strings are repeated.  Other columns are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Rows without an id or with the same one are told apart by their text.
    texts = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("data"), F.xxhash64(text).alias("own"), F.hash(text).alias("twin"))
    texts = texts.select("id", F.coalesce(F.col("id").cast("long"), "own").alias("doc"), "twin", "data")
    known, cuts = texts.select("doc", "twin", F.lit(0).alias("at"), "data"), None
    for pieces in piece_counts(least):
        size = known.agg(F.sum(F.length("data"))).first()[0] or 0
        parts = max(parallelism(docs.sparkSession), 3 * size // pieces // HELD_RUNS)
        packs = known.where(F.length("data") >= least).mapInArrow(_packs(least, pieces, parts), _PACK)
        dealt_out = packs.repartitionById(parts, F.col("part")).drop("part")
        found = stored(dealt_out.mapInArrow(_found, _FOUND), "repeated_byte_runs")
        ends = found.where("repeated").select("doc", "twin", F.struct("start", (F.col("start") + F.col("size") + least - 1).alias("end")).alias("cut"))
        cuts = ends if cuts is None else cuts.union(ends)
        if pieces > 1:
            runs = found.where("open").groupBy("doc", "twin").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
            inside = known.join(dealt(runs), ["doc", "twin"]).select("doc", "twin", "at", "data", "runs")
            known = stored(inside.mapInArrow(_open_pieces(least), "doc long, twin int, at int, data binary"), "open_byte_pieces")
    cuts = cuts.groupBy("doc", "twin").agg(F.collect_set("cut").alias("cuts"))
    left = texts.join(dealt(cuts), ["doc", "twin"], "left").withColumn("cut", _cut(F.when(F.col("cuts").isNotNull(), F.col("data")), F.col("cuts")))
    return left.select(
        F.col("id").alias(id_col), F.length("data").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.coalesce("cut.kept", "data").alias("kept"),
    )
