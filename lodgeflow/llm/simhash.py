"""SimHash near-duplicates by a self-join of the fingerprints' binary trie.

A document's fingerprint takes one bit from the majority of its shingles'
hashes, so texts that share most shingles differ in few bits.  All pairs of
fingerprints within the bit limit are found by walking a binary trie against
itself: a pair of nodes carries the bits in which their prefixes differ, and a
pair over the limit is left with everything below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, local_components
from lodgeflow.llm.tables import parallelism, stored
from lodgeflow.llm.words import word_pieces

BITS = 64
HASH_SEED = 42

# Fingerprints in one block of the trie, 8 bytes each.
BLOCK_ROWS = 32_768

# Pairs of trie nodes, or of fingerprints below them, handled at once.
FRONTIER = 1 << 18

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as an unsigned number; 0 for a text without words.

    Only A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle.  A bit is set when over half of the shingle hashes, repeats
    included, have it set.
    """
    counts, total, kept = np.zeros(BITS, np.int64), 0, []
    for words in word_pieces(text):
        words = kept + words
        kept = words[len(words) - min(len(words), shingle_words - 1):]
        total += _count_bits(words, shingle_words, counts)
    if not total and kept:
        total = _count_bits(kept, len(kept), counts)
    set_bits = np.flatnonzero(2 * counts > total)
    return sum(1 << int(bit) for bit in set_bits)


def _count_bits(words: list[bytes], size: int, counts: np.ndarray) -> int:
    """Add the set bits of the shingle hashes to ``counts``; returns the number of shingles."""
    shingles = len(words) - size + 1
    if shingles <= 0:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:shingles]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[size - 1:].tolist())], dtype="<u8"
    ).view(np.uint8).reshape(-1, 8)
    for byte in range(8):
        counts[8 * byte: 8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ _BYTE_BITS
    return shingles


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    """The text's fingerprint as a signed long with the same bits."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return run(text.cast("string"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Returns ``id_col``, ``fingerprint`` and ``component_id``: the smallest id
    reachable over links between fingerprints that differ in ``max_bits`` bits
    or fewer, the document's own included.  Null and empty texts have
    fingerprint 0 and link like any other.  Ids are whole numbers; a document
    without one keeps its row and gets its fingerprint's component.  Other
    columns are left out, and an empty table gives an empty result.
    """
    prints = docs.select(F.col(id_col).cast("long"), fingerprint_of(F.col(text_col), shingle_words).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct_fingerprints")
    groups = connected_components(trie_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component_ids")
    by_print = stored(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint_groups")
    return prints.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def trie_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    The top levels of the trie are walked by Spark: a block holds the
    fingerprints below one prefix and meets the blocks whose prefixes differ
    in few enough bits.  A task then walks two subtrees together.  It returns,
    for every fingerprint that has a partner there, one link to the smallest
    fingerprint of their group, so no group is written out pair by pair.
    """
    spark = distinct.sparkSession
    depth = max(0, math.ceil(math.log2(max(1, distinct.count() / BLOCK_ROWS)))) + 2
    near = [sum(1 << b for b in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.uint64)
        for batch in batches:
            held = np.concatenate([held, batch.column(0).to_numpy().view(np.uint64)])
            while len(held) > BLOCK_ROWS:
                yield blocks_of(held[:BLOCK_ROWS])
                held = held[BLOCK_ROWS:]
        yield blocks_of(held)

    def blocks_of(prints: np.ndarray) -> pa.RecordBatch:
        prefix = prints >> np.uint64(BITS - depth)
        cuts = np.flatnonzero(np.diff(prefix)) + 1
        parts = [np.sort(part) for part in np.split(prints, cuts) if len(part)]
        return pa.RecordBatch.from_arrays([
            pa.array([int(part[0] >> np.uint64(BITS - depth)) for part in parts], pa.int64()),
            pa.array([int(part[0].view(np.int64)) for part in parts], pa.int64()),
            pa.array([part.tobytes() for part in parts], pa.binary()),
        ], names=["prefix", "part", "prints"])

    ordered = distinct.select("fingerprint").repartitionByRange("fingerprint").sortWithinPartitions("fingerprint")
    blocks = stored(ordered.mapInArrow(pack, "prefix long, part long, prints binary"), "trie_blocks")
    left = blocks.select(
        F.col("prefix").alias("p"), F.col("part").alias("i"), F.col("prints").alias("x"),
        F.explode(F.array(*[F.lit(m).cast("long") for m in near])).alias("flip"),
    ).withColumn("q", F.col("p").bitwiseXOR(F.col("flip")))
    right = blocks.select(F.col("prefix").alias("q"), F.col("part").alias("j"), F.col("prints").alias("y"))
    pairs = left.where("p <= q").join(right, "q").where("p < q OR i <= j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                a, b = subtree_links(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    dealt = pairs.select("x", "y", F.xxhash64("p", "i", "q", "j").alias("pair")).repartition(parallelism(spark), "pair")
    return dealt.select("x", "y").mapInArrow(run, "a long, b long")


def subtree_links(x: np.ndarray, y: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links joining all pairs within ``max_bits`` between two sorted sets of distinct fingerprints.

    A sorted set is a binary trie: a node at some depth is a range whose
    members share that many leading bits.  The walk takes node pairs depth
    first in bounded portions, and compares members once two nodes hold few.
    """
    found_a, found_b = np.empty(0, np.uint64), np.empty(0, np.uint64)
    if not len(x) or not len(y):
        return found_a, found_b
    start = np.array([[0], [len(x)], [0], [len(y)], [0]], dtype=np.int64)
    todo = [(0, start)]
    while todo:
        depth, nodes = todo.pop()
        pairs = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (pairs <= 16) | (depth == BITS)
        a, b = _compare(x, y, nodes[:, small], pairs[small], max_bits)
        if len(a):
            found_a, found_b = _forest(np.concatenate([found_a, a]), np.concatenate([found_b, b]))
        below = _children(x, y, nodes[:, ~small], depth, max_bits)
        for i in range(0, below.shape[1], FRONTIER):
            todo.append((depth + 1, below[:, i: i + FRONTIER]))
    return found_a, found_b


def _children(x: np.ndarray, y: np.ndarray, nodes: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """The pairs of children that differ in few enough bits so far."""
    if not nodes.shape[1]:
        return nodes
    bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
    x_from, x_to, y_from, y_to, apart = nodes
    x_mid, y_mid = _split(x, x_from, bit), _split(y, y_from, bit)
    x_mid, y_mid = np.minimum(x_mid, x_to), np.minimum(y_mid, y_to)
    below = np.concatenate([
        np.stack([x_from, x_mid, y_from, y_mid, apart]), np.stack([x_mid, x_to, y_mid, y_to, apart]),
        np.stack([x_from, x_mid, y_mid, y_to, apart + 1]), np.stack([x_mid, x_to, y_from, y_mid, apart + 1]),
    ], axis=1)
    return below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]


def _split(prints: np.ndarray, start: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the members with ``bit`` set begin below the nodes that begin at ``start``."""
    prefix = prints[start] & ~(bit | (bit - np.uint64(1)))
    return np.searchsorted(prints, prefix | bit)


def _compare(
    x: np.ndarray, y: np.ndarray, nodes: np.ndarray, pairs: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs among all members of each node pair."""
    found = []
    bounds = np.searchsorted(np.cumsum(pairs), np.arange(0, pairs.sum() + FRONTIER, FRONTIER))
    for i, j in zip(bounds[:-1], bounds[1:] + 1):
        n, (x_from, _, y_from, y_to, _) = pairs[i:j], nodes[:, i:j]
        each = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        width = (y_to - y_from)[each]
        a, b = x[x_from[each] + at // width], y[y_from[each] + at % width]
        near = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
        found.append((a[near], b[near]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each node to the smallest of its group."""
    nodes, label = local_components(a, b)
    far = nodes != label
    return nodes[far], label[far]
