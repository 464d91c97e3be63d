"""Repeated byte strings, against a plain count of every string in small texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lodgeflow.llm.repeated_bytes import piece_counts, without_repeated_bytes


def plain(texts: list[str | None], least: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i: i + least] for d in data for i in range(len(d) - least + 1))
    found = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - least + 1):
            if count[d[i: i + least]] > 1:
                gone[i: i + least] = [True] * least
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(found)


def texts(rng: random.Random) -> list[str | None]:
    def own(n):
        return "".join(rng.choices("abcdefgh é日 ", k=n))

    line, copied = own(90), own(900)
    near = [copied[:i] + "X" + copied[i + 1:] for i in rng.choices(range(900), k=20)]
    shared = [own(rng.randrange(200)) + line[rng.randrange(40):] + own(150) for _ in range(60)]
    return [None, "", "short", own(39), "z" * 500, own(5) * 80, *[copied] * 30, *near, *shared, own(300) + line + own(30) + line]


@pytest.mark.parametrize("least", [7, 40, 200])
def test_equal_to_counting_every_string(spark, least):
    rows = texts(random.Random(least))
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(rows))]
    docs = spark.createDataFrame(list(zip(ids, rows, rows, rows)), "doc_id long, text string, data string, start string")
    got = without_repeated_bytes(docs, least).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(rows, least)
    assert Counter(r.doc_id for r in got) == Counter(ids)


def test_a_repeat_across_the_end_of_a_chunk(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(50_000)]
    long = " ".join(rng.choices(words, k=60_000))
    part = long[262_000: 262_500]
    docs = spark.createDataFrame([(1, long), (2, f"{words[0]}{part}")], "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeated_bytes(docs).collect()}
    assert 500 <= got[1].n_removed < 510 and got[1].n_spans == 1
    assert bytes(got[1].kept) + part.encode() != long.encode() and len(got[1].kept) == len(long) - got[1].n_removed


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_bytes(docs).count() == 0


def test_pieces_grow_to_the_whole_string():
    assert [200 - n + 1 for n in piece_counts(200)] == [73, 185, 200]
    assert piece_counts(1) == [1]
