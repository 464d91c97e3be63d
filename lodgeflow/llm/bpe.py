"""BPE encoding and decoding as streaming transducers.

The encoder reads a word piece by piece and emits a token as soon as no later
character can change it.  How far it must look ahead follows from the merge
list alone, so its memory does not grow with the word.  The decoder turns
tokens back into text and keeps only the bytes of an unfinished character.

Works with ``tokenizers`` JSON files that hold a BPE model over byte-level
characters, with or without a suffix for word ends.
"""

from __future__ import annotations

import codecs
import functools
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from lodgeflow.llm.words import text_pieces

# How byte-level files split text unless they name their own pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words whose tokens an encoder remembers; later words are encoded each time.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 64

# Texts whose tokens a task holds at once.
TEXTS_AT_ONCE = 256


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Characters after a token that can still change it.

    Text to the right changes a token only through a chain of merges: a merge
    takes the token ``left`` that a later merge, further left, would have used
    as the start of its right half.  Each link moves the change left by
    ``len(left)`` and has a later rank than the one before, so the longest
    chain over the merge list bounds how far a change can travel.
    """
    halves = {a + b: (a, b) for a, b in reversed(merges)}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before, start = 0, right
        while start:
            before = max(before, reach.get(start, 0))
            start = halves[start][0] if start in halves else ""
        moved = len(left) + before
        reach[left] = max(reach.get(left, 0), moved)
        longest = max(longest, moved)
    return longest


@functools.cache
def newer_characters() -> tuple[dict[int, str], dict[int, str]]:
    """Characters on which Unicode tables of different ages disagree: capitals with their lower case, and those of no class.

    Patterns, Python and the tokenizers library each come with tables of their
    own.  For characters that Python's do not know yet, the library is asked.
    Those of no class come with a sign that patterns know as such.
    """
    unknown = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    newer = " ".join(regex.findall(r"\P{Cn}", unknown))
    small = {ord(c): low for c, low in zip(newer[::2], normalizers.Lowercase().normalize_str(newer)[::2]) if c != low}
    classes = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}\s]"), "removed")
    return small, {ord(c): "¤" for piece, _ in classes.pre_tokenize_str(newer) for c in piece}


class Vocabulary:
    """A BPE vocabulary with its merge ranks, text rules and lookahead."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.joins_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        rules = _parts(spec.get("normalizer"), "normalizers")
        self.composes = any(r["type"] == "NFC" for r in rules)
        self.lowers = any(r["type"] == "Lowercase" for r in rules)
        split = [r["pattern"]["Regex"] for r in _parts(spec.get("pre_tokenizer"), "pretokenizers") if r["type"] == "Split"]
        self.word = regex.compile(split[0] if split else BYTE_LEVEL_PATTERN)
        # Runs of white space become one blank, which matters only to patterns that keep some.
        self.blanks = any(r["type"] == "Replace" for r in rules) and bool(self.word.search(" \n\t\u3000"))
        self.marks = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        self.symbols = byte_characters()
        self.small, self.classless = newer_characters()
        self.newer = frozenset(map(chr, self.small | self.classless))

    def words(self, text: str) -> list[str]:
        """The words of normalized text."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.word.findall(text)
        text = text.translate(self.small) if self.lowers else text
        return [text[slice(*found.span())] for found in self.word.finditer(text.translate(self.classless))]

    def normalized(self, text: str) -> str:
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        if self.blanks:
            text = regex.sub(r"\s+", " ", text)
        # Letters are lowered one by one: a capital sigma ends no word here.
        return text.replace("Σ", "σ").lower() if self.lowers else text


def _parts(rule: dict | None, of: str) -> list[dict]:
    if not rule:
        return []
    return rule[of] if rule["type"] == "Sequence" else [rule]


@functools.lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once in each Python process."""
    return Vocabulary(path)


class Encoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> Iterator[bytes]:
        """The packed ids of a text, a bounded piece at a time; nothing for null and empty texts."""
        known, encoded, find = self.known, self._word, self.vocab.words
        for part in self._between_marks(text or ""):
            if isinstance(part, int):
                yield part.to_bytes(4, "little")
                continue
            for piece in text_pieces(part):
                yield b"".join([known.get(word) or encoded(word) for word in find(self.vocab.normalized(piece))])

    def _between_marks(self, text: str) -> Iterator[str | int]:
        """Stretches of ordinary text, and the ids of the special tokens between them."""
        if self.vocab.marks is None or not any(mark in text for mark in self.vocab.special):
            yield text
            return
        for part in self.vocab.marks.split(text):
            if part:
                yield self.vocab.special.get(part, part)

    def _word(self, word: str) -> bytes:
        ids = self.vocab.ids
        packed = np.array([ids[t] for t in stream_tokens(word.encode("utf-8"), self.vocab)], dtype="<u4").tobytes()
        if len(word) <= REMEMBERED_CHARS and len(self.known) < REMEMBERED_WORDS:
            self.known[word] = packed
        return packed


def stream_tokens(word: bytes, vocab: Vocabulary) -> Iterator[str]:
    """The tokens of one word, each emitted once the lookahead shows that it is final.

    ``held`` is the text since the last emitted token.  Cutting a word at a
    final token boundary does not change the tokens on either side, so only
    ``held`` is merged again when more characters arrive.
    """
    step = max(64, 2 * vocab.lookahead)
    held: list[str] = []
    symbols = vocab.symbols
    for start in range(0, len(word), step):
        held += [symbols[b] for b in word[start: start + step]]
        if start + step >= len(word):
            break
        # The newest character may still turn out to end the word.
        stable, done = len(held) - 1 - vocab.lookahead, 0
        for token in merged(held[:-1], vocab.ranks):
            if done + len(token) > stable:
                break
            done += len(token)
            yield token
        held = held[done:]
    held[-1] += vocab.word_end
    yield from merged(held, vocab.ranks)


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The symbols after all merges: the earliest rank first, equal ranks from left to right."""
    never = len(ranks)
    rank = [ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
    while rank and (best := min(rank)) < never:
        i = rank.index(best)
        symbols[i] += symbols.pop(i + 1)
        del rank[i]
        if i:
            rank[i - 1] = ranks.get((symbols[i - 1], symbols[i]), never)
        if i < len(rank):
            rank[i] = ranks.get((symbols[i], symbols[i + 1]), never)
    return symbols


class Decoder:
    """Turns token ids into text piece by piece.

    With a byte-level decoder the tokens' bytes run together, and bytes of an
    unfinished character wait for the next piece.  Without one the tokens
    themselves are the text, separated by blanks.
    """

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.bytes = {c: b for b, c in vocab.symbols.items()}
        self.known: dict[int, bytes] = {}

    def decode(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """The text of packed ids, special tokens included."""
        if not self.vocab.joins_bytes:
            separator = ""
            for piece in pieces:
                if piece:
                    yield separator + " ".join(map(self.vocab.tokens.__getitem__, np.frombuffer(piece, "<u4").tolist()))
                    separator = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in pieces:
            yield state.decode(b"".join(map(self._token_bytes, np.frombuffer(piece, "<u4").tolist())))
        yield state.decode(b"", True)

    def _token_bytes(self, token_id: int) -> bytes:
        if token_id not in self.known:
            token = self.vocab.tokens[token_id]
            special = token in self.vocab.special
            self.known[token_id] = token.encode() if special else bytes(self.bytes[c] for c in token)
        return self.known[token_id]


def encoded(text: Column, tokenizer_path: str) -> Column:
    """The text's tokens and what they decode to.

    A struct of ``token_ids`` (binary: little-endian unsigned 32-bit numbers),
    ``n_tokens`` and ``decoded``.  A null text counts as empty and gets no
    tokens.  Every executor reads ``tokenizer_path``, so each must have it.
    """

    @F.arrow_udf("token_ids binary, n_tokens long, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(tokenizer_path)
        encoder, decoder = Encoder(vocab), Decoder(vocab)
        for texts in (batch[i: i + TEXTS_AT_ONCE] for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            ids = [b"".join(encoder.encode(text.as_py())) for text in texts]
            yield pa.StructArray.from_arrays([
                pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array(["".join(decoder.decode([i])) for i in ids], pa.string()),
            ], names=["token_ids", "n_tokens", "decoded"])

    return run(text.cast("string"))
