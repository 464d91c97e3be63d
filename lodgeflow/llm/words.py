"""Splitting whole texts into words, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterator

# Characters of a text that are split into words at once.
PIECE_CHARS = 1 << 20


def text_pieces(text: str | None, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, each cut before an ASCII blank or line end.

    No word is cut: a text without such a place stays whole.  Null gives nothing.
    """
    if not text:
        return
    start = 0
    while len(text) - start > size:
        end = min((at for at in (text.find(" ", start + size), text.find("\n", start + size)) if at >= 0), default=-1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of each piece in UTF-8 with A-Z in lower case.

    A word is a run of characters other than blank, tab, line feed, vertical
    tab, form feed and carriage return.
    """
    for piece in text_pieces(text):
        yield piece.encode("utf-8", "surrogatepass").lower().split()
