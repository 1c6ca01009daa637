"""Texts as a row of independent zstandard frames that can be entered at any line.

Each frame holds a bounded piece of UTF-8 text and the number of line feeds in
it, so a place in the text is found by decompressing the one frame around it.
The frames of a text in a row are themselves a valid zstandard file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

FRAME_BYTES = 1 << 16
_FOLLOWING = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a character
_writer = zstandard.ZstdCompressor(level=1)
_reader = zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    data: bytes
    feeds: int
    chars: int


def frame(piece: bytes) -> Frame:
    return Frame(_writer.compress(piece), piece.count(b"\n"), len(piece.translate(None, _FOLLOWING)))


def frames(text: bytes, size: int = FRAME_BYTES) -> list[Frame]:
    """``text`` in frames of ``size`` bytes; the empty text has none."""
    return [frame(text[i:i + size]) for i in range(0, len(text), size)]


def content(found: Iterable[Frame]) -> Iterator[bytes]:
    """The text's pieces, one frame at a time."""
    return (_reader.decompress(f.data) for f in found)


def lines(found: list[Frame]) -> int:
    """Number of lines; a last one without a line feed counts."""
    return sum(f.feeds for f in found) + bool(found and not _reader.decompress(found[-1].data).endswith(b"\n"))


def split(found: list[Frame], line: int) -> tuple[list[Frame], list[Frame]]:
    """The frames before and behind the first ``line`` lines; only the frame that holds the cut is opened."""
    if line <= 0:
        return [], found
    for i, f in enumerate(found):
        if line <= f.feeds:
            piece = _reader.decompress(f.data)
            at = len(piece) - len(piece.split(b"\n", line)[-1])
            halves = [[frame(half)] if half else [] for half in (piece[:at], piece[at:])]
            return found[:i] + halves[0], halves[1] + found[i + 1:]
        line -= f.feeds
    return found, []


def digest(found: Iterable[Frame]) -> str:
    """SHA-256 of the text, streamed frame by frame."""
    total = hashlib.sha256()
    for piece in content(found):
        total.update(piece)
    return total.hexdigest()


def find(found: list[Frame], mark: bytes) -> int:
    """Byte at which ``mark`` first starts, also across frames; -1 if it doesn't occur."""
    before, tail = 0, b""
    for piece in content(found):
        at = (tail + piece).find(mark)
        if at >= 0:
            return before - len(tail) + at
        before += len(piece)
        tail = (tail + piece)[1 - len(mark):] if len(mark) > 1 else b""
    return -1


def cut(found: list[Frame], start: int, end: int | None = None) -> list[Frame]:
    """The frames of the bytes from ``start`` to ``end``."""
    out, at = [], 0
    for f, piece in zip(found, content(found)):
        part = piece[max(0, start - at):None if end is None else max(0, end - at)]
        if part:
            out.append(f if len(part) == len(piece) else frame(part))
        at += len(piece)
    return out
