"""Token ids of whole texts, with each distinct white-space delimited piece encoded once.

Corpora repeat their words, so a worker keeps the ids of the pieces it has
seen.  Pieces end where a non-space character meets a space or a line feed, a
place where the supported tokenizers always cut.  Texts with other white space
or with a special token's string go through the tokenizer whole, so the ids
never differ from a plain call.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np

from zonewatch.llm.common import kept_in_stage

#: White space on whose meaning Python and the tokenizers may differ.
UNUSUAL_SPACE = "\x1c\x1d\x1e\x1f\x85"
#: Marks that are tokens of their own behind a letter.
MARKS = ".,;:!?"


class PieceTokenizer:
    """Encode texts with a ``tokenizers`` file; ids come back as little-endian uint32 bytes.

    ``spaces`` tells whether the tokenizer keeps white space in its tokens
    (byte-level vocabularies) or drops it (vocabularies of whole words).
    ``limit`` bounds the pieces that are remembered: at half of it a new
    memory is begun, into which pieces of the old one move when they are used.
    """

    def __init__(self, path: str, spaces: bool, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaces = spaces
        # whether a token starts a word (it holds the space before it) or, in vocabularies of whole words, ends one
        self.edge = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.edge[[i for t, i in self.tokenizer.get_vocab().items() if (t.startswith("\u0120") if spaces else t.endswith("</w>"))]] = True
        self.limit = limit
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _pieces(self, text: str) -> list[str]:
        if not self.spaces:
            return text.split()
        pieces = text.replace("\n", " \n").replace(" \n \n", " \n\n").split(" ")
        pieces[0] = " " + pieces[0]  # marks that no space stood before it
        return pieces

    def _written(self, piece: str) -> str | None:
        """The characters a piece stands for; None if its neighbours matter to the tokenizer."""
        if not self.spaces:
            return piece or None
        body = piece[1:] if piece.startswith(" ") else piece.lstrip("\n")
        if not body or body[0].isspace() or body[-1].isspace():
            return None
        return body if piece.startswith(" ") else piece if piece.startswith("\n") else " " + piece

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """Two pieces with the same ids: a word, in lower case if case doesn't matter, and the marks behind it."""
        word = piece.rstrip(MARKS)
        if not (word[-1:].isalpha() and word[-1] < "\u0250"):
            return None
        marks = piece[len(word):]
        if self.spaces:
            return (word, " " + marks) if marks else None
        if word.isascii():
            word = word.lower()
        return (word, marks) if word != piece else None

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that are letters alone, many encoded as one text: the ids tell where each word starts."""
        for start in range(0, len(words), 1024):
            part = words[start:start + 1024]
            data = self.plain([" " + " ".join(part)])[0]
            edge = np.flatnonzero(self.edge[np.frombuffer(data, np.uint32)])
            at = (4 * (np.append(edge, len(data) // 4) if self.spaces else np.append(0, edge + 1))).tolist()
            if len(at) == len(part) + 1:
                yield from [data[a:b] for a, b in zip(at, at[1:])]
            else:  # a letter that the tokenizer takes for something else
                yield from self.plain([" " + w if self.spaces else w for w in part])

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't known yet."""
        if len(self.known) > self.limit // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = pieces.difference(known)
        known.update([(p, older[p]) for p in new.difference(new.difference(older))])
        new = new.difference(known)
        split = {p: parts for p in new if not p.isalpha() and (parts := self._parts(p))}
        new.difference_update(split)
        for parts in split.values():
            new.update(filter(None, parts))
        new = new.difference(known)
        words = list(filter(str.isalpha, new))
        known.update(zip(words, self._words(words)))
        written = {p: self._written(p) for p in new.difference(words)}
        known.update(dict.fromkeys(written))
        alone = {p: w for p, w in written.items() if w is not None}
        known.update(zip(alone, self.plain(list(alone.values()))))
        for piece, (word, marks) in split.items():
            known[piece] = None if known[word] is None else known[word] + (known[marks] if marks else b"")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text, null as the empty text."""
        for start in range(0, len(texts), 128):
            block = [t or "" for t in texts[start:start + 128]]
            whole = [any(c in t for c in UNUSUAL_SPACE) or any(s in t for s in self.special) for t in block]
            split = [[] if w else self._pieces(t) for t, w in zip(block, whole)]
            self._learn(set().union(*split))
            for text, pieces, w in zip(block, split, whole):
                if w:
                    yield self.plain([text])[0]
                    continue
                try:
                    yield b"".join(map(self.known.__getitem__, pieces))
                except TypeError:  # a piece that can't stand alone
                    yield self.plain([text])[0]


@kept_in_stage(1)
def piece_tokenizer(path: str, spaces: bool) -> PieceTokenizer:
    """One tokenizer for all tasks of a worker, so that later tasks find the words of earlier ones."""
    return PieceTokenizer(path, spaces)
