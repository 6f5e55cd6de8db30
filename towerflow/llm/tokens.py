"""Token ids of whole texts, encoding each distinct run of characters between spaces once.

Byte-level BPE splits a text before it merges, and always before a single
space that follows a non-space.  A text is therefore the concatenation of its
space-led pieces, and a piece has the same ids wherever it stands.  Natural
text repeats its words, so looking pieces up is several times faster than
encoding whole texts, with the same result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

from towerflow.llm.batches import ragged

# White space as the split patterns of byte-level tokenizers define it.
SPACE = r"\t-\r \x85\xa0  -     　"
# Pieces of a text that holds a run of spaces: a run gives its last space to the next piece.
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Where splitting at every space would differ from PIECES: a space before white space or the end.
SPACED_RUN = re.compile(f" (?:[{SPACE}]|\\Z)")
# Characters in all pieces that one Python worker remembers before it forgets the rare ones.
# Counting characters, not pieces, also bounds the memory for texts without spaces.
REMEMBERED = 4_000_000
# Uses since the last time that make a piece worth keeping.
FREQUENT = 6


class _Index(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece):
        number = self[piece] = len(self)
        return number


def _size(piece: str | tuple[str]) -> int:
    """Characters of a piece; a tuple is one that no space precedes."""
    return len(piece[0]) if isinstance(piece, tuple) else len(piece) + 1


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, which maps pieces to lists of ids."""

    def __init__(self, encode_pieces: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.known = self.characters = 0
        self.starts = self.lengths = self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget_rare(self) -> None:
        """Keep only the pieces in frequent use, or none if these alone are too many."""
        kept = np.flatnonzero(self.uses >= FREQUENT)
        pieces = list(self.index)
        pieces = [pieces[i] for i in kept]
        starts, lengths, ids = self.starts[kept], self.lengths[kept], self.ids
        self._forget()
        characters = sum(map(_size, pieces))
        if characters <= REMEMBERED // 2:
            self.index.update(zip(pieces, range(len(pieces))))
            self.known, self.characters = len(pieces), characters
            self.ids = ids[ragged(starts, lengths)]
            self.starts, self.lengths, self.uses = np.cumsum(lengths) - lengths, lengths, np.zeros(len(pieces), np.int64)

    def _learn(self) -> None:
        new = list(islice(self.index, self.known, None))
        if not new:
            return
        found = self.encode_pieces([p[0] if isinstance(p, tuple) else " " + p for p in new])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.known = len(self.index)
        self.characters += sum(map(_size, new))
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def encode(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets at which each text's ids start (one more than texts).

        A null text has no ids of its own.  ``end_id`` is appended to every text.
        """
        if self.characters > REMEMBERED:
            self._forget_rare()
        numbers, counts = [], np.zeros(len(texts), np.int64)
        look_up = self.index.__getitem__
        for row, text in enumerate(texts):
            if not text:
                continue
            if SPACED_RUN.search(text):
                pieces = [p[1:] if p[0] == " " else (p,) for p in PIECES.findall(text)]
            else:
                pieces = text.split(" ")
                if pieces[0]:
                    pieces[0] = (pieces[0],)
                else:
                    del pieces[0]
            numbers.append(np.fromiter(map(look_up, pieces), np.int64, len(pieces)))
            counts[row] = len(pieces)
        self._learn()
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        self.uses += np.bincount(flat, minlength=self.known)
        lengths = self.lengths[flat]
        ids = self.ids[ragged(self.starts[flat], lengths)]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        offsets = upto[np.concatenate([[0], np.cumsum(counts)])]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read by the caller so that tasks need no local file.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def json_encoder(definition: str) -> PieceEncoder:
    """The encoder of a byte-level tokenizer definition, kept for the life of a Python worker.

    Special tokens inside texts are ordinary text.  Pieces that a space leads are
    encoded many at a time, as one text: it splits before each of them, and the tokens' bytes tell which are whose.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))  # each character stands for a byte

    def ids_of(text: str) -> list[int]:
        # Unlike ``encode``, this doesn't work out where in the text each token stands.
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(pieces: list[str]) -> list[list[int]]:
        found: list[list[int]] = [[]] * len(pieces)
        joined = [i for i, piece in enumerate(pieces) if piece[0] == " " and not piece.isspace()]
        for start in range(0, len(joined), 100):
            places = joined[start : start + 100]
            texts = [pieces[i] for i in places]
            ids = ids_of("".join(texts))
            ends = np.cumsum([len(text.encode()) for text in texts])
            bounds = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right").tolist()
            for i, begin, end in zip(places, [0, *bounds], bounds):
                found[i] = ids[begin:end]
        for i in set(range(len(pieces))).difference(joined):
            found[i] = ids_of(pieces[i])
        return found

    return PieceEncoder(encode)
