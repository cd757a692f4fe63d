"""A SentencePiece BPE vocabulary, and the lattice of its pieces over many words at once.

Texts are cut into words that no piece crosses: a run of Latin letters, or of other
characters, with the spaces before it.  Work on a word is remembered, within a fixed
number of words, and reused wherever the word recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece

SPACE = "▁"
UNKNOWN = -1
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORDS = re.compile(rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|\n|{SPACE}+")
#: Characters of new words that are worked on side by side: their arrays take some 200 bytes each.
LOT_CHARS = 100_000


class Arcs(NamedTuple):
    """Pieces found in words that are written one after the other.

    ``start`` is a piece's first character among those of all words, ``token`` its id.
    A character without a piece is an arc of token ``UNKNOWN``.
    """

    start: np.ndarray
    length: np.ndarray
    token: np.ndarray


class Vocabulary:
    """Pieces of a SentencePiece BPE model whose unknown characters become byte pieces."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = [i for i in ids if model.is_byte(i) or model.is_unknown(i) or model.is_control(i) or model.is_unused(i)]
        self.text = {i: model.id_to_piece(i) for i in set(ids).difference(special)}
        if len(self.byte_ids) != 256 or not all(map(WORDS.fullmatch, self.text.values())):
            raise ValueError(f"{path}: words cannot be encoded one by one with this vocabulary")
        # The prefixes of all pieces are a tree: node 0 is the empty one, and each other
        # node is reached from its parent by a character.
        letters = sorted(set("".join(self.text.values())))
        self._letter = np.zeros(0x110000, np.int64)
        self._letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        nodes = {"": 0}
        for piece in self.text.values():
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._token = np.full(len(nodes), UNKNOWN)
        self._token[[nodes[piece] for piece in self.text.values()]] = list(self.text)
        self._width = len(letters) + 1
        steps = np.array([nodes[x[:-1]] * self._width + self._letter[ord(x[-1])] for x in nodes if x])
        order = np.argsort(steps)
        self._steps, self._child = steps[order], np.arange(1, len(nodes))[order]

    def arcs(self, characters: np.ndarray, word_end: np.ndarray) -> Arcs:
        """All pieces in words, given their code points and, for each, the end of its word."""
        letter = self._letter[characters]
        lone = np.flatnonzero(letter == 0)
        found = [(lone, np.ones_like(lone), np.full_like(lone, UNKNOWN))]
        start, node, length = np.flatnonzero(letter), np.int64(0), 0
        while len(start):
            wanted = node * self._width + letter[start + length]
            step = np.minimum(np.searchsorted(self._steps, wanted), len(self._steps) - 1)
            known = self._steps[step] == wanted
            start, node, length = start[known], self._child[step[known]], length + 1
            token = self._token[node]
            whole = token != UNKNOWN
            found.append((start[whole], np.full(whole.sum(), length), token[whole]))
            more = start + length < word_end[start]
            start, node = start[more], node[more]
        return Arcs(*map(np.concatenate, zip(*found, strict=True)))


def lay_out(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words one after the other, and the start and end of each one's word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return characters, np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)


def lots(words: set[str]) -> Iterator[list[str]]:
    """Words in lots of about ``LOT_CHARS`` characters; a longer word is a lot of its own."""
    lot: list[str] = []
    size = 0
    for word in words:
        if lot and size + len(word) > LOT_CHARS:
            yield lot
            lot, size = [], 0
        lot.append(word)
        size += len(word)
    if lot:
        yield lot


def levels(place: np.ndarray) -> list[np.ndarray]:
    """Indices of equal places together, by ascending place."""
    order = np.argsort(place, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, loaded once per Python process."""
    return Vocabulary(path)
