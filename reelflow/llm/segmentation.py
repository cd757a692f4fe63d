"""Sampled SentencePiece segmentations that are reproducible and lossless."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.pieces import SPACE, UNKNOWN, WORDS, lay_out, levels, lots, vocabulary
from reelflow.llm.slices import map_texts

#: Arcs of remembered words that a Python process holds; about 40 bytes each with the words.
MAX_ARCS = 2_500_000
#: Rank at which a piece counts as no more likely than an unknown character.
RARE = 1e6


def uniforms(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each (seed, place), the same in every run and on every machine."""
    x = seeds + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Sampler:
    """Forward filtering, backward sampling over the lattice of a vocabulary's pieces.

    Going forward through a word, each place gets the total weight of all segmentations
    up to it, and with it the probability of every piece that could end there.  Going
    backward from the word's end, pieces are drawn from these probabilities.  As no piece
    crosses words, this samples whole texts from the distribution over all of their
    segmentations.  All words of many texts are drawn at once, a piece in each step.

    A BPE vocabulary holds merge ranks in place of probabilities.  A piece of rank r
    weighs (r + 1) ** -sharpness: the larger the sharpness, the fewer and more common
    the pieces.
    """

    def __init__(self, path: str, sharpness: float):
        self.vocabulary = vocabulary(path)
        ranks = np.zeros(self.vocabulary.model.get_piece_size() + 1)
        for i in self.vocabulary.text:
            ranks[i] = -self.vocabulary.model.get_score(i)
        ranks[UNKNOWN] = RARE  # the last entry
        self.weight = -sharpness * np.log1p(np.minimum(ranks, RARE))
        self._forget()

    def _forget(self) -> None:
        self.first_place: dict[str, int] = {}
        self.first_arc = array("q")  # of each place in each word
        self.chance, self.length, self.token = array("d"), array("i"), array("i")

    def _learn(self, words: list[str]) -> None:
        """Filter forward through new words, side by side, and keep their arcs by end place."""
        characters, word_start, word_end = lay_out(words)
        arcs = self.vocabulary.arcs(characters, word_end)
        nth_word = np.cumsum(np.diff(word_start, prepend=0) > 0)
        start = arcs.start + nth_word[arcs.start]  # each word has one place more than characters
        end = start + arcs.length
        order = np.argsort(end, kind="stable")
        start, end, length = start[order], end[order], arcs.length[order]
        first = np.flatnonzero(np.diff(end, prepend=-1))  # of the arcs that share an end
        total = np.zeros(len(characters) + len(words))
        score = self.weight[arcs.token[order]]
        chance = np.empty(len(order))
        per_end = np.diff(first, append=len(order))
        ends = end[first]
        for level in levels(ends - (word_start + nth_word)[ends - 1 - nth_word[arcs.start[order][first]]]):
            n = per_end[level]
            offsets = np.cumsum(n) - n
            here = np.repeat(first[level] - offsets, n) + np.arange(n.sum())
            weights = total[start[here]] + score[here]
            most = np.maximum.reduceat(weights, offsets)
            shares = np.exp(weights - np.repeat(most, n))
            sums = np.add.reduceat(shares, offsets)
            total[ends[level]] = most + np.log(sums)
            reached = np.cumsum(shares / np.repeat(sums, n))
            chance[here] = reached - np.repeat(np.concatenate([[0], reached])[offsets], n)
        chance[first + per_end - 1] = 2.0  # the last arc takes what rounding leaves
        token = arcs.token[order]
        lone = token == UNKNOWN
        token[lone] = -1 - characters[arcs.start[order][lone]].astype(np.int64)
        base = len(self.chance)
        places = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        self.first_place.update(zip(words, (places[:-1] + len(self.first_arc)).tolist(), strict=True))
        self.first_arc.frombytes((base + np.searchsorted(end, np.arange(len(total)))).astype(np.int64).tobytes())
        self.chance.frombytes(chance.tobytes())
        self.length.frombytes(length.astype(np.int32).tobytes())
        self.token.frombytes(token.astype(np.int32).tobytes())

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and where each text's begin and end."""
        if len(self.chance) > MAX_ARCS:
            self._forget()
        split = []
        for text in texts:
            # Pieces write a space as a mark.  Where a text has that mark itself, the two
            # change places, which leaves the mark without a piece: its bytes stand for it.
            marked = text.replace(" ", SPACE) if SPACE not in text else text.translate({32: SPACE, ord(SPACE): " "})
            split.append(WORDS.findall(SPACE + marked) if text else [])
        for lot in lots(set().union(*split).difference(self.first_place)):
            self._learn(lot)
        words = [word for words in split for word in words]
        first = np.fromiter(map(self.first_place.__getitem__, words), np.int64, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return self._backward(first, lengths, np.array([len(x) for x in split]), seeds)

    def _backward(self, first: np.ndarray, lengths: np.ndarray, per_text: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_arc, chance = np.frombuffer(self.first_arc, np.int64), np.frombuffer(self.chance)
        length, token = np.frombuffer(self.length, np.int32), np.frombuffer(self.token, np.int32)
        word_seeds = np.repeat(seeds, per_text)
        ends = np.cumsum(lengths)
        words_before = np.cumsum(per_text) - per_text
        text_start = np.concatenate([[0], ends])[words_before]
        offset = ends - lengths - np.repeat(text_start, per_text)
        left, open_words = lengths.copy(), np.arange(len(first))
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        while len(open_words):
            place = left[open_words]
            u = uniforms(word_seeds[open_words], offset[open_words] + place)
            arc = first_arc[first[open_words] + place]
            behind = np.flatnonzero(u >= chance[arc])
            while len(behind):
                arc[behind] += 1
                behind = behind[u[behind] >= chance[arc[behind]]]
            drawn.append((open_words, token[arc]))
            left[open_words] = place - length[arc]
            open_words = open_words[left[open_words] > 0]
        counts = np.zeros(len(first), np.int64)
        for words, _ in drawn:
            counts[words] += 1
        last = np.cumsum(counts) - 1
        ids = np.empty(counts.sum(), np.int64)
        for step, (words, tokens) in enumerate(drawn):
            ids[last[words] - step] = tokens
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(per_text)])]
        return self._with_bytes(ids, bounds)

    def _with_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in the place of characters that have no piece."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids.astype(np.int32), bounds
        byte_ids = self.vocabulary.byte_ids
        characters = [chr(-1 - code) for code in ids[unknown].tolist()]
        spelled = [[byte_ids[b] for b in (SPACE if c == " " else c).encode()] for c in characters]
        widths = np.ones(len(ids), np.int64)
        widths[unknown] = [len(x) for x in spelled]
        out = np.repeat(ids, widths)
        ends = np.concatenate([[0], np.cumsum(widths)])
        out[out < 0] = np.concatenate(spelled)
        return out.astype(np.int32), ends[bounds]


@lru_cache(maxsize=2)
def sampler(path: str, sharpness: float) -> Sampler:
    return Sampler(path, sharpness)


def sample_segmentations(
    docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", sharpness: float = 1.0, seed: int = 0, keep: tuple[str, ...] = (), check: bool = False
) -> DataFrame:
    """``key``, the columns ``keep``, and ``piece_ids``: a sampled segmentation of each text.

    The draw depends on ``seed``, the key's value and the text alone: not on partitions,
    batches, other rows or retried tasks.  Rows that repeat a key and a text get the same
    segmentation.  ``decode_pieces`` gives every text back unchanged.  A null or empty
    text has no pieces.  Input columns that are not named in ``keep`` are not returned.

    With ``check`` the pieces are decoded where they are drawn, and ``restored`` tells
    whether they gave the text back.
    """

    def make():
        draw = sampler(model_path, sharpness)

        def run(texts: list[str], part: pa.RecordBatch) -> list[pa.Array]:
            ids, bounds = draw.sample(texts, part.column(1).to_numpy(zero_copy_only=False).astype(np.uint64))
            columns = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
            if check:
                ends = bounds.tolist()
                columns.append(pa.array([decoded(ids[a:b], model_path) == text for a, b, text in zip(ends, ends[1:], texts, strict=False)]))
            return columns

        return run

    kept = [docs[key], *[docs[name] for name in keep]]
    seeded = docs.select(F.xxhash64(F.lit(seed), docs[key]).alias("_seed"), docs[text].alias("_text_to_cut"), *kept)
    added = T.StructType().add("piece_ids", T.ArrayType(T.IntegerType()))
    if check:
        added.add("restored", T.BooleanType())
    return map_texts(seeded, "_text_to_cut", ["_seed", key, *keep], added, make).drop("_seed")


def decode_pieces(piece_ids: Column, model_path: str) -> Column:
    """The text that piece ids were made from; null where they are null."""

    @F.pandas_udf(T.StringType())
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: None if ids is None else decoded(ids, model_path))

    return decode(piece_ids)


def decoded(ids: np.ndarray, model_path: str) -> str:
    """The text of piece ids, without the space that stands before every text."""
    return b"".join(map(_spelling(model_path).__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=2)
def _spelling(path: str) -> dict[int, bytes]:
    known = vocabulary(path)
    return {i: piece.replace(SPACE, " ").encode() for i, piece in known.text.items()} | {i: bytes([b]) for b, i in known.byte_ids.items()}
