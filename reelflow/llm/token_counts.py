"""Exact token counts at every prefix of a text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.pieces import SPACE, UNKNOWN, WORDS, lay_out, levels, lots, vocabulary
from reelflow.llm.slices import map_texts


class PrefixCounter:
    """Counts a BPE model's tokens at every prefix, from left to right.

    The encoding of a prefix is the encoding of a shorter prefix and one more token.  Of
    the tokens that could end a prefix exactly one is right: the one that stays apart
    when it is encoded together with the token before it.  So each count follows from an
    earlier one, and nothing is encoded again.  All new words are counted side by side.
    """

    #: Words remembered at once, and pairs of tokens.
    MAX_WORDS = 500_000
    PAIR_SLOTS = 1 << 21

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.words: dict[str, bytes] = {}
        # Pairs known so far, each in the slot that its value leads to: 2 * pair + answer.
        self._pairs = np.full(self.PAIR_SLOTS, -1, np.int64)

    def _stay_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether pairs of tokens encode to themselves.

        ``before`` is UNKNOWN at a word's start and after byte pieces, which never merge.
        """
        pair = (before + 1) * (1 << 24) + token
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int64)
        held = self._pairs[slot]
        new = held >> 1 != pair
        if new.any():
            fresh, back = np.unique(pair[new], return_inverse=True)
            answers = np.array([self._encodes_to_itself(*divmod(p, 1 << 24)) for p in fresh.tolist()])
            held[new] = 2 * pair[new] + answers[back]
            self._pairs[slot[new]] = held[new]
        return held & 1 == 1

    def _encodes_to_itself(self, before: int, token: int) -> bool:
        pair = [before - 1, token] if before else [token]
        joined = "".join(map(self.vocabulary.text.__getitem__, pair))
        # The line end keeps the model from putting a space before the text.
        return self.vocabulary.model.encode("\n" + joined.replace(SPACE, " "))[2:] == pair

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Token counts of each word's prefixes of 1, 2, ... characters, as 32-bit integers."""
        characters, word_start, word_end = lay_out(words)
        arcs = self.vocabulary.arcs(characters, word_end)
        # The count and last token before each character, with one place more per word.
        at = arcs.start + np.cumsum(np.diff(word_start, prepend=0) > 0)[arcs.start]
        counts, last = np.zeros(len(characters) + len(words), np.int32), np.full(len(characters) + len(words), UNKNOWN)
        n_bytes = 1 + np.sum([characters[arcs.start] >= limit for limit in (0x80, 0x800, 0x10000)], axis=0)
        for level in levels(arcs.start - word_start[arcs.start]):
            start, token = at[level], arcs.token[level]
            right = token == UNKNOWN
            known = np.flatnonzero(~right)
            right[known] = self._stay_apart(last[start[known]], token[known])
            level, start, token = level[right], start[right], token[right]
            end = start + arcs.length[level]
            counts[end] = counts[start] + np.where(token == UNKNOWN, n_bytes[level], 1)
            last[end] = token
        raw, learned, end = counts.astype("<i4").tobytes(), {}, 0
        for word in words:
            learned[word] = raw[end + 4 : (end := end + 4 * len(word) + 4)]
        return learned

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array whose entry ``n`` counts the tokens of its first ``n`` characters."""
        split = [WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        learned: dict[str, bytes] = {}
        for lot in lots(set().union(*split).difference(self.words)):
            learned |= self._learn(lot)
        if len(self.words) + len(learned) > self.MAX_WORDS:
            learned |= {word: self.words[word] for word in set().union(*split).intersection(self.words)}
            self.words = {}
        self.words |= learned
        results = []
        for words in split:
            if not words:
                results.append(np.zeros(1, np.int32))
                continue
            within = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            totals = within[np.cumsum(lengths) - 1]
            counts = within + np.repeat(np.cumsum(totals) - totals, lengths).astype(np.int32)
            counts[0] = 0  # the space that the model puts before a text is no prefix of it
            results.append(counts)
        return results


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns ``keep``, and ``prefix_tokens``: the token count of every prefix.

    ``prefix_tokens[n]`` is the number of tokens that the SentencePiece BPE model gives
    for the first ``n`` characters (code points) alone, so the array has one entry more
    than the text has characters.  The last is the whole text's count; ``token_count``,
    ``tokens_of_prefix`` and ``longest_prefix`` read others without encoding again.

    One row per input row: repeated keys and null keys stay.  A null text counts as an
    empty one, whose array is ``[0]``.  Columns that are not named in ``keep`` are
    not returned.
    """

    def make():
        counter = prefix_counter(model_path)

        def run(texts: list[str], _: pa.RecordBatch) -> list[pa.Array]:
            counts = counter.counts(texts)
            ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(counts))]

        return run

    return map_texts(docs, text, [key, *keep], T.StructType().add("prefix_tokens", T.ArrayType(T.IntegerType())), make)


def token_count(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def tokens_of_prefix(prefix_tokens: Column, n_chars: int | Column) -> Column:
    """Tokens of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    wanted = n_chars if isinstance(n_chars, Column) else F.lit(n_chars)
    return F.element_at(prefix_tokens, F.least(wanted + 1, F.size(prefix_tokens)).cast("int"))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens.

    Counts can fall again as a text grows, since more characters may merge into fewer
    tokens; the last prefix within the budget is the one returned.
    """
    fits = F.transform(prefix_tokens, lambda count, n: F.when(count <= budget, n))
    return F.array_max(fits)
