"""Aligning the tokens of two tokenizers over the same text, and counting which ids meet.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a
SentencePiece BPE.  The text is read with a space before it, which the second one adds
by itself.  Both give spans, as characters and as bytes.  These are coarse where tokens
share a character; there the bytes that the tokens stand for place their ends.

Texts are cut into words that no token crosses.  A word is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.groups import staged
from reelflow.llm.pieces import LATIN, SPACE, vocabulary
from reelflow.llm.slices import map_texts, text_slices

#: A run of Latin letters that no other letter follows, or else all up to the next space or
#: line break, each with the white space before it.
WORDS = re.compile(rf"\s*[{LATIN}]+(?![^\W\d_])|\s*\S+(?:(?![ \n])\s+\S+)*|\s+")
#: Characters of remembered words that a Python process holds; a word takes about 400 bytes beside them.
MEMORY_CHARS = 4_000_000
#: Words of a block of documents, whose links are counted together in memory.
BLOCK_WORDS = 4_000_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and those from U+0100 on for the
    bytes left over, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns words, and remembers for each one its groups and links.

    Words have numbers.  The links of word ``n`` are ``links[first[n]:first[n + 1]]``, each
    an id of the first tokenizer times 2**32 plus one of the second.  ``sizes[n]`` has the
    word's numbers of tokens, groups and links, or -1 where tokens don't give its bytes.
    """

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # other cores belong to other tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_path)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or (split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) != ("ByteLevel", False, True):
            raise ValueError(f"{byte_path}: not a byte-level tokenizer without a normalizer")
        byte_of = byte_of_character()
        self.spelled = {i: bytes(byte_of.get(c, 0) for c in entry) for entry, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        known = vocabulary(piece_path)  # refuses vocabularies whose pieces cross words
        self.model = known.model
        self.pieces = {i: piece.replace(SPACE, " ").encode() for i, piece in known.text.items()} | {i: bytes([b]) for b, i in known.byte_ids.items()}
        self.byte_ids = frozenset(known.byte_ids.values())
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.chars = 0
        self._sizes, self._links = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]

    @property
    def full(self) -> bool:
        return self.chars > MEMORY_CHARS

    @property
    def sizes(self) -> np.ndarray:
        self._sizes = [np.concatenate(self._sizes)]
        return self._sizes[0]

    @property
    def links(self) -> np.ndarray:
        self._links = [np.concatenate(self._links)]
        return self._links[0]

    def _first_ends(self, word: str, encoding) -> list[int]:
        """Where the first tokenizer's tokens end, in bytes."""
        ends = [end for _, end in encoding.offsets]
        if word.isascii():
            return ends
        at = np.cumsum([0, *(len(c.encode()) for c in word)]).tolist()
        starts, place = [start for start, _ in encoding.offsets[1:]] + [len(word)], 0
        for n, token in enumerate(encoding.ids):
            inside = starts[n] < ends[n]  # the next token begins in this one's last character
            place = ends[n] = place + len(self.spelled[token]) if inside else at[ends[n]]
        return ends

    def _second_ends(self, pieces) -> list[int]:
        """Where the second tokenizer's pieces end, in bytes, not counting the line break put before the word."""
        ends, place = [], 0
        for token, end in pieces:
            place = place + 1 if token in self.byte_ids else end - 1
            ends.append(place)
        return ends

    def learn(self, words: list[str]) -> None:
        """Align new words."""
        encodings = self.tokenizer.encode_batch(words, add_special_tokens=False)
        # After a line break, which is a word by itself, no space is put before a word.
        protos = self.model.encode(["\n" + word for word in words], return_type="proto", num_threads=1)
        sizes, links = [], []
        for word, encoding, proto in zip(words, encodings, protos, strict=True):
            a, found = encoding.ids, [(piece.id, piece.end) for piece in proto.pieces[2:]]
            b, data = [token for token, _ in found], word.encode()
            self.number[word] = len(self.number)
            self.chars += len(word)
            if b"".join(map(self.spelled.__getitem__, a)) != data or b"".join([self.pieces.get(i, b"") for i in b]) != data:
                self.groups.append(b"")
                sizes.append((-1, -1, -1, 0))
                continue
            groups, n_links, i, j = [], len(links), 0, 0
            a_from, b_from, a_ends, b_ends = 0, 0, self._first_ends(word, encoding), self._second_ends(found)
            while i < len(a):  # the tokens at i and j overlap; go on past the one that ends first
                links.append(a[i] << 32 | b[j])
                reached = a_ends[i] - b_ends[j]
                i, j = i + (reached <= 0), j + (reached >= 0)
                if not reached:
                    groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
                    a_from, b_from = i, j
            self.groups.append(";".join(groups).encode())
            sizes.append((len(a), len(b), len(groups), len(links) - n_links))
        self._sizes.append(np.array(sizes, np.int64).reshape(-1, 4))
        self._links.append(np.array(links, np.int64))

    def words(self, texts: list[str]) -> tuple[list[list[int]], list[bytes]]:
        """The numbers of each text's words, and its groups; none if its tokens don't give its bytes."""
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        if new := list(dict.fromkeys(word for words in split for word in words if word not in self.number)):
            self.learn(new)
        numbers = [list(map(self.number.__getitem__, words)) for words in split]
        lossy = set(np.flatnonzero(self.sizes[:, 0] < 0).tolist())
        if lossy:
            numbers = [[] if lossy.intersection(words) else words for words in numbers]
        return numbers, [b";".join(map(self.groups.__getitem__, words)) for words in numbers]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``groups``: the ids of both tokenizers that cover the same bytes of each text.

    Groups are the smallest runs of tokens that end at the same byte, written as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or that one tokenizer doesn't
    give back unchanged, has an empty string.  Rows stay where they are: keys may repeat
    or be null, and columns other than the two named are not returned.
    """

    def make():
        def run(texts: list[str], _: pa.RecordBatch) -> list[pa.Array]:
            known = aligner(byte_path, piece_path)
            if known.full:
                known.forget()
            return [pa.array([groups.decode() for groups in known.words(texts)[1]])]

        return run

    return map_texts(docs, text, [key], T.StructType().add("groups", T.StringType()), make)


def _halves(numbers: np.ndarray) -> bytes:
    """Numbers as their lower halves, then their upper ones, which are mostly zero and compress well."""
    parts = numbers.astype("<u4")
    return (parts & 0xFFFF).astype("<u2").tobytes() + (parts >> 16).astype("<u2").tobytes()


def _whole(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, "<u2").reshape(2, -1).astype(np.int64)
    return low | high << 16


class _Block:
    """Words that a run of documents uses, numbered by first use, and how often."""

    def __init__(self, known: Aligner, number: int):
        self.known, self.number = known, number
        self.place, self.used, self.count, self.n_words = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def add(self, numbers: np.ndarray) -> np.ndarray:
        self.place = np.concatenate([self.place, np.full(len(self.known.number) - len(self.place), -1)])
        new = np.unique(numbers[self.place[numbers] < 0])
        self.place[new] = len(self.used) + np.arange(len(new))
        self.used = np.concatenate([self.used, new])
        placed = self.place[numbers]
        self.count = np.concatenate([self.count, np.zeros(len(new), np.int64)]) + np.bincount(placed, minlength=len(self.used))
        self.n_words += len(numbers)
        return placed

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct links in order, with their uses; each word's links as places among these, and their numbers."""
        lengths = self.known.sizes[:, 3]
        first = np.cumsum(lengths) - lengths
        n = lengths[self.used]
        at = np.repeat(first[self.used] - np.cumsum(n) + n, n) + np.arange(n.sum())
        distinct, place = np.unique(self.known.links[at], return_inverse=True)
        return distinct, np.bincount(place, np.repeat(self.count, n), len(distinct)).astype(np.int64), place, n


#: What tasks write for each block of documents: a row for every document, one with the
#: links of all words used, and one for every distinct link.
BLOCK_ROWS = {
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "words": pa.binary(), "word_links": pa.binary(), "link": pa.int64(), "uses": pa.int64(),
}
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _blocks(known: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``BLOCK_ROWS`` for batches of texts and keys."""
    number, block = TaskContext.get().partitionId() << 32, None

    def rows(n: int, keys: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
        filled = [columns[name] if name in columns else pa.nulls(n, kind) for name, kind in BLOCK_ROWS.items()]
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, block.number)), keys, *filled], names=["_block", "_key", *BLOCK_ROWS])

    def documents(part: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        numbers, groups = known.words(texts)
        ends = np.cumsum([len(words) for words in numbers])
        flat = np.fromiter((n for words in numbers for n in words), np.int64, ends[-1])
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(known.sizes[flat], axis=0)])
        sums = np.diff(totals[np.concatenate([[0], ends])], axis=0)
        return rows(
            len(texts),
            part.column(1),
            **{name: pa.array(sums[:, n]) for n, name in enumerate(["n_a", "n_b", "n_groups", "n_links"])},
            groups_sha256=pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in groups]),
            words=pa.array([_halves(x) for x in np.split(block.add(flat), ends[:-1])], pa.binary()),
        )

    def finished(key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        distinct, uses, place, lengths = block.links()
        yield rows(1, pa.nulls(1, key_type), words=pa.array([_halves(lengths)], pa.binary()), word_links=pa.array([_halves(place)], pa.binary()))
        for start in range(0, len(distinct), 10_000):
            part = slice(start, start + 10_000)
            yield rows(len(distinct[part]), pa.nulls(len(distinct[part]), key_type), link=pa.array(distinct[part]), uses=pa.array(uses[part]))

    for batch in batches:
        for part, texts in text_slices(batch, 0):
            if block and (known.full or block.n_words > BLOCK_WORDS):
                yield from finished(batch.column(1).type)
                number, block = number + 1, None
            if block is None:  # words remembered from an earlier task may fill the memory already
                if known.full:
                    known.forget()
                block = _Block(known, number)
            yield documents(part, texts)
    if block:
        yield from finished(batch.column(1).type)


def _weighed(rows: pa.Table, weights: pa.Table) -> pa.Table:
    """Sum up one block's documents, given the counts of its links over all documents."""
    is_document = np.array(rows["word_links"].is_null())
    (words,) = rows.filter(pa.array(~is_document)).select(["words", "word_links"]).to_pylist()
    rows = rows.filter(pa.array(is_document))
    order = np.argsort(weights["link"].to_numpy())  # as the block has numbered them
    count, best = weights["count"].to_numpy()[order], weights["best"].to_numpy()[order]
    place, ends = _whole(words["word_links"]), np.cumsum(np.concatenate([[0], _whole(words["words"])]))
    used = [_whole(x.as_py()) for x in rows["words"]]
    of_text = np.cumsum([0, *map(len, used)])
    flat, sums = np.concatenate(used), []
    for value in (best.astype(np.int64), count):
        of_word = np.diff(np.concatenate([[0], np.cumsum(value[place])])[ends])
        sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(of_word[flat])])[of_text])))
    columns = dict(zip(rows.column_names, rows.columns, strict=True)) | {"n_best": sums[0], "count_sum": sums[1]}
    return pa.table({name: columns[name] for name in ["_key", *COUNTS, "groups_sha256"]})


def link_counts(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's tokens of two tokenizers are linked, weighed by counts over all documents.

    Two tokens are linked where they overlap.  The count of a link is the number of links
    between the same two ids in all documents.  Returns for every row ``key``, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``: links whose count is the highest
    that their second id has, ``count_sum`` over all links, and ``groups_sha256`` of the
    groups that ``aligned_tokens`` gives.  Texts without groups have zeros and an empty
    string there.  Keys may repeat or be null, an empty table gives no rows, and columns
    other than the two named are ignored.

    Tasks deal documents into blocks of bounded size.  A block sends each distinct link
    once, with the times it is used, gets its count back, and only then sums up its
    documents: no link is sent for every place where it occurs.
    """
    named = T.StructType([T.StructField("_block", T.LongType()), T.StructField("_key", docs.schema[key].dataType)])
    for name, kind in BLOCK_ROWS.items():
        named.add(name, {pa.int64(): T.LongType(), pa.string(): T.StringType(), pa.binary(): T.BinaryType()}[kind])
    found = docs.select(docs[text].alias("_text"), docs[key].alias("_key")).mapInArrow(lambda batches: _blocks(aligner(byte_path, piece_path), batches), named)
    rows = staged(found, "aligned")
    links = rows.where("link IS NOT NULL").select("_block", "link", "uses")
    # An id of the second tokenizer is linked with no more ids than the first one has.
    second = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    counts = links.groupBy("link").agg(F.sum("uses").alias("count")).withColumn("best", F.col("count") == F.max("count").over(second))
    weights = links.select(F.col("_block").alias("_user"), "link").join(counts, "link")
    blocks = rows.where("link IS NULL").drop("link", "uses").groupBy("_block")
    result = T.StructType([named["_key"], *[T.StructField(name, T.LongType()) for name in COUNTS], named["groups_sha256"]])
    return blocks.cogroup(weights.groupBy("_user")).applyInArrow(_weighed, result).withColumnRenamed("_key", key)
