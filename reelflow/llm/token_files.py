"""Token-id files: Simple-8b words in Parquet, in document order, with offsets.

A file row holds one document.  Its ids lie in blocks of ``BLOCK_IDS``, each packed on its
own into 64-bit words.  The top four bits of a word select how many ids it packs and how
wide they are; the first id has the lowest bits.  An id of more than 60 bits is escaped:
a word of selector 0 announces it, and the next word is the id itself.  ``block_offsets``
has the first word of every block, so that blocks decode independently, as arrays.

Parquet as the container lets Spark write and read the files on any store, with
committed output when tasks are retried.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.slices import text_slices

BLOCK_IDS = 4096
ESCAPE = 0
#: Ids in a word, by selector (escape first), and bits of each.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Characters encoded at once: the more there are, the more often a word is met again among them.
ENCODED_CHARS = 4_000_000
#: Bytes of packed words decoded at once.
DECODED_BYTES = 2_000_000


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id takes: the narrowest width there is a selector for."""
    level = np.zeros(len(ids), np.uint8)
    for bits in BITS[ESCAPE + 1 :]:
        level += ids >= 1 << int(bits)
    return np.roll(BITS, -1).astype(np.uint8)[level]


def _selectors(width: np.ndarray) -> np.ndarray:
    """For each id the selector of a word that begins with it and packs the most ids."""
    selector = np.where(width == BITS[ESCAPE], ESCAPE, len(COUNTS) - 1).astype(np.uint8)
    widest, span = width, 1  # the widest of each id and the span - 1 ids after it
    for s in range(len(COUNTS) - 2, ESCAPE, -1):
        if COUNTS[s] > len(width):
            break
        while 2 * span <= COUNTS[s]:
            widest, span = np.maximum(widest[:-span], widest[span:]), 2 * span
        rest = COUNTS[s] - span
        fits = np.maximum(widest[: len(widest) - rest], widest[rest:]) <= BITS[s]
        selector[: len(fits)][fits] = s
    return selector


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of many documents: all words, and words of each document and of each block.

    ``lengths`` has the ids of each document.  A document without ids has no block.
    """
    blocks = -(-lengths // BLOCK_IDS)
    block_doc = np.repeat(np.arange(len(lengths)), blocks)
    nth = np.arange(len(block_doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    sizes = np.minimum(lengths[block_doc] - nth * BLOCK_IDS, BLOCK_IDS)
    # After each block comes a gap too wide for any word, so that no word crosses it.
    gaps = np.cumsum(sizes)
    spaced, width = np.insert(ids.astype(np.uint64), gaps, 0), np.insert(_widths(ids), gaps, 255)
    selector = _selectors(width)
    selector[gaps + np.arange(len(gaps))] = ESCAPE
    starts, steps, at = [], COUNTS.astype(np.uint8)[selector].tobytes(), 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    first = first[width[first] != 255]
    chosen = selector[first]
    n_words = np.where(chosen == ESCAPE, 2, 1)
    at_word = np.cumsum(np.concatenate([[0], n_words]))
    words = np.zeros(at_word[-1], np.uint64)
    for s in np.unique(chosen).tolist():
        here, target = first[chosen == s], at_word[:-1][chosen == s]
        if s == ESCAPE:
            words[target + 1] = spaced[here]
            continue
        packed = np.full(len(here), s << 60, np.uint64)
        for k in range(COUNTS[s]):
            packed |= spaced[here + k] << np.uint64(k * BITS[s])
        words[target] = packed
    per_block = np.diff(at_word[np.searchsorted(first, gaps + np.arange(len(gaps)))], prepend=0)
    return words, np.bincount(block_doc, per_block, len(lengths)).astype(np.int64), per_block


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in whole blocks of one document or of many."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    payload = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if not payload[at]:
            payload[at + 1] = True
    selector[payload] = ESCAPE
    counts = np.where(selector == ESCAPE, payload, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    target = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    ids[target[payload]] = words[payload]
    for s in range(ESCAPE + 1, len(COUNTS)):
        here = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s] if len(here) else 0):
            ids[target[here] + k] = words[here] >> np.uint64(k * BITS[s]) & mask
    return ids


class WordEncoder:
    """Token ids of texts, put together from those of their words.

    For tokenizers that drop white space and set words apart from punctuation.  The
    tokenizer encodes each word once; words are remembered up to a limit.
    """

    MAX_WORDS = 1_000_000
    #: Words that the tokenizer gets as one text.
    LOT = 100

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's other core belongs to another task
        from tokenizers import Tokenizer, pre_tokenizers

        self.words: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        whole, *parts = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a.\nb c", "a", ".", "b", "c"))
        if whole != sum(parts, []):
            raise ValueError(f"{path}: this tokenizer does not encode words one by one")
        small, large = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a quiz", "A QuiZ"))
        self._fold = str.lower if small == large else str
        # Whether an id ends a word, if the vocabulary tells.
        vocabulary = self.tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix and all(character + suffix in vocabulary for character in pre_tokenizers.ByteLevel.alphabet()):
            self._ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _letters(self, word: str) -> str:
        """The word without the punctuation after its letters, which shares no token with them.

        Capitals beyond ASCII may turn into a letter and a mark, which joins the punctuation.
        """
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return word
        if letters.isascii():
            return self._fold(letters)
        return letters if letters[-1].isascii() or letters[-1].islower() else word

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words: those of letters many at a time, others one by one."""
        letters, others = [], []
        for word in words:
            (letters if word.isalpha() else others).append(word)
        lots = [letters[i : i + self.LOT] for i in range(0, len(letters), self.LOT)]
        for lot, encoding in zip(lots, self.tokenizer.encode_batch_fast([" ".join(lot) for lot in lots], add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            if len(ends) != len(lot):  # the tokenizer splits one of them further
                others += lot
                continue
            raw = ids.tobytes()
            self.words.update(zip(lot, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.words[word] = np.array(encoding.ids, "<u4").tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        if len(self.words) > self.MAX_WORDS:
            self.words.clear()
        found = list(map(self.words.get, words))
        new = [word for word, ids in zip(words, found, strict=True) if ids is None]
        letters = list(map(self._letters, new))
        rests = [word[len(start) :] for word, start in zip(new, letters, strict=True)]
        self._learn({*letters, *rests}.difference(self.words))
        known = self.words
        made = iter([known[start] + known[rest] if rest else known[start] for start, rest in zip(letters, rests, strict=True)])
        return [next(made) if ids is None else ids for ids in found]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        split = pc.split_pattern(pa.array([text.replace("\n", " ") for text in texts], pa.large_string()), " ")
        words = split.values.dictionary_encode()
        known = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        number = words.indices.to_numpy()
        sizes = size[number]
        ends = np.cumsum(np.concatenate([[0], sizes]))
        shift = (np.cumsum(size) - size)[number] - ends[:-1]
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(ends[-1]) + np.repeat(shift, sizes)]
        return ids, np.diff(ends[split.offsets.to_numpy()])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's token ids and ``end_id`` to ``folder``, in ascending key order.

    The texts are dealt out by ranges of the key once and encoded where they land; file
    order is then key order.  A null text has the end id only.  Null keys come first.
    Rows that share a key follow each other in the order of their texts' hashes.  Other
    columns are not written.
    """
    schema = T.StructType(
        [
            docs.schema[key],
            T.StructField("shard", T.IntegerType()),
            T.StructField("start_in_shard", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("words", T.BinaryType()),
            T.StructField("block_offsets", T.ArrayType(T.IntegerType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = word_encoder(tokenizer_path), 0
        for batch in batches:
            for part, texts in text_slices(batch, 0, ENCODED_CHARS):
                ids, lengths = encoder.encode(texts)
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                words, per_doc, per_block = pack(ids, lengths)
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                blocks = -(-lengths // BLOCK_IDS)
                before = np.repeat(np.cumsum(per_doc) - per_doc, blocks)
                offsets = pa.array(np.cumsum(per_block) - per_block - before, pa.int32())
                raw, bounds = words.astype("<u8").tobytes(), np.concatenate([[0], np.cumsum(per_doc)]) * 8
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(1),
                        part.column(2),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(blocks)]), pa.int32()), offsets),
                    ],
                    names=schema.names,
                )

    ordered = (
        docs.select(docs[text].alias("_text"), docs[key].alias("_key"))
        .repartitionByRange("_key")
        .sortWithinPartitions("_key", F.xxhash64("_text"))
        .select("_text", "_key", F.spark_partition_id().alias("_shard"))
    )
    ordered.mapInArrow(run, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids in all documents before each one."""
    rows = spark.read.parquet(folder)
    # One row per shard; there are as many shards as the files were written by tasks.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = rows.join(F.broadcast(starts), "shard")
    return joined.withColumn("start", F.col("_before") + F.col("start_in_shard")).drop("_before")


def with_checksums(files: DataFrame) -> DataFrame:
    """Replace each document's packed words by ``ids_crc32``, the checksum of its decoded ids.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    kept = [f for f in files.schema if f.name not in ("words", "block_offsets")]
    schema = T.StructType([*kept, T.StructField("ids_crc32", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, words = [], batch.column("words")
            sizes = pc.binary_length(words).to_numpy()
            cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // DECODED_BYTES)) + 1).tolist()
            for first, last in zip([0, *cuts], [*cuts, len(words)], strict=True):
                part = words.slice(first, last - first)
                ids = unpack(np.frombuffer(b"".join(part.to_pylist()), "<u8")).astype("<u4")
                ends = np.cumsum(batch.column("n_tokens").to_numpy()[first:last]).tolist()
                sums += [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(sums, pa.int64())], names=schema.names)

    return files.mapInArrow(run, schema)
