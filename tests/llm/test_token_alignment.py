"""Token alignment against whole-text encodings and plain loops over bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from reelflow.llm import token_alignment
from reelflow.llm.token_alignment import Aligner, aligned_tokens, byte_of_character, link_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
RANDOM = random.Random(3)
ALPHABET = ["the", "ing", "a", "É", "é", "ß", "ñ", "'s", "'", "’", "'ll", " ", " ", " ", "  ", "\n", "\t", "　", "\xa0", "漢", "字", "🙂", "𐍈", "и", "ª", "1", "23", ".", ",", "!!", "(", "_", "\x00", "é", "<s>", "<0x41>", "<|endoftext|>", "ŉ", "²"]
#: Made up for the test: odd texts, among them one that holds the mark for a space.
TEXTS = [None, "", " ", "x", "a▁b", "The same words. The same words, the words!", "word " * 30_000, "x" * 3000] + ["".join(RANDOM.choices(ALPHABET, k=RANDOM.randint(1, 40))) for _ in range(400)]


@pytest.fixture(scope="module")
def expected():
    """Groups and links of every text, from the libraries' encodings of whole texts and byte loops."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte_of, result = byte_of_character(), []
    for text in TEXTS:
        encoding = first.encode(" " + (text or ""), add_special_tokens=False)
        a, a_bytes = encoding.ids, [bytes(byte_of[c] for c in token) for token in encoding.tokens]
        b = second.encode(text or "")
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            result.append(([], [], "", []))
            continue
        owner_a = [n for n, x in enumerate(a_bytes) for _ in x]
        owner_b = [n for n, x in enumerate(b_bytes) for _ in x]
        links = list(dict.fromkeys(zip(owner_a, owner_b, strict=True)))
        cuts = [0, *(n for n in range(1, len(owner_a)) if owner_a[n] != owner_a[n - 1] and owner_b[n] != owner_b[n - 1]), len(owner_a)]
        groups = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            sides = (ids[owner[start] : owner[end - 1] + 1] for ids, owner in ((a, owner_a), (b, owner_b)))
            groups.append("|".join(",".join(map(str, side)) for side in sides))
        result.append((a, b, ";".join(groups), [(a[x], b[y]) for x, y in links]))
    return result


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(n, text, 1, "x") for n, text in enumerate(texts)], "doc_id long, text string, link long, _key string")


def test_groups_equal_whole_text_encodings(spark, expected):
    found = {row.doc_id: row.groups for row in aligned_tokens(frame(spark), *PATHS).collect()}
    assert [found[n] for n in range(len(TEXTS))] == [groups for _, _, groups, _ in expected]


@pytest.mark.parametrize("limits", [(4_000_000, 4_000_000), (300, 50)], ids=["one block a task", "many blocks"])
def test_links_are_counted_over_all_documents(spark, expected, limits, monkeypatch):
    monkeypatch.setattr(token_alignment, "MEMORY_CHARS", limits[0])
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", limits[1])
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = link_counts(frame(spark).repartition(3), *PATHS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        a, b, groups, links = expected[row.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(row)[1:5] == (len(a), len(b), groups.count("|"), len(links)), TEXTS[row.doc_id]
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert (row.count_sum, row.groups_sha256) == (sum(counts[link] for link in links), digest)


def test_every_block_has_documents_when_an_earlier_task_filled_the_memory(monkeypatch):
    known, task = Aligner(*PATHS), SimpleNamespace(partitionId=lambda: 0)
    known.words(["words of an earlier task"])
    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: task))
    monkeypatch.setattr(token_alignment, "MEMORY_CHARS", 5)
    batches = [pa.record_batch({"_text": texts, "_key": keys}) for texts, keys in ((["some text"], [1]), (["more text"], [2]))]
    rows = pa.Table.from_batches(token_alignment._blocks(known, iter(batches))).to_pylist()
    documents = {row["_block"]: row["_key"] for row in rows if row["_key"] is not None}
    assert {row["_block"] for row in rows} == set(documents) and list(documents.values()) == [1, 2]


def test_empty_table(spark):
    assert link_counts(frame(spark).limit(0), *PATHS).count() == 0 == aligned_tokens(frame(spark).limit(0), *PATHS).count()


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        Aligner(os.path.join(FOLDER, "word_bpe_49k.json"), PATHS[1])
