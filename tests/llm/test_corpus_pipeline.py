"""The corpus pipeline's stages, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelflow.llm.queries import read

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("aeioulmnrst", k=RANDOM.randint(3, 8))) for _ in range(600)]
#: Stand-ins for abusive words.
ABUSE = ["grobnix", "zwackel", "pfuirot"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic_probability string, row int, kept string"


def prose(n: int = 60) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 texts, every fifth abusive, with near copies, repeated ids and rows, nulls and clashing names."""
    texts = [prose() + (f" {RANDOM.choice(ABUSE)}!" if n % 5 == 0 else ".") for n in range(300)]
    rows = [(n, text) for n, text in enumerate(texts)]
    labels = [(n, int(n % 5 != 0), int(n % 5 == 0)) for n in range(0, 250)] + [(None, 1, 0), (3, None, None)]
    rows += [(1001, texts[1] + " end"), (1, prose()), (None, texts[2] + " end"), (None, prose()), (1002, None), (1003, ""), rows[4], rows[4]]
    path = tmp_path_factory.mktemp("corpus")
    docs = [(key, text, None if (key or 0) % 7 == 0 else "en", f"s{(key or 0) % 3}", 1, "x", 2, "y") for key, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = read(spark, folder, "documents")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    before, after = ([row.text for row in df.collect()] for df in (docs, left))
    assert not any(word in (text or "") for text in after for word in ABUSE)
    assert sorted(map(str, after)) == sorted(str(text) for text in before if not any(word in (text or "") for word in ABUSE))


def test_one_document_of_each_class_stays(spark, folder):
    docs = read(spark, folder, "documents")
    left = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert left.columns == docs.columns
    before, after = ([(row.doc_id, row.text) for row in df.collect()] for df in (docs, left))
    texts = {key: text for key, text in before[:300]}
    near = [{texts[1], texts[1] + " end"}, {texts[2], texts[2] + " end"}, {texts[4]}]
    for group in near:
        assert sum(text in group for _, text in after) == 1
    grouped = set().union(*near)
    assert sorted(map(repr, (row for row in before if row[1] not in grouped))) == sorted(map(repr, (row for row in after if row[1] not in grouped)))


def test_the_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near copies", "mixing", "pieces"]
    rows = pieces.collect()
    assert 0 < len(rows) < 240 and all(row.restored for row in rows)


def test_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        read(spark, folder, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
