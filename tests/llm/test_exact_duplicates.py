"""Exact duplicates against a plain loop, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from reelflow.llm.exact_duplicates import exact_duplicates, normalized, sha256

LONG = "word " * 40_000
#: Odd texts, and a group of copies that holds a third of all rows.
TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", " a b", LONG, LONG.replace(" ", "\n"), "é", "é", *["common\n text"] * 9]
SCHEMA = "doc_id long, text string, _text string, kept int, _salt int"


def expected(rows):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        for key in keys:
            yield key, keep, len(keys), key == keep, text


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(text, 1, 1)], ids=["sha256", "colliding"])
def test_equals_a_plain_loop(spark, digest):
    rows = [(100 - n, text, "x", 1, 2) for n, text in enumerate(TEXTS)]
    rows += [rows[4], (None, "a b", None, None, None), (None, "no key", None, None, None), (None, "no key", None, None, None)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), digest=digest)
    short = {text: digest for text, digest in spark.createDataFrame(rows, SCHEMA).select(normalized(F.col("text")), digest(normalized(F.col("text")))).collect()}
    want = sorted(((*row[:4], short[row[4]]) for row in expected(rows)), key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == want


def test_digests_are_of_the_normalized_text(spark):
    row = exact_duplicates(spark.createDataFrame([(1, "a \n b")], "doc_id long, text string")).first()
    assert row.text_digest == hashlib.sha256(b"a b").hexdigest()


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
