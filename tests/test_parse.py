"""Typed reads of raw text, on hand-built odd values."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.parse import json_elements, json_readable, read_date, read_decimal, read_float, read_int
from reelflow.functions.text import normalize_name


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(fn("c")).collect()]


def test_read_int(spark):
    vals = ["162", "162.0", "162.7", " 7 ", "", "abc", "NaN", "3000000000", "1.5d", "2.37E2", "-4.9", None]
    assert _one(spark, vals, read_int) == [162, 162, 162, 7, None, None, None, None, None, 237, -4, None]


def test_read_decimal(spark):
    vals = ["237000000", "2.37E8", "237000000.0", "0", "", "n/a", "Infinity", None]
    assert _one(spark, vals, read_decimal) == [2.37e8, 2.37e8, 2.37e8, 0.0, None, None, None, None]


def test_read_float_is_32_bit(spark):
    (v,) = _one(spark, ["107.376785"], read_float)
    assert abs(v - 107.376785) < 1e-4


def test_read_date(spark):
    vals = ["2009-12-10", "2009", "", "10/12/2009", "2019-02-30", "2009-12-10 08:00:00", None, "2009\n", "2009-12-10\n"]
    assert _one(spark, vals, read_date) == [dt.date(2009, 12, 10), dt.date(2009, 1, 1), None, None, None, None, None, None, None]


def test_json_elements(spark):
    el = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    cells = [
        '[{"id":1,"name":"a"},{"id":2,"name":"b"}]', "[]", None, "", "null", "[null]", "not json",
        '[{"id":1,"name":"a"}', '{"id":7,"name":"obj"}', '[{"id":"12","name":"q"}]',
        "[{'id':5,'name':'sq'}]", '[{"id":"x","name":"bad"},{"id":3,"name":"ok"}]', '[{"id":1.5,"name":"f"}]',
    ]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [
        (None if r.e is None else [(x.id, x.name) for x in r.e], r.ok)
        for r in df.select(json_elements("c", el).alias("e"), json_readable("c", el).alias("ok")).collect()
    ]
    assert got == [
        ([(1, "a"), (2, "b")], True), ([], True), (None, False), (None, False), (None, False), (None, False),
        (None, False), (None, False), (None, False), ([(None, "q")], True), ([(5, "sq")], True),
        ([(None, "bad"), (3, "ok")], True), ([(None, "f")], True),
    ]


def test_normalize_name():
    assert normalize_name("  Bríul   ELQUI ") == normalize_name("Bríul Elqui")
    assert normalize_name(None) is None


def test_name_key_column(spark):
    from reelflow.functions.text import name_key

    df = spark.createDataFrame([("A  b",), ("a b ",), (None,)], "n string")
    assert [r[0] for r in df.select(name_key(F.col("n"))).collect()] == ["a b", "a b", None]
