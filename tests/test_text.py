"""Name keys as a column equal those of single names."""

from reelflow.functions.text import name_key, normalize_name


def test_name_keys_in_and_beyond_ascii(spark):
    spaces = [f" A{chr(code)}{chr(code)}B{chr(code)}" for code in [*range(128), 0x85, 0xA0, 0x2003, 0x3000]]
    names = [None, "", " ", "Anna  ROE\n", "José", "José", "STRASSE", "Straße", "İda", "Kelvin", "漢字 名", *spaces]
    found = spark.createDataFrame([(name,) for name in names], "name string").select("name", name_key("name")).collect()
    assert [tuple(row) for row in found] == [(name, normalize_name(name)) for name in names]
