"""Exact medians, against Python's."""

import random
import statistics

from pyspark.sql import functions as F

from reelflow.operators.medians import group_medians


def test_medians_equal_a_sorted_list(spark):
    draw = random.Random(4)
    groups = {
        "one": [3.0], "two": [1.0, 4.0], "repeats": [7.0] * 99 + [1.0] * 100, "even repeats": [7.0] * 100 + [1.0] * 100,
        "nulls": [None, 2.0, None], "none": [None], None: [5.0, -6.0, 0.5, 9.0], "hot": [draw.gauss(0, 100) for _ in range(20_000)],
        "few values": [float(draw.randint(0, 5)) for _ in range(5001)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "_range string, value double")
    expected = {name: statistics.median(v for v in values if v is not None) for name, values in groups.items() if values != [None]}
    found = [tuple(row) for row in group_medians(table, "_range", F.col("value"), "middle").collect()]
    assert len(found) == len(expected) and dict(found) == expected
    assert group_medians(table.limit(0), "_range", F.col("value"), "middle").count() == 0
