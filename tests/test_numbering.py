"""Global row numbers against a plain sort."""

import random

from pyspark.sql import functions as F

from escrutinio.functions.numbering import number_rows


def test_numbers_follow_the_order_over_all_partitions(spark):
    chance = random.Random(3)
    rows = [(chance.choice([None, "a", "b", "ñ"]), at) for at in range(5000)]
    frame = spark.createDataFrame(rows, "name string, id int").repartition(7)
    found = number_rows(frame, ["name", F.desc("id")], "place").collect()
    expected = sorted(rows, key=lambda row: (row[0] is not None, (row[0] or "").encode(), -row[1]))
    assert [(row.name, row.id) for row in sorted(found, key=lambda row: row.place)] == expected
    assert sorted(row.place for row in found) == list(range(1, 5001))


def test_an_empty_table_has_no_numbers(spark):
    empty = spark.createDataFrame([], "name string")
    assert number_rows(empty, ["name"], "place").collect() == []
    assert dict(number_rows(empty, ["name"], "place").dtypes)["place"] == "bigint"
