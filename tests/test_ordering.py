"""Split numbering agrees with a plain window, also for one hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from parline.operators.ordering import asc, number_split


def test_split_numbering_matches_window_with_a_hot_group(spark):
    # One group holds most rows; the others are small.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 7}", i % 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, id int").withColumn(
        "flag", (F.col("v") % 3 == 0).cast("int")
    )
    order = [asc("v"), asc("id")]
    got = number_split(df, ["k"], order, "n", {"flags": F.col("flag")})
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("n", F.row_number().over(w)).withColumn(
        "flags", F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    cols = ["k", "id", "n", "flags"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == df.count()
    hot_parts = got.filter(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count()
    assert hot_parts >= 1
