"""Reading the corpus tables and cutting a plan at a written table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parline.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so nothing upstream runs twice and a lost
    executor costs no recomputation.  The planner also sees the true size."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, longer if a column of ``df`` already has that name."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
