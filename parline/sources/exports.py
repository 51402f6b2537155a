"""Report exports: spreadsheet-safe CSV and compact gzip JSON lines.

CSV cells are all quoted with inner quotes doubled, NULL is an empty cell,
lines end in CRLF and text is UTF-8. Text cells that start with a formula
character get a leading apostrophe; numeric columns are written unchanged.
Exports are written as part files by the executors into a folder that
must not exist yet (nothing is replaced); ``single_file`` (for
small reports) writes one file with a byte-order mark through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parline.functions import scalars as X

BOM = "﻿"


def guard_text(df: DataFrame) -> DataFrame:
    """Apply the formula guard to every string column; numbers are untouched."""
    return df.select(
        *[
            X.csv_safe(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _csv_writer(df: DataFrame):
    return (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
    )


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` (already in report order) as CSV under ``path``."""
    safe = guard_text(df)
    if single_file:
        return _single_csv(safe, path)
    _csv_writer(safe).csv(path)
    return path


def _single_csv(df: DataFrame, path: str) -> str:
    """One file that starts with a byte-order mark. The header row and the
    encoded rows are concatenated in order and written by a single task; no
    row passes through the driver."""
    spark = df.sparkSession
    header = BOM + ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    head = spark.createDataFrame([(header,)], "line string")
    head.unionByName(_csv_lines(df)).coalesce(1).write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    return path


def _csv_lines(df: DataFrame) -> DataFrame:
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        txt = F.date_format(c, "yyyy-MM-dd") if isinstance(f.dataType, T.DateType) else c.cast("string")
        cells.append(F.concat(F.lit('"'), F.coalesce(F.replace(txt, F.lit('"'), F.lit('""')), F.lit("")), F.lit('"')))
    return df.select(F.concat_ws(",", *cells).alias("line"))


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every cell as text (empty cells as '')."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def export_json(df: DataFrame, path: str) -> str:
    """Compact JSON lines, gzip-compressed, every column written (NULL as null),
    dates as ISO dates and timestamps as ISO-8601 with a UTC offset."""
    (
        df.write.mode("errorifexists")
        .option("compression", "gzip")
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
