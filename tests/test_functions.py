"""Scalar rules: score, rank and date parsing, labels, guards and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parline.functions import json as J
from parline.functions import scalars as X


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_score_to_par(spark):
    got = _col(spark, ["E", "+3", "-16", "WD", "-", " e ", "1234", "+ 3", None, "--", "0"], X.score_to_par)
    assert got == [0, 3, -16, None, None, 0, None, None, None, None, 0]


def test_finish_rank(spark):
    got = _col(spark, ["T1", "T10", "11", "CUT", "t3", " 7", "T1234", "1\n", None], X.finish_rank)
    assert got == [1, 10, 11, None, None, None, None, None, None]


def test_event_date_shapes(spark):
    shapes = [
        '{"$date": {"$numberLong": "1768694400000"}}',
        '{"$date": 1768694400000}',
        '{"$date": "2026-01-18T00:00:00Z"}',
        '"2026-01-18T23:00:00-08:00"',
        '{"$date": {"nope": 1}}',
        "null",
    ]
    got = _col(spark, shapes, lambda c: X.event_date(J.parse(c)))
    d = dt.date(2026, 1, 18)
    assert got == [d, d, d, d, None, None]


def test_extended_number(spark):
    docs = ['{"n": {"$numberInt": "70"}}', '{"n": 70}', '{"n": "70"}', '{"n": null}', "{}"]
    got = _col(spark, docs, lambda c: J.number(J.parse(c), "$.n", "int"))
    assert got == [70, 70, None, None, None]


def test_key_exists_even_when_null(spark):
    got = _col(spark, ['{"team": null}', '{"player": {}}'], lambda c: J.has(J.parse(c), "$.team"))
    assert got == [True, False]


def test_country_code_from_flag(spark):
    hrefs = ["https://x.invalid/england.png", "https://x.invalid/countries/500/den.png", "https://x.invalid/US.png", "https://x.invalid/a.png", None]
    assert _col(spark, hrefs, X.country_code_from_flag) == [None, "DEN", "US", None, None]


def test_season_range_label(spark):
    df = spark.createDataFrame(
        [(["2024"],), (["2026", "2023", "2024", "2025"],), (["2023", "2025"],), ([],)], "s array<string>"
    )
    got = [r[0] for r in df.select(X.season_range_label(F.col("s"))).collect()]
    assert got == ["2024", "2023–2026", "2023, 2025", "No seasons"]


def test_csv_guard_only_on_formula_starts(spark):
    got = _col(spark, ["-3", "=SUM(A1)", "@x", "\tx", "Ana", None], X.csv_safe)
    assert got == ["'-3", "'=SUM(A1)", "'@x", "'\tx", "Ana", None]


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2001), (1, 2000), (-1, 2000), (5, 0), (2, 3)], "t long, n long")
    got = [r[0] for r in df.select(X.rounded_ratio(F.col("t"), F.col("n"), 3, 8)).collect()]
    assert got == [Decimal("0.000"), Decimal("0.001"), Decimal("-0.001"), None, Decimal("0.667")]


def test_team_label_skips_empty_parts(spark):
    df = spark.createDataFrame(
        [([("1", "Ana", "Lee"), (None, "", "Bo")],)],
        "p array<struct<playerId:string,firstName:string,lastName:string>>",
    )
    assert df.select(X.team_label(F.col("p"), " / ")).first()[0] == "Ana Lee / Bo"


def test_format_score(spark):
    df = spark.createDataFrame([(0, "E"), (3, "+3"), (-2, "-2"), (None, "WD"), (None, None)], "s int, t string")
    got = [r[0] for r in df.select(X.format_score(F.col("s"), F.col("t"))).collect()]
    assert got == ["E", "+3", "-2", "WD", "-"]


def test_many_fields_in_one_walk_equal_single_reads(spark):
    # Made-up documents whose fields have unexpected types.
    docs = ['{"a": {"b": 1.50, "c": [1, {"d": null}, {"d": {"z": 1, "y": 2}}]}}', '{"a": {"b": null, "c": {"d": 1}}}', '{"a": "text"}', "[1]", "{", None]
    df = J.with_parsed(spark.createDataFrame([(d,) for d in docs], "doc string"), "doc")
    v = F.col("v")
    walked = J.fields(v, "$", "struct<a:struct<b:string,c:array<struct<d:string>>>>")["a"]
    single = [J.text(v, "$.a.b"), F.transform(J.array(v, "$.a.c"), lambda e: J.text(e, "$.d"))]
    rows = df.select(F.struct(walked["b"].alias("b"), walked["c"]["d"].alias("d")).alias("walked"), F.struct(single[0].alias("b"), single[1].alias("d")).alias("single")).collect()
    assert [r.walked for r in rows] == [r.single for r in rows]
    assert rows[0].walked == ("1.5", [None, None, '{"y":2,"z":1}'])
