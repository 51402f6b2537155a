"""Documents must be exactly one JSON value; what follows it makes them invalid."""

from __future__ import annotations

import datetime as dt

from parline.functions import json as J
from parline.operators.ordering import asc, number_split
from parline.operators.reports import LEADERBOARD_COLUMNS, sort_results
from parline.operators.schedules import validate_schedules
from parline.plans.weekly import DIRECTORY_TAG, extract_directory


def test_text_after_the_value_is_rejected(spark):
    # Deliberately broken JSON, made up for the test.
    bodies = {
        '{"a":1}': True, ' [1,2]\n': True, "null": True, '"x"': True, "7": True, '{"a":1}}': False, '{"a":1} {"b":2}': False,
        "[1][2]": False, "1 2": False, "1,2": False, "1],[2": False, "": False, "[1": False, '{"a":1} garbage': False,
    }
    rows = J.with_document(spark.createDataFrame([(b,) for b in bodies], "body string"), "body")
    assert {r.body: r.ok for r in rows.selectExpr("body", "v is not null as ok").collect()} == bodies


def test_schedule_with_trailing_text_is_no_object(spark):
    good = '{"year":"2026","schedule":[]}'
    docs = spark.createDataFrame(
        [("fetch", i, "1", "2026", dt.datetime(2026, 1, 1), b) for i, b in enumerate([good, good + " garbage", good + "}"])],
        "source string, response_id long, org_id string, season_year string, fetched_at timestamp, body string",
    )
    found = {r.response_id: r.rule for r in validate_schedules(J.with_document(docs, "body")).collect()}
    assert found == {0: None, 1: "not_object", 2: "not_object"}


def test_directory_page_needs_its_closing_tag(spark):
    data = (
        '{"props":{"pageProps":{"dehydratedState":{"queries":[{"queryKey":["playerDirectory"],'
        '"state":{"data":{"players":[{"id":"1"}]}}}]}}}}'
    )
    pages = [DIRECTORY_TAG + data + "</script>", DIRECTORY_TAG + data, DIRECTORY_TAG + data + " x</script>"]
    rows = [(i, dt.datetime(2026, 1, 1), "u", 200, html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, url string, http_status int, html string")
    assert {r.page_id: r.reason for r in extract_directory(table).collect()} == {0: None, 1: "unusable_json", 2: "unusable_json"}


def test_rows_without_a_group_are_numbered_through(spark):
    rows = spark.range(3000).selectExpr("cast(null as string) as g", "id").repartition(8)
    numbered = number_split(rows, ["g"], [asc("id")]).collect()
    assert sorted(r.row_no for r in numbered) == list(range(1, 3001))


def test_leaderboard_sorts_on_its_own_numbers(spark, small):
    from parline.plans import jobs

    rows = sort_results(jobs.event_leaderboard(spark, small), "row_no", descending=True)
    assert "row_no" in LEADERBOARD_COLUMNS and all(int(r.sort_value) >= 1 for r in rows.limit(50).collect())
