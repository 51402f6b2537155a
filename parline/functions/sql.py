"""Ad-hoc SQL access: the parsing rules as SQL functions, tables as views.

The two functions are SQL-bodied temporary functions, so the optimizer
inlines them like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Score relative to par from its text: a number of up to three digits, E for 0.
SCORE_TO_PAR_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION score_to_par(value STRING) RETURNS INT
RETURN try_cast(regexp_extract(regexp_replace(trim(value), '^[Ee]\\z', '0'), '^[+-]?[0-9]{1,3}\\z', 0) AS INT)
"""

# End date of an event from its JSON text. The document is parsed once; its shape tells
# whether it holds a written date or a number of milliseconds.
EVENT_DATE_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION event_date(value STRING) RETURNS DATE
RETURN element_at(transform(
  transform(array(try_parse_json(value)), doc -> named_struct(
    'written', schema_of_variant(doc) RLIKE '(^|: )STRING>?$',
    'words', coalesce(try_variant_get(doc, '$.$date', 'string'), try_variant_get(doc, '$', 'string')),
    'millis', coalesce(try_variant_get(doc, '$.$date.$numberLong', 'decimal(20,0)'), try_variant_get(doc, '$.$date', 'decimal(20,0)')))),
  found -> if(found.written, try_to_date(left(found.words, 10), 'yyyy-MM-dd'),
              date_from_unix_date(CAST(floor(found.millis / 86400000) AS INT)))), 1)
"""


def register_functions(spark: SparkSession) -> None:
    spark.sql(SCORE_TO_PAR_SQL)
    spark.sql(EVENT_DATE_SQL)


def register_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the functions and every table as a temporary view."""
    register_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


# Season leaders across all tours, written against the registered views.
SEASON_LEADERS_VIEW_SQL = """
SELECT org_id, season_year, player_id,
       min_by(player_name, named_struct('undated', event_end_date IS NULL, 'day', -unix_date(event_end_date), 'event', tournament_id)) AS player_name,
       count(*) AS events_played,
       count_if(finish_rank = 1) AS wins,
       count_if(finish_rank <= 10) AS top_10s
FROM player_results
WHERE season_year = :season
GROUP BY org_id, season_year, player_id
ORDER BY wins DESC, top_10s DESC, player_name ASC NULLS LAST, org_id, player_id
LIMIT :k
"""
