"""The same golfer in both feeds: links between player IDs, and careers across tours."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parline.functions import scalars as X

# Letters that do not decompose into a base letter and a mark.
PLAIN_LETTERS = str.maketrans({"ø": "o", "ł": "l", "đ": "d", "æ": "ae", "œ": "oe", "ß": "ss"})


def plain_name(name: str | None) -> str | None:
    """Letters and digits of a name without case and accents; None if nothing is left."""
    lowered = unicodedata.normalize("NFKD", name or "").lower().translate(PLAIN_LETTERS)
    return "".join(c for c in lowered if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def player_links(pr: DataFrame, countries: DataFrame) -> DataFrame:
    """Pairs of a primary and a secondary player ID with equal names.

    ``countries`` has one ``country_code`` per player ID. A pair is
    ``ambiguous`` when one of its IDs is in several pairs, a ``conflict`` when
    both countries are known and differ, and else ``linked``; so no ID is in two
    linked pairs. Names are compared once per player, not per result."""
    known = pr.filter(F.col("player_id").isNotNull()).groupBy("player_id", X.is_secondary_org("org_id").alias("secondary")).agg(F.min("player_name").alias("player_name"))
    names = known.groupBy("player_id").agg(F.min("player_name").alias("player_name"), F.collect_set("secondary").alias("feeds"))
    names = names.withColumn("plain", plain_names("player_name")).filter(F.col("plain").isNotNull())
    names = names.join(countries.select("player_id", "country_code"), "player_id", "left")
    primary = names.filter(F.array_contains("feeds", False)).select("plain", "player_id", "player_name", "country_code")
    secondary = names.filter(F.array_contains("feeds", True)).select("plain", F.col("player_id").alias("league_player_id"), F.col("country_code").alias("league_code"))
    pairs = primary.join(secondary, "plain").withColumns({
        "n": F.count("*").over(Window.partitionBy("player_id")), "m": F.count("*").over(Window.partitionBy("league_player_id")),
    })
    status = F.when((F.col("n") > 1) | (F.col("m") > 1), "ambiguous").when(F.col("country_code") != F.col("league_code"), "conflict").otherwise("linked")
    return pairs.select("player_id", "league_player_id", "player_name", status.alias("status"))


def cross_tour_careers(pr: DataFrame, links: DataFrame) -> DataFrame:
    """Career totals per golfer over all tours; the IDs of a linked pair are one
    golfer under the primary ID, and results without an ID are one golfer, too."""
    linked = links.filter(F.col("status") == "linked").select(F.col("league_player_id").alias("player_id"), F.col("player_id").alias("primary_id"))
    rows = pr.join(linked, "player_id", "left").withColumn("golfer_id", F.coalesce("primary_id", "player_id"))
    day = F.unix_date("event_end_date")
    newest = F.struct(day.isNull(), -day, "org_id", "season_year", "tournament_id", "player_name")
    totals = rows.groupBy("golfer_id").agg(
        F.min_by("player_name", newest).alias("player_name"),
        F.array_sort(F.collect_set("player_id")).alias("player_ids"),
        F.array_sort(F.collect_set("org_id")).alias("tours"),
        F.count("*").alias("starts"),
        F.count_if(F.col("finish_rank") == 1).alias("wins"),
        F.count_if(F.col("finish_rank") <= 10).alias("top_10s"),
        F.count_if(F.col("finish_position") == "CUT").alias("cuts"),
        F.min("finish_rank").alias("best_finish"),
        F.count_distinct("season_year").alias("seasons_played"),
        F.sum("finish_rank").alias("ranks"), F.count("finish_rank").alias("ranked"),
    )
    no_id = F.array(F.lit(None).cast("string"))
    return totals.select(
        "golfer_id", "player_name", F.when(F.col("golfer_id").isNull(), no_id).otherwise(F.col("player_ids")).alias("player_ids"), "tours",
        "starts", "wins", "top_10s", "cuts", "best_finish", "seasons_played",
        X.rounded_ratio(F.col("top_10s") * 100, F.col("starts"), 1, 5).alias("top10_rate"),
        X.rounded_ratio(F.col("ranks"), F.col("ranked"), 1, 5).alias("avg_finish"),
    )
