"""How events were won round by round, and how players did against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators.model import EVENT_KEY
from parline.operators.reports import career_summary
from parline.session import work_root


def round_standings(entries: DataFrame, meta: DataFrame) -> DataFrame:
    """Standings of each primary event after each round, with places gained.

    An entry stands after round n if it has each of the rounds 1 to n exactly
    once, all with a score; so players who miss the cut drop out. Events won by
    points are left out. Places come from the counts of each total, so that no
    task needs the whole field of an event."""
    strokes = meta.filter(~F.col("format").eqNullSafe("stableford")).select(*EVENT_KEY)
    after = F.explode(F.sequence(F.lit(1), F.array_size("rounds"))).alias("round_no")
    played = (
        entries.filter((F.col("result_kind") == "player") & (F.array_size("rounds") > 0))
        .join(strokes, EVENT_KEY, "left_semi")
        .select("raw_id", *EVENT_KEY, F.col("p_id").alias("player_id"), X.full_name("p_first", "p_last").alias("player_name"), "rounds", after)
        .withColumn("rounds", F.filter("rounds", lambda r: r["round_no"].between(1, F.col("round_no"))))
    )
    scored = F.array_distinct(F.filter("rounds", lambda r: r["score_to_par"].isNotNull())["round_no"])
    standing = played.filter((F.array_size("rounds") == F.col("round_no")) & (F.array_size(scored) == F.col("round_no"))).select(
        "raw_id", "round_no", *EVENT_KEY, "player_id", "player_name",
        F.filter("rounds", lambda r: r["round_no"] == F.col("round_no"))[0]["score_to_par"].alias("round_score"),
        F.aggregate(F.col("rounds")["score_to_par"], F.lit(0).cast("bigint"), lambda total, score: total + score).alias("total"),
    )
    in_round = [*EVENT_KEY, "round_no"]
    field = Window.partitionBy(*in_round)
    lower = field.orderBy("total").rowsBetween(Window.unboundedPreceding, -1)
    places = standing.groupBy(*in_round, "total").agg(F.count("*").alias("n")).select(
        *in_round, "total", (F.coalesce(F.sum("n").over(lower), F.lit(0)) + 1).cast("int").alias("place"),
        (F.col("total") - F.min("total").over(field)).alias("behind"),
    )
    before = F.lag("place").over(Window.partitionBy("raw_id").orderBy("round_no"))
    return standing.join(places, [*in_round, "total"]).select(
        "raw_id", "round_no", *EVENT_KEY, "player_id", "player_name", "round_score", "total",
        X.format_score("total", F.lit(None).cast("string")).alias("score"), "place", "behind", (before - F.col("place")).alias("places_gained"),
    )


# Stands for the rank of a player without one, who is behind all that have one.
UNRANKED = 2**31 - 1


def head_to_head(pr: DataFrame) -> DataFrame:
    """Per tour and pair of players: the events that both played, and who
    finished ahead how often.

    A player listed several times in an event counts once, with the best rank.
    The result has a row for each two players who ever met, so its size follows
    the square of the fields. Players go by numbers while their meetings are
    added up, first within each task; names come back once per pair."""
    known = pr.filter(F.col("player_id").isNotNull())
    names = career_summary(known).select("org_id", "player_id", "player_name", F.monotonically_increasing_id().alias("no"))
    # Kept, so that all joins below see the same numbers.
    work_root(pr.sparkSession)
    names = names.checkpoint(eager=True)
    starts = known.groupBy(*EVENT_KEY, "player_id").agg(
        F.coalesce(F.min("finish_rank"), F.lit(UNRANKED)).alias("rank"), F.max("event_end_date").alias("date")
    ).join(names.select("org_id", "player_id", "no"), ["org_id", "player_id"]).select(*EVENT_KEY, "no", "rank", "date")
    others = starts.select(*EVENT_KEY, F.col("no").alias("other_no"), F.col("rank").alias("other_rank"), F.col("date").alias("other_date"))
    met = starts.join(others, EVENT_KEY).filter(F.col("no") < F.col("other_no"))
    pairs = met.groupBy("no", "other_no").agg(
        F.count("*").alias("events"), F.sum((F.col("rank") < F.col("other_rank")).cast("long")).alias("won"),
        F.sum((F.col("rank") > F.col("other_rank")).cast("long")).alias("lost"), F.max(F.greatest("date", "other_date")).alias("latest_event_date"),
    )

    one = names.select("no", "org_id", F.struct("player_id", "player_name").alias("one"))
    other = names.select(F.col("no").alias("other_no"), F.struct("player_id", "player_name").alias("other"))
    named = pairs.join(one, "no").join(other, "other_no")
    in_order = F.col("one.player_id") < F.col("other.player_id")

    def either(first: str, second: str) -> Column:
        return F.when(in_order, F.col(first)).otherwise(F.col(second))

    return named.select(
        "org_id", either("one.player_id", "other.player_id").alias("player_id"), either("other.player_id", "one.player_id").alias("opponent_id"),
        either("one.player_name", "other.player_name").alias("player_name"), either("other.player_name", "one.player_name").alias("opponent_name"),
        "events", either("won", "lost").alias("ahead"), either("lost", "won").alias("behind"),
        (F.col("events") - F.col("won") - F.col("lost")).alias("level"), "latest_event_date",
    )
