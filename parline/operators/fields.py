"""How strong a field was, and how a course played from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators.model import EVENT_KEY
from parline.operators.ordering import asc, desc, top_k_within


def stretches(start: Column, end: Column) -> Column:
    """The days from ``start`` to before ``end`` as few stretches of 1, 2, 4, ... days: structs of ``size`` and ``place``.

    A stretch covers the days ``place * size`` to before ``(place + 1) * size``, and
    there are at most two of each size."""

    def of_size(power: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), power)
        first, last = F.floor((start + size - 1) / size), F.floor(end / size)
        ends = F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 1, last - 1))
        places = F.when(first < last, ends).otherwise(F.array().cast("array<bigint>"))
        return F.transform(F.array_compact(places), lambda place: F.struct(size.alias("size"), place.alias("place")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(F.bin(end - start))), of_size))


def standings_before(pr: DataFrame, k: int = 50) -> DataFrame:
    """``org_id, event_end_date, player_id``: the first ``k`` players of a tour's
    career standings before each of its event dates.

    Totals run along each player's own dates and hold until the player's next
    one, so no event is compared with earlier results. Results of the same day
    do not count, nor do those without a date or a player. Whoever is among the
    first on a day is so in the stretch of days that brings them there, so only
    the first of each stretch are compared day by day."""
    dated = pr.filter(F.col("event_end_date").isNotNull())
    days = dated.select("org_id", "event_end_date").distinct().withColumn("day_no", F.row_number().over(Window.partitionBy("org_id").orderBy("event_end_date")))
    last_day = days.groupBy("org_id").agg(F.max("day_no").alias("last_no"))
    played = dated.filter(F.col("player_id").isNotNull()).groupBy("org_id", "event_end_date", "player_id").agg(
        F.count_if(F.col("finish_rank") == 1).alias("wins"), F.count_if(F.col("finish_rank") <= 10).alias("top_10s"),
        F.min_by("player_name", F.struct("tournament_id", "season_year", "player_name")).alias("player_name"),
    ).join(days, ["org_id", "event_end_date"]).join(last_day, "org_id")
    career = Window.partitionBy("org_id", "player_id").orderBy("day_no")
    totals = played.select(
        "org_id", "player_id", "player_name", F.sum("wins").over(career).alias("wins"), F.sum("top_10s").over(career).alias("top_10s"),
        F.col("day_no").alias("since"), F.coalesce(F.lead("day_no").over(career), F.col("last_no")).alias("until"),
    )
    order = [desc("wins"), desc("top_10s"), asc("player_name"), asc("player_id")]
    held = totals.filter(F.col("until") > F.col("since")).withColumn("stretch", F.explode(stretches(F.col("since") + 1, F.col("until") + 1)))
    held = held.select("org_id", "player_id", "player_name", "wins", "top_10s", "stretch.size", "stretch.place")
    leading = top_k_within(held, ["org_id", "size", "place"], order, k)
    day = F.explode(F.sequence(F.col("place") * F.col("size"), (F.col("place") + 1) * F.col("size") - 1)).alias("day_no")
    first = top_k_within(leading.select("org_id", "player_id", "player_name", "wins", "top_10s", day), ["org_id", "day_no"], order, k)
    return first.join(days, ["org_id", "day_no"]).select("org_id", "event_end_date", "player_id")


def field_strength(pr: DataFrame, k: int = 50) -> DataFrame:
    """Share of each event's field that was among the tour's first ``k`` players
    of the career standings before it; no later result changes an event's row."""
    events = pr.groupBy(*EVENT_KEY).agg(F.max("tournament_name").alias("tournament_name"), F.max("event_end_date").alias("event_end_date"), F.count("*").alias("field"))
    before = standings_before(pr, k)
    dates = events.select(*EVENT_KEY, "event_end_date")
    ranked = pr.select(*EVENT_KEY, "player_id").join(dates, EVENT_KEY).join(before, ["org_id", "event_end_date", "player_id"], "left_semi")
    counts = ranked.groupBy(*EVENT_KEY).agg(F.count("*").alias("ranked"))
    standings = before.groupBy("org_id", "event_end_date").agg(F.count("*").alias("standing"))
    joined = events.join(counts, EVENT_KEY, "left").join(standings, ["org_id", "event_end_date"], "left").fillna(0, ["ranked"])
    share = X.rounded_ratio(F.col("ranked") * 100, F.col("field"), 1, 5)
    return joined.select(*EVENT_KEY, "tournament_name", "event_end_date", "field", "ranked", F.when(F.col("standing") > 0, share).alias("strength_pct"))


def course_history(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Per course and season: events, rounds, averages and the lowest winning score.

    An event on several courses counts for each with its one winning score."""
    rounds = rr.filter(F.col("course_name").isNotNull())
    best = pr.filter(F.col("finish_rank") == 1).groupBy(*EVENT_KEY).agg(F.min("score_to_par").alias("winning_score"))
    # First per event, so that a course with most of the rounds is no large group, and each event meets its winner once.
    per_event = rounds.groupBy("course_name", *EVENT_KEY).agg(
        F.count("*").alias("rounds"), F.sum("strokes").alias("strokes"), F.count("strokes").alias("n_strokes"),
        F.sum("score_to_par").alias("to_par"), F.count("score_to_par").alias("n_to_par"),
    ).join(best, EVENT_KEY, "left")
    totals = per_event.groupBy("course_name", "season_year").agg(
        F.count("*").alias("events"), *(F.sum(c).alias(c) for c in ("rounds", "strokes", "n_strokes", "to_par", "n_to_par")), F.min("winning_score").alias("winning_score")
    )
    return totals.select(
        "course_name", "season_year", "events", "rounds", X.rounded_ratio(F.col("strokes"), F.col("n_strokes"), 2, 8).alias("avg_strokes"),
        X.rounded_ratio(F.col("to_par"), F.col("n_to_par"), 3, 8).alias("avg_to_par"), "winning_score",
    )
