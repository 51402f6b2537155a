"""How likely each entrant of an event makes the cut, learned from earlier events.

A player's rating is the mean number of strokes per round by which they beat the
field, drawn towards zero while starts are few. The forecast is the tour's share
of made cuts so far, moved by the rating relative to the entrants; how much a
stroke counts is a least-squares slope over the tour's earlier forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.operators.model import EVENT_KEY

# Starts at field average that each rating begins with.
PRIOR_STARTS = 5.0
# Added to the sum of squares below the slope, so that few results give a small one.
PRIOR_SQUARES = 10.0

PLAYER_SUMS = ("starts", "edge", "measured")
TOUR_SUMS = ("rows", "made", "product", "squares")


def _rating(edge: Column, measured: Column) -> Column:
    return edge / (measured + PRIOR_STARTS)


def _with_relative(entries: DataFrame) -> DataFrame:
    """Each entrant's ``rating`` less the mean over the event's entrants."""
    field = entries.groupBy(*EVENT_KEY).agg(F.avg("rating").alias("field_rating"))
    return entries.join(field, EVENT_KEY).withColumn("relative", F.col("rating") - F.col("field_rating")).drop("field_rating")


def _forecast(rows: DataFrame) -> DataFrame:
    """``plain_share`` and ``probability`` from a tour's sums and the relative rating."""
    share = F.when(F.col("rows") > 0, F.col("made") / F.col("rows")).otherwise(0.5)
    slope = F.coalesce(F.col("product") / (F.col("squares") + PRIOR_SQUARES), F.lit(0.0))
    return rows.withColumn("plain_share", share).withColumn("probability", F.least(F.greatest(share + slope * F.col("relative"), F.lit(0.0)), F.lit(1.0)))


def rated_results(pr: DataFrame, rr: DataFrame, meta: DataFrame) -> DataFrame:
    """Primary results with ``edge``, the strokes per round better than the field,
    ``has_cut`` and ``made_cut``. Events won by points give no edge."""
    strokes = meta.filter(~F.col("format").eqNullSafe("stableford")).select(*EVENT_KEY)
    scored = rr.join(strokes, EVENT_KEY, "left_semi").groupBy("raw_id").agg(F.avg("score_to_par").alias("score"))
    # Sizes of rows taken from cached entries are guessed too small, so the planner would send every score through the driver.
    rows = pr.join(scored.hint("merge"), "raw_id", "left")
    events = rows.groupBy(*EVENT_KEY).agg(F.avg("score").alias("field_score"), (F.count_if(F.col("finish_position") == "CUT") > 0).alias("has_cut"))
    made = F.coalesce(F.col("player_status") == "complete", F.lit(False))
    return rows.join(events, EVENT_KEY).select(
        *EVENT_KEY, "player_id", "event_end_date", "has_cut", made.alias("made_cut"), (F.col("field_score") - F.col("score")).alias("edge")
    )


def _sums_before(days: DataFrame, key: list[str], sums: tuple[str, ...]) -> DataFrame:
    """Running sums of a key's days, each without the day itself."""
    before = Window.partitionBy(*key).orderBy("event_end_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*key, "event_end_date", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums))


def _player_sums(results: DataFrame, *by: str) -> DataFrame:
    return results.filter("event_end_date is not null").groupBy("org_id", "player_id", *by).agg(
        F.count("*").alias("starts"), F.coalesce(F.sum("edge"), F.lit(0.0)).alias("edge"), F.count("edge").alias("measured")
    )


def _tour_sums(rated: DataFrame, *by: str) -> DataFrame:
    made = F.col("made_cut").cast("int")
    return rated.filter("event_end_date is not null").groupBy("org_id", *by).agg(
        F.count("*").alias("rows"), F.sum(made).alias("made"), F.sum(made * F.col("relative")).alias("product"), F.sum(F.pow("relative", F.lit(2))).alias("squares")
    )


def past_forecasts(results: DataFrame) -> DataFrame:
    """A forecast for every entrant of every event with a cut, each from the
    events that ended before it. Events without a date have no earlier ones."""
    form = _sums_before(_player_sums(results, "event_end_date"), ["org_id", "player_id"], PLAYER_SUMS)
    form = form.select("org_id", F.col("player_id").alias("form_id"), "event_end_date", F.col("starts").alias("earlier_starts"), _rating(F.col("edge"), F.col("measured")).alias("rating"))
    entries = results.filter("has_cut").drop("edge").alias("r").join(
        form.hint("merge").alias("f"),
        (F.col("r.org_id") == F.col("f.org_id")) & (F.col("r.event_end_date") == F.col("f.event_end_date")) & F.col("r.player_id").eqNullSafe(F.col("form_id")),
        "left",
    ).select("r.*", F.coalesce("earlier_starts", F.lit(0)).alias("earlier_starts"), F.coalesce("rating", F.lit(0.0)).alias("rating"))
    rated = _with_relative(entries)
    tours = _sums_before(_tour_sums(rated, "event_end_date"), ["org_id"], TOUR_SUMS)
    return _forecast(rated.join(tours, ["org_id", "event_end_date"], "left")).drop(*TOUR_SUMS)


def learned(results: DataFrame, forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What all events so far taught: a rating per player and the sums per tour."""
    ratings = _player_sums(results).select("org_id", "player_id", "starts", _rating(F.col("edge"), F.col("measured")).alias("rating"))
    return ratings, _tour_sums(forecasts)


def forecast_entries(entries: DataFrame, ratings: DataFrame, tours: DataFrame) -> DataFrame:
    """Forecast a new entry list (event key and ``player_id``) by what was learned.
    Newcomers count as average players."""
    known = ratings.filter("player_id is not null").select("org_id", "player_id", "rating")
    rated = _with_relative(entries.join(known, ["org_id", "player_id"], "left").fillna(0.0, ["rating"]))
    return _forecast(rated.join(tours, "org_id", "left")).select(*EVENT_KEY, "player_id", "probability")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per tour and season, the mean squared error of the forecasts and of the plain share."""
    made = F.col("made_cut").cast("int")
    return forecasts.groupBy("org_id", "season_year").agg(
        F.count("*").alias("entries"), F.avg(F.pow(F.col("probability") - made, F.lit(2))).alias("error"),
        F.avg(F.pow(F.col("plain_share") - made, F.lit(2))).alias("plain_error"),
    )
