"""Standings, leaderboards, records and event reports over the fact tables.

Inputs are the published frames: ``pr`` player results, ``tr`` team results,
``rr`` round results, ``meta`` event metadata. Aggregations group on the event
or player key and join other aggregates on exactly those keys, so the joins
reuse the aggregation's hash partitioning instead of shuffling again. Global
top-k reports sort per partition and merge only ``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators.model import EVENT_KEY
from parline.operators.ordering import asc, desc, number_split, number_within, top_k, top_k_within

SEASON_KEY = ["org_id", "season_year", "player_id"]


def _rank1() -> Column:
    return F.col("finish_rank") == 1


def _latest_name_order() -> Column:
    """Latest event date first (NULL dates last), then smallest tournament ID."""
    d = F.col("event_end_date")
    return F.struct(
        d.isNull().alias("no_date"),
        (-F.unix_date(d)).alias("neg_day"),
        F.col("tournament_id"),
        F.col("season_year"),
        F.col("player_name"),
    )


def _season_aggregates() -> list[Column]:
    return [
        F.min_by("player_name", _latest_name_order()).alias("player_name"),
        F.count(F.lit(1)).alias("events_played"),
        F.count_if(_rank1()).alias("wins"),
        F.count_if(F.col("finish_rank") <= 10).alias("top_10s"),
        F.count_if(F.col("finish_position") == "CUT").alias("cuts"),
        F.max("event_end_date").alias("latest_event_date"),
    ]


SUMMARY_COLUMNS = [
    "org_id", "season_year", "player_id", "player_name", "events_played", "wins", "top_10s",
    "cuts", "latest_event_date",
]


def player_season_summary(pr: DataFrame) -> DataFrame:
    """Per tour, season and player: latest name, starts, wins (rank 1, so
    each tied ``T1`` counts), top 10s, missed cuts (``CUT``), latest date."""
    return pr.groupBy(*SEASON_KEY).agg(*_season_aggregates()).select(*SUMMARY_COLUMNS)


def season_leaders(summary: DataFrame, season: str = "2026", k: int = 15) -> DataFrame:
    """Top ``k`` player-seasons of one season, all tours together."""
    s = summary.filter(F.col("season_year") == season)
    order = [desc("wins"), desc("top_10s"), asc("player_name"), asc("org_id"), asc("player_id")]
    return top_k(s, order, k).select(
        "row_no", "org_id", "player_id", "player_name", "events_played", "wins", "top_10s"
    )


def best_seasons(summary: DataFrame, k: int = 6) -> DataFrame:
    """Per tour, the ``k`` best player-seasons; tours are never mixed."""
    order = [desc("wins"), desc("top_10s"), asc("player_name"), asc("season_year"), asc("player_id")]
    return top_k_within(summary, ["org_id"], order, k).select(
        "org_id", "row_no", "season_year", "player_id", "player_name", "events_played", "wins", "top_10s"
    )


def _in_seasons(df: DataFrame, seasons: Iterable[str] | None) -> DataFrame:
    if seasons is None:
        return df
    chosen = sorted(set(seasons))
    if not chosen:
        return df.filter(F.lit(False))
    return df.filter(F.col("season_year").isin(*chosen))


CAREER_COLUMNS = [
    "org_id", "player_id", "player_name", "starts", "wins", "top_10s", "cuts", "best_finish",
    "seasons_played", "top10_rate", "avg_finish",
]


def career_summary(pr: DataFrame, seasons: Iterable[str] | None = None) -> DataFrame:
    """Career standings per tour and player over the chosen seasons."""
    rows = _in_seasons(pr, seasons)
    agg = rows.groupBy("org_id", "player_id").agg(
        F.min_by("player_name", _latest_name_order()).alias("player_name"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(_rank1()).alias("wins"),
        F.count_if(F.col("finish_rank") <= 10).alias("top_10s"),
        F.count_if(F.col("finish_position") == "CUT").alias("cuts"),
        F.min("finish_rank").alias("best_finish"),
        F.count_distinct("season_year").alias("seasons_played"),
        F.sum("finish_rank").alias("rank_sum"),
        F.count("finish_rank").alias("ranked"),
    )
    return agg.select(
        "org_id", "player_id", "player_name", "starts", "wins", "top_10s", "cuts", "best_finish",
        "seasons_played",
        X.rounded_ratio(F.col("top_10s") * 100, F.col("starts"), 1, 5).alias("top10_rate"),
        X.rounded_ratio(F.col("rank_sum"), F.col("ranked"), 1, 5).alias("avg_finish"),
    )


METRICS = ("wins", "top_10s", "starts", "top10_rate")


def metric_leaders(career: DataFrame, metric: str = "wins", k: int = 10, min_starts: int = 25) -> DataFrame:
    """Per tour, the top ``k`` career players by one metric. The top-10 rate
    only ranks players with at least ``min_starts`` starts."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    rows = career.filter(F.col("starts") >= min_starts) if metric == "top10_rate" else career
    order = [desc(metric), desc("wins"), desc("top_10s"), asc("player_name"), asc("player_id")]
    return top_k_within(rows, ["org_id"], order, k).select(
        "org_id", "row_no", "player_id", "player_name", "starts", "wins", "top_10s", "top10_rate",
        F.col(metric).cast("decimal(20,1)").alias("value"),
    )


def standings_order(sort: str = "wins", descending: bool = True) -> list[Column]:
    if sort not in CAREER_COLUMNS:
        raise ValueError(f"sort must be a career column, not {sort!r}")
    first = desc(sort) if descending else asc(sort)
    return [first, desc("wins"), desc("top_10s"), asc("player_name"), asc("player_id")]


def standings_page(
    career: DataFrame, org_id: str = "1", sort: str = "wins", descending: bool = True,
    page: int = 1, size: int = 8,
) -> DataFrame:
    """One page of a tour's standings. Rows are numbered across pages and a
    page past the last shows the last one (page 1 when there are no rows)."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    rows = career.filter(F.col("org_id") == org_id)
    numbered = number_within(rows, [], standings_order(sort, descending)).filter(F.col("row_no") <= page * size)
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    last_page = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(size)).cast("int"))
    eff = F.least(F.lit(page), last_page)
    out = numbered.crossJoin(F.broadcast(total)).filter(
        (F.col("row_no") > (eff - 1) * size) & (F.col("row_no") <= eff * size)
    )
    return out.select("row_no", *CAREER_COLUMNS)


def latest_winners(pr: DataFrame, k: int = 10) -> DataFrame:
    order = [desc("event_end_date"), asc("org_id"), asc("season_year"), asc("tournament_id"), asc("player_id")]
    return top_k(pr.filter(_rank1()), order, k).select(
        "row_no", "org_id", "season_year", "tournament_id", "tournament_name", "event_end_date",
        "player_id", "player_name", "score_text",
    )


def lowest_winning_scores(pr: DataFrame, k: int = 6) -> DataFrame:
    order = [
        asc("score_to_par"), desc("event_end_date"), asc("org_id"), asc("season_year"),
        asc("tournament_id"), asc("player_id"),
    ]
    rows = pr.filter(_rank1() & F.col("score_to_par").isNotNull())
    return top_k(rows, order, k).select(
        "row_no", "org_id", "season_year", "tournament_id", "tournament_name", "event_end_date",
        "player_id", "player_name", "score_to_par",
    )


def available_seasons(pr: DataFrame, tr: DataFrame) -> DataFrame:
    """Distinct seasons per tour over both fact tables, newest first."""
    both = pr.select("org_id", "season_year").unionByName(tr.select("org_id", "season_year")).distinct()
    return both.groupBy("org_id").agg(F.sort_array(F.collect_list("season_year"), asc=False).alias("seasons"))


def player_seasons(pr: DataFrame) -> DataFrame:
    """The seasons each player appeared in, newest first."""
    pairs = pr.select("org_id", "player_id", "season_year").distinct()
    return pairs.groupBy("org_id", "player_id").agg(
        F.sort_array(F.collect_list("season_year"), asc=False).alias("seasons")
    )


def event_catalog(pr: DataFrame, tr: DataFrame) -> DataFrame:
    """One row per event with its type and entry count: ``individual`` when
    it has any player row, otherwise ``team``."""
    rows = pr.select(*EVENT_KEY, F.lit(True).alias("is_player"), "tournament_name", "event_end_date").unionByName(
        tr.select(*EVENT_KEY, F.lit(False).alias("is_player"), "tournament_name", "event_end_date")
    )
    agg = rows.groupBy(*EVENT_KEY).agg(
        F.bool_or("is_player").alias("is_player"),
        F.count(F.lit(1)).alias("entries"),
        F.max("tournament_name").alias("tournament_name"),
        F.max("event_end_date").alias("event_end_date"),
    )
    return agg.select(
        *EVENT_KEY,
        F.when(F.col("is_player"), F.lit("individual")).otherwise(F.lit("team")).alias("event_type"),
        "entries", "tournament_name", "event_end_date",
    )


def recent_events(catalog: DataFrame, k: int = 4) -> DataFrame:
    order = [desc("event_end_date"), asc("tournament_name"), asc("org_id"), asc("season_year"), asc("tournament_id")]
    return top_k(catalog, order, k).select(
        "row_no", *EVENT_KEY, "tournament_name", "event_end_date", "event_type"
    )


def overview_metrics(pr: DataFrame, tr: DataFrame, catalog: DataFrame) -> DataFrame:
    """Headline counts in one row; each table is scanned once."""
    c = catalog.agg(
        F.count_if(F.col("event_type") == "individual").alias("individual_events"),
        F.count_if(F.col("event_type") == "team").alias("team_events"),
    )
    p = pr.agg(
        F.count_distinct("org_id", "player_id").alias("players"),
        F.count(F.lit(1)).alias("player_records"),
        F.count_distinct(F.when(_rank1(), F.struct("org_id", "player_id"))).alias("distinct_winners"),
        F.count_if(_rank1()).alias("titles"),
    )
    t = tr.agg(F.count(F.lit(1)).alias("team_records"))
    dates = pr.select("season_year", "event_end_date").unionByName(tr.select("season_year", "event_end_date")).agg(
        F.count_distinct("season_year").alias("seasons"),
        F.min("event_end_date").alias("first_date"),
        F.max("event_end_date").alias("last_date"),
    )
    return c.crossJoin(p).crossJoin(t).crossJoin(dates).select(
        "individual_events", "team_events", "players", "player_records", "team_records",
        "distinct_winners", "titles", "seasons", "first_date", "last_date",
    )


def event_winners(pr: DataFrame, tr: DataFrame) -> DataFrame:
    """Per event, all rank-1 names (players and teams) in binary order joined
    by ``, ``, the first one's score and the number of rank-1 rows."""
    players = pr.filter(_rank1()).select(*EVENT_KEY, F.col("player_name").alias("name"), "score_to_par")
    teams = tr.filter(X.team_rank("finish_position") == 1).select(
        *EVENT_KEY, X.team_label(F.col("players"), " & ").alias("name"), "score_to_par"
    )
    agg = players.unionByName(teams).groupBy(*EVENT_KEY).agg(
        F.array_sort(F.collect_list(F.struct("name", "score_to_par"))).alias("w"),
        F.count(F.lit(1)).alias("winner_count"),
    )
    return agg.select(
        *EVENT_KEY,
        F.array_join(F.transform("w", lambda x: x["name"]), ", ").alias("winners"),
        F.try_element_at("w", F.lit(1))["score_to_par"].alias("winning_score"),
        "winner_count",
    )


def team_winners(tr: DataFrame) -> DataFrame:
    """Teams whose position is exactly ``1`` (``T1`` does not count)."""
    return tr.filter(F.col("finish_position") == "1").select(
        *EVENT_KEY, "team_id", "tournament_name", "event_end_date", "score_text"
    )


def country_lookup(league_countries: DataFrame, directory: DataFrame) -> DataFrame:
    """One country per player ID: the secondary source wins; directory rows
    without a country are ignored."""
    both = league_countries.select("player_id", "country", "country_code", F.lit(0).alias("src")).unionByName(
        directory.filter(F.col("country").isNotNull()).select(
            "player_id", "country", "country_code", F.lit(1).alias("src")
        )
    )
    best = both.groupBy("player_id").agg(
        F.min_by(F.struct("country", "country_code"), F.struct("src", "country", "country_code")).alias("w")
    )
    return best.select("player_id", F.col("w.country").alias("country"), F.col("w.country_code").alias("country_code"))


def results_with_country(pr: DataFrame, league_countries: DataFrame, directory: DataFrame) -> DataFrame:
    lookup = country_lookup(league_countries, directory)
    return pr.join(lookup, "player_id", "left").select(
        *EVENT_KEY, "player_id", "player_name", "country", "country_code"
    )


def wins_by_country(pr_country: DataFrame, k: int = 8) -> DataFrame:
    """Titles and distinct winners per country, top ``k`` countries."""
    rows = pr_country.select(
        F.coalesce("country", F.lit("Country not listed")).alias("country"), "org_id", "player_id", "finish_rank"
    ).filter(_rank1())
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("org_id", "player_id").alias("winners")
    )
    order = [desc("wins"), asc("country")]
    return top_k(agg, order, k).select("country", "wins", "winners")


def finish_trend(pr: DataFrame) -> DataFrame:
    """A player's finishes in date order; an unranked result ends a segment."""
    order = [asc("event_end_date"), asc("season_year"), asc("tournament_id")]
    rows = pr.select(
        "org_id", "player_id", "season_year", "tournament_id", "event_end_date", "finish_rank",
        F.col("finish_rank").isNull().cast("int").alias("_unranked"),
    )
    numbered = number_split(rows, ["org_id", "player_id"], order, "seq", {"_unranked_upto": F.col("_unranked")})
    return numbered.select(
        "org_id", "player_id", "season_year", "tournament_id", "event_end_date", "finish_rank", "seq",
        (F.lit(1) + F.col("_unranked_upto") - F.col("_unranked")).cast("int").alias("segment"),
    )


def round_strokes(rr: DataFrame) -> DataFrame:
    """Per entry (raw row), strokes in round order and their total."""
    agg = rr.groupBy("raw_id", "org_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("round_no").isNull().alias("no_round"), "round_no", "round_seq", "strokes"
                )
            )
        ).alias("r"),
        F.sum("strokes").alias("total_strokes"),
    )
    return agg.select("raw_id", "org_id", F.transform("r", lambda x: x["strokes"]).alias("round_strokes"), "total_strokes")


LEADERBOARD_COLUMNS = [
    "org_id", "season_year", "tournament_id", "player_id", "player_name", "finish_position",
    "finish_rank", "score_text", "score_to_par", "round_strokes", "total_strokes", "row_no",
]


def _with_rounds(pr: DataFrame, rr: DataFrame) -> DataFrame:
    strokes = round_strokes(rr)
    j = pr.join(strokes, ["raw_id", "org_id"], "left")
    return j.withColumn(
        "round_strokes", F.coalesce("round_strokes", F.array().cast("array<int>"))
    ).withColumn("total_strokes", F.col("total_strokes").cast("bigint"))


def event_leaderboard(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Every player of every event with round strokes in order, ranked with
    unranked players last, then by name and ID."""
    rows = _with_rounds(pr, rr)
    order = [asc("finish_rank"), asc("player_name"), asc("player_id")]
    return number_split(rows, EVENT_KEY, order).select(*LEADERBOARD_COLUMNS)


HISTORY_COLUMNS = [
    "org_id", "player_id", "season_year", "tournament_id", "event_end_date", "player_name",
    "finish_position", "finish_rank", "score_text", "score_to_par", "round_strokes",
    "total_strokes", "row_no",
]


def player_history_rows(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Every event of every player by date, with the full result row."""
    rows = _with_rounds(pr, rr)
    order = [asc("event_end_date"), asc("season_year"), asc("tournament_id")]
    return number_split(rows, ["org_id", "player_id"], order)


def player_history(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Every event of every player by date, with finish, score and strokes."""
    return player_history_rows(pr, rr).select(*HISTORY_COLUMNS)


SORTABLE = [c for c in LEADERBOARD_COLUMNS if c != "round_strokes"]


def sort_results(leaderboard: DataFrame, sort: str = "score_to_par", descending: bool = False) -> DataFrame:
    """An event's rows on one chosen column, NULLs last either way."""
    if sort not in SORTABLE:
        raise ValueError(f"sort must be one of {SORTABLE}")
    first = desc("sort_by") if descending else asc("sort_by")
    rows = leaderboard.withColumns({"sort_value": F.col(sort).cast("string"), "sort_by": F.col(sort)}).drop("row_no")
    return number_split(rows, EVENT_KEY, [first, asc("player_name"), asc("player_id")]).select(
        *EVENT_KEY, "player_id", "player_name", "sort_value", "row_no"
    )


def team_leaderboard(tr: DataFrame) -> DataFrame:
    """Teams of each event by the number in their position, unranked last."""
    rows = tr.withColumn("team_name", X.team_label(F.col("players"), " / ")).withColumn(
        "pos_no", X.position_number("finish_position")
    )
    return number_split(rows, EVENT_KEY, [asc("pos_no"), asc("team_id")]).select(
        *EVENT_KEY, "team_id", "team_name", "finish_position", "score_text", "score_to_par", "row_no"
    )


def select_results(
    pr: DataFrame, org_id: str = "1", seasons: Iterable[str] | None = None,
    player_id: str | None = None, tournament_id: str | None = None,
) -> DataFrame:
    """One tour, any set of seasons, optionally one player or one event."""
    rows = _in_seasons(pr.filter(F.col("org_id") == org_id), seasons)
    if player_id is not None:
        rows = rows.filter(F.col("player_id") == player_id)
    if tournament_id is not None:
        rows = rows.filter(F.col("tournament_id") == tournament_id)
    return rows


def search_results(pr: DataFrame, tr: DataFrame, term: str = "son") -> DataFrame:
    """Case-insensitive literal substring match on name or tournament name;
    teams match on their joined member names."""
    t = F.lower(F.lit(term))
    players = pr.select(F.lit("player").alias("kind"), *EVENT_KEY, F.col("player_id").alias("id"),
                        F.col("player_name").alias("name"), "tournament_name")
    teams = tr.select(F.lit("team").alias("kind"), *EVENT_KEY, F.col("team_id").alias("id"),
                      X.team_label(F.col("players"), " / ").alias("name"), "tournament_name")
    both = players.unionByName(teams)
    hit = F.lower("name").contains(t) | F.lower("tournament_name").contains(t)
    return both.filter(F.coalesce(hit, F.lit(False)))


def _primary(df: DataFrame) -> DataFrame:
    return df.filter(~X.is_secondary_org("org_id"))


def player_identities(pr: DataFrame, tr: DataFrame) -> DataFrame:
    """One name per primary player ID; the results name beats a team
    member's, and the smallest name wins within a source."""
    results = _primary(pr).select("player_id", F.col("player_name").alias("name"), F.lit(0).alias("src"))
    members = _primary(tr).select(F.explode("players").alias("m")).select(
        F.col("m.playerId").alias("player_id"),
        X.full_name(F.col("m.firstName"), F.col("m.lastName")).alias("name"),
        F.lit(1).alias("src"),
    ).filter(F.col("player_id").isNotNull() & (F.col("player_id") != ""))
    best = results.unionByName(members).groupBy("player_id").agg(F.min(F.struct("src", "name")).alias("w"))
    return best.select(
        "player_id",
        F.col("w.name").alias("player_name"),
        F.when(F.col("w.src") == 0, F.lit("results")).otherwise(F.lit("team_member")).alias("source"),
    )


def tournament_identities(pr: DataFrame, tr: DataFrame) -> DataFrame:
    rows = _primary(pr).select("org_id", "tournament_id", "tournament_name").unionByName(
        _primary(tr).select("org_id", "tournament_id", "tournament_name")
    )
    return rows.groupBy("org_id", "tournament_id").agg(F.max("tournament_name").alias("tournament_name"))


def country_codes(directory: DataFrame, identities: DataFrame, league_countries: DataFrame) -> DataFrame:
    """Codes in use with a country name; the directory's name wins."""
    known = directory.join(identities.select("player_id"), "player_id", "left_semi").filter(
        F.col("country_code").rlike(r"^[A-Z]{3}\z")
    )
    rows = known.select("country_code", "country", F.lit(0).alias("src")).unionByName(
        league_countries.filter(F.col("country_code").isNotNull()).select(
            "country_code", "country", F.lit(1).alias("src")
        )
    )
    agg = rows.groupBy("country_code").agg(
        F.min(F.when(F.col("src") == 0, F.col("country"))).alias("d"),
        F.min(F.when(F.col("src") == 1, F.col("country"))).alias("s"),
    )
    return agg.select("country_code", F.coalesce("d", "s").alias("country_name"))


def missing_assets(identities: DataFrame, tournaments: DataFrame, manifest: DataFrame) -> DataFrame:
    """Players and tournaments without an available image, with the number of
    cached and missing ones per kind.

    ``manifest`` is the log of the image cache: the newest row per ``kind`` and
    ``asset_id`` counts (of rows written at once, the greatest status), so an
    image that was lost again is missing. Tournaments go by tour and ID."""
    ids = identities.select(F.lit("players").alias("kind"), F.col("player_id").alias("asset_id"), F.col("player_name").alias("name")).unionByName(
        tournaments.select(F.lit("tournaments").alias("kind"), F.concat_ws("/", "org_id", "tournament_id").alias("asset_id"), F.col("tournament_name").alias("name"))
    )
    state = manifest.groupBy("kind", "asset_id").agg(F.max_by("status", F.struct("checked_at", "status")).alias("status"))
    flagged = ids.join(state, ["kind", "asset_id"], "left").withColumn("available", F.coalesce(F.col("status") == "available", F.lit(False)))
    counts = flagged.groupBy("kind").agg(F.count_if("available").alias("cached"), F.count_if(~F.col("available")).alias("missing"))
    return flagged.filter(~F.col("available")).join(counts, "kind").select("kind", "asset_id", "name", "cached", "missing")


# --------------------------------------------------------------- rounds


def lowest_rounds(rr: DataFrame, pr: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lowest rounds by score to par, then strokes. The top-k runs
    first; only its ``k`` rows are joined to the names."""
    order = [asc("score_to_par"), asc("strokes"), asc("raw_id"), asc("round_seq")]
    head = top_k(rr, order, k)
    names = _primary(pr).select("raw_id", "org_id", "player_name")
    return names.join(F.broadcast(head), ["raw_id", "org_id"]).select(
        "row_no", "org_id", "season_year", "tournament_id", "player_id", "player_name",
        "course_name", "round_no", "strokes", "score_to_par",
    )


def _round_player_aggregates(rr: DataFrame) -> DataFrame:
    return rr.groupBy(*SEASON_KEY).agg(
        F.count("strokes").alias("rounds_logged"),
        F.sum("strokes").alias("strokes_sum"),
        F.sum("score_to_par").alias("to_par_sum"),
        F.count("score_to_par").alias("to_par_n"),
        F.min("strokes").alias("lowest_round"),
    )


SCORING_COLUMNS = SUMMARY_COLUMNS + ["rounds_logged", "scoring_avg", "best_finish"]


def _scoring_base(pr: DataFrame, rr: DataFrame) -> DataFrame:
    summary = pr.groupBy(*SEASON_KEY).agg(*_season_aggregates(), F.min("finish_rank").alias("best_finish"))
    rounds = _round_player_aggregates(rr)
    j = summary.join(rounds, SEASON_KEY, "left")
    return j.withColumn("rounds_logged", F.coalesce("rounds_logged", F.lit(0)).cast("bigint")).withColumn(
        "scoring_avg", X.rounded_ratio(F.col("strokes_sum"), F.col("rounds_logged"), 2, 6)
    )


def player_scoring(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Season summary plus scoring average, rounds logged and best finish,
    all within the same tour and season."""
    return _scoring_base(pr, rr).select(*SCORING_COLUMNS)


def player_cards(pr: DataFrame, rr: DataFrame) -> DataFrame:
    """Player scoring plus average score to par and the lowest round."""
    return _scoring_base(pr, rr).select(
        *SCORING_COLUMNS,
        X.rounded_ratio(F.col("to_par_sum"), F.col("to_par_n"), 2, 6).alias("avg_to_par"),
        "lowest_round",
    )


def course_difficulty(rr: DataFrame, min_rounds: int = 50) -> DataFrame:
    agg = rr.filter(F.col("course_name").isNotNull()).groupBy("course_name").agg(
        F.count_distinct(*EVENT_KEY).alias("events"),
        F.count(F.lit(1)).alias("rounds"),
        F.sum("score_to_par").alias("tp"), F.count("score_to_par").alias("tn"),
        F.sum("strokes").alias("ss"), F.count("strokes").alias("sn"),
        F.min("strokes").alias("low_round"),
    )
    return agg.filter(F.col("rounds") >= min_rounds).select(
        "course_name", "events", "rounds",
        X.rounded_ratio(F.col("tp"), F.col("tn"), 3, 8).alias("avg_to_par"),
        X.rounded_ratio(F.col("ss"), F.col("sn"), 2, 8).alias("avg_strokes"),
        "low_round",
    )


def round_profile(rr: DataFrame) -> DataFrame:
    agg = rr.filter(F.col("round_no").between(1, 4)).groupBy("round_no").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("strokes").alias("ss"), F.count("strokes").alias("sn"),
        F.sum("score_to_par").alias("tp"), F.count("score_to_par").alias("tn"),
    )
    return agg.select(
        "round_no", "rounds",
        X.rounded_ratio(F.col("ss"), F.col("sn"), 2, 8).alias("avg_strokes"),
        X.rounded_ratio(F.col("tp"), F.col("tn"), 3, 8).alias("avg_to_par"),
    )


def score_distribution(rr: DataFrame) -> DataFrame:
    """Rounds per score to par in -12..12; shares are over all rounds 1-4."""
    total = rr.agg(F.count_if(F.col("round_no").between(1, 4)).alias("total"))
    hist = rr.filter(F.col("score_to_par").between(-12, 12)).groupBy("score_to_par").agg(
        F.count(F.lit(1)).alias("rounds")
    )
    return hist.crossJoin(F.broadcast(total)).select(
        "score_to_par", "rounds",
        X.rounded_ratio(F.col("rounds") * 100, F.col("total"), 2, 7).alias("share_pct"),
    )


def outcome_mix(pr: DataFrame) -> DataFrame:
    """Results per status (NULL as ``unknown``) with their share of all rows."""
    agg = pr.groupBy(F.coalesce("player_status", F.lit("unknown")).alias("player_status")).agg(
        F.count(F.lit(1)).alias("results")
    )
    total = pr.agg(F.count(F.lit(1)).alias("total"))
    return agg.crossJoin(F.broadcast(total)).select(
        "player_status", "results",
        X.rounded_ratio(F.col("results") * 100, F.col("total"), 1, 5).alias("share_pct"),
    )


# --------------------------------------------------------------- events


def _event_facts(pr: DataFrame) -> DataFrame:
    return pr.groupBy(*EVENT_KEY).agg(
        F.max("tournament_name").alias("tournament_name"),
        F.max("event_end_date").alias("event_end_date"),
        F.count(F.lit(1)).alias("field"),
        F.count_if(F.col("finish_position") == "CUT").alias("missed_cuts"),
        F.count_if(F.col("player_status") == "complete").alias("made_cuts"),
        F.min(F.when(_rank1(), F.col("score_to_par"))).alias("winning_score"),
        F.min(F.when(_rank1(), F.col("player_name"))).alias("winner"),
        F.count_if(_rank1()).alias("winners"),
    )


def season_timeline(pr: DataFrame, meta: DataFrame) -> DataFrame:
    """Per individual event: date, field, missed cuts, purse and format."""
    return _event_facts(pr).join(meta.select(*EVENT_KEY, "purse", "format"), EVENT_KEY, "left").select(
        *EVENT_KEY, "tournament_name", "event_end_date", "field", "missed_cuts", "purse", "format"
    )


def event_header(pr: DataFrame, meta: DataFrame) -> DataFrame:
    m = meta.select(*EVENT_KEY, "purse", "winners_share", "points", "format", "cut_score", "week_number")
    facts = pr.groupBy(*EVENT_KEY).agg(
        F.max("tournament_name").alias("tournament_name"), F.max("event_end_date").alias("event_end_date")
    )
    return facts.join(m, EVENT_KEY, "left").select(
        *EVENT_KEY, "tournament_name", "event_end_date", "purse", "winners_share", "points", "format",
        "cut_score", "week_number",
    )


def tournament_summary(pr: DataFrame, tr: DataFrame, rr: DataFrame, meta: DataFrame) -> DataFrame:
    """Per individual event: field, cuts, winning score and winner, metadata,
    courses and team rows. All parts are aggregates keyed on the event."""
    courses = rr.filter(F.col("course_name").isNotNull()).groupBy(*EVENT_KEY).agg(
        F.count_distinct("course_name").alias("courses"), F.min("course_name").alias("first_course")
    )
    teams = tr.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("team_rows"))
    m = meta.select(*EVENT_KEY, "purse", "winners_share", "points", "format")
    j = _event_facts(pr).join(m, EVENT_KEY, "left").join(courses, EVENT_KEY, "left").join(teams, EVENT_KEY, "left")
    return j.select(
        *EVENT_KEY, "tournament_name", "event_end_date", "field", "missed_cuts", "made_cuts",
        "winning_score", "winner", "winners", "purse", "winners_share", "points", "format",
        F.coalesce("courses", F.lit(0)).cast("bigint").alias("courses"), "first_course",
        F.coalesce("team_rows", F.lit(0)).cast("bigint").alias("team_rows"),
    )


# ------------------------------------------------------------ export layouts

STANDINGS_EXPORT_COLUMNS = [
    "player_name", "country", "seasons", "events_played", "wins", "top_10s", "cuts", "top_10_percent",
    "average_finish", "best_finish",
]


def standings_export_rows(
    pr: DataFrame, lookup: DataFrame, org_id: str = "1", seasons: Iterable[str] | None = None
) -> DataFrame:
    """A tour's standings in export layout, in standings order (wins first)."""
    rows = _in_seasons(pr.filter(F.col("org_id") == org_id), seasons)
    career = career_summary(rows)
    played = rows.select("org_id", "player_id", "season_year").distinct().groupBy("org_id", "player_id").agg(
        F.collect_list("season_year").alias("played")
    )
    j = career.join(played, ["org_id", "player_id"], "left").join(lookup, "player_id", "left")
    ordered = j.orderBy(*standings_order("wins", True))
    return ordered.select(
        "player_name", "country",
        X.season_range_label(F.col("played")).alias("seasons"),
        F.col("starts").alias("events_played"), "wins", "top_10s", "cuts",
        F.col("top10_rate").alias("top_10_percent"), F.col("avg_finish").alias("average_finish"),
        "best_finish",
    )


EVENT_EXPORT_COLUMNS = [
    "tournament", "date", "type", "name", "position", "score_to_par", "score_text", "country",
    "rounds_played", "status",
]


def event_export_rows(pr: DataFrame, tr: DataFrame, lookup: DataFrame, key: dict) -> DataFrame:
    """One event's leaderboard in export layout: players in leaderboard order,
    or, for an event without player rows, teams in the order of their
    positions. Every entry is one row, also where an ID is repeated or missing."""
    chosen = F.lit(True)
    for column, value in key.items():
        chosen = chosen & F.col(column).eqNullSafe(F.lit(value))
    players, teams = pr.filter(chosen), tr.filter(chosen)
    board = players.join(lookup, "player_id", "left").select(
        F.col("tournament_name").alias("tournament"), F.col("event_end_date").alias("date"), F.lit("individual").alias("type"),
        F.col("player_name").alias("name"), F.col("finish_position").alias("position"), "score_to_par", "score_text", "country",
        "rounds_played", F.col("player_status").alias("status"), F.col("finish_rank").cast("bigint").alias("_place"),
        F.col("player_name").alias("_then"), F.col("player_id").alias("_last"),
    )
    sides = teams.join(players.select(F.lit(True).alias("_any")).limit(1), F.col("_any"), "left_anti").select(
        F.col("tournament_name").alias("tournament"), F.col("event_end_date").alias("date"), F.lit("team").alias("type"),
        X.team_label(F.col("players"), " / ").alias("name"), F.col("finish_position").alias("position"), "score_to_par", "score_text",
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("int").alias("rounds_played"), F.lit(None).cast("string").alias("status"),
        X.position_number("finish_position").alias("_place"), F.lit(None).cast("string").alias("_then"), F.col("team_id").alias("_last"),
    )
    return board.unionByName(sides).orderBy(asc("_place"), asc("_then"), asc("_last")).select(*EVENT_EXPORT_COLUMNS)


HISTORY_EXPORT_COLUMNS = [
    "tournament_name", "event_end_date", "player_name", "finish_position", "score_to_par", "rounds_played",
]


def history_export_rows(pr: DataFrame, org_id: str, player_id: str | None) -> DataFrame:
    """One player's event history in export layout, newest first."""
    mine = pr.filter((F.col("org_id") == org_id) & F.col("player_id").eqNullSafe(F.lit(player_id)))
    return mine.orderBy(desc("event_end_date"), asc("season_year"), asc("tournament_id")).select(*HISTORY_EXPORT_COLUMNS)


def player_form(pr: DataFrame, starts: int = 5) -> DataFrame:
    """Per tour and player, form over the most recent ``starts`` ranked
    results (newest first by date, then season and tournament ID): how many
    were counted, their average finish (exact, rounded half away from zero to
    one place), best finish and top-10 count."""
    ranked = pr.filter(F.col("finish_rank").isNotNull()).select(
        "org_id", "player_id", "season_year", "tournament_id", "event_end_date", "finish_rank"
    )
    order = [desc("event_end_date"), desc("season_year"), desc("tournament_id")]
    recent = number_split(ranked, ["org_id", "player_id"], order, "recency").filter(F.col("recency") <= starts)
    agg = recent.groupBy("org_id", "player_id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.sum("finish_rank").alias("_s"),
        F.min("finish_rank").alias("best_recent"),
        F.count_if(F.col("finish_rank") <= 10).alias("recent_top_10s"),
        F.max("event_end_date").alias("last_ranked_date"),
    )
    return agg.select(
        "org_id", "player_id", "counted",
        X.rounded_ratio(F.col("_s"), F.col("counted"), 1, 5).alias("avg_recent_finish"),
        "best_recent", "recent_top_10s", "last_ranked_date",
    )
