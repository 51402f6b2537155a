"""Scalar rules of the leaderboard model, as native Column expressions.

Regexes anchor with ``\\z`` because Java's ``$`` also matches before a final
newline. Casts use ``try_cast`` so that a malformed value becomes NULL under
ANSI mode instead of aborting a rebuild; the quality checks then see it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parline.functions import json as J

# Score texts that are expected not to parse: blank, dashes and the common
# non-finishing statuses.
NON_NUMERIC_SCORES = ("", "-", "--", "WD", "DQ", "DNS", "CUT")

# Characters that make a spreadsheet treat a cell as a formula.
FORMULA_PREFIX = r"^[=+\-@\t\r]"

MS_PER_DAY = 86_400_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def score_to_par(score: Column | str) -> Column:
    """Total or round score relative to par. After trimming spaces, ``E`` in
    either case is 0 and an optional sign with 1-3 digits is that integer;
    anything else is NULL."""
    t = F.trim(_c(score))
    return (
        F.when(F.upper(t) == "E", F.lit(0))
        .when(t.rlike(r"^[+-]?[0-9]{1,3}\z"), t.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def finish_rank(position: Column | str) -> Column:
    """Rank from a position label: an optional capital ``T`` and 1-3 digits,
    untrimmed. ``CUT``, ``t3`` or `` 7`` give NULL."""
    p = _c(position)
    return F.when(
        p.rlike(r"^T?[0-9]{1,3}\z"), F.regexp_replace(p, "T", "").try_cast("int")
    ).otherwise(F.lit(None).cast("int"))


def team_rank(position: Column | str) -> Column:
    """A team's rank: an optional ``T`` followed by any number of digits."""
    p = _c(position)
    return F.when(
        p.rlike(r"^T?[0-9]+\z"), F.regexp_replace(p, "T", "").try_cast("int")
    ).otherwise(F.lit(None).cast("int"))


def position_number(position: Column | str) -> Column:
    """The integer formed by all digits of a position label; NULL when none."""
    return F.nullif(F.regexp_replace(_c(position), r"[^0-9]", ""), F.lit("")).try_cast(
        "bigint"
    )


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of session zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MS_PER_DAY * 1000)).try_cast("int"))


def date_prefix(text: Column) -> Column:
    """Date in the first ten characters of a text; NULL when unparsable."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def event_date(v: Column) -> Column:
    """End date of an event from any of the four Extended JSON shapes:
    ``{"$date": {"$numberLong": ms}}`` and a numeric ``$date`` are UTC epoch
    milliseconds; a string ``$date`` or a bare string give the date in their
    first ten characters, ignoring any offset."""
    long_ms = J.text(v, "$.$date.$numberLong").try_cast("decimal(20,0)")
    d = J.node(v, "$.$date")
    num_ms = F.when(J.is_number(d), F.try_variant_get(d, "$", "decimal(20,0)"))
    as_text = F.coalesce(J.text(v, "$.$date"), J.text(v, "$"))
    return (
        F.when(long_ms.isNotNull(), utc_date_from_millis(long_ms))
        .when(J.is_number(d), utc_date_from_millis(num_ms))
        .otherwise(date_prefix(as_text))
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULLs skipped."""
    return F.concat_ws(" ", _c(first), _c(last))


def member_name(member: Column) -> Column:
    """A team member's name with NULL and empty parts skipped."""
    return F.concat_ws(
        " ",
        F.nullif(member["firstName"], F.lit("")),
        F.nullif(member["lastName"], F.lit("")),
    )


def team_label(players: Column | str, sep: str) -> Column:
    """Members' names joined by ``sep`` in member order."""
    return F.array_join(F.transform(_c(players), member_name), sep)


def country_code_from_flag(href: Column | str) -> Column:
    """The 2-3 ASCII letters between a ``/`` and a final ``.png``, upper-cased."""
    code = F.regexp_extract(_c(href), r"/([A-Za-z]{2,3})\.png\z", 1)
    return F.nullif(F.upper(code), F.lit(""))


def country_code_from_directory(flag: Column | str) -> Column:
    """A directory flag code, trimmed and upper-cased; NULL when blank."""
    return F.nullif(F.upper(F.trim(_c(flag))), F.lit(""))


def format_score(score: Column | str, text: Column | str) -> Column:
    """``E``, ``+n`` or ``-n``; NULL falls back to the source text, then a dash."""
    s = _c(score)
    shown = (
        F.when(s == 0, F.lit("E"))
        .when(s > 0, F.format_string("+%d", s))
        .when(s < 0, F.format_string("%d", s))
    )
    return F.coalesce(shown, _c(text), F.lit("-"))


def season_range_label(seasons: Column | str) -> Column:
    """One year as is, ``first–last`` (en dash) when consecutive, a comma list
    otherwise, and ``No seasons`` when empty."""
    s = F.array_sort(F.array_distinct(_c(seasons)))
    n = F.array_size(s)
    lo = F.try_element_at(s, F.lit(1))
    hi = F.try_element_at(s, F.lit(-1))
    consecutive = (hi.try_cast("int") - lo.try_cast("int")) == (n - 1)
    return (
        F.when(s.isNull() | (n == 0), F.lit("No seasons"))
        .when(n == 1, lo)
        .when(consecutive, F.concat(lo, F.lit("–"), hi))
        .otherwise(F.array_join(s, ", "))
    )


def csv_safe(text: Column | str) -> Column:
    """Prefix an apostrophe to text that starts with a formula character."""
    t = _c(text)
    return F.when(t.rlike(FORMULA_PREFIX), F.concat(F.lit("'"), t)).otherwise(t)


def rounded_ratio(total: Column, n: Column, places: int, precision: int = 20) -> Column:
    """Exact ``total / n`` rounded half away from zero; NULL when ``n`` is 0.

    Integer arithmetic only: ``q = floor((2|t|·10^p + n) / 2n)`` is the rounded
    magnitude in units of ``10^-p``. A decimal or double quotient would round
    once before the final rounding (Spark's ``avg`` of an integer is a double,
    and decimal division keeps six places), which can flip a half-way case."""
    t = total.cast("decimal(38,0)")
    d = n.cast("decimal(38,0)")
    scale = 10**places
    num = F.abs(t) * F.lit(2 * scale) + d
    den = d * F.lit(2)
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(t < 0, -q).otherwise(q)
    value = (signed / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d != 0, value)


def is_secondary_org(org: Column | str) -> Column:
    """Rows of the secondary feed carry their league as the tour ID."""
    return _c(org).isin(*SECONDARY_LEAGUES)


# Tour IDs of the secondary feed; every other tour ID is the primary feed.
SECONDARY_LEAGUES = ("eur", "ntw", "champions-tour", "liv")

# Run ID given to secondary-feed results, which carry no load run.
SECONDARY_RUN_ID = "00000000-0000-0000-0000-000000000000"
