"""Scoring averages adjusted for course, day and field.

Each round is its group's difficulty (one course on one day of one event) plus
the player's rating. Ratings are kept near the average by a penalty, which makes
the least-squares solution unique. The difficulties follow from the ratings, so
conjugate gradients run over the ratings alone. Every step is a pair of joins and
aggregations over the rounds, and only sums come to the driver.

The matrix of that system has no eigenvalue below the penalty. The distance to
the exact ratings is therefore at most the length of the residual divided by the
penalty, which is what ends the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parline.operators.model import EVENT_KEY
from parline.session import work_root

PENALTY = 10.0
TOLERANCE = 0.0005  # strokes that a rating may be off
GROUP = [*EVENT_KEY, "round_no", "course_name"]


def adjusted_scoring(rr: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE, max_steps: int = 500) -> DataFrame:
    """``rounds``, mean strokes and adjusted mean strokes per tour and player.

    Adding a stroke to all rounds of one group changes no rating. Raises an
    error should ``max_steps`` not reach the ``tolerance``."""
    work_root(rr.sparkSession)
    # A hash stands for the many columns of a group; nulls in it are values like others.
    key = F.xxhash64(*(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in GROUP))
    rows = rr.filter(F.col("strokes").isNotNull() & F.col("player_id").isNotNull()).select("org_id", "player_id", key.alias("group"), F.col("strokes").cast("double").alias("strokes"))
    rows = rows.groupBy("org_id", "player_id", "group").agg(F.count("*").alias("n"), F.sum("strokes").alias("strokes")).checkpoint()
    player = ["org_id", "player_id"]

    def less_group_means(values: DataFrame, value: str) -> DataFrame:
        """Per player, the sum over the rounds of ``value`` (a total per row) less its mean in the group."""
        means = values.groupBy("group").agg((F.sum(value) / F.sum("n")).alias("mean"))
        return values.join(means, "group").groupBy(*player).agg(F.sum(F.col(value) - F.col("n") * F.col("mean")).alias("out"))

    weight = F.sum("n") + F.lit(penalty)
    start = rows.groupBy(*player).agg(weight.alias("weight")).join(less_group_means(rows, "strokes"), player)
    state = start.select(*player, "weight", F.lit(0.0).alias("rating"), F.col("out").alias("left"), (F.col("out") / F.col("weight")).alias("way")).checkpoint()
    length, scaled = state.agg(F.sum(F.col("left") ** 2), F.sum(F.col("left") ** 2 / F.col("weight"))).first()
    for _ in range(max_steps):
        if not length or length**0.5 <= tolerance * penalty:
            break
        along = rows.join(state.select(*player, "way"), player).withColumn("value", F.col("n") * F.col("way"))
        stepped = state.join(less_group_means(along, "value"), player).withColumn("out", F.col("out") + penalty * F.col("way")).checkpoint()
        size = scaled / stepped.agg(F.sum(F.col("way") * F.col("out"))).first()[0]
        moved = stepped.withColumns({"rating": F.col("rating") + size * F.col("way"), "left": F.col("left") - size * F.col("out")})
        length, now = moved.agg(F.sum(F.col("left") ** 2), F.sum(F.col("left") ** 2 / F.col("weight"))).first()
        state = moved.select(*player, "weight", "rating", "left", (F.col("left") / F.col("weight") + now / scaled * F.col("way")).alias("way"))
        scaled = now
    else:
        raise RuntimeError(f"ratings are still up to {length**0.5 / penalty:.4f} strokes off after {max_steps} steps")
    totals = rows.groupBy(*player).agg(F.sum("n").alias("rounds"), F.sum("strokes").alias("strokes"))
    tours = totals.groupBy("org_id").agg((F.sum("strokes") / F.sum("rounds")).alias("tour_avg"))
    return totals.join(state.select(*player, "rating"), player).join(tours, "org_id").select(
        *player, "rounds", (F.col("strokes") / F.col("rounds")).alias("scoring_avg"), (F.col("tour_avg") + F.col("rating")).alias("adjusted_avg")
    )
