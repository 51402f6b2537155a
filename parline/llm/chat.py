"""Dialogues as chat training text, once from every participant's side.

For each participant the dialogue is rendered with that speaker as the
assistant and everyone else as named users.  Only what the assistant says, with
its end marker, is to be learned; the mask lists those stretches.  All steps
are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.operators.ordering import number_split

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN = "unknown"


def _header(speaker: Column, side: Column) -> Column:
    """The opening of a message as seen from one side."""
    return F.concat(
        F.lit(START),
        F.when(speaker == side, F.lit("assistant"))
        .when(speaker == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user name="), speaker)),
        F.lit("\n"),
    )


def rotate_perspectives(messages: DataFrame, part_messages: int | None = None) -> DataFrame:
    """``conv_id, part, speaker, n_messages, text, mask, n_learned`` per dialogue, part and participant.

    ``messages`` has ``conv_id, turn, role, text``; the role is the speaker.
    System messages belong to no participant and stay as they are.  ``mask``
    holds the start (from 0) and length of every stretch to learn, in
    characters; ``n_learned`` is their total.

    A dialogue is one text, however long.  ``part_messages`` cuts it into parts
    of so many messages, numbered from 0.  Everyone who speaks anywhere in it
    gets every part, so the parts join to the whole dialogue.  Later parts begin with the system messages of
    the first one again, which ``n_messages`` does not count.

    * An exact repeat of a message counts once; messages that share a turn are
      ordered by speaker, then text.
    * A null text is an empty message, a null or blank role the speaker
      "unknown".  Messages without a turn come first.
    * A name holds letters, digits and ``_.-``; one that had to be changed for
      that ends with a checksum, so that "user 1" and "user_1" stay two speakers.
      Nothing tells which dialogue a message without a ``conv_id`` belongs to,
      so each stands alone, repeats included.
    * Chat markers inside a text are broken up, so that no message can end
      itself and pose as another speaker.
    * A dialogue of system messages only has no side to render and no row."""
    given = F.trim("role")
    plain = F.regexp_replace(given, r"[^\p{L}\p{N}_.-]+", "_")
    name = F.when(plain == given, given).otherwise(F.concat(plain, F.lit("_"), F.lower(F.hex(F.crc32(given.cast("binary"))))))
    rows = messages.select(
        "conv_id",
        "turn",
        F.when(F.length(given) > 0, name).otherwise(UNKNOWN).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"),
    )
    known = rows.filter("conv_id is not null").distinct()
    numbered = number_split(known, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("speaker"), F.col("text")], "n")
    numbered = numbered.withColumn("part", F.floor((F.col("n") - 1) / part_messages) if part_messages else F.lit(0).cast("long"))
    said = F.sort_array(F.collect_list(F.struct("n", "speaker", "text")))
    parts = numbered.groupBy("conv_id", "part").agg(said.alias("said"))
    opening = numbered.filter((F.col("part") == 0) & (F.col("speaker") == SYSTEM)).groupBy(F.col("conv_id").alias("opened")).agg(said.alias("opening"))
    people = numbered.filter(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("speaker").alias("side")).distinct()
    people = people.join(opening, F.col("of") == F.col("opened"), "left")
    again = F.when((F.col("part") > 0) & F.col("opening").isNotNull(), F.concat("opening", "said")).otherwise(F.col("said"))
    sides = parts.join(people, F.col("conv_id") == F.col("of")).select(
        "conv_id", "part", "side", F.size("said").cast("long").alias("n_messages"), again.alias("said")
    )
    alone = rows.filter(F.col("conv_id").isNull() & (F.col("speaker") != SYSTEM)).select(
        "conv_id", F.lit(0).cast("long").alias("part"), F.col("speaker").alias("side"), F.lit(1).cast("long").alias("n_messages"),
        F.array(F.struct(F.lit(1).alias("n"), "speaker", "text")).alias("said"),
    )
    sides = sides.union(alone)

    def rendered(message: Column) -> Column:
        head = _header(message["speaker"], F.col("side"))
        body = F.concat(message["text"], F.lit(END))
        return F.struct(
            head.alias("head"), body.alias("body"), F.length(head).alias("before"), F.length(body).alias("size"),
            (message["speaker"] == F.col("side")).alias("learned"),
        )

    def add(state: Column, message: Column) -> Column:
        """Position after the message, and the stretches to learn so far."""
        stretch = F.struct((state["at"] + message["before"]).alias("start"), message["size"].alias("length"))
        return F.struct(
            (state["at"] + message["before"] + message["size"] + 1).alias("at"),
            F.when(message["learned"], F.concat(state["mask"], F.array(stretch))).otherwise(state["mask"]).alias("mask"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("mask"))
    turns = sides.select("conv_id", "part", F.col("side").alias("speaker"), "n_messages", F.transform("said", rendered).alias("turns"))
    return turns.select(
        "conv_id",
        "part",
        "speaker",
        "n_messages",
        F.array_join(F.transform("turns", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("turns", nothing, add, lambda state: state["mask"]).alias("mask"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, m: n + F.when(m["learned"], m["size"]).otherwise(0)).alias("n_learned"),
    )
