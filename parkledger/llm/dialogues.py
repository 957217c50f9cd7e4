"""Dialogues rendered once from the view of each participant.

To train a model on every voice of a conversation, the dialogue is written out
once per participant. That speaker becomes the assistant, all others are users
that carry their names, and the mask marks the stretches to learn from: those
that the assistant speaks. System messages stay what they are in every view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkledger.llm.runtime import stored

#: Turns in one row of the result. A longer dialogue goes on in further rows.
PART_TURNS = 64
SYSTEM = "system"


def escaped(text: Column) -> Column:
    """Text in which no mark can be read as the start or end of a turn: <| becomes <\\|, <\\| becomes <\\\\|, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _written(turn: Column, speaker: Column) -> Column:
    """One turn as text: a head with role and name, the words, an end mark."""
    name = turn["role"]
    shown = F.translate(escaped(name), "\r\n", "  ")
    role = F.when(name == SYSTEM, SYSTEM).when(name == speaker, "assistant").otherwise(F.concat(F.lit("user name="), shown))
    own = (name == speaker) & (name != SYSTEM)
    return F.struct(F.concat(F.lit("<|start|>"), role, F.lit("\n")).alias("head"), F.concat(escaped(turn["text"]), F.lit("<|end|>\n")).alias("body"), own.alias("own"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's `place` in its conversation, from 0, by turn number, role and text.

    The turns are sorted over all tasks at once, so a conversation that holds
    much of the table is counted in many pieces: a piece's first place is the
    number of turns in the pieces before it.
    """
    order = ["turn", "role", "text"]
    # Equal turns may be cut apart anywhere, which the random number allows.
    spread = turns.withColumn("draw", F.rand(5)).repartitionByRange("conv_id", *order, "draw").drop("draw")
    # The id counts the rows of a piece in their order; its bits from the 34th on number the piece.
    ordered = stored(spread.sortWithinPartitions("conv_id", *order).withColumn("id", F.monotonically_increasing_id()), "sorted-turns")
    before = Window.partitionBy("of").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy(F.col("conv_id").alias("of"), F.shiftright("id", 33).alias("piece")).agg(F.count("*").alias("size"), F.min("id").alias("from"))
    offsets = pieces.select("of", "piece", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("from")).alias("offset"))
    placed = ordered.join(offsets, F.col("conv_id").eqNullSafe(F.col("of")) & (F.shiftright("id", 33) == F.col("piece")))
    return placed.select("conv_id", *order, (F.col("id") + F.col("offset")).alias("place"))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation from the view of each participant.

    Returns conv_id, perspective, part, text and mask, an array of (start, end)
    character places in `text` that the assistant speaks, end mark included.
    A part holds `part_turns` turns. From the second on it begins with the last
    system message before it, so that each part can be learnt from by itself.

    Turns follow each other by number, then role and text; repeated rows are
    turns of their own. A null number counts as 0, a null text as empty, a null
    role as the speaker "unknown"; null conv_ids form one conversation. One
    with system messages only has no view, and an empty table gives none.
    """
    given = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    speakers = given.filter(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("perspective")).distinct()
    turn = F.struct("place", "role", "text")
    parts = numbered_turns(given).groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.max(F.when(F.col("role") == SYSTEM, turn)).alias("system")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("system", F.last("system", ignorenulls=True).over(earlier))
    parts = parts.withColumn("turns", F.when(F.col("system").isNull(), F.col("turns")).otherwise(F.concat(F.array("system"), "turns")))
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    views = views.withColumn("written", F.transform("turns", lambda t: _written(t, F.col("perspective"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["mask"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["mask"]).alias("mask"))

    text = F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"])), "")
    return views.select("conv_id", "perspective", "part", text.alias("text"), F.aggregate("written", start, add)["mask"].alias("mask"))


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(spark.read.parquet(f"{source_dir}/conversations.parquet"))
