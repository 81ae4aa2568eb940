"""Chat formatting from every participant's point of view.

For each participant of a conversation the dialogue is rendered once: that participant speaks as the assistant, all
others as named users.  Masks name the characters to train on, which are the assistant's own words and the end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Speakers whose turns set the scene; they are rendered under their own role and get no perspective.
NARRATORS = ("system",)


def _plain(text: Column) -> Column:
    """Text with the format's marks broken up, so that no content can open or close a turn."""
    return F.replace(F.replace(text, F.lit("<|im_"), F.lit("<| im_")), F.lit("\r"), F.lit(""))


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS, part_turns: int = 64) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, masks, n_trained) from rows of conv_id, turn, role, text.

    A long conversation is rendered in parts of ``part_turns`` turn numbers; its parts joined in order are the whole
    dialogue, and masks (start, end exclusive, in characters) count within their part.  Repeated rows count once.
    Turns with the same number follow each other by role and text; turns without a number come last.  A null role is
    the speaker "unknown", a null text is empty, and rows without a conversation id belong to no conversation.
    A conversation in which only narrators speak has no perspective and gives no row.
    """
    rows = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**62)).cast("long"))
    )
    speakers = rows.where(~F.col("role").isin(*narrators)).select("conv_id", F.col("role").alias("speaker")).distinct()
    order = F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn"), "role", "text")
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(order)).alias("turns"))

    def render(turn: Column) -> Column:
        own, scene = turn["role"] == F.col("speaker"), turn["role"].isin(*narrators)
        named = F.concat(F.lit("user name="), F.regexp_replace(turn["role"], r"[\s<>|]+", "_"))
        head = F.concat(F.lit(START), F.when(own, F.lit("assistant")).when(scene, turn["role"]).otherwise(named), F.lit("\n"))
        return F.struct(head.alias("head"), F.concat(_plain(turn["text"]), F.lit(END)).alias("body"), own.alias("own"))

    pieces = parts.join(speakers, "conv_id").withColumn("pieces", F.transform("turns", render))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("masks"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["masks"], mask)).otherwise(state["masks"]).alias("masks"))

    masks = F.aggregate("pieces", empty, step)["masks"]
    return pieces.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        masks.alias("masks"),
        F.aggregate(masks, F.lit(0), lambda n, m: n + m["end"] - m["start"]).alias("n_trained"),
    )
