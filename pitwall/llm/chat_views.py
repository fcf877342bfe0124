"""Render multi-party dialogues as training texts, once from the view of every participant.

In each view one speaker is the assistant and all others are users with a name, so a dialogue of
three people teaches three times how to answer. Masks say which characters the assistant of the
view wrote; only these are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN = "unknown"
#: A longer dialogue is rendered in parts, so that no row grows without bound.
PART_TURNS = 512


def _head(speaker: Column, view: Column) -> Column:
    named = F.concat(F.lit(f"{START}user name="), speaker, F.lit("\n"))
    return F.when(speaker == SYSTEM, F.lit(f"{START}system\n")).when(speaker == view, F.lit(f"{START}assistant\n")).otherwise(named)


def _with_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Add the ``part`` of each turn by its rank in the dialogue, -1 for turns without number.

    All turns are sorted together over all tasks and then ranked by how many turns of the dialogue
    earlier tasks hold, so a dialogue of any length is ranked in many tasks.
    """
    order = ("conv_id", "turn", "role", "text")
    places = (F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("task"))
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", *places), "turns")
    stretches = rows.where("turn is not null").groupBy(F.col("conv_id").alias("conv"), F.col("task").alias("in_task"))
    stretches = stretches.agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("conv").orderBy("in_task")) - F.col("n")
    stretches = stretches.select("conv", "in_task", (F.col("first") - before).alias("origin"))
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("task") == F.col("in_task"))
    part = F.when(F.col("turn").isNull(), -1).otherwise(F.floor((F.col("place") - F.col("origin")) / part_turns))
    return rows.join(stretches, same, "left").select(*order, part.cast("long").alias("part"))


def chat_views(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each dialogue, part and speaker.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored.
    Returns ``conv_id``, ``part``, ``assistant`` (the speaker whose view it is), ``text``,
    ``masks`` (characters ``first`` to ``last`` - 1 that this speaker wrote, end mark included)
    and ``n_turns`` in the text. A part holds ``part_turns`` consecutive turns, whatever their
    numbers, and is rendered for all who speak anywhere in the dialogue. The system speaks in all
    views and has none; what it said in earlier parts stands at the head of each part. Rows that
    repeat all four columns count once, turns with equal numbers are ordered by speaker and text.
    Those without number form a part of their own with number -1, if anything is said there; as
    their place is unknown, the system's turns among them head all parts, and all of its other
    turns head that part. A null text is empty. Unnamed speakers are
    users called unknown and have no view. Marks of the format within a text are broken up, so
    that no text can pose as a turn.
    """
    text = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), text.alias("text")).distinct()
    rows = _with_parts(rows, part_turns)
    role, part = F.col("role"), F.col("part")
    dialogues = rows.groupBy(F.col("conv_id").alias("conv")).agg(
        F.collect_set(F.when(role != SYSTEM, role)).alias("speakers"),
        F.sort_array(F.collect_list(F.when(role == SYSTEM, F.struct("turn", "role", "text", "part")))).alias("system"),
        F.max("part").alias("last_part"),
    )
    # A row for each part, so that the parts of a long dialogue are joined in many tasks.
    dialogues = dialogues.withColumn("of_part", F.explode(F.sequence(F.lit(-1).cast("long"), "last_part")))
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def said(turn: Column) -> Column:
        return F.coalesce(turn["role"] != SYSTEM, turn["text"] != "")

    def from_elsewhere(turn: Column) -> Column:
        return (turn["part"] < part) | ((part == -1) & (turn["part"] > part))

    parts = parts.where((part >= 0) | F.exists("turns", said))
    parts = parts.join(dialogues, F.col("conv_id").eqNullSafe(F.col("conv")) & (part == F.col("of_part")))
    head = F.transform(F.filter("system", from_elsewhere), lambda turn: F.struct(turn["turn"], turn["role"], turn["text"]))
    parts = parts.withColumn("turns", F.concat(head, "turns"))
    views = parts.withColumn("assistant", F.explode("speakers"))
    view = F.col("assistant")

    def rendered(turn: Column) -> Column:
        speaker = F.coalesce(turn["role"], F.lit(UNKNOWN))
        own = turn["role"].eqNullSafe(view)
        return F.struct(
            _head(speaker, F.when(turn["role"].isNotNull(), view)).alias("head"),
            F.concat(turn["text"], F.lit(END)).alias("body"),
            own.alias("own"),
        )

    views = views.withColumn("turns", F.transform("turns", rendered))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, last: int>>").alias("masks"))

    def place(done: Column, turn: Column) -> Column:
        first = done["at"] + F.length(turn["head"])
        last = first + F.length(turn["body"])
        mask = F.array(F.struct(first.alias("first"), last.alias("last")))
        masks = F.when(turn["own"], F.concat(done["masks"], mask)).otherwise(done["masks"])
        return F.struct((last + 1).alias("at"), masks.alias("masks"))

    whole = F.array_join(F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))), "")
    masks = F.aggregate("turns", nothing, place)["masks"]
    return views.select("conv_id", "part", "assistant", whole.alias("text"), masks.alias("masks"), F.size("turns").alias("n_turns"))
