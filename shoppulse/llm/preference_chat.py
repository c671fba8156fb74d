"""Training text from pairs of a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def render_header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


END = "<|end|>\n"


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render what both conversations of a pair share once, then each one's own end.

    Needs ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``; other columns
    are ignored, and so are rows of other sides. Returns one row per rendered turn: ``pair_id``,
    ``part`` (prompt, chosen or rejected), ``turn``, ``place`` among rows of the same turn,
    ``text``, and ``loss_start`` and ``loss_end``, the characters of it to learn from. These hold the
    answers of ``trained_role`` after the prompt, with their end mark; all else is masked, so both
    are 0. The texts of a part in the order of turn and place are its whole text.

    The prompt is the longest run of equal turns that both begin with. Turns are equal if number,
    role and text are. Repeated rows of a turn stay, ordered by role and text; a turn without number
    comes last; a null text is empty and a null role is ``unknown``. Two equal conversations are all
    prompt, and a pair with one side only has no prompt. No rows give no rows.

    Conversations stay rows from end to end, so that even a very long one needs no single task.
    """
    turns = turns.where(F.col("side").isin(*SIDES)).select(
        "pair_id", "side", F.col("turn").cast("long"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    # Orders turns without a number after all others.
    key = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "place")
    same_turn = Window.partitionBy("pair_id", "side", "turn").orderBy("role", "text")
    placed = turns.withColumn("place", F.row_number().over(same_turn)).withColumn("key", key)
    words = F.struct("role", "text")
    agree = (F.count("*") == 2) & (F.min(words) == F.max(words))
    parting = (placed.groupBy("pair_id", "key").agg(agree.alias("agree")).where("not agree")
               .groupBy("pair_id").agg(F.min("key").alias("parting")))
    joined = placed.alias("turns").join(parting.alias("parting"), F.col("turns.pair_id").eqNullSafe(
        F.col("parting.pair_id")), "left")
    shared = F.col("parting").isNull() | (F.col("key") < F.col("parting"))
    header = render_header(F.col("role"))
    text = F.concat(header, "text", F.lit(END))
    learned = ~shared & (F.col("role") == trained_role)
    return joined.where(~shared | (F.col("side") == "chosen")).select(
        F.col("turns.pair_id").alias("pair_id"), F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
        "turn", "place", text.alias("text"),
        F.when(learned, F.length(header)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(text)).otherwise(0).alias("loss_end"))
