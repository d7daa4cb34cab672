"""Preference examples: a shared prompt with a chosen and a rejected completion.

The longest common beginning of the two conversations is rendered once as the
prompt.  What follows is rendered as one completion each, with the character
spans that training should learn from; the rest of a completion is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def render(turn: Column) -> Column:
    """A turn as text: its role on a line of its own, the text, and an end mark."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; a missing role is "unknown"."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(turn)).alias(name)))


def _completion(turns: Column) -> Column:
    """The text of some turns and the spans (start, end) in it that are learned."""
    start = F.struct(F.lit("").alias("text"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("learned"))

    def add(done: Column, turn: Column) -> Column:
        head = F.length(done["text"]) + F.length(turn["role"]) + F.lit(5)
        span = F.struct(head.alias("start"), (head + F.length(turn["text"]) + F.lit(len("<|end|>"))).alias("end"))
        learned = F.when(turn["role"] == LEARNED_ROLE, F.array_append(done["learned"], span)).otherwise(done["learned"])
        return F.struct(F.concat(done["text"], render(turn)).alias("text"), learned.alias("learned"))

    return F.aggregate(turns, start, add)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, common_turns, prompt, chosen, rejected) for conversations in both tables.

    Both have rows ``conv_id, turn, role, text``.  Turns are compared by role
    and text, in the order of ``turn`` (then role and text, so repeated turn
    numbers have one order).  ``chosen`` and ``rejected`` hold ``text`` and
    ``learned``, the spans of the assistant's turns with their end marks.
    Conversations that do not differ teach nothing and are left out, as are
    rows without conv_id.
    """
    both = conversations(chosen, "good").join(conversations(rejected, "bad"), "conv_id")
    same = F.zip_with("good", "bad", lambda a, b: a.isNotNull() & b.isNotNull()
                      & F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    return (
        both.withColumn("differs", F.array_position(same, F.lit(False)).cast("int")).where("differs > 0")
        .select("conv_id", (F.col("differs") - 1).alias("common_turns"),
                F.array_join(F.transform(F.slice("good", F.lit(1), F.col("differs") - 1), render), "").alias("prompt"),
                _completion(F.slice("good", F.col("differs"), F.size("good"))).alias("chosen"),
                _completion(F.slice("bad", F.col("differs"), F.size("bad"))).alias("rejected"))
    )
