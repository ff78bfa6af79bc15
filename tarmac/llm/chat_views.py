"""Chat training texts from the view of every participant of a conversation.

For each participant the dialogue is rendered with that speaker as ``assistant`` and everyone
else as a named ``user``; the loss spans cover only what the assistant says. A long
conversation continues in further parts of ``turns_per_part`` turn numbers each, so no task
holds more than one part, and the parts joined in order give the whole dialogue.

Defined results: ``system`` turns keep their role and have no view of their own; a null role
is shown as the user ``unknown`` and has no view either; a conversation without participants
gives no row. A null text is empty. Turns with equal numbers are ordered by role and text,
repeated rows stay, and turns without a number come first. Markers inside a text or
a role are broken up, and line breaks in a role are blanks, so that neither opens or closes a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table

CONTEXT_ROLE = "system"


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _plain_name(role: Column) -> Column:
    """A role that stays within the first line of its turn."""
    return _unmarked(F.translate(role, "\r\n", "  "))


def _header(role: Column, speaker: Column) -> Column:
    name = (F.when(role == CONTEXT_ROLE, F.lit(CONTEXT_ROLE))
            .when(role == speaker, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user name="), _plain_name(F.coalesce(role, F.lit("unknown"))))))
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"))


def participant_views(turns: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """One row per conversation, participant and part: conv_id, speaker, part, text, loss_spans.

    ``turns`` has conv_id, turn, role and text. ``loss_spans`` are (start, end) character
    positions in the part's text, end exclusive, of what the speaker says, including the marker
    that ends the turn.
    """
    said = _unmarked(F.coalesce("text", F.lit("")))
    parts = (turns.select("conv_id", "turn", "role", said.alias("said"),
                          F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(-1)).alias("part"))
             .groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said"))).alias("turns")))
    speakers = (turns.where(F.col("role") != CONTEXT_ROLE)
                .select(F.col("conv_id").alias("of_conv"), F.col("role").alias("speaker")).distinct())

    speaker = F.col("speaker")
    end = F.lit("<|im_end|>\n")
    rendered = F.transform("turns", lambda t: F.struct(
        _header(t["role"], speaker).alias("header"), F.concat(t["said"], end).alias("body"),
        F.coalesce(t["role"] == speaker, F.lit(False)).alias("own")))

    def walk(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.char_length(t["header"])
        after = start + F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), (after - 1).alias("end")))
        return F.struct(after.alias("at"), F.when(t["own"], F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (parts.join(speakers, parts.conv_id.eqNullSafe(speakers.of_conv))
            .select("conv_id", "speaker", "part", rendered.alias("turns"))
            .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["body"])), "").alias("text"),
                    F.aggregate("turns", nothing, walk, lambda seen: seen["spans"]).alias("loss_spans")))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return participant_views(read_table(spark, data_dir, "conversations"))
