"""Training dialogues from every speaker's point of view.

For each participant of a conversation its turns are rendered with that speaker as
the assistant and everyone else as a named user.  Only the assistant's words count
for the loss.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and turn of ``(conv_id, turn, role, text)``.

    ``segment`` is the turn as the model reads it; the segments of a ``conv_id`` and
    ``assistant`` in the order of ``turn`` make the dialogue.  The loss counts the
    code points from ``loss_start`` to ``loss_end`` of the segment (exclusive), none
    if both are 0.  A conversation may have any number of turns, as nothing is
    collected.

    System turns stay what they are and take no part.  A turn without a role is an
    unnamed user's; a null text is empty.  Repeated turns are rendered each; turns
    without a conversation, and conversations without participants, give nothing.
    """
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("content"))
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("assistant")).distinct()
    own = F.coalesce(F.col("role") == F.col("assistant"), F.lit(False))
    system = F.coalesce(F.col("role") == SYSTEM, F.lit(False))
    shown_role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
    seen = turns.join(speakers, "conv_id").select(
        "conv_id", "assistant", "turn", shown_role.alias("role"), F.when(~own & ~system, F.col("role")).alias("name"), "content"
    )
    header = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    trained = F.col("role") == "assistant"
    return seen.select(
        "conv_id", "assistant", "turn", "role", "name",
        F.concat(header, "content", F.lit("<|im_end|>\n")).alias("segment"),
        F.when(trained, F.length(header)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(header) + F.length("content") + len("<|im_end|>")).otherwise(0).alias("loss_end"),
    )
