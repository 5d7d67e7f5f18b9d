"""Training dialogues from the perspective of every participant.

A conversation among several speakers teaches as many roles as it has speakers.
For each of them the dialogue is rendered with that speaker as the assistant
and all others as named users, and only the assistant's words are trained on.

The result has one row per message and perspective, so a conversation of any
length is spread over tasks; its rows in order of turn, put together, are the
dialogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(messages: DataFrame, *, speaker: str = "role", instructions: Sequence[str] = ("system",)) -> DataFrame:
    """Render every message once for each participant of its conversation.

    ``messages`` has conv_id, turn, text and the ``speaker`` column; other
    columns are ignored.  Speakers named in ``instructions`` set the scene: they
    take no perspective and keep their role.  A conversation that has only such
    messages gives no rows.  A null speaker counts as one called "unknown", a
    null text as empty, and rows with a null conv_id form one conversation.
    Repeated messages are rendered as often as they occur.  Chat markers inside
    a text are broken up, so that a text can't open a message of its own.

    Returns conv_id, perspective (the speaker who is the assistant), turn, role,
    name (of a user, else null), rendered, and mask_start and mask_length, the
    characters of ``rendered`` to train on (length 0 for all but the assistant).
    """
    said = messages.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    sets_scene = F.col("speaker").isin(list(instructions))
    views = said.where(~sets_scene).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    speaks = F.col("speaker") == F.col("perspective")
    role = F.when(sets_scene, F.col("speaker")).when(speaks, "assistant").otherwise("user")
    head = F.concat(F.lit(OPEN), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    name = F.regexp_replace("speaker", r"[\s<|>]+", "_")
    return (
        said.join(views, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumns({"role": role, "name": F.when(~sets_scene & ~speaks, name)})
        .withColumn("head", head)
        .select(
            "conv_id",
            "perspective",
            "turn",
            "role",
            "name",
            F.concat("head", "text", F.lit(CLOSE)).alias("rendered"),
            F.length("head").alias("mask_start"),
            F.when(speaks, F.length("text") + len(CLOSE.rstrip())).otherwise(0).alias("mask_length"),
        )
    )
