"""Dialogues rendered from the view of each participant, for training on multi-party chat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers rendered together; a longer dialogue continues in further parts.
PART_TURNS = 256
#: Turn numbers before a further part that it repeats as context.
CONTEXT_TURNS = 32


def rotated_dialogues(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                      speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each dialogue part and participant: (id, part, speaker, text, trained, n_messages).

    The speaker is the assistant, everybody else a user with a name, and ``system`` messages
    stay what they are. ``trained`` lists the (start, end) code points of the speaker's own messages,
    end markers included: the loss mask. A part covers 256 turn numbers and is rendered for
    those who speak in it. A part with system messages only has one row, without a speaker.
    A further part opens with the dialogue's latest earlier system message and what was said in the 32 turn numbers
    before it. ``trained`` has none of this context, ``n_messages`` counts it.

    Turns with equal numbers follow by speaker and text; those without a number come last, in a part
    of their own. A turn without a speaker is by ``unknown``; a null text is an empty message.
    Repeated rows are repeated messages. Turns without a dialogue id are dialogues of one message.
    Markers in a text are broken up, so that texts cannot end a message. Other columns are ignored.
    """
    speaker = F.coalesce(F.col(speaker_column).cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    number = F.col(turn_column)
    part = F.floor(number / PART_TURNS)
    # the last turns of a part also go to the next one, where they come first
    goes_on = (F.pmod(number, F.lit(PART_TURNS)) >= PART_TURNS - CONTEXT_TURNS) & (speaker != "system") & F.col(id_column).isNotNull()
    rows = turns.select(
        F.col(id_column).alias("dialogue"), part.alias("own_part"), F.explode(F.when(goes_on, F.array(part, part + 1)).otherwise(F.array(part))).alias("part"),
        F.when(F.col(id_column).isNull(), F.monotonically_increasing_id()).alias("alone"),
        number.alias("turn"), speaker.alias("speaker"), text.alias("text"))
    message = F.struct("turn", "speaker", "text", (~F.col("own_part").eqNullSafe(F.col("part"))).alias("context"))
    parts = rows.groupBy("dialogue", "part", "alone").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    parts = parts.where(F.exists("messages", lambda m: ~m["context"]))
    parts = parts.join(_standing_rules(turns.select(F.col(id_column).alias("of"), part.alias("of_part"), number.alias("turn"),
                                                    speaker.alias("speaker"), text.alias("text"))),
                       F.col("dialogue").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("of_part")), "left")
    parts = parts.withColumn("messages", F.when(F.col("rule").isNull(), F.col("messages")).otherwise(F.concat(F.array("rule"), "messages")))
    speakers = F.array_distinct(F.transform(F.filter("messages", lambda m: (m["speaker"] != "system") & ~m["context"]), lambda m: m["speaker"]))
    views = parts.select("dialogue", "part", "messages", F.explode_outer(speakers).alias("speaker"))

    def rendered(message: Column) -> Column:
        name = F.regexp_replace(message["speaker"], r"[\s<>|]+", "_")
        role = (F.when(message["speaker"].eqNullSafe(F.col("speaker")), "assistant").when(message["speaker"] == "system", "system")
                .otherwise(F.concat(F.lit("user name="), name)))
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), F.replace(message["text"], F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n"))

    views = views.withColumn("pieces", F.transform("messages", rendered))
    views = views.withColumn("ends", F.transform("pieces", lambda piece, i: F.aggregate(
        F.slice("pieces", 1, i + 1), F.lit(0), lambda total, other: total + F.length(other))))
    head = F.length(F.lit("<|im_start|>assistant\n"))
    spans = F.transform("messages", lambda message, i: F.struct(
        (message["speaker"].eqNullSafe(F.col("speaker")) & ~message["context"]).alias("own"),
        (F.get("ends", i) - F.length(F.get("pieces", i)) + head).alias("start"), (F.get("ends", i) - 1).alias("end")))
    return views.select(
        F.col("dialogue").alias(id_column), "part", "speaker", F.array_join("pieces", "").alias("text"),
        F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"], s["end"])).alias("trained"),
        F.size("messages").alias("n_messages"))


def _standing_rules(turns: DataFrame) -> DataFrame:
    """(of, of_part, rule): the latest system message before each further part of a dialogue, where there is one."""
    said = F.when(F.col("speaker") == "system", F.struct("turn", "speaker", "text", F.lit(True).alias("context")))
    latest = turns.where("of IS NOT NULL").groupBy("of", "of_part").agg(F.max(said).alias("latest"))
    earlier = Window.partitionBy("of").orderBy(F.col("of_part").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return latest.select("of", "of_part", F.last("latest", ignorenulls=True).over(earlier).alias("rule")).where("rule IS NOT NULL")
