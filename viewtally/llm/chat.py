"""Chat formatting with perspective rotation: each participant is rendered as the assistant."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import let, prefix_scan
from viewtally.llm.rows import as_text
from viewtally.operators.joins import materialize_for_join
from viewtally.sources import materialize

_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"
    unknown_speaker: str = "unknown"

    def escaped(self, text: Column) -> Column:
        """Escape the start and end markers in ``text`` to prevent message injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    speaker: str = "role",
    segment_turns: int = 1024,
) -> DataFrame:
    """Render each dialogue in ``turns`` (conv_id, turn, text, ``speaker``) once per participant.

    The participant's turns become assistant messages, other speakers' turns become named user
    messages, and system turns are unchanged. Returns ``conv_id``, ``first_turn``, ``part``,
    ``participant``, ``n_turns``, ``text``, ``loss_spans`` and ``n_loss_chars``. The spans (code
    point offsets, end exclusive) define the loss mask: they cover the text and end marker of each
    of the participant's messages.

    Dialogues with at most ``segment_turns`` turns are not split, regardless of turn numbering.
    Longer ones are split into segments ordered by ``part``. Each segment holds the next
    ``segment_turns`` turns, starting at ``first_turn``, and is rendered for every participant in
    it. Deduplicated system turns from earlier segments are prepended and count towards
    ``n_turns``. Turns are never truncated.

    Duplicate rows count once. Ties on turn number are broken by speaker and text, and null turn
    numbers sort last. Null text is treated as empty. A turn without a speaker is attributed to an
    unknown user, who is never rendered as the assistant. A null ``conv_id`` is treated as a regular
    key. Empty input and dialogues without participants produce no rows. Other columns are ignored.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    normalized_turns = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("place"),
        F.nullif(as_text(speaker), F.lit("")).alias("speaker"),
        template.escaped(as_text("text")).alias("text"),
        "turn",
    )
    segments = (
        _split_long_dialogues(normalized_turns, segment_turns, template.system_role)
        .groupBy("dialogue", "part")
        .agg(
            F.min("turn").alias("first_turn"),
            F.sort_array(F.collect_set(F.struct("place", "speaker", "text"))).alias(
                "turns"
            ),
        )
    )
    participant = F.col("participant")
    speakers = F.array_distinct(F.array_compact("turns.speaker"))
    perspectives = segments.withColumn(
        "participant", F.explode(F.array_remove(speakers, template.system_role))
    )
    perspectives = perspectives.withColumn(
        "messages",
        F.transform("turns", lambda turn: _render_message(turn, participant, template)),
    )
    rendered = F.transform(
        "messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))
    )
    examples = perspectives.select(
        "dialogue.conv_id",
        "first_turn",
        "part",
        "participant",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples.withColumn("n_loss_chars", n_loss_chars.cast("long"))


def _split_long_dialogues(
    turns: DataFrame, segment_turns: int, system_role: str
) -> DataFrame:
    """Split dialogues longer than ``segment_turns`` into segments. All others get ``part`` 0."""
    turn_counts = turns.groupBy("dialogue").count()
    long_dialogues = materialize_for_join(
        turn_counts.filter(F.col("count") > segment_turns).select("dialogue")
    )
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if long_dialogues.isEmpty():
        return unsplit_turns
    part = F.call_function("div", F.col("rank"), F.lit(segment_turns))
    split_turns = (
        _rank_turns(turns.join(long_dialogues, "dialogue", "semi"))
        .withColumn("part", part)
        .drop("rank")
    )
    return (
        unsplit_turns.join(long_dialogues, "dialogue", "anti")
        .unionByName(split_turns)
        .unionByName(
            _propagate_system_messages(split_turns, system_role),
            allowMissingColumns=True,
        )
    )


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Rank each dialogue's distinct turns from 0, using range partitioning to avoid skew."""
    sort_cols = ("place", "speaker", "text", "turn")
    partitioned = turns.distinct().repartitionByRange("dialogue", *sort_cols)
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    running_count = F.sum("count").over(Window.partitionBy("dialogue").orderBy("range"))
    offsets = partitioned.groupBy("dialogue", "range").count()
    offsets = offsets.select(
        "dialogue", "range", (running_count - F.col("count")).alias("earlier")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("dialogue", "range").orderBy(*sort_cols)
    )
    return partitioned.join(offsets, ["dialogue", "range"]).select(
        *turns.columns, (F.col("earlier") + local_rank - 1).alias("rank")
    )


def _propagate_system_messages(split_turns: DataFrame, system_role: str) -> DataFrame:
    """Copy each distinct system message to all later segments, keeping its most recent position."""
    last_parts = split_turns.groupBy("dialogue").agg(F.max("part").alias("last_part"))
    next_occurrence = F.lead("part").over(
        Window.partitionBy("dialogue", "text").orderBy("part")
    )
    later_parts = F.explode(F.sequence(F.col("part") + 1, F.col("until")))
    return (
        split_turns.filter(F.col("speaker") == system_role)
        .groupBy("dialogue", "speaker", "text", "part")
        .agg(F.max("place").alias("place"))
        .join(last_parts, "dialogue")
        .withColumn("until", F.coalesce(next_occurrence, "last_part"))
        .filter(F.col("part") < F.col("until"))
        .select("dialogue", "place", "speaker", "text", later_parts.alias("part"))
    )


def _render_message(
    turn: Column, participant: Column, template: ChatTemplate
) -> Column:
    speaker = turn["speaker"]
    name = F.regexp_replace(
        F.coalesce(speaker, F.lit(template.unknown_speaker)), r"(?U)\s+", "_"
    )
    role = (
        F.when(speaker == participant, "assistant")
        .when(speaker == template.system_role, "system")
        .otherwise(F.concat(F.lit("user name="), template.escaped(name)))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(template.end)).alias("body"),
        speaker.eqNullSafe(participant).alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def build_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - 1
        bounds = F.struct(
            (end - F.length(message["body"])).alias("start"), end.alias("end")
        )
        return F.when(message["is_own"], bounds)

    lengths = F.transform(
        messages, lambda m: F.length(m["head"]) + F.length(m["body"]) + 1
    )
    spans = let(
        prefix_scan(lengths, operator.add),
        lambda ends: F.zip_with(messages, ends, build_span),
    )
    return F.array_compact(spans)
