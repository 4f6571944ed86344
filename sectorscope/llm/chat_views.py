"""Chat transcripts from each participant's point of view, with loss masks.

For every speaker of a conversation the dialogue is rendered once with that speaker as the
assistant and all others as named users; only the assistant's words are trained on. System turns
are context in every view and have no view of their own, unless nobody else speaks.

Long conversations continue in further rows (``segment``) after each ``SEGMENT_TURNS`` turns. Later
segments start with the system turns said before, at most the first ``SEGMENT_TURNS`` of them, so a
row holds no more than twice that many turns. Defined results: turns are ordered by turn, speaker and text, a
null turn first; a turn that is stored twice is rendered once; a null text is an empty turn and a
null speaker is called ``unknown``; ``<|`` in what somebody says becomes ``<\\|`` in ``text``, so that
nobody can forge a marker; a turn without a conversation is one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.workspace import broadcast_if_few, stored

SEGMENT_TURNS = 256
SYSTEM = "system"


def _in_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Turns with the ``segment`` they are shown in; system turns of long conversations recur.

    Turns of long conversations are sorted over all tasks, so that one conversation may hold any
    share of the table. A turn's place is its place in its task plus the turns in earlier tasks.
    """
    long = broadcast_if_few(stored(
        turns.filter("conv_id IS NOT NULL").groupBy("conv_id").count()
        .filter(F.col("count") > segment_turns).select("conv_id"), "long-conversations"))
    order = ["conv_id", "turn", "speaker", "content"]
    rows = stored(turns.join(long, "conv_id", "left_semi").distinct().repartitionByRange(*order)
                  .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                  "long-conversation-turns").withColumn("task", F.expr("shiftright(at, 33)"))
    whole = Window.partitionBy("conv_id")
    tasks = rows.groupBy("conv_id", "task").agg(
        F.count("*").alias("n"), F.min("at").alias("first"),
        F.max(F.col("speaker") != SYSTEM).alias("others")).select(
        "conv_id", "task", (F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first"))
        .alias("shift"), F.sum("n").over(whole).alias("turns"),
        F.max("others").over(whole).alias("others"))
    recurring = rows.filter(F.col("speaker") == SYSTEM).select(
        "conv_id", "at", F.row_number().over(whole.orderBy("at")).alias("nth")).filter(
        F.col("nth") <= segment_turns).groupBy("conv_id").agg(F.max("at").alias("last_recurring"))
    tasks = stored(tasks.join(recurring, "conv_id", "left"), "long-conversation-tasks")
    placed = rows.join(broadcast_if_few(tasks), ["conv_id", "task"]).withColumn(
        "own", F.expr(f"(at + shift) div {segment_turns}")).withColumn("segment", F.explode(F.expr(
            f"sequence(own, if(speaker = '{SYSTEM}' AND others AND at <= last_recurring, "
            f"(turns - 1) div {segment_turns}, own))")))
    return turns.join(long, "conv_id", "left_anti").withColumn("segment", F.lit(0).cast("long")) \
        .unionByName(placed.select(*turns.columns, "segment"))


def speaker_views(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation, speaker and segment.

    ``mask_runs`` covers ``text`` from its start: runs of characters that are trained on or not.
    """
    turns = turns.selectExpr(
        "conv_id", "if(conv_id IS NULL, xxhash64(turn, role, text), 0L) AS loose", "turn",
        "coalesce(role, 'unknown') AS speaker", "coalesce(text, '') AS content")
    speakers = turns.groupBy("conv_id", "loose").agg(
        F.collect_set("speaker").alias("speakers")).selectExpr(
        "conv_id AS conv", "loose AS apart",
        f"explode(if(size(speakers) > 1, array_remove(speakers, '{SYSTEM}'), speakers)) "
        "AS perspective")
    segments = _in_segments(turns, segment_turns).groupBy("conv_id", "loose", "segment").agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "content"))).alias("said"))
    views = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv"))
                          & (F.col("loose") == F.col("apart")))
    views = views.withColumn("messages", F.expr(f"""
        transform(said, m -> named_struct(
            'role', CASE WHEN m.speaker = perspective THEN 'assistant'
                         WHEN m.speaker = '{SYSTEM}' THEN 'system' ELSE 'user' END,
            'name', if(m.speaker IN (perspective, '{SYSTEM}'), NULL, m.speaker),
            'content', m.content))"""))
    views = views.withColumn("parts", F.expr("""
        transform(messages, m -> named_struct(
            'head', concat('<|', m.role, coalesce(concat(' name=', m.name), ''), '|>\n'),
            'body', concat(replace(m.content, '<|', '<\\\\|'), '<|end|>\n'),
            'trained', m.role = 'assistant'))"""))
    return views.selectExpr(
        "conv_id", "perspective", "segment", "messages",
        "array_join(transform(parts, p -> concat(p.head, p.body)), '') AS text",
        """flatten(transform(parts, p -> array(
               named_struct('length', length(p.head), 'trained', false),
               named_struct('length', length(p.body), 'trained', p.trained)))) AS mask_runs""")
