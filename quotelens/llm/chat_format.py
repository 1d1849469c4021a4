"""Reply trees as training conversations.

Messages that answer each other form a tree: where several replies answer the same
message, it branches.  For each tree the best branches are written out as
conversations from the first message to the last reply, with a mask over what a model
should learn to say.

Paths are followed by repeated self-joins that double their step, so a thread of a
thousand messages takes ten joins, not a thousand.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.session import materialize

TURN_END = "</turn>\n"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with ``&`` and ``<`` replaced, so that it holds none of the marks of the format."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, depth, message)`` for the best ``branches`` root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``message``, ``parent`` and ``score``, with ``message``
    unique in all the table.  A branch's score is the mean over its messages; of
    equal ones the longer wins, then the one whose last message is smaller.  A
    message whose parent is missing starts a path; messages that answer each other in
    a circle are on none.
    """
    known = messages.select(F.col("message").alias("parent"), F.lit(True).alias("known"))
    jump = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    jump = jump.join(known, "parent", "left").select(
        "tree",
        F.col("message").alias("node"),
        F.when(F.col("known"), F.col("parent")).alias("above"),
        F.col("score").alias("total"),
        F.lit(1).cast("long").alias("length"),
    )
    jumps = [materialize(jump)]
    n = jumps[0].count()
    # After k rounds a step spans 2**k messages; a longer path than all messages is a circle.
    while (1 << (len(jumps) - 1)) <= n and not jumps[-1].where("above IS NOT NULL").isEmpty():
        step = jumps[-1]
        further = step.select(
            F.col("node").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("length").alias("longer")
        )
        # Messages that have reached the first one are done.
        doubled = step.where("above IS NOT NULL").join(further, "above").select(
            "tree",
            "node",
            F.col("next").alias("above"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("longer", F.lit(0))).alias("length"),
        )
        jumps.append(materialize(doubled.unionByName(step.where("above IS NULL"))))

    answered = jumps[0].where("above IS NOT NULL").select(F.col("above").alias("node")).distinct()
    leaves = jumps[-1].where("above IS NULL").join(answered, "node", "left_anti")
    order = Window.partitionBy("tree").orderBy((F.col("total") / F.col("length")).desc(), F.desc("length"), "node")
    leaves = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)

    path = leaves.select("tree", F.col("node").alias("leaf"), (F.col("length") - 1).alias("depth"), "node")
    for k in range(len(jumps) - 2, -1, -1):
        step = jumps[k].where("above IS NOT NULL").select("node", "above")
        path = path.unionByName(
            path.join(step, "node").select("tree", "leaf", (F.col("depth") - (1 << k)).alias("depth"), F.col("above").alias("node"))
        )
        path = materialize(path)
    return path.withColumnRenamed("node", "message")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, formatted, mask)``: one row for each chosen path of each reply tree.

    ``messages`` has ``role`` and ``text`` besides the columns of ``best_paths``; a
    null one is empty.  Each message is written as ``<turn role>text</turn>`` and a
    line feed, with both parts escaped.  ``mask`` lists the ``(start, end)``
    character positions of the assistant's texts in ``formatted``.
    """
    turns = messages.select(
        "message",
        escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = best_paths(messages, branches).join(turns, "message")
    head = F.concat(F.lit("<turn "), F.replace("role", F.lit(">"), F.lit("&gt;")), F.lit(">"))
    gathered = turns.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("depth", head.alias("head"), "text", "role"))).alias("turns")
    )

    @F.arrow_udf("struct<formatted:string,mask:array<struct<start:int,end:int>>>")
    def write(conversations: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        written = []
        for conversation in conversations.to_pylist():
            pieces, mask, upto = [], [], 0
            for turn in conversation:
                start = upto + len(turn["head"])
                end = start + len(turn["text"])
                if turn["role"] == LEARNT_ROLE:
                    mask.append({"start": start, "end": end})
                pieces += [turn["head"], turn["text"], TURN_END]
                upto = end + len(TURN_END)
            written.append({"formatted": "".join(pieces), "mask": mask})
        return pa.array(written, pa.struct([("formatted", pa.string()), ("mask", pa.list_(span))]))

    return gathered.select("tree", "leaf", write("turns").alias("written")).select("tree", "leaf", "written.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of each turn of a formatted conversation, as they were before formatting."""
    turns = []
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix("<turn ").partition(">")
        turns.append((unescaped(role.replace("&gt;", ">")), unescaped(text)))
    return turns


def as_threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees of one branch.

    Each row answers the one before it in order of ``turn``; rows that share a turn
    follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("row"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        F.struct("conv_id", "row").alias("message"),
        F.when(F.col("row") > 1, F.struct("conv_id", (F.col("row") - 1).alias("row"))).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )
