"""Collapse logged chat snapshots and render the conversations that remain.

A chat is often logged again after every turn, so many logged conversations
are only the beginning of a longer one.  Each turn gets a hash of everything up
to it; a conversation whose last hash is an inner hash of another one is a
snapshot and goes, by anti-join.  Of equal conversations the smallest conv_id
stays.  Only column expressions, windows and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How a turn is written: role line, text, end mark.
TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def numbered_turns(messages: DataFrame) -> DataFrame:
    """conv_id, n (place from 1), role, text, and the rolling hash ``upto`` of all turns up to this one.

    Rows stored twice count once; rows without a conv_id belong to no
    conversation and are left out.  Order is by turn, then role and text; a null
    turn comes first.  A null role or text differs from an empty one.  The hash
    of a prefix is the exclusive or of its turns' hashes, each taken with its
    place, so it is kept up in one pass; two seeds make 128 bits.
    """
    once = messages.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = once.withColumn("n", F.row_number().over(order))
    held = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")] + [F.col("role").isNull(), F.col("text").isNull()]
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "n", "role", "text",
        F.struct(F.bit_xor(F.xxhash64("n", *held)).over(upto).alias("a"),
                 F.bit_xor(F.xxhash64(F.lit(7), "n", *held)).over(upto).alias("b")).alias("upto"))


def maximal_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of each conversation that is no beginning of another.

    ``n_copies`` counts the equal conversations it stands for, itself included.
    Equal ones and equal prefixes are counted before anything is shuffled, so a
    conversation or first turn logged a million times is one row in the join.
    """
    turns = numbered_turns(messages)
    size = Window.partitionBy("conv_id")
    marked = turns.select("conv_id", "n", "upto", F.max("n").over(size).alias("n_turns"))
    whole = marked.where("n = n_turns").groupBy("n", "upto").agg(F.min("conv_id").alias("conv_id"),
                                                                 F.count(F.lit(1)).alias("n_copies"))
    inner = marked.where("n < n_turns").select("n", "upto").distinct()
    return whole.join(inner, ["n", "upto"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies, text.

    ``text`` holds all turns in order, each with its role; null roles and texts
    are rendered as empty.  An empty table gives no rows.
    """
    kept = maximal_conversations(messages)
    start, after_role, end = TURN
    turns = numbered_turns(messages).select("conv_id", "n", F.concat(
        F.lit(start), F.coalesce("role", F.lit("")), F.lit(after_role), F.coalesce("text", F.lit("")), F.lit(end)).alias("said"))
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "said"))), lambda t: t["said"]), "")
    return (turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies").agg(whole.alias("text"))
            .select("conv_id", "n_turns", "n_copies", "text"))
