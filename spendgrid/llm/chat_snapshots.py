"""Chat logs as training texts, without the snapshots that longer logs contain.

A chat that is logged after every turn appears many times, each log a prefix of
the next.  Rolling hashes over the turns name every prefix; a conversation whose
whole hash is a proper prefix of another one is dropped by an anti-join, and of
equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(seed: int) -> Column:
    # The null flags keep (null, "a") apart from ("a", null).
    return F.xxhash64(F.lit(seed), "role", F.isnull("role"), "text", F.isnull("text"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (``conv_id``) and lengths (``n_turns``) of the conversations that no other one continues.

    Prefixes are named by 128 bits: the exclusive or of the hashes of all (place, turn) so far.
    """
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", _turn_hash(1).alias("a"), _turn_hash(2).alias("b")).distinct()
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "a", "b")
    placed = hashed.withColumn("n_turns", F.row_number().over(ordered)).withColumn("last", F.count("*").over(whole))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.select(
        "conv_id", "n_turns", "last", F.bit_xor(F.xxhash64("n_turns", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("n_turns", "b")).over(so_far).alias("b"))
    name = ["n_turns", "a", "b"]
    logged = prefixes.where("n_turns = last").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("n_turns < last").select(*name).distinct()
    return logged.join(continued, name, "left_anti").select("conv_id", "n_turns")


def render_conversations(turns: DataFrame, turn_start: str = "<|im_start|>", turn_end: str = "<|im_end|>") -> DataFrame:
    """One training text for each maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are put in
    the order of ``turn``; different turns with the same number follow by content.  A repeated row counts
    once.  A null role or text is rendered empty.  Turns without a ``conv_id`` belong to no conversation
    and are left out.  No turns give no rows.
    """
    kept = maximal_conversations(turns)
    line = F.struct("turn", _turn_hash(1).alias("a"), _turn_hash(2).alias("b"), "role", "text")
    said = lambda t: F.concat(F.lit(turn_start), F.coalesce(t["role"], F.lit("")), F.lit("\n"), F.coalesce(t["text"], F.lit("")),
                              F.lit(turn_end + "\n"))
    return (turns.select("conv_id", line.alias("line")).join(kept, "conv_id")
            .groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_set("line")).alias("lines"))
            .select("conv_id", "n_turns", F.array_join(F.transform("lines", said), "").alias("text")))
