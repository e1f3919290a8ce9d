"""Turn logged conversations into training texts, once each.

Chat logs often hold a conversation many times, as it stood after every turn.
A running hash over the turns names each prefix of a conversation, so one that
is a prefix of a longer one is found by its last hash, and left out. What
remains is rendered for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.common import stored

#: Turns of one conversation that a task handles together; a longer one is rendered in so many parts.
PART = 256


def _running(turns: DataFrame) -> DataFrame:
    """Each turn with the hashes of the conversation up to it (one, two) and the number of turns so far.

    The hashes are those of all turns so far, combined so that they can be run
    within parts and the parts joined afterwards: no task needs a whole conversation.
    """
    hashed = turns.withColumns({"h1": F.xxhash64(F.lit(1), "turn", "role", "text"),
                                "h2": F.xxhash64(F.lit(2), "text", "role", "turn")})
    parts = hashed.groupBy("conv_id", "part").agg(
        F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"), F.count("*").alias("pn"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", F.bit_xor("p1").over(earlier).alias("b1"),
                          F.bit_xor("p2").over(earlier).alias("b2"), F.sum("pn").over(earlier).alias("bn")).filter(
        "bn is not null")
    upto = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    plus = lambda own, old: F.col(own).bitwiseXOR(F.coalesce(old, F.lit(0)))
    return (hashed.withColumns({"r1": F.bit_xor("h1").over(upto), "r2": F.bit_xor("h2").over(upto),
                                "n": F.count("*").over(upto)})
            .join(before, ["conv_id", "part"], "left")
            .select("conv_id", "turn", plus("r1", "b1").alias("one"), plus("r2", "b2").alias("two"),
                    (F.col("n") + F.coalesce("bn", F.lit(0))).alias("turns")))


def maximal(turns: DataFrame) -> DataFrame:
    """The conversations (conv_id, turns) that no longer one begins with; of equal ones, that of the smallest id."""
    key = ["one", "two", "turns"]
    running = stored(_running(turns), "prefixes")
    last = running.groupBy("conv_id").agg(F.max(F.struct("turns", "one", "two")).alias("last")).select("conv_id", "last.*")
    whole = last.groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = running.join(last.select("conv_id", F.col("turns").alias("all")), "conv_id").filter("turns < all").select(
        *key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", "turns")


def rendered(role: str, text: str) -> Column:
    """A turn as training text."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n"))


def chats(log: DataFrame) -> DataFrame:
    """Maximal conversations as text: conv_id, turns (in all), part (from 0) and text.

    Turns are ordered by their number, a missing number coming first. Repeated
    rows count once; different rows of one number stand together, by role and
    text. Rows without a conversation are left out; a null role reads
    ``unknown``, a null text is empty. A conversation with turn numbers of PART
    and above has several parts, whose texts follow on each other.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    turns = log.filter("conv_id is not null").select("conv_id", turn.alias("turn"), "role", "text").distinct().withColumn(
        "part", F.greatest(F.floor(F.col("turn") / PART), F.lit(0)))
    lines = F.sort_array(F.collect_list(F.struct("turn", "role", rendered("role", "text").alias("line"))))
    return turns.join(maximal(turns), "conv_id").groupBy("conv_id", "turns", "part").agg(
        F.array_join(F.transform(lines, lambda line: line["line"]), "").alias("text"))


def logged_chats(spark: SparkSession, root: str) -> DataFrame:
    """Render the maximal conversations of ``conversations``."""
    return chats(spark.read.parquet(f"{root}/conversations.parquet"))
