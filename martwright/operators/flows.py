"""Things under way: order lines between shipping and receipt, users between a first look and a purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import money_from_parts, money_total_parts, part_columns

FUNNEL = ("view", "click", "signup", "purchase")
DAY_MICROS = 24 * 3600 * 1_000_000


def lines_in_transit(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Per calendar day, the lines that had shipped but not arrived, and their value.

    A line adds to the day it ships and takes away from the day it arrives; a
    running sum over the days gives what lies between, so no line is multiplied
    by its days. Both sums are reduced to a row a day before they meet. Lines
    without two valid dates, or not received after they shipped, have no effect.
    """
    sent = lines.where(F.col("L_RECEIPTDATE") > F.col("L_SHIPDATE"))
    changes = sent.select(F.explode(F.array(
        F.struct(F.col("L_SHIPDATE").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("L_RECEIPTDATE").alias("day"), F.lit(-1).alias("sign")))).alias("change"), "L_EXTENDEDPRICE")
    parts = part_columns("value", scale)
    days = changes.groupBy("change.day", "change.sign").agg(
        F.count(F.lit(1)).alias("lines"), *money_total_parts("L_EXTENDEDPRICE", scale, "value"))
    days = days.groupBy("day").agg(*(F.sum(F.col("sign") * F.coalesce(c, F.lit(0))).alias(c) for c in ("lines", *parts)))
    # From here on there is one row for each calendar day at most.
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, date_sub(last, 1))")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = span.join(days, "day", "left").select(
        "day", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("lines", *parts)))
    return running.select("day", "lines", money_from_parts("value", scale).alias("value"))


def event_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL, within: int = DAY_MICROS) -> DataFrame:
    """How many users take each of the steps in order, the last at most ``within`` microseconds after the first.

    For every event of a step, the latest possible start of a chain up to it
    follows from the earlier events of the step before, so each user's events are
    read once in order and no events are paired. A chain fits into two
    neighbouring stretches of time as long as the limit; events are dealt out by
    user and such pair of stretches, which spreads a user with very many events.
    """
    order = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int")
    micros = F.unix_micros(F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp"))  # whatever the session's time zone
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps)).select(
        "user_id", order.alias("step"), micros.alias("at")).distinct()
    stretch = F.floor(F.col("at") / within)
    rows = known.withColumn("pair", F.explode(F.array(stretch, stretch - 1)))
    earlier = Window.partitionBy("user_id", "pair").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start1", F.when(F.col("step") == 1, F.col("at")))
    for step in range(2, len(steps) + 1):
        start = F.max(f"start{step - 1}").over(earlier)
        rows = rows.withColumn(f"start{step}", F.when((F.col("step") == step) & (F.col("at") - start <= within), start))
    reached = F.when(F.coalesce(*(F.col(f"start{k + 1}") for k in range(len(steps)))).isNotNull(), F.col("step"))
    furthest = rows.groupBy("user_id").agg(F.max(reached).alias("furthest")).where("furthest is not null")
    users = furthest.agg(*(F.count_if(F.col("furthest") >= k + 1).alias(f"users{k}") for k in range(len(steps))))
    listed = F.array(*(F.struct(F.lit(k + 1).alias("step"), F.lit(name).alias("event_type"), F.col(f"users{k}").alias("users"))
                       for k, name in enumerate(steps)))
    share = F.when(F.col("users0") > 0, F.col("s.users") / F.col("users0"))
    return users.select("users0", F.explode(listed).alias("s")).select("s.step", "s.event_type", "s.users", share.alias("share"))
