"""What users and orders do over time, kept current while files keep arriving in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martwright.schemas import LINEITEM, ORDERS
from martwright.streaming.upkeep import arriving, arriving_table, keep_current

#: Longest pause within a session, and the longest time until an order's first line ships.
PAUSE_MINUTES, SHIP_DAYS = 30, 90

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType())])
SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("events", T.LongType())])
UNSHIPPED = T.StructType([T.StructField("O_ORDERKEY", T.LongType()), T.StructField("O_ORDERDATE", T.DateType())])


def active_spells(events: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """Per user and clock interval of ``pause`` minutes: first and last event, and the number of different events.

    Events of one interval are always of one session, so these few values are all
    that sessions need, however late or often an event is delivered.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy("user_id", F.window("ts", f"{pause} minutes").alias("interval")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.size(F.collect_set(F.struct(F.coalesce("event_id", F.lit(0)), F.col("event_id").isNull(), "ts"))).cast("long").alias("events"))


def sessions(spells: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """Join the spells of a user that lie no more than ``pause`` minutes apart."""
    in_order = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("last").over(in_order)
    begins = F.when(before.isNull() | (F.col("first") - before > F.expr(f"INTERVAL '{pause}' MINUTE")), 1).otherwise(0)
    numbered = spells.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")).drop("session")


def start_sessions_stream(spark: SparkSession, inbox: str, store: str, database: str, *, max_files: int | None = None,
                          **trigger) -> StreamingQuery:
    """Keep table ``sessions`` current from arriving events; a late one may lengthen a session or join two."""
    spells = active_spells(arriving(spark, inbox, EVENTS, max_files))
    return keep_current(spells, sessions, SESSIONS, store, database, "sessions", **trigger)


def order_days(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order key, the different days on which it was ordered and on which lines of it shipped."""
    ordered = orders.select(F.col("O_ORDERKEY").alias("key"), F.col("O_ORDERDATE").alias("ordered"), F.lit(None).cast("date").alias("shipped"))
    shipped = lines.select(F.col("L_ORDERKEY").alias("key"), F.lit(None).cast("date").alias("ordered"), F.col("L_SHIPDATE").alias("shipped"))
    return ordered.union(shipped).where("key is not null and (ordered is not null or shipped is not null)").groupBy("key").agg(
        F.collect_set("ordered").alias("ordered"), F.collect_set("shipped").alias("shipped"))


def unshipped(days: DataFrame, within: int = SHIP_DAYS) -> DataFrame:
    """The orders of which no line ships from their date on ``within`` so many days."""
    orders = days.select("key", F.explode("ordered").alias("day"), "shipped")
    in_time = F.exists("shipped", lambda at: F.datediff(at, "day").between(0, within))
    return orders.where(~in_time).select(F.col("key").alias("O_ORDERKEY"), F.col("day").alias("O_ORDERDATE"))


def start_unshipped_stream(spark: SparkSession, orders_inbox: str, lines_inbox: str, store: str, database: str, *,
                           max_files: int | None = None, **trigger) -> StreamingQuery:
    """Keep table ``unshipped`` current: orders without a line that ships in time, as far as has arrived."""
    days = order_days(arriving_table(spark, orders_inbox, ORDERS, max_files), arriving_table(spark, lines_inbox, LINEITEM, max_files))
    return keep_current(days, unshipped, UNSHIPPED, store, database, "unshipped", **trigger)
