"""Documents that share most of their word n-grams, by a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a sparse matrix; its product
with its own transpose holds the overlap of every two documents. Spark deals
out the columns in blocks. Two things keep the product small, and exact:

* Two sets of similarity s share one of the rarest (1 - s) of their members,
  in any order of rarity, so only pairs that meet in these columns are
  multiplied out. A pair's overlap is added up over blocks of columns, and the
  pair is dropped if what is left after the first can't lift it to the limit.
* Only connections count. Each document of a column is first compared with the
  column's smallest one alone, which joins up large groups of near copies in
  as many pairs as there are copies. After that, only pairs from different
  groups are multiplied out.

Documents with equal sets stand for each other throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, most_counted, rows_of, stored, utf8
from martwright.llm.components import components

WORDS = 5
#: Two documents are linked when they share so many percent of all their distinct n-grams.
PERCENT = 80
#: N-grams known to be frequent are ranked after all others. Which ones are known changes the amount of
#: work, never the result, so the list sent to the tasks holds the most frequent ones up to this number.
LISTED = 1 << 20
SEEN = 8
#: Texts that a task holds at once.
PART = 1024
#: Blocks of columns, by hash, in which overlaps are added up.
BLOCKS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FLAGS = 1 << 24


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """The distinct n-grams of a text's words, A-Z in lower case, as sorted 64-bit hashes.

    Fewer words than ``size`` are one n-gram together; no words have none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k:len(words) - size + 1 + k]) * _FACTOR
        total ^= total >> np.uint64(29)
    return np.unique(total.view(np.int64))


def frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that many documents hold, sorted, and in how many they were seen."""
    schema = pa.schema([("shingle", pa.int64()), ("seen", pa.int64())])

    def counted(batches):
        for batch in batches:
            parts = (batch.column(0)[at:at + PART].to_pylist() for at in range(0, len(batch), PART))
            members = np.concatenate([np.zeros(0, np.int64), *(shingles(text) for part in parts for text in part)])
            members.sort()  # in place, and only n-grams that repeat are looked at further: a batch can hold very many
            found, seen = np.unique(members[1:][members[1:] == members[:-1]], return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(seen + 1)], schema=schema)

    totals = stored(docs.select(utf8("text")).mapInArrow(counted, "shingle long, seen long")
                    .groupBy("shingle").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= SEEN), "frequent")
    rows = most_counted(totals, "seen", LISTED).toArrow().sort_by("shingle")
    return rows["shingle"].to_numpy(), rows["seen"].to_numpy()


def rarest(members: np.ndarray, known: np.ndarray, seen: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, int]:
    """As many of the rarest members as two linked sets must share one of, and how many of these, the first, aren't known."""
    count = len(members) + (-len(members) * PERCENT) // 100 + 1
    often = np.zeros(len(members), np.int64)
    maybe = np.flatnonzero(flags[members & _FLAGS - 1])
    if len(maybe):
        at = np.minimum(np.searchsorted(known, members[maybe]), len(known) - 1)
        often[maybe] = np.where(known[at] == members[maybe], seen[at], 0)
    order = np.argsort(often, kind="stable")[:count]
    return members[order], len(order) - int(np.count_nonzero(often[order]))


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n (size of its set), set_key (equal for equal sets only) and its rarest n-grams.

    The first ``unlisted`` of these are not known to be frequent.
    """
    known, seen = frequent(docs)
    flags = np.zeros(_FLAGS, bool)
    flags[known & _FLAGS - 1] = True
    shared = docs.sparkSession.sparkContext.broadcast((known, seen, flags))
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int32()), ("set_key", pa.binary()),
                        ("rare", pa.list_(pa.int64())), ("unlisted", pa.int32())])

    def profiled(batches):
        for doc, text in rows_of(batches):
            members = shingles(text)
            yield doc, len(members), xxhash.xxh3_128_digest(members.tobytes()), *rarest(members, *shared.value)

    return docs.select("doc_id", utf8("text")).mapInArrow(
        lambda b: in_batches(profiled(b), schema, 1024),
        "doc_id long, n int, set_key binary, rare array<long>, unlisted int")


def shared_columns(table: DataFrame) -> DataFrame:
    """The columns that more than one document has: shingle, doc_id, n, at and leader, the column's smallest document.

    Most n-grams are in one document alone, which shows once they are dealt out: each is moved once. Those known to
    be frequent could fill a task, so their leaders are found apart and joined.
    """
    columns = table.select("doc_id", "n", "unlisted", F.posexplode("rare").alias("at", "shingle"))
    leader, column = F.min(F.struct("doc_id", "n", "at")), Window.partitionBy("shingle")
    few = columns.filter("at < unlisted").drop("unlisted").repartition("shingle").select(
        "shingle", "doc_id", "n", "at", leader.over(column).alias("leader"), F.count("*").over(column).alias("held")).filter("held > 1")
    many = columns.filter("at >= unlisted").drop("unlisted")
    return few.drop("held").union(many.join(many.groupBy("shingle").agg(leader.alias("leader")), "shingle").select(
        "shingle", "doc_id", "n", "at", "leader"))


def _may_link(at_a: Column, at_b: Column) -> Column:
    """Whether sets of n_a and n_b members can be linked if the first they share is at these places of their order.

    Linked sets pass where they first meet, so those that fail in one column may be dropped there.
    """
    return _enough(F.least(F.col("n_a") - at_a, F.col("n_b") - at_b))


def _enough(shared: Column) -> Column:
    """Whether sets of n_a and n_b members that share so many are linked."""
    return (100 + PERCENT) * shared.cast("long") >= PERCENT * (F.col("n_a").cast("long") + F.col("n_b"))


def _linked(pairs: DataFrame, cells: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    table = cells.groupBy("doc_id").agg(F.min("n").alias("n"), F.collect_set("shingle").alias("rare"))
    side = lambda k: table.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("rare").alias(f"rare_{k}"))
    rest = F.expr(f"({PERCENT} * cast(greatest(n_a, n_b) as long) + 99) div 100 - 1")  # members that aren't among the rarest
    possible = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(_enough(F.size(F.array_intersect("rare_a", "rare_b")) + rest)).select("a", "b", "n_a", "n_b"), "pairs")
    ids = stored(possible.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-documents")
    blocks = [f"block{k}" for k in range(BLOCKS)]
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.list_(pa.int64())) for name in blocks)])
    bounds = np.array([(k << 64) // BLOCKS - (1 << 63) for k in range(1, BLOCKS)], np.int64)

    def sets(batches) -> Iterator[tuple]:
        for doc, text in rows_of(batches):
            members = shingles(text)
            yield doc, *np.split(members, np.searchsorted(members, bounds))

    members = docs.select("doc_id", utf8("text")).join(ids, "doc_id", "left_semi").mapInArrow(
        lambda b: in_batches(sets(b), schema, 1024), "doc_id long" + "".join(f", {name} array<long>" for name in blocks))
    members = stored(members, "pair-sets").dropDuplicates(["doc_id"])  # moved by id once, for this and for the joins
    of = lambda k: members.select(F.col("doc_id").alias(k), *(F.col(name).alias(f"{name}_{k}") for name in blocks))
    overlap = lambda names: reduce(Column.__add__, [F.size(F.array_intersect(f"{name}_a", f"{name}_b")) for name in names])
    rest = F.least(*(F.col(f"n_{k}") - F.size(f"{blocks[0]}_{k}") for k in "ab"))
    # The first block's overlap rules out most pairs; only for others are the remaining blocks added up.
    return possible.join(of("a"), "a").join(of("b"), "b").filter(
        _enough(overlap(blocks[:1]) + rest) & _enough(overlap(blocks))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id reachable by links, its own included.

    Documents without words, null texts included, have no n-grams and no links.
    Documents without an id are returned with no component. Rows that repeat an
    id count as one document with all their links. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    table = stored(profiles(docs), "profiles")
    full = table.filter("n > 0 and doc_id is not null")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    # Copies have the columns of the document they stand behind, so a column's smallest document is never one.
    # They are dropped by an inner join, as Spark would do a semi join first, on all n-grams of all documents.
    cells = stored(shared_columns(full).join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id"), "columns")

    led = cells.select("at", F.col("leader.at").alias("leader_at"), F.col("leader.doc_id").alias("a"), F.col("leader.n").alias("n_a"),
                       F.col("doc_id").alias("b"), F.col("n").alias("n_b")).filter(
        (F.col("a") != F.col("b")) & _may_link(F.col("leader_at"), F.col("at"))).select("a", "b").distinct()
    links = stored(_linked(led, cells, docs), "linked")

    grouped = cells.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        "shingle", "at", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"),
        F.col("leader.doc_id").alias("leader")).filter("doc_id != leader")
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low < high").select("shingle")
    grouped = stored(grouped.join(mixed, "shingle", "left_semi"), "mixed-columns")
    # A group's most promising members stand for it until it is known to have a partner.
    groups = grouped.groupBy("shingle", "component").agg(
        F.max(F.col("n") - F.col("at")).alias("room"), F.min("n").alias("n"))
    group = lambda name, k: groups.select("shingle", F.col("component").alias(name), F.col("room").alias(f"room_{k}"),
                                          F.col("n").alias(f"n_{k}"))
    across = group("one", "a").join(group("other", "b"), "shingle").filter(
        (F.col("one") < F.col("other")) & _enough(F.least("room_a", "room_b"))).select("shingle", "one", "other")
    of = lambda group, k: grouped.select("shingle", F.col("component").alias(group), F.col("doc_id").alias(k),
                                         F.col("n").alias(f"n_{k}"), F.col("at").alias(f"at_{k}"))
    rest = across.join(of("one", "a"), ["shingle", "one"]).join(of("other", "b"), ["shingle", "other"]).filter(
        _may_link(F.col("at_a"), F.col("at_b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.union(_linked(rest, cells, docs))

    reached = components(links.union(
        full.join(classes.filter("copies > 1"), "set_key").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return table.join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates among ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
