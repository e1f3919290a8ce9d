"""Rank suppliers by how much the network of parts and suppliers relies on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: The share of its score that a supplier hands on; the rest is spread evenly.
HANDED_ON = 0.85
#: The greatest relative error of a score.
TOLERANCE = 0.0005
#: Steps between two stored tables of scores.
STEPS = 4


def supply_links(partsupp: DataFrame) -> DataFrame:
    """One row per part and supplier with stock: the shares of the supplier's and of the part's score that pass along it."""
    pairs = partsupp.where("PS_PARTKEY is not null and PS_SUPPKEY is not null and PS_AVAILQTY > 0").groupBy(
        "PS_PARTKEY", "PS_SUPPKEY").agg(F.max("PS_AVAILQTY").cast("double").alias("weight"))
    parts = pairs.groupBy("PS_PARTKEY").agg(F.sum("weight").alias("all_weights"))
    suppliers = pairs.groupBy("PS_SUPPKEY").agg(F.count(F.lit(1)).alias("parts"))
    return pairs.join(parts, "PS_PARTKEY").join(suppliers, "PS_SUPPKEY").select(
        "PS_PARTKEY", "PS_SUPPKEY", "parts", (F.col("weight") / F.col("all_weights")).alias("share"))


def handed_on(links: DataFrame, scores: DataFrame, suppliers: int) -> DataFrame:
    """The suppliers' scores after one more step: from each supplier to its parts, and from these to their suppliers."""
    parts = links.join(scores, "PS_SUPPKEY").groupBy("PS_PARTKEY").agg(F.sum(F.col("score") / F.col("parts")).alias("got"))
    return links.join(parts, "PS_PARTKEY").groupBy("PS_SUPPKEY").agg(
        ((1 - HANDED_ON) / suppliers + HANDED_ON * F.sum(F.col("got") * F.col("share"))).alias("score"))


def supplier_dependence(partsupp: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Each linked supplier's number of parts and its score, the highest first.

    Every supplier hands its score to its parts in equal shares, and every part to
    its suppliers by the stock they offer, until the scores settle. No supplier
    has less than the evenly spread part of the score; once a step changes no score
    by more than ``tolerance`` times that part, all later steps together change
    none by more than ``tolerance`` times itself, so the result is that exact.
    Links and scores are stored in the new ``folder``, from which lost work restarts.
    """
    spark = partsupp.sparkSession
    supply_links(partsupp).write.mode("error").parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    scores = links.groupBy("PS_SUPPKEY").agg(F.first("parts").alias("parts"))
    suppliers = scores.count()
    if not suppliers:
        return scores.withColumn("score", F.lit(0.0))
    scores, change, rounds = scores.select("PS_SUPPKEY", F.lit(1 / suppliers).alias("score")), 1.0, 0
    while change > tolerance * (1 - HANDED_ON) / suppliers:
        for _ in range(STEPS - 1):
            scores = handed_on(links, scores, suppliers)
        stored = f"{folder}/scores-{rounds}"
        before = scores.withColumnRenamed("score", "before")
        handed_on(links, scores, suppliers).join(before, "PS_SUPPKEY").write.mode("error").parquet(stored)
        scores, rounds = spark.read.parquet(stored), rounds + 1
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = scores.select("PS_SUPPKEY", "score")
        log.info("supplier scores changed by %g at most in step %d", change, rounds * STEPS)
    parts = links.groupBy("PS_SUPPKEY").agg(F.first("parts").alias("parts"))
    return parts.join(scores, "PS_SUPPKEY").select("PS_SUPPKEY", "parts", "score").orderBy(F.desc("score"), "PS_SUPPKEY")
