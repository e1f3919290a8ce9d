"""Prepare a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and the folder with
the tables beside them, and returns documents; the last returns training
sequences. ``run`` stores what each stage returns in the shared checkpoint
folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import benchmark_overlap, neighbours, ngram_join, packing, secrets_scan
from martwright.llm.common import stored

#: Tells rows apart, as ids may repeat or be missing; from the first stage to the last one that drops rows.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number that is stored, so that it is the same whenever they are read."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor; all stay unless good and poor ones are labelled."""
    voters = neighbours.learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    if len(set(voters.labels.tolist())) == 2:
        docs = docs.filter(neighbours.score(docs, voters) >= neighbours.GOOD)
    return docs.withColumn(ROW, F.monotonically_increasing_id())  # stored with the stage's result


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates."""
    docs = numbered(docs)
    groups = ngram_join.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    members = stored(groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW), "groups")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first"), F.count("*").alias("size"))
    # Few documents are dropped and most are kept: the shorter list seldom makes Spark move the texts to join it.
    others = members.join(first.filter("size > 1"), "component_id").filter(F.col(ROW) != F.col(f"first.{ROW}"))
    return docs.join(stored(others.select(ROW), "repeats"), ROW, "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    docs = numbered(docs)
    found = benchmark_overlap.overlaps(docs.select(F.col(ROW).alias("doc_id"), "text"),
                                       spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return docs.join(leaks, ROW, "left_anti").select(*docs.columns).drop(ROW)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials; no document is dropped."""
    clean = secrets_scan.masked(docs, stored(secrets_scan.secrets(docs), "secrets"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("secret scans", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
