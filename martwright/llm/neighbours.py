"""Judge text quality by a vote of the most similar labelled documents.

Texts become vectors of hashed byte pairs, and of how often a word follows
itself, which a truncated singular value decomposition, fitted on labelled
documents, turns into a few latent dimensions. Every document is compared with
all labelled vectors in blocks, as exact cosine products, and its nearest ones
vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import stored, utf8

#: Labelled documents to compare with, half of them of each label as far as there are so many.
#: They and the projection are all that the tasks hold, whatever the input.
LABELLED = 4096
FEATURES, DIMENSIONS = 4096, 48
NEIGHBOURS = 15
#: How much more a more similar neighbour counts.
SHARPNESS = 8
GOOD = 0.7
#: Documents compared at once, and bytes read at once.
BLOCK, BLOCK_BYTES = 256, 1 << 21


def features(texts: list[bytes]) -> np.ndarray:
    """Root shares of hashed byte pairs and of repeated words, a row for each text; a text under two bytes has none."""
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    for row, text in enumerate(texts):
        pairs = out[row, :FEATURES]
        for at in range(0, max(len(text) - 1, 0), BLOCK_BYTES):
            data = np.frombuffer(text, np.uint8)[at:at + BLOCK_BYTES + 1].astype(np.uint32)
            pairs += np.bincount((data[:-1] * 257 + data[1:]) * 40503 >> 4 & FEATURES - 1, minlength=FEATURES)
        pairs /= max(pairs.sum(), 1)
        words = text.split()
        out[row, FEATURES] = sum(map(eq, words, islice(words, 1, None))) / max(1, len(words))
    return np.sqrt(out, out=out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Voters:
    """Labelled vectors in latent space; plain arrays that tasks can be sent."""

    def __init__(self, projection: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.projection, self.vectors, self.labels = projection, vectors, labels

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[int]) -> Voters:
        found = features(texts)
        weights = np.log((1 + len(found)) / (1 + (found > 0).sum(0))) + 1
        found *= weights.astype(np.float32)
        width = min(DIMENSIONS + 16, len(found)) or 1
        basis = np.random.default_rng(7).normal(size=(found.shape[1], width)).astype(np.float32)
        for _ in range(4):  # power iteration towards the leading singular vectors
            basis = np.linalg.qr(found.T @ (found @ basis))[0]
        turn = np.linalg.svd(found @ basis, full_matrices=False)[2][:DIMENSIONS]
        latent = basis @ turn.T
        return cls((weights[:, None] * latent).astype(np.float32), _unit(found @ latent), np.array(labels, np.float32))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The share of label 1 among the nearest vectors' votes; 0 for texts without features or without voters."""
        if not len(self.labels):
            return np.zeros(len(texts))
        vectors = _unit(features(texts) @ self.projection)
        near = vectors @ self.vectors.T
        count = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) ** SHARPNESS
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1), 0).clip(0, 1)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[int]]:
    """Texts and labels of up to LABELLED documents, chosen by a hash of their id; rows that repeat an id give one text."""
    wanted = None
    for label in (0, 1):
        some = labels.filter(F.col("quality") == label).select("doc_id", "quality").distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(LABELLED // 2)
        wanted = wanted.union(some) if wanted else some
    rows = docs.select("doc_id", utf8("text").alias("text")).join(
        F.broadcast(stored(wanted, "labelled")), "doc_id").groupBy("doc_id", "quality").agg(
        F.min("text").alias("text")).toArrow().to_pylist()  # LABELLED rows at most
    rows.sort(key=lambda row: (row["doc_id"], row["text"], row["quality"]))
    return [r["text"] for r in rows], [r["quality"] for r in rows]


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """The voters among ``docs``; ``labels`` has doc_id and quality (0 or 1; null rows are ignored)."""
    return Voters.fit(*labelled_texts(docs, labels))


def score(docs: DataFrame, voters: Voters) -> Column:
    """How much each text of ``docs`` resembles voters of quality 1, from 0 to 1.

    Only texts are sent to Python and only scores come back, whatever other
    columns there are. Empty and null texts score 0, and so does every text if
    there are no voters.
    """
    held = docs.sparkSession.sparkContext.broadcast((voters.projection, voters.vectors, voters.labels))

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        voters = Voters(*held.value)
        for texts in batches:
            parts = [voters.score(texts[at:at + BLOCK].to_pylist()) for at in range(0, len(texts), BLOCK)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return F.arrow_udf(scored, "double")(utf8("text"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score ``documents``; a quarter is held out, whose labels are not learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = docs.select("doc_id", held_out.alias("held_out"), score(docs, learn(docs, labels)).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
