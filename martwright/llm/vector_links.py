"""Link vectors of one label whose cosine is high, exactly, by products of 8-bit tiles.

Vectors are scaled to length one and rounded to 8-bit codes. How far each one
moved by that is known, and bounds by how much the product of two codes can
differ from their cosine. So the products of two blocks of codes settle nearly
all pairs; only those whose bounds enclose the limit are computed again in
double precision.

Equal vectors stand behind one of them. A tile returns for each of its vectors
how many others it links to, and a representative of what it is connected with,
never the pairs themselves, so large groups of near copies cost no more than
others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import stored
from martwright.llm.components import components

LEAST_COSINE = 0.93
#: Vectors of a block; a task holds two blocks.
BLOCK = 4096
#: Rows of a block that are multiplied at once, and pairs that are computed again at once.
STRIP, AGAIN = 512, 1 << 15
#: More than single precision adds to the error of a product of codes and scales.
SLACK = 1e-5
#: Up to so many dimensions, single precision holds products of codes exactly.
EXACT = 1 << 10

LINKS = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of vectors of length one, their scales, and their share in any product's error.

    With errors r and s of two vectors, their product moves by at most
    |r| + |s| + |r||s|, which the sum of the returned shares covers.
    """
    scale = np.abs(vectors).max(1) / 127
    found = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - found * scale[:, None], axis=1)
    return found, scale, error + error ** 2 / 2


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect nodes a with nodes b: ``roots`` then names the smallest node that each one reaches."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def tile(left: np.ndarray, right: np.ndarray, copies_left: np.ndarray, copies_right: np.ndarray, same: bool,
         least: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one links to across two blocks, and the smallest one it is connected with.

    Both results cover the left rows, then the right ones. ``same`` says that
    both blocks are one; its links are then counted for the left rows alone,
    and none to the vector itself.
    """
    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small components stay finite
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    left, right = unit(left), unit(right)
    (codes_a, scale_a, error_a), (codes_b, scale_b, error_b) = codes(left), codes(right)
    kind = np.float32 if left.shape[1] <= EXACT else np.float64
    columns = codes_b.astype(kind).T
    links, roots = np.zeros(len(left) + len(right), np.int64), np.arange(len(left) + len(right))
    for at in range(0, len(left), STRIP):
        rows = slice(at, at + STRIP)
        about = codes_a[rows].astype(kind) @ columns
        about *= scale_a[rows, None].astype(kind)
        about *= scale_b.astype(kind)
        error = (error_a[rows, None] + SLACK).astype(kind) + error_b.astype(kind)
        linked = about - error >= least
        i, j = np.nonzero(~linked & (about + error >= least))
        for part in range(0, len(i), AGAIN):
            a, b = i[part:part + AGAIN], j[part:part + AGAIN]
            linked[a, b] = np.einsum("ij,ij->i", left[at + a], right[b]) >= least
        if same:
            own = np.arange(len(linked))
            linked[own, at + own] = False
        links[at:at + len(linked)] += linked @ copies_right
        if not same:
            links[len(left):] += copies_left[rows] @ linked
        i, j = np.nonzero(linked)
        joined(roots, at + i, j if same else len(left) + j)
    return links, roots


def linked(rows: pa.Table, least: float) -> pa.Table:
    """The links of one tile: how many each vector has there, and what it is connected with."""
    sides = [rows.filter(pc.equal(rows["block"], rows[side])) for side in ("low", "high")]
    if not all(map(len, sides)):  # rows are dealt by hash, which may leave a block empty
        return LINKS.empty_table()
    flat = [side["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False) for side in sides]
    vectors = [values.astype(float).reshape(len(side), -1) for values, side in zip(flat, sides)]
    copies = [side["copies"].to_numpy() for side in sides]
    counts, roots = tile(*vectors, *copies, rows["low"][0].as_py() == rows["high"][0].as_py(), least)
    nodes, found = np.concatenate([side["node"].to_numpy() for side in sides]), np.flatnonzero(counts)
    return pa.table([nodes[found], nodes[roots[found]], counts[found]], schema=LINKS)


def links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Two vectors link if their labels are equal and their cosine, in double
    precision, is ``least`` or more. ``n_links`` counts the other rows that a
    row links to, ``component_id`` is the smallest vec_id reachable by links,
    its own included, and ``kept`` tells whether that is the row's own.

    Vectors link with nothing if they or their label are null, if they are
    empty or zero, or hold null or non-finite components; neither do vectors of
    different lengths. Repeated rows are vectors of their own that link to each
    other. A row without an id takes part; its component_id is null only if no
    vector it reaches has one. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", finite)
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two hashes tell vectors apart, so that ids needn't, and whole vectors move only once.
    key = lambda salt: F.when(F.col("usable"), F.xxhash64(F.lit(salt), "label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable")).withColumns(
        {"key": key(1), "key2": key(2)})
    keys = ["key", "key2"]

    distinct = rows.filter("usable").groupBy(*keys).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding"))
    classes = stored(distinct.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("embedding")}), "vectors")
    blocks = stored(classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = classes.join(blocks, ["label", "size"]).withColumn("block", F.pmod("key", "blocks")).select(
        "label", "size", "block", "node", "copies", "embedding", other.alias("other")).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    found = stored(dealt.select("label", "size", "low", "high", "block", "node", "copies", "embedding")
                   .groupBy("label", "size", "low", "high").applyInArrow(lambda rows: linked(rows, least), "node long, root long, links long"), "tiles")
    reached = components(found.select("node", "root"))
    counted = classes.select("node", *keys, "first", "copies").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(reached, "node", "left").select(
        *keys, "first", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    counted = stored(counted, "counted")
    smallest = stored(counted.groupBy("component").agg(F.min("first").alias("component_id")), "components")
    groups = stored(counted.join(smallest, "component").select(*keys, "n_links", "component_id"), "groups")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.select("vec_id", "usable", *keys).join(groups, keys, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link the near duplicates among ``embeddings``."""
    return links(spark.read.parquet(f"{root}/embeddings.parquet"))
