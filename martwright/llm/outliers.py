"""Reject documents whose statistics don't fit their language and source.

Plain counts of words, symbols and repetitions are turned into a vector per
document. For each language and source, the minimum covariance determinant
method estimates where such vectors lie from the half that lies closest
together, so junk doesn't shift what counts as usual. Documents too far from
it, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import SPACES, let, stored, words

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20
#: The share of a group's documents that the estimates rest on. It is chosen anew until the logarithm of the
#: determinant of their covariance falls by less than LEAST_FALL.
CORE, LEAST_FALL = 0.6, 0.01
#: By statistic, the least spread that a group is taken to have; as if so many further documents had it.
SPREAD, PRIOR = {"length": 0.06, "symbols": 0.08, "capitals": 0.06, "lines": 0.1, "repeats": 0.2}, 30
#: Statistics of texts of under this many words vary by chance, and count less.
STEADY = 100
#: Squared distance beyond which a document is rejected, where half of a group's documents are below MEDIAN,
#: the median of the chi-squared distribution for five statistics.
FARTHEST, MEDIAN = 40.0, 4.35

STATISTICS = list(SPREAD)
GROUP = ["_lang", "_source"]


def repeated_words(parts: Column) -> Column:
    """How many words lie in runs of WINDOW words that occur twice or more in the text."""
    runs = let(F.transform(parts, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))

    def covered(keys: Column) -> Column:
        same = lambda s, at, key: F.coalesce(F.get(s, at)["key"] == key, F.lit(False))
        repeated = let(F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))),
                        lambda s: F.sort_array(F.transform(F.filter(
                            s, lambda r, i: same(s, F.greatest(i - 1, F.lit(0)), r["key"]) & (i > 0)
                            | same(s, i + 1, r["key"])), lambda r: r["at"])))
        return let(repeated, lambda at: F.aggregate(F.transform(
            at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    count = let(runs, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))
    return F.when(F.size(parts) > WINDOW, count).otherwise(0).cast("long")


def counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the counts of each whole text; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    return docs.select(
        *keep, let(words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("_words"),
        without(SPACES).alias("word_chars"), without(r"[^#*$%&|<>]+").alias("n_symbols"),
        without(r"[^\p{Lu}]+").alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")).select(
        *keep, "_words.n_words", "word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words", "n_capitals")


def _vectors(table: DataFrame) -> DataFrame:
    """The statistics as roots and logarithms, which spread alike for large and small values."""
    share = lambda part, whole="n_words": F.sqrt(F.col(part) / F.col(whole))
    return table.withColumns({"length": F.log(F.col("word_chars") / F.col("n_words")), "symbols": share("n_symbols"),
                              "capitals": share("n_capitals", "word_chars"), "lines": share("n_dup_lines"),
                              "repeats": share("n_repeat_words"),
                              "steady": F.sqrt(F.col("n_words") / (F.col("n_words") + STEADY))})


def _distance() -> Column:
    """The squared Mahalanobis distance, given a group's centre and the inverse root of its covariance."""
    off = [(F.col(s) - F.col(f"at_{s}")) * F.col("steady") for s in STATISTICS]
    return sum(F.pow(sum(F.col(f"w{i}{j}") * off[j] for j in range(i + 1)), F.lit(2)) for i in range(len(off)))


def _starts(rows: DataFrame) -> DataFrame:
    """Three first estimates for each group, from its quartiles, its medians alone, and its means and deviations."""
    found = rows.groupBy(GROUP).agg(
        *(F.percentile_approx(s, [0.25, 0.5, 0.75]).alias(s) for s in STATISTICS),
        *(F.avg(s).alias(f"mean_{s}") for s in STATISTICS), *(F.stddev_pop(s).alias(f"deviation_{s}") for s in STATISTICS))
    places = [(lambda s: F.col(s)[1], lambda s: (F.col(s)[2] - F.col(s)[0]) / 1.35),
              (lambda s: F.col(s)[1], lambda s: F.lit(SPREAD[s])),
              (lambda s: F.col(f"mean_{s}"), lambda s: F.col(f"deviation_{s}"))]
    return found.select(*GROUP, F.inline(F.array(*(F.struct(
        F.lit(k).alias("start"), F.lit(float("inf")).alias("determinant"), *(centre(s).alias(f"at_{s}") for s in STATISTICS),
        *((1 / F.greatest(spread(s), F.lit(SPREAD[s])) if i == j else F.lit(0.0)).alias(f"w{i}{j}")
          for i, s in enumerate(STATISTICS) for j in range(i + 1)))
        for k, (centre, spread) in enumerate(places)))))


def _refined(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Estimates from the documents closest to the earlier ones, with the logarithms of both determinants."""
    tried = [*GROUP, "start"]
    placed = rows.join(earlier, GROUP).withColumn("distance", _distance())
    limits = placed.groupBy(tried).agg(F.percentile_approx("distance", CORE).alias("limit"))
    core = placed.join(limits, tried).filter("distance <= limit")
    size = range(len(STATISTICS))
    off = [(F.col(s) - F.col(f"at_{s}")) * F.col("steady") for s in STATISTICS]
    table = core.groupBy(tried).agg(
        F.count("*").alias("n"), F.first("determinant").alias("before"), *(F.avg(off[i]).alias(f"m{i}") for i in size),
        *(F.first(f"at_{s}").alias(f"at_{s}") for s in STATISTICS),
        *(F.avg(off[i] * off[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)))
    for i, s in enumerate(STATISTICS):  # the Cholesky root of the covariance, and its inverse, entry by entry
        for j in range(i + 1):
            own = F.col("n") * (F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}"))
            cell = (own + (PRIOR * SPREAD[s] ** 2 if i == j else 0)) / (F.col("n") + PRIOR)
            cell = cell - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            root = F.sqrt(F.greatest(cell, F.lit((SPREAD[s] / 4) ** 2))) if i == j else cell / F.col(f"l{j}{j}")
            table = table.withColumn(f"l{i}{j}", root)
        for j in range(i):
            table = table.withColumn(
                f"w{i}{j}", -sum(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)) / F.col(f"l{i}{i}"))
        table = table.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
    determinant = 2 * sum(F.log(F.col(f"l{i}{i}")) for i in size)
    return table.select(*tried, "before", determinant.alias("determinant"), *((F.col(f"at_{s}") + F.col(f"m{i}")).alias(f"at_{s}") for i, s in enumerate(STATISTICS)),
                        *(f"w{i}{j}" for i in size for j in range(i + 1)))


def estimates(rows: DataFrame) -> DataFrame:
    """Each group's estimates of the smallest determinant that any start leads to."""
    tried, moving = [], stored(_starts(rows), "estimates")
    while not tried or not moving.isEmpty():
        tried.append(stored(_refined(rows, moving), "estimates"))
        moving = tried[-1].filter(F.col("before") - F.col("determinant") >= LEAST_FALL).drop("before")
    best = reduce(DataFrame.union, tried).groupBy(GROUP).agg(F.min_by(F.struct("*"), F.struct("determinant", "start")).alias("best"))
    return stored(best.select("best.*").drop("start", "before", "determinant"), "estimates")


def judged(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its counts, base_failed, kept and distance.

    ``base_failed`` holds for texts of under LEAST_WORDS words, null ones
    included, and for those with more than MOST_REPEATED percent of repeated
    words; these are not kept, have no distance and don't enter the estimates.
    A null language or source counts as an empty one. Repeated rows are judged
    each; other columns are ignored.
    """
    groups = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("_lang"),
                         F.coalesce("source", F.lit("")).alias("_source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    table = stored(counts(groups, ["doc_id", *GROUP]).withColumn("base_failed", failed), "counts")
    rows = _vectors(table.filter("not base_failed"))
    placed = rows.join(estimates(rows), GROUP).withColumn("distance", _distance())
    usual = stored(placed.groupBy(GROUP).agg(F.percentile_approx("distance", 0.5).alias("usual")), "scales")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    distance = F.col("distance") * MEDIAN / F.greatest("usual", F.lit(MEDIAN))
    return placed.join(usual, GROUP).select(*columns, (distance <= FARTHEST).alias("kept"), distance.alias("distance")).union(
        table.filter("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge ``documents``."""
    return judged(spark.read.parquet(f"{root}/documents.parquet"))
