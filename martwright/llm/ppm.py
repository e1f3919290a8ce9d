"""Score texts by prediction by partial matching, next to a word-frequency baseline.

A trie of byte contexts is counted over the training texts. A byte is looked up
after the longest context the trie knows; if it was never seen there, the model
escapes to the next shorter one, at a price that follows from how many
different bytes the context has had, and bytes the longer context has seen are
excluded from the shorter one. A text's score is the sum over its bytes.

Spark counts the n-grams and words of all texts. The n-grams are dealt out by the
end of their context, so that each task has the whole part of the trie that its
n-grams' probabilities follow from. Texts are then scored with a list of the most
frequent n-grams and words; the others meet their values in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, most_counted, rows_of, stored, utf8

#: Bytes of context.
ORDER = 5
#: N-grams and words whose values every task holds; the others meet theirs in a join.
GRAMS, WORDS = 1 << 21, 1 << 19
#: Every task holds the trie's n-grams of up to so many bytes, whose number the alphabet bounds.
SHORT = 3
#: Distinct n-grams that a task works out probabilities for, about.
PRICED = 1 << 19
#: Bytes that a task works on at once.
CHUNK = 1 << 19
END = b"\n"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, and an end mark."""
    return [*text.lower().split(), END]


def chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of ORDER + 1 bytes ending at each byte, by chunk: (n-grams, the texts they belong to, their numbers).

    An n-gram is an integer whose lowest byte is the last one. A text is
    preceded by end marks, so that every byte has a full context.
    """
    held, owners, size = [], [], 0
    for k, text in enumerate(texts):
        text = END * ORDER + text
        for at in range(ORDER, len(text), CHUNK):
            held.append(text[at - ORDER:at + CHUNK])
            owners.append(k)
            size += len(held[-1])
            if size >= CHUNK:
                yield _grams(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield _grams(held, owners)


def _grams(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        grams |= data[ORDER - back:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(p) for p in pieces])
    keep = np.ones(len(data), bool)
    keep[(np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)] = False
    starts = np.cumsum(sizes - ORDER) - (sizes - ORDER)
    return grams[keep[ORDER:]], starts, np.array(owners)


def lookup(keys: np.ndarray) -> dict[str, np.ndarray]:
    """A table that finds the places of 64-bit keys in an array, many at a time."""
    shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
    slots = _slot(keys, shift)
    order = np.argsort(slots, kind="stable").astype(np.int32)
    starts = np.searchsorted(slots[order], np.arange((1 << 64 - int(shift)) + 1)).astype(np.int32)
    return {"keys": np.append(keys[order], np.uint64(0)), "order": order, "starts": starts, "shift": shift}


def _slot(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
    return ((keys ^ keys >> np.uint64(31)) * _FACTOR >> shift).astype(np.int64)


def find(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's place in the array the table was made from, or -1."""
    slots = _slot(keys, table["shift"])
    at, end = table["starts"][slots], table["starts"][slots + 1]
    found = np.full(len(keys), -1, np.int32)
    left = np.flatnonzero(at < end)
    while len(left):
        hit = table["keys"][at[left]] == keys[left]
        found[left[hit]] = table["order"][at[left[hit]]]
        left = left[~hit]
        at[left] += 1
        left = left[at[left] < end[left]]
    return found


def trie(length: np.ndarray, gram: np.ndarray, count: np.ndarray) -> list[dict]:
    """The scoring model, from the counts of n-grams of 1 to ORDER + 1 bytes: a level for each length of context.

    Of a level's arrays, ``direct`` and ``escape`` hold for a text's longest known
    context: a seen byte's probability and the escape's. ``rest`` and ``onward``
    are the total and the escape of the context one byte shorter, without what
    the longer one has seen. All are log10.
    """
    levels: list[dict] = []
    below = None
    for order in range(ORDER + 1):
        own = length == order + 1
        keys, counts = gram[own].astype(np.uint64), count[own].astype(np.float64)
        if not len(keys):
            break
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(place, counts), np.bincount(place).astype(float)
        entries, found = lookup(keys), lookup(contexts)
        rest = onward = np.zeros(len(contexts))
        if below:
            seen = np.bincount(place, below["counts"][find(below["entries"], keys & _low(order))])
            suffix = find(below["contexts"], contexts & _low(order - 1))
            kinds_left = below["kinds"][suffix] - kinds
            rest = np.log10(np.maximum(below["total"][suffix] - seen + kinds_left, 1))
            onward = np.where(kinds_left > 0, np.log10(np.maximum(kinds_left, 1)) - rest, 0)
        levels.append({"entries": entries, "counts": np.log10(counts), "contexts": found,
                       "direct": np.log10(counts) - np.log10(total + kinds)[place], "escape": np.log10(kinds) - np.log10(total + kinds),
                       "rest": rest, "onward": onward})
        below = {"entries": entries, "counts": counts, "contexts": found, "total": total, "kinds": kinds}
    return levels


def _low(size: int) -> np.uint64:
    """A mask for an n-gram's last ``size`` bytes."""
    return np.uint64((1 << 8 * size) - 1)


def log_probabilities(levels: list[dict], grams: np.ndarray) -> np.ndarray:
    """The log10 probability of each n-gram's last byte after the others."""
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    longer = np.full(len(grams), -1, np.int32)  # the place of the context escaped from
    for order in range(len(levels) - 1, -1, -1):
        level, above = levels[order], levels[min(order + 1, len(levels) - 1)]
        keys, came = grams[left] & _low(order + 1), longer[left]
        entry = find(level["entries"], keys)
        hit = entry >= 0
        found, came_from = entry[hit], came[hit]
        out[left[hit]] += np.where(came_from < 0, level["direct"][found], level["counts"][found] - above["rest"][came_from])
        left, came = left[~hit], came[~hit]
        context = find(level["contexts"], keys[~hit] >> np.uint64(8))
        escape = np.where(came < 0, level["escape"][context], above["onward"][came])
        out[left] += np.where(context >= 0, escape, 0)
        longer[left] = context
    out[left] -= np.log10(max(1, 256 - (len(levels[0]["counts"]) if levels else 0)))
    return out


def _counts(docs: DataFrame) -> DataFrame:
    """Words (length 0, by hash) of the training texts and n-grams of ORDER + 1 bytes of all: (length, gram, count, seen).

    ``count`` is how often the training texts have it, and ``seen`` how often all texts do.
    """
    schema = pa.schema([("length", pa.int32()), ("gram", pa.int64()), ("count", pa.int64()), ("seen", pa.int64())])

    def rows(length: int, keys: np.ndarray, seen: np.ndarray, learnt: bool = True):
        return pa.record_batch([pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)),
                                pa.array(seen * learnt), pa.array(seen)], schema=schema)

    def counted(batches):
        for batch in batches:
            found, texts = Counter(), {True: [], False: []}
            for text, held_out in rows_of([batch]):
                parts = tokens(text)
                if not held_out:
                    found.update(parts)
                texts[not held_out].append(b" ".join(parts[:-1]) + END)
            yield rows(0, np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)),
                       np.fromiter(found.values(), np.int64, len(found)))
            for learnt, some in texts.items():
                for grams, _, _ in chunks(some):
                    yield rows(ORDER + 1, *np.unique(grams, return_counts=True), learnt)

    return docs.select(utf8("text"), "held_out").mapInArrow(
        counted, "length int, gram long, count long, seen long").groupBy("length", "gram").agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen"))


def _prices(grams: DataFrame) -> DataFrame:
    """The log10 probability of each n-gram's last byte after the others: (gram, seen, value)."""
    context = grams.sparkSession.sparkContext
    short = grams.filter("count > 0").select(F.explode(F.sequence(F.lit(1), F.lit(SHORT))).alias("length"), "gram", "count")
    short = short.withColumn("gram", F.col("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * length) - 1"))).groupBy(
        "length", "gram").agg(F.sum("count").alias("count")).toArrow()
    held = context.broadcast((short["length"].to_numpy(), short["gram"].to_numpy().astype(np.uint64), short["count"].to_numpy()))
    schema = pa.schema([("gram", pa.int64()), ("seen", pa.int64()), ("value", pa.float64())])

    def priced(batches):
        rows = pa.Table.from_batches(batches, pa.schema([(n, pa.int64()) for n in ("gram", "count", "seen")]))
        if not rows.num_rows:
            return
        grams, counts = rows["gram"].to_numpy().astype(np.uint64), rows["count"].to_numpy()
        learnt = counts > 0
        nodes = [held.value]
        for size in range(SHORT + 1, ORDER + 2):
            keys, place = np.unique(grams[learnt] & _low(size), return_inverse=True)
            nodes.append((np.full(len(keys), size), keys, np.bincount(place, counts[learnt], len(keys))))
        levels = trie(*map(np.concatenate, zip(*nodes)))
        values = pa.array(log_probabilities(levels, grams))
        yield from pa.table([rows["gram"], rows["seen"], values], schema=schema).to_batches()

    # N-grams whose contexts end in the same SHORT bytes have all longer nodes of the trie in common.
    tasks = max(context.defaultParallelism, grams.count() // PRICED)
    end = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    return grams.select("gram", "count", "seen").repartition(tasks, end).mapInArrow(
        priced, "gram long, seen long, value double")


def _listed(values: DataFrame, rows: int) -> tuple[tuple[dict[str, np.ndarray], np.ndarray], DataFrame]:
    """The values (gram, seen, value) of the n-grams or words seen most, as a table to look them up in, and the others."""
    listed = most_counted(values, "seen", rows).toArrow()
    others = values.filter(F.col("seen") < pc.min(listed["seen"]).as_py()) if listed.num_rows else values
    return (lookup(listed["gram"].to_numpy().view(np.uint64)), np.append(listed["value"].to_numpy(), 0)), others


def _joined(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """For rows with a list of n-grams or words: how many of them have a value, and the sum of these."""
    times = rows.select("row", F.explode(column).alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
    # Both sides grow with the texts: sorted, neither has to fit into memory.
    return times.join(values.hint("merge"), "gram").groupBy("row").agg(
        F.sum("times").alias(f"{column}_found"), F.sum(F.col("times") * F.col("value")).alias(f"{column}_sum")).hint("merge")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows that aren't held out, and score all.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, both log10 probabilities. A null text is an empty one, whose end is
    scored; without training texts every byte is equally likely. Repeated rows
    are scored each; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(_counts(docs), "counts")
    words = counts.filter("length = 0").select("gram", "seen", F.log10(F.col("seen") + 1).alias("value"))
    n, v = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    listed_words, rare_words = _listed(words, WORDS)
    listed_grams, rare_grams = _listed(stored(_prices(counts.filter(f"length = {ORDER + 1}")), "prices"), GRAMS)
    listed = docs.sparkSession.sparkContext.broadcast((listed_words, listed_grams))
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("known", pa.int64()), ("common", pa.float64()), ("price", pa.float64()),
                        ("words", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))])

    def scored(batches):
        (known_words, logs), (known_grams, prices) = listed.value
        for batch in batches:
            doc_ids, texts, held = (column.to_pylist() for column in batch.columns)
            rows, plain = [], []
            for text in texts:
                parts = tokens(text)
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
                places = find(known_words, keys)
                rows.append((len(parts), int((places >= 0).sum()), float(logs[places].sum()), keys[places < 0].view(np.int64)))
                plain.append(b" ".join(parts[:-1]) + END)
            total = np.zeros(len(texts))
            others: list[list[np.ndarray]] = [[] for _ in texts]
            for grams, starts, owners in chunks(plain):
                places = find(known_grams, grams)
                np.add.at(total, owners, np.add.reduceat(prices[places], starts))
                rare = np.flatnonzero(places < 0)
                if len(rare):
                    for owner, some in zip(owners.tolist(), np.split(rare, np.searchsorted(rare, starts[1:]))):
                        others[owner].append(grams[some].view(np.int64))
            for doc, out, row, value, rare in zip(doc_ids, held, rows, total.tolist(), others):
                size, known, common, unlisted = row
                yield doc, out, size, known, common, value, unlisted, np.concatenate(rare) if rare else []

    rows = stored(docs.select("doc_id", utf8("text"), "held_out").mapInArrow(
        lambda b: in_batches(scored(b), schema, 1024),
        "doc_id long, held_out boolean, n_tokens long, known long, common double, price double, words array<long>, "
        "grams array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    found = rows.drop("words", "grams").join(_joined(rows, "words", rare_words), "row", "left").join(
        _joined(rows, "grams", rare_grams), "row", "left")
    return found.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("words_found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("words_sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias(
            "base_score"), (F.col("price") + F.coalesce("grams_sum", F.lit(0.0))).alias("score"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score ``documents``, a seventh of which the model has not seen."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
