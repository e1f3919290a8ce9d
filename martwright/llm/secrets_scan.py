"""Find credentials in texts, with a random forest that tells them from look-alikes.

A pattern finds every long run of letters and digits that has a digit, and every
value assigned to a credential's name. Most of these are no secrets: record numbers, names of files, encoded words. A random
forest judges each from its length, how its characters follow on each other,
how much of it common words cover, where it was found and which words stand
beside it. It learns from findings that people or rules have labelled. Private
keys, web tokens and keys with a provider's prefix are known by their form alone.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import let, stored

#: A private key in PEM form, line breaks escaped or not; one that is cut off has no end line.
PEM = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
       r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|(?:(?:\\[rn]|\s){1,4}[A-Za-z0-9+/=]{16,}+)++)")
#: JSON web tokens, and keys that begin as their providers let them begin.
PREFIXED = (r"(?<![A-Za-z0-9])(?:eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]*|(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|gh[pousr]_[A-Za-z0-9]{36,}"
            r"|github_pat_\w{22,}|glpat-[\w-]{20,}|sk-(?=[A-Za-z_-]*[0-9])[\w-]{20,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"
            r"|xox[abeoprs]-[\w-]{10,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30,}|SG\.[\w-]{16,}\.[\w-]{16,})")
KNOWN = f"{PEM}|{PREFIXED}"
#: At least 16 characters as keys and tokens have them, one of them a digit.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
#: Letters and digits in turn, as random strings have them and names and numbers seldom do.
MIXED = "[0-9][A-Za-z]+[0-9]|[A-Za-z][0-9]+[A-Za-z]"
#: Names that values are assigned to when they are credentials.
CREDENTIAL = r"(?i)(token|secret|passw(or)?d|passphrase|credential|auth|api[ _-]?key|access[ _-]?key|private[ _-]?key)"
#: What stands between a credential's name and its value, the quote left out.
ASSIGNS = CREDENTIAL + r"(?:orization|[_-]\w{1,16})?\W{0,4}[:=]>?[ \t]{0,4}"
#: An assigned value of any length and alphabet: all between two quotes, or else all up to a space. The first
#: condition of each is a cheap one that most places in a text fail.
QUOTED = "|".join(rf"(?<={q})(?<={ASSIGNS}{q})[^\r\n{q}][^\r\n]*?(?<!\\)(?={q})" for q in "\"'")
PLAIN = (r"(?<=[:=> \t\"'])(?<=[:=]>?[ \t]{0,4}[\"']?(?:(?:Bearer|Basic|Token) )?)"
         rf"(?<={ASSIGNS}[\"']?(?:(?:Bearer|Basic|Token) )?)(?!(?:Bearer|Basic|Token) )[^\s\"'](?:\S*[^\s\"',;.)\]}}])?")
CANDIDATE = f"{PEM}|{QUOTED}|{PLAIN}|{PREFIXED}|{RUN}"
#: Values that stand for a credential without being one: blanks to fill in and variables, and calls if they aren't quoted.
PLACEHOLDER = (r"(?i)^(?:[*x._-]+|none|null|nil|true|false|undefined|required|optional|string|str|change_?me|your[ _-].*"
               r"|[$%]?[{(<\[].*[})>\]]|\$\w+)$")
CALL = r"^[A-Za-z_][\w.]*[(\[]"
#: Words as texts have them, not part of a longer run, and what may be such words in a candidate.
WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z]{4,}(?![A-Za-z0-9+/_-])"
PIECE = "[A-Z]?[a-z]{3,}|[A-Z]{4,}"
#: A word belongs to the dictionary if this many documents have it.
LEAST_HOLDERS = 3
TEST_PLACE = r"(?i)(test|example|sample|mock|fixture|doc)"
BEFORE, AFTER = 48, 24
#: Labelled findings that the forest is trained on at most, half of each label.
LABELLED, TREES, DEPTH, SEED = 10_000, 40, 6, 11
LEAST_SCORE = 0.5
MASK = "[secret]"


def _share(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def features() -> dict[str, Column]:
    """What the forest sees of a candidate, by name."""
    return {
        "size": F.length("candidate").cast("double"),
        "digits": _share("candidate", "[0-9]"),
        "capitals": _share("candidate", "[A-Z]"),
        "hex": F.col("candidate").rlike("(?i)^[0-9a-f]+$").cast("double"),
        "digit_to_letter": _share("candidate", "[0-9](?=[A-Za-z])"),
        "letter_to_digit": _share("candidate", "[A-Za-z](?=[0-9])"),
        "case_changes": _share("candidate", "[a-z](?=[A-Z])"),
        "vowel_follows": _share("candidate", "(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "kinds": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "dictionary": F.coalesce("in_words", F.lit(0)) / F.length("candidate"),
        "slashes": _share("candidate", "/"),
        "known": F.col("candidate").rlike(KNOWN).cast("double"),
        "test_place": F.coalesce(F.col("path").rlike(TEST_PLACE), F.lit(False)).cast("double"),
        "named": F.col("before").rlike(CREDENTIAL).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
    }


def _key() -> Column:
    """What tells a document's rows apart even if ids repeat or are missing."""
    return F.xxhash64("doc_id", "text")


def candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Every candidate of every text: key, doc_id, number (from 0, in its text), candidate, before, after, path."""
    pieces = docs.filter(F.col("text").rlike(CANDIDATE)).select(
        _key().alias("key"), "doc_id", (F.col(path) if path else F.lit("")).cast("string").alias("path"),
        F.split("text", CANDIDATE).alias("pieces"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    beside = F.transform("found", lambda c, i: F.struct(
        i.alias("number"), c.alias("candidate"), F.right(F.get("pieces", i), F.lit(BEFORE)).alias("before"),
        F.left(F.get("pieces", i + 1), F.lit(AFTER)).alias("after")))
    return pieces.select("key", "doc_id", "path", F.explode(beside).alias("c")).select("key", "doc_id", "path", "c.*")


def dictionary_coverage(found: DataFrame, docs: DataFrame) -> DataFrame:
    """How many characters of each candidate lie in words that the texts use (``in_words``), where any do.

    The dictionary is counted from all texts, each word once a document; only words
    that some candidate may hold are shuffled.
    """
    pieces = stored(found.select("candidate").distinct().select(
        "candidate", F.explode(F.regexp_extract_all("candidate", F.lit(PIECE), F.lit(0))).alias("word")).withColumn(
        "word", F.lower("word")).filter(F.length("word") >= 4), "pieces")
    used = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    known = used.join(pieces.select("word").distinct(), "word", "left_semi").groupBy("word").count().filter(
        F.col("count") >= LEAST_HOLDERS)
    return stored(pieces.join(known, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("in_words")), "coverage")


def rule_labels(found: DataFrame) -> DataFrame:
    """Candidates whose surroundings or form leave no doubt, with ``secret`` (1 or 0).

    A key of a known format is one wherever it stands, and so is a value assigned
    to a credential's name if it is quoted or looks like a key. A placeholder is
    none, nor a mere number that isn't assigned to such a name, nor is a name or path that
    nothing names or assigns. Others, bare random strings too, are left out.
    """
    value = F.col("before").rlike(ASSIGNS + "[\"']$") | (F.col("before").rlike(ASSIGNS + "$") & F.col("candidate").rlike(RUN))
    named = F.col("before").rlike(ASSIGNS + "[\"']?(?:(?:Bearer|Basic|Token) )?$")
    bare = ~F.col("before").rlike(CREDENTIAL) & ~F.col("before").rlike(r"[:=]\s*[\"']?$")
    blank = F.col("candidate").rlike(PLACEHOLDER) | (F.col("candidate").rlike(CALL) & ~F.col("before").rlike("[\"']$"))
    secret = F.when(F.col("candidate").rlike(KNOWN), 1).when(named & blank, 0).when(
        ~named & F.col("candidate").rlike("^[0-9]+$"), 0).when(value, 1).when(bare & ~F.col("candidate").rlike(MIXED), 0)
    return found.withColumn("secret", secret).filter("secret is not null")


def secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str | None = "source") -> DataFrame:
    """The candidates that are secrets: key, doc_id, number, candidate and score (0.5 to 1).

    ``labelled`` has candidate, before, after, path and secret (1 or 0) for
    findings that were looked at; without it, those of ``docs`` that
    :func:`rule_labels` is sure of are learnt from, and keys of a known format are
    always reported. Where no label says what a secret is, all candidates are
    reported but those labelled as none; where none says what isn't, all are.
    Null and empty texts have no candidates; repeated rows are reported once.
    """
    found = stored(candidates(docs, path).distinct(), "candidates")
    sure = F.col("candidate").rlike(KNOWN) if labelled is None else F.lit(False)
    findings = rule_labels(found) if labelled is None else labelled
    seen, covered = features(), dictionary_coverage(found, docs) if labelled is None else dictionary_coverage(
        found.select("candidate").union(labelled.select("candidate")), docs)
    labelled = findings.drop("in_words").join(covered, "candidate", "left").select(*(c.cast("double").alias(n) for n, c in seen.items()), F.col("secret").cast("double"))
    sizes = {r["secret"]: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        place = ["candidate", "before", "after"]
        return found.join(findings.filter("secret = 0").select(*place).distinct(), place, "left_anti").select(
            "key", "doc_id", "number", "candidate", F.lit(1.0 if 1.0 in sizes or not sizes else LEAST_SCORE).alias("score"))
    some = [labelled.filter(F.col("secret") == kind).orderBy(F.xxhash64(*seen), *seen).limit(LABELLED // 2)
            for kind in (0.0, 1.0)]
    vector = VectorAssembler(inputCols=list(seen), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        vector.transform(stored(some[0].union(some[1]).coalesce(1), "labelled")))
    judged = forest.transform(vector.transform(found.join(covered, "candidate", "left").withColumns(seen)))
    return judged.withColumn("score", F.when(sure, 1.0).otherwise(vector_to_array("probability")[1])).filter(F.col("score") >= LEAST_SCORE).select(
        "key", "doc_id", "number", "candidate", "score")


def masked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with each of the ``found`` secrets replaced by MASK; other texts stay as they are."""
    numbers = found.groupBy("key").agg(F.collect_set("number").alias("numbers"))
    rows = docs.select(F.struct("*").alias("doc"), _key().alias("key")).join(numbers, "key", "left")  # whatever columns docs has
    text = F.col("doc.text")
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    clean = let(F.split(text, CANDIDATE), lambda pieces: F.array_join(F.concat(
        F.transform(candidates, lambda c, i: F.concat(
            F.get(pieces, i), F.when(F.array_contains("numbers", i), MASK).otherwise(c))),
        F.slice(pieces, -1, 1)), ""))
    return rows.select(F.col("doc").withField("text", F.when(F.col("numbers").isNull(), text).otherwise(clean)).alias("doc")).select("doc.*")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets in ``documents``."""
    return secrets(spark.read.parquet(f"{root}/documents.parquet")).drop("key")
