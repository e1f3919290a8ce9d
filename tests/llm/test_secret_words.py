"""Names that are made of the documents' own words, beside random keys."""

import random

from martwright.llm import secrets_scan

WORDS = ["harbour", "lantern", "window", "granite", "orchard", "velvet", "copper", "meadow"]


def test_names_made_of_corpus_words_are_no_secrets(spark):
    r = random.Random(5)
    # Keys and names made up for the test.
    key = lambda: "".join(r.choice("abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789") for _ in range(28)) + "7a"
    name = lambda joint: joint.join(r.sample(WORDS, 3)) + f"{joint}{r.randrange(10, 99)}"
    rows = [f"The {' '.join(r.sample(WORDS, 5))} stood there. See {name('-')} for more." for _ in range(60)]
    rows += [f'We set token = "{key()}" for the {r.choice(WORDS)}.' for _ in range(60)]
    names = [f"{r.choice(WORDS)}{k}{r.choice(WORDS)}{k + 3}{r.choice(WORDS)}" for k in range(10, 20)]
    keys = [key() for _ in range(10)]
    rows += [f"Look at {value} again." for value in names + keys]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "'web' source")
    covered = {r.candidate: r.in_words for r in secrets_scan.dictionary_coverage(secrets_scan.candidates(docs), docs).collect()}
    assert all(covered[n] == sum(c.isalpha() for c in n) for n in names) and not set(keys) & set(covered)
    found = {r.candidate for r in secrets_scan.secrets(docs).collect()}
    assert not set(names) & found and set(keys) <= found
