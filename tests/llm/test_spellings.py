"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter
from zlib import crc32

import numpy as np

from martwright.llm import spellings

DOCS = "doc_id long, text string, n string, word string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(rows):
    counts = Counter()
    for doc, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            mark = crc32(f"{'' if doc is None else doc}:{word}".encode())
            if mark % 97 == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spellings, "FILTERED", 100)  # several rounds of filters
    monkeypatch.setattr(spellings, "HELD", 50)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abé"), rng.integers(4, 8))) for _ in range(900)]
    words += ["Übung", "übung", "ÜBUNG", "aaaaa", "aaaaaa", "aaaaaaa", "Straße", "x÷y×zz", "don't", "naïvés", "日本語abcde"]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(i, " ".join(rng.choice(words, 60, p=weights / weights.sum()))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, " \n,1"), (None, "Übung Straße " * 9), (503, "ab" * 3000), (504, "ab" * 3000),
             (505, "ab" * 3000 + "b"), (506, "q, " + "ab" * 3000 + "b"), (507, "ab" * 3000 + "b"), (508, "ab" * 3000), rows[0], rows[0]]
    got = spellings.variants(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(4)).collect()
    assert len(got) == len({r.word for r in got})
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute(rows)
    assert any(r.root != r.form for r in got if r.form)


def test_no_documents_give_no_words(spark):
    assert spellings.variants(spark.createDataFrame([], DOCS)).collect() == []


def test_filters_miss_no_word_and_claim_few_others(spark):
    rng = np.random.default_rng(6)
    words = sorted({"".join(rng.choice(list("abcdefgh"), 9)) for _ in range(3000)})
    filters = spellings.filters(spark.createDataFrame([(w,) for w in words], "word string"), {9: len(words)}, "abcdefgh")
    keys = lambda some: (spellings._LETTERS[next(spellings.by_size(some))[2]] * spellings.places(9)).sum(1, dtype=np.uint64)
    assert filters.holds(9, keys(words)).all()
    assert filters.holds(9, keys(["".join(rng.choice(list("stuvwxyz"), 9)) for _ in range(20000)])).mean() < 0.005
