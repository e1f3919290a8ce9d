"""The comparison of sources against sums over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martwright.llm import source_terms

DOCS = "doc_id long, text string, lang string, source string, n string, term string, run string"


def brute(rows, least=30):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        everything = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        shared, whole = {s: shares(c) for s, c in groups.items()}, shares(everything)
        for s, p in shared.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in shared.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("sizes", [(1 << 18, 256, 1 << 20, 1 << 20), (40, 3, 100, 10)])
def test_sources_differ_as_sums_over_all_terms_say(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "RUNS", "SHARD", "SUMS"), sizes):  # the small ones give several passes
        monkeypatch.setattr(source_terms, name, size)
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("the", "of", "é", "Æther", "日本", "zz") for b in "abcdefghijklmnop"]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(i, " ".join(rng.choice(words[i % 7:], 30, p=weights[i % 7:] / weights[i % 7:].sum())),
             ["en", "de"][i % 3 // 2], f"s{i % 5}") for i in range(300)]
    rows += [(900, "the OF don't a1b", None, None), (901, None, "en", "empty"), (902, "", "fr", "s1"), (903, "rare words", "fr", "s2"),
             (904, "thea " * 5000, "en", None), (905, "x\x80y ×÷", "en", "s1"), rows[0], rows[0]]
    got = source_terms.divergence(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(4)).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute(rows)


def test_no_documents_give_no_rows(spark):
    assert source_terms.divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([5, 10**15 - 1, 123456789012345]), np.array([10**15, 10**15, 999999999999999])
    assert source_terms.shares(counts, totals).tolist() == [1 + 10**9 * a // b for a, b in zip(counts.tolist(), totals.tolist())]
