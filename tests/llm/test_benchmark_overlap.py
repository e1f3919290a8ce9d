"""Edited test items against an alignment of every item with every whole text."""

import random

import pytest

from martwright.llm import benchmark_overlap as B

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "nrstl"]
FREQUENT = "of the in a to and".split()


def prose(random_, n):
    return [random_.choice(FREQUENT if random_.random() < 0.4 else WORDS) for _ in range(n)]


def edited(random_, words, how):
    """A copy with words replaced, dropped and added; the changes are made up for the test."""
    if how >= 1:
        return ["changed" if k % how == 1 else w for k, w in enumerate(words)]
    return [v for w in words for v in ([w] if random_.random() > how else random_.choice([["changed"], [], [w, "added"]]))]


@pytest.mark.parametrize("how", [0.1, 0.2, 0.3, 4, 3])
def test_every_copy_that_scores_enough_is_found(spark, how):
    r = random.Random(how)
    items = [prose(r, n) for n in (12, 25, 40, 60, 60, 80)]
    items += [items[4][:50] + prose(r, 10) for _ in range(5)]  # items that share most of their words
    texts = [prose(r, 30) + edited(r, item, how) + prose(r, 30) for item in items for _ in range(4)] + [prose(r, 200) for _ in range(10)]
    held = B.Items([(k, " ".join(item).encode()) for k, item in enumerate(items)])
    wanted = {(d, k): B.align(held.words[k], held.number(" ".join(text).encode().split()))[0]
              for d, text in enumerate(texts) for k in range(len(items))}
    wanted = {pair: score for pair, score in wanted.items() if score >= B.LEAST_SCORE}
    found = B.overlaps(spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string"),
                       spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")).collect()
    got = {(row.doc_id, row.item_id): row.score for row in found}
    assert len(wanted) > 20 and set(got) <= set(wanted)
    assert {pair for pair in wanted if pair not in got} == set()
    assert all(got[pair] == pytest.approx(wanted[pair], abs=0.1) for pair in got)
