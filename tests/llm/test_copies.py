"""Exact and near copies, on texts made up for the tests."""

import os
import random
import string
from fractions import Fraction

from sproutline.llm.exact_dedup import mark_exact_copies
from sproutline.llm.similarity import link_similar
from sproutline.session import scratch_root

SCHEMA = "doc_id long, text string, digest int"


def lowered(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def test_exact_copies(spark):
    docs = [(i, "Same Text" if i % 3 else f"text {i % 40}", 1) for i in range(2000)] + [(5000, None, 1), (5001, "", 1), (5002, "É", 1), (5003, "é", 1)]
    best = {}
    for i, t, _ in docs:
        best[lowered(t)] = max(i, best.get(lowered(t), -1))
    found = mark_exact_copies(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: r.keep_id for r in found} == {i: best[lowered(t)] for i, t, _ in docs}
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert mark_exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_documents(spark):
    r = random.Random(3)
    base = ["".join(r.choice("abcdefgh") for _ in range(r.randint(3, 40))) for _ in range(15)]
    docs = []
    for i in range(250):
        words = list(r.choice(base))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = r.choice("abcdefghXY")
        docs.append((i, " ".join(words), 1))
    docs += [(900, None, 1), (901, " ", 1), (902, "a", 1), (903, "A", 1)]
    sets = {}
    for i, t, _ in docs:
        w = lowered(t).split()
        sets[i] = {tuple(w[j:j + 2]) for j in range(len(w) - 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if a < b and sets[a] & sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(docs, SCHEMA), 2, Fraction(4, 5)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_search_for_near_copies_leaves_no_texts_or_shingles_behind(spark):
    """On a large corpus these tables together take more storage than the corpus itself."""
    words = [f"word{i}" for i in range(40)]
    docs = [(i, " ".join([*words, f"end{i}"]), 1) for i in range(6)]
    scratch = scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(scratch))
    found = link_similar(spark.createDataFrame(docs, SCHEMA), 2, Fraction(4, 5))
    large = [name for name in set(os.listdir(scratch)) - before if name.startswith(("described", "candidate", "first-shingles", "shared-shingles"))]
    assert large and not any(os.path.exists(f"{scratch}/{name}/data") for name in large)
    assert {r.component_id for r in found.collect()} == {0}
