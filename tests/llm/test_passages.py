"""Removal of repeated passages against brute-force versions, on texts made up for the tests."""

import collections
import random

import numpy as np
import pytest

from sproutline.llm import byte_passages
from sproutline.llm.byte_passages import remove_repeated_bytes
from sproutline.llm.merged_bwt import repeated_starts
from sproutline.llm.word_windows import remove_repeated_words

SCHEMA = "doc_id long, text string"


def kept_words(docs, size):
    words = {i: (t or "").encode().split() for i, t in docs}
    seen = collections.Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


@pytest.mark.parametrize("size", [5, 12])
def test_words(spark, size):
    r = random.Random(size)
    docs = [(i, " ".join(r.choice("abcde") for _ in range(r.randint(0, 60)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "x " * 500), (903, "p q " * 80)]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(spark.createDataFrame(docs, SCHEMA), size).collect()}
    assert found == kept_words(docs, size)


def test_bytes(spark):
    r = random.Random(4)
    shared = ["".join(r.choice("abcdé ") for _ in range(r.randint(150, 420))) for _ in range(8)]
    docs = [(i, "".join(r.choice(shared) if r.random() < 0.5 else "".join(r.choice("xyz ") for _ in range(r.randint(0, 300)))
                        for _ in range(r.randint(0, 4)))) for i in range(80)]
    docs += [(900, None), (901, ""), (902, "a" * 3000), (903, "q" * 200), (904, "q" * 199)]
    texts = {i: (t or "").encode() for i, t in docs}
    seen = collections.Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA)).collect()}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(found[doc].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (found[doc].n_bytes, found[doc].n_removed) == (len(text), gone.sum())
        assert found[doc].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_bytes_around_a_common_line(spark, monkeypatch):
    """Pieces around a line that many texts share are not all merged together."""
    merge, most = byte_passages.repeated_in_pieces, []

    def watched(texts, window):
        most.append(max([r["count"] for r in texts.groupBy("landmark").count().collect()], default=0))
        return merge(texts, window)

    monkeypatch.setattr(byte_passages, "BLOCK_PIECES", 5)
    monkeypatch.setattr(byte_passages, "repeated_in_pieces", watched)
    test_bytes(spark)
    assert len(most) > 1 and max(most) <= 5


def test_long_periodic_bytes(spark):
    line = "".join(random.Random(8).choices("abcdefgh ", k=90))
    docs = [(1, "-" * 1_000_000), (2, "start " + "=-" * 50_000 + "end"), (3, line * 3), (4, "-" * 199), (5, None)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {1: (1_000_000, 1), 2: (100_000, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_merged_transforms():
    r = random.Random(7)
    for window, width in [(4, 2), (6, 3), (5, 5), (8, 2)] * 20:
        strings = [bytes(r.choice(b"ab") for _ in range(r.randint(window, 30))) for _ in range(r.randint(1, 12))]
        weights = np.array([r.choice([1, 1, 2]) for _ in strings])
        seen = collections.Counter()
        for s, n in zip(strings, weights.tolist()):
            seen.update({k: n * v for k, v in collections.Counter(s[i:i + window] for i in range(len(s) - window + 1)).items()})
        for s, starts in zip(strings, repeated_starts(strings, weights, window, width)):
            assert starts.tolist() == [i for i in range(len(s) - window + 1) if seen[s[i:i + window]] > 1]
