"""Drawing documents like a target collection, against a plain version of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

from sproutline.llm.resampling import cutoff_key, resample

SCHEMA = "doc_id long, text string, score string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def features_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, share, longest, buckets, least_words):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    corpus = Counter(bucket(f) for _, t, _ in docs for f in features_of(t, longest))
    wanted = Counter(bucket(f) for (t,) in target for f in features_of(t, longest))
    n_corpus, n_wanted = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text, _ in docs:
        found = features_of(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(f)] + 1) * n_corpus / ((corpus[bucket(f)] + 1) * n_wanted))) for f in found)
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None, len(words_of(text))])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * share.numerator // share.denominator], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_resampling_matches_a_plain_version(spark):
    r = random.Random(5)
    vocabulary = ["Water", "field", "ÉTÉ", "x1", "naïve", "soil-water", "rain fall", "日本"] + [f"w{i}" for i in range(200)]
    docs = [(i, r.choice((" ", "\t", ", ")).join(r.choices(vocabulary, k=r.randint(0, 60))), "z") for i in range(700)]
    docs += [(-5, None, None), (5000, "", ""), (5001, "a " * 50_000, None)]
    target = [(" ".join(r.choices(vocabulary[:40], k=80)),), (None,)]
    for longest in (1, 3):
        found = resample(spark.createDataFrame(docs, SCHEMA).repartition(7), spark.createDataFrame(target, "text string"),
                         Fraction(1, 7), buckets=500, longest=longest, least_words=5)
        assert sorted(map(tuple, found.collect())) == expected(docs, target, Fraction(1, 7), longest, 500, 5)


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    target = spark.createDataFrame([("some words",)], "text string")
    assert resample(nothing, target).count() == 0
    copies = spark.createDataFrame([(7, "one two three", None)] * 10 + [(None, "one two three", None)] * 2, SCHEMA)
    ranks = [row["rank"] for row in resample(copies, nothing, Fraction(1, 2), least_words=1).collect()]
    assert sorted(n for n in ranks if n) == [1, 2, 3, 4, 5, 6] and len(ranks) == 12


def test_cutoff_is_the_exact_order_statistic(spark):
    r = random.Random(1)
    keys = [(r.randint(-50, 50), r.randint(0, 30)) for _ in range(3000)]
    rows = spark.createDataFrame(keys, "score long, doc_id long").repartition(9)
    for draws in (1, 2, 1500, 3000):
        assert cutoff_key(rows, draws) == sorted(keys)[draws - 1]
