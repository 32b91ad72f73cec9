from fractions import Fraction

import numpy as np
import pyarrow as pa

from sproutline.llm.similarity import Candidates, count_vector, parities, shingles


def test_every_similar_pair_of_different_components_is_found_at_its_first_common_shingle():
    r, least = np.random.default_rng(5), Fraction(4, 5)
    centres = [r.integers(1 << 63, size=60, dtype=np.uint64) for _ in range(6)]
    sets = []
    for size in r.integers(48, 61, 700):
        own = r.integers(1 << 63, size=r.integers(0, 9), dtype=np.uint64)
        sets.append(np.unique(np.concatenate([r.choice(centres[r.integers(6)], size, replace=False), own, [np.uint64(7)]])))
    ids, components = r.permutation(len(sets)), np.where(r.random(len(sets)) < 0.7, 0, r.integers(0, 90, len(sets)))

    def table(rows, shingle):
        return pa.table({"shingle": np.full(len(rows), shingle), "doc_id": ids[rows], "component": components[rows],
                         "place": [int(np.searchsorted(sets[i], shingle)) for i in rows],
                         "counts": [count_vector(sets[i]).tobytes() for i in rows], "parity": [parities(sets[i]).tobytes() for i in rows]})

    rows = np.arange(len(sets))
    large, small = Candidates(table(rows, np.uint64(7)), least), Candidates(table(rows[:30], np.uint64(7)), least)
    pairs = {frozenset((int(large.ids[a]), int(large.ids[b]))) for side in large.tree_neighbours(rows) for a, b in zip(*side)}
    few = {frozenset((int(small.ids[a]), int(small.ids[b]))) for side in small.close_neighbours(rows[:30]) for a, b in zip(*side)}
    wanted = {frozenset((int(ids[a]), int(ids[b]))): a < 30 and b < 30 for a in rows for b in rows[:a] if components[a] != components[b]
              and 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))}
    assert wanted and pairs >= set(wanted) and few >= {pair for pair, early in wanted.items() if early}
    assert len(pairs) < 2 * len(wanted) + 50


def test_strangers_of_a_large_class_are_compared_once_each():
    """Comparing each of them with every copy would take the square of the group's size."""
    r = np.random.default_rng(2)
    base, rows, sets = [f"word{i}" for i in range(200)], [], []
    for doc in range(300):
        words = list(base)
        for i in r.choice(np.arange(20, 200), doc % 5, replace=False):  # up to four places differ from the copied text
            words[i] = f"own{doc}"
        found = shingles(" ".join(words), 5)
        sets.append(found)
        rows.append({"shingle": 7, "doc_id": doc, "component": 0 if doc < 200 else doc, "place": 0,
                     "counts": count_vector(found).tobytes(), "parity": parities(found).tobytes()})
    candidates = Candidates(pa.Table.from_pylist(rows), Fraction(4, 5))
    closest = [(int(a), int(b)) for left, right in candidates.closest_pairs() for a, b in zip(left, right)]
    assert sum(len(left) for left, _ in candidates.all_pairs()) > 10_000
    assert {a for a, _ in closest} == set(range(200, 300)) and len(closest) == 100
    assert all(5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b])) for a, b in closest)
