import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sproutline.llm.hashing import distinct, found_in, text_word_hashes


@given(st.lists(st.binary(max_size=40) | st.sampled_from([b"a", b"b a", b" ", b"\n\x0b", b"\x1c", b"\x85", b"\0", b"\0\0"])))
def test_words_have_equal_hashes_exactly_if_they_are_equal(parts):
    words = b" ".join(parts).split()
    hashes = text_word_hashes(b" ".join(parts)).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_a_word_has_the_same_hash_wherever_it_stands():
    text = b"x " * 100_000 + b"word"
    assert text_word_hashes(text)[-1] == text_word_hashes(b"word")[0]


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_sets_of_hashes(left, right):
    left, right = distinct(np.array(left, np.uint64)), distinct(np.array(right, np.uint64))
    assert left.tolist() == sorted(set(left.tolist()))
    assert left[found_in(left, right)].tolist() == sorted({*left.tolist()} & {*right.tolist()})
