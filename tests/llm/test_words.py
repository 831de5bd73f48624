import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import block_bounds, row_sums, split_rows
from starmart.llm.words import Words, shingles
from tests.llm.corpora import word_ngrams, tokenize

TEXTS = st.lists(st.text("ab \n\x00é\u00a0", max_size=60), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    assert words.strings().to_pylist() == [
        word.decode() for text in texts for word in tokenize(text)
    ]
    for shingle_size in (1, 3, 5):
        expected_ngrams = [word_ngrams(tokenize(text), shingle_size) for text in texts]
        actual_hashes = split_rows(
            *shingles(words.hashes(), words.offsets, shingle_size)
        )
        pairs = {
            pair
            for ngrams, hashes in zip(expected_ngrams, actual_hashes, strict=True)
            for pair in zip(ngrams, hashes, strict=True)
        }
        assert (
            len(pairs)
            == len({ngram for ngram, _ in pairs})
            == len({hash_value for _, hash_value in pairs})
        )


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(texts)).hashes())) == 100


def test_blocks_end_after_the_row_that_reaches_target_size():
    assert block_bounds(np.array([4, 4, 4, 50, 1, 1]), 10) == [0, 3, 4, 6]
    assert block_bounds(np.zeros(0, int), 10) == [0]


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
