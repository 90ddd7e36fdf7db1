import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from railgauge.llm.arrays import argsort_hashes, merge_intervals
from railgauge.llm.texts import Texts, iter_text_blocks

texts = st.lists(st.text("abZ9é .\0", max_size=40), max_size=8)


@given(texts)
def test_words_match_regex_and_hash_without_collisions(input_texts):
    words = Texts.of(pa.array(input_texts, pa.binary())).words()
    strings = words.strings().to_pylist()
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        for text in input_texts
    ]
    assert [strings[start:end] for start, end in pairwise(words.offsets)] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


@given(texts, st.integers(1, 50))
def test_blocks_preserve_order_and_never_split_a_text(input_texts, block_bytes):
    blocks = list(iter_text_blocks(pa.array(input_texts, pa.binary()), block_bytes))
    assert [text for _, block in blocks for text in block] == input_texts
    assert all(list(block) == input_texts[row_slice] for row_slice, block in blocks)


@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))))
def test_argsort_hashes_matches_stable_sort_even_if_only_low_bits_differ(values):
    values = np.array(values, np.uint64)
    assert argsort_hashes(values).tolist() == np.argsort(values, kind="stable").tolist()


def test_merges_overlapping_but_not_adjacent_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 2, 7]), np.array([10, 7, 3, 9]))
    assert list(zip(starts, ends)) == [(0, 7), (7, 9), (9, 10)]
