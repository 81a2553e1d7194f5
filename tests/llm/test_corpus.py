import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from viewledger.llm.corpus import held_out, compute_id_bounds, deduplicate_by_id
from viewledger.llm.text import (
    ALPHANUMERIC,
    NON_SPACE,
    byte_grams,
    hashed_words,
    iter_batch_slices,
)

FRAGMENTS = ["a", "A", "b" * 8, "c" * 39, "é", "\0", " ", "\n", "-"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    for word_chars, pattern in (
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        words = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
        hashes = hashed_words(pa.array(texts, pa.string()), word_chars)
        assert hashes.lengths.tolist() == list(map(len, words))
        pairs = set(zip(sum(words, []), hashes.values.tolist()))
        assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_byte_ngrams_do_not_cross_text_boundaries():
    ngrams = byte_grams(pa.array(["Ab", None, "c"]), 3, b"_")
    ngram_bytes = [[int(ngram).to_bytes(3) for ngram in row] for row in ngrams]
    assert ngram_bytes == [[b"__a", b"_ab", b"ab_"], [b"___"], [b"__c", b"_c_"]]


def test_slices_cover_every_row_once():
    texts = pa.array(["a" * 5, None, "b" * 100, "", "c"])
    assert [
        index
        for batch_slice in iter_batch_slices(texts, 8)
        for index in range(5)[batch_slice]
    ] == [0, 1, 2, 3, 4]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(
        spark,
        ["a", "b", "b", None, "c", None],
        [1, 1, 1, 1, None, 2],
        row="kept",
        count="too",
    )
    assert sorted(map(tuple, deduplicate_by_id(docs).collect())) == [
        (1, "b", "kept", "too"),
        (2, None, "kept", "too"),
    ]


def test_null_id_is_never_held_out(spark):
    assert documents(spark, ["a"], [None]).select(held_out(4)).first()[0] is False


def test_id_ranges_are_balanced_for_skewed_ids(spark):
    ids = [-(2**62), *range(500), *(n**5 for n in range(10, 509))]
    bounds = compute_id_bounds(documents(spark, [""] * len(ids), ids), 100)
    assert bounds[-1] == max(ids)
    assert np.bincount(np.searchsorted(bounds, ids)).max() < 150
