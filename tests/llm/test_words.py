import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotcast.llm.blocks import compute_block_slices
from lotcast.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, RollingHash, TokenizedTexts
from tests.llm.rows import alphanumeric_words, spaced_words


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _\n\x0b\x00É 😀", max_size=12), min_size=1, max_size=6))
def test_tokenization_matches_regex_reference(texts):
    for separators, tokenize in (
        (WHITE_SPACE, spaced_words),
        (NON_ALPHANUMERIC, alphanumeric_words),
    ):
        tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], separators)
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert tokenized.strings().to_pylist() == [
            word for text in texts for word in tokenize(text)
        ]


def test_rolling_hash_is_position_independent():
    hashes = RollingHash(np.frombuffer(b"abcXabcabd", np.uint8)).of(
        np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert hashes[0] == hashes[1] != hashes[2]


def test_block_slices_cover_all_texts_and_split_after_crossing_size_limit():
    texts = pa.array(["aaa", "", "bbb", "c" * 20, "d"])
    assert [
        len(texts[block_slice]) for block_slice in compute_block_slices(texts, 5)
    ] == [3, 1, 1]
