from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chaintally.llm.word_hashes import word_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\0\x08\x0e\x1f é\xa0😀\t\n\x0b\x0c\r", max_size=60),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS)
@example([])
@example([None, "", " "])
@example(["a", "a\0", "b a", "x" * 100_000, "y " + "x" * 100_000])
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["sliced off", *texts], pa.string())[1:])
    words_by_doc = [split_words(text or "") for text in texts]
    all_words = [word for words in words_by_doc for word in words]
    assert offsets.tolist() == [0, *accumulate(map(len, words_by_doc))]
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_across_word_lengths():
    words = [
        "a" * i + "b" + "a" * (length - i)
        for length in range(70)
        for i in range(length + 1)
    ]
    words += ["a" * length for length in range(1, 71)]
    separate_hashes, _ = word_hashes(pa.array(words))
    joined_hashes, _ = word_hashes(pa.array(["\n".join(reversed(words))]))
    assert len(set(separate_hashes)) == len(words)
    assert separate_hashes.tolist() == joined_hashes[::-1].tolist()
