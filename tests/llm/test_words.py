import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from viewtally.llm.words import Words, iter_chunk_slices, hash_strings, hash_windows

TEXTS = st.lists(st.text("ab \n\t\x00\x0b\xa0é😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_match_regex_split_on_sliced_batch(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert np.array_equal(words.hashes(), hash_strings(words.strings()))


def test_hashes_depend_on_every_byte_and_on_order():
    long_text = "x" * 5000
    strings = [long_text + "a", long_text + "b", "a" + long_text, "a", "a\0"]
    strings += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert hash_windows(hashes[:2], 2) != hash_windows(hashes[1::-1], 2)


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * 300_000, "", "y" * 2_000_000, "z"] * 2)
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
