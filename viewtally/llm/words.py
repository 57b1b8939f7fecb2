"""Vectorised word splitting and hashing for Arrow batches, avoiding a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.llm.rows import as_text

# Process batches in chunks to bound memory: temporary arrays use tens of bytes per byte of text.
_CHUNK_BYTES = 1 << 19

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM\p{Sc}]"
_HAN_KANA_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def build_byte_mask(characters: str, *, beyond_ascii: bool = False) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte, that marks the ASCII ``characters``."""
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    mask[128:] = beyond_ascii
    return mask


NOT_SPACE = ~build_byte_mask(" \t\n\v\f\r")
ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits, beyond_ascii=True)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, which must exclude the line feed."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        data, text_bounds = _get_bytes_and_offsets(terminated)
        in_word = word_bytes.take(data)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data[self.inside])
        return pa.StringArray.from_buffers(len(self.starts), *buffers)


def pre_tokenize(texts: pa.Array) -> pa.Array:
    """Normalise texts in any script so they can be split on ASCII separators.

    Non-ASCII separators become spaces, and each Chinese or Japanese character becomes a word.
    """
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    return pc.replace_substring_regex(texts, _HAN_KANA_PATTERN, r" \0 ")


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about 512 KiB without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` in chunks as a scalar Arrow UDF. The kernel never receives nulls."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(as_text(text))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes so that equal hashes stay equal only if their salts match."""
    return hashes + salts.astype(np.uint64) * _GOLDEN_GAMMA


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte blocks."""
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    bounds = np.concatenate([[0], np.cumsum(n_blocks)])
    span_idx = np.repeat(np.arange(len(starts)), n_blocks)
    byte_offsets = (np.arange(len(span_idx)) - bounds[span_idx]) * 8
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        starts[span_idx] + byte_offsets
    ]
    excess_bits = (np.maximum(byte_offsets + 8 - lengths[span_idx], 0) * 8).astype(
        np.uint64
    )
    prefix_sums = np.zeros(len(span_idx) + 1, np.uint64)
    np.cumsum(
        mix64(salt_hashes(blocks << excess_bits, byte_offsets + 1)), out=prefix_sums[1:]
    )
    return mix64(salt_hashes(np.diff(prefix_sums[bounds]), lengths))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash whole strings with the same hash function as ``Words.hashes``."""
    data, offsets = _get_bytes_and_offsets(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def window_starts(doc_idx: np.ndarray, width: int) -> np.ndarray:
    """Return the start indices of ``width``-word windows that lie within a single text."""
    n_windows = max(len(doc_idx) - width + 1, 0)
    return np.flatnonzero(doc_idx[:n_windows] == doc_idx[width - 1 :])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Pack arrays of hashes into a column of type ``array<long>``."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays])
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets.astype(np.int64)
