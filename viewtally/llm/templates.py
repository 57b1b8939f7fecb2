"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.words import (
    Words,
    build_byte_mask,
    hash_strings,
    hash_windows,
    mix64,
    salt_hashes,
    pre_tokenize,
    window_starts,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English words for numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc.; each also matches with a plural "s".
_UNIT_WORDS = """
    mm cm m km meter metre centimeter centimetre kilometer kilometre inch inches foot feet ft yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup pint quart
    ms sec second min minute h hr hour day week month year cent dollar euro yen rupee peso usd eur
    gbp percent degree mph kph kb mb gb tb watt volt calorie acre hectare
""".split()

# Symbols treated as units regardless of position.
_UNIT_SIGNS = "$%€£¥₹"

# English words that are capitalised only because they start a sentence.
_SENTENCE_OPENERS = """
    a after all an and as at before but by calculate each every find for from given how if in is it
    its no of on so solve suppose that the their then there these they this to we what when where
    which while who why with you
""".split()

# Pronouns are treated as names because they change with the names they refer to.
_PRONOUNS = "he she him her his hers himself herself".split()

_WORD_BYTES = build_byte_mask(
    string.ascii_letters + string.digits + "$%_", beyond_ascii=True
)

# Separators allowed within a multi-word name or number, e.g. "Mary Ann", "twenty-five".
_JOINING_BYTES = build_byte_mask(" -")

# Regex replacements that keep "1,200.50" as one token and split "5kg" and "$5" into two.
_SPACING_REPLACEMENTS = (
    ("_", " "),
    (r"([0-9])[.,]([0-9])", r"\1_\2"),
    (r"([0-9])(\pL)", r"\1 \2"),
    (f"[{_UNIT_SIGNS}]+", r" \0 "),
)


@dataclass(frozen=True)
class Templates:
    """The terms of a batch of texts, each with its kind and the hash of its lowercase form.

    Term ``i`` spans the words from ``edges[i]`` to ``edges[i + 1]``. ``continues[i]`` is true if it
    belongs to the same name or number as the previous term.
    """

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Tokenize into one term per word, ignoring punctuation and whitespace, and classify each."""
        texts = pre_tokenize(texts)
        for pattern, replacement in _SPACING_REPLACEMENTS:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        words = Words.of(texts, _WORD_BYTES)
        tokens = words.strings()
        lowercased = pc.utf8_lower(tokens)

        def is_in(vocabulary: list[str]) -> np.ndarray:
            return _to_numpy_mask(pc.is_in(lowercased, pa.array(vocabulary)))

        kinds = np.full(len(tokens), WORD, np.int8)
        text_indices = words.owners()
        has_capital = pc.not_equal(tokens, lowercased)
        is_capitalised = _to_numpy_mask(
            pc.and_not(has_capital, pc.utf8_is_upper(tokens))
        )
        kinds[(is_capitalised & ~is_in(_SENTENCE_OPENERS)) | is_in(_PRONOUNS)] = NAME
        is_number = build_byte_mask(string.digits)[words.data[words.starts]] | is_in(
            _NUMBER_WORDS
        )
        follows_number = np.roll(is_number, 1) & (
            np.diff(text_indices, prepend=-1) == 0
        )
        unit_words = _UNIT_WORDS + [f"{word}s" for word in _UNIT_WORDS]
        kinds[(follows_number & is_in(unit_words)) | is_in(list(_UNIT_SIGNS))] = UNIT
        kinds[is_number] = NUMBER
        # Normalize sharp s to "ss", since uppercasing expands it to two letters.
        values = hash_strings(pc.replace_substring(lowercased, "ß", "ss"))
        edges = np.arange(len(kinds) + 1)
        return cls(
            values,
            kinds,
            text_indices,
            words.bounds,
            edges,
            _continuation_mask(words, kinds),
        )

    def joined(self) -> "Templates":
        """Merge each name or number into one term, so that a longer substitute still matches."""
        heads = np.flatnonzero(~self.continues)
        continuations = np.flatnonzero(self.continues)
        values = self.values[heads]
        term_indices = np.searchsorted(heads, continuations) - 1
        np.add.at(
            values,
            term_indices,
            mix64(
                salt_hashes(
                    self.values[continuations], continuations - heads[term_indices]
                )
            ),
        )
        return Templates(
            values,
            self.kinds[heads],
            self.owners[heads],
            np.searchsorted(heads, self.bounds),
            np.append(self.edges[heads], self.edges[-1]),
            self.continues[heads],
        )

    def written_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of all windows, for case-insensitive verbatim matching."""
        starts = window_starts(self.owners, width)
        return starts, hash_windows(self.values, width)[starts]

    def canonical_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of windows with values replaced by typed placeholders.

        Windows without a placeholder are skipped. A placeholder-only window is hashed with the
        nearest literal word and its distance, once per side; otherwise all lists of numbers would
        match each other.
        """
        starts = window_starts(self.owners, width)
        is_literal = self.kinds == WORD
        literals_before = np.concatenate([[0], np.cumsum(is_literal)])
        n_literals = literals_before[starts + width] - literals_before[starts]
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64))
        canonical = np.where(is_literal, self.values, placeholders[self.kinds])
        hashes = hash_windows(canonical, width)
        mixed_starts = starts[(n_literals > 0) & (n_literals < width)]
        placeholder_starts = starts[n_literals == 0]
        all_starts = [mixed_starts]
        all_hashes = [hashes[mixed_starts]]
        literal_positions = np.concatenate([[-1], np.flatnonzero(is_literal), [-1]])
        for side in (0, 1):
            nearest = literal_positions[literals_before[placeholder_starts] + side]
            in_same_text = (nearest >= 0) & (
                self.owners[nearest] == self.owners[placeholder_starts]
            )
            anchored_starts = placeholder_starts[in_same_text]
            nearest = nearest[in_same_text]
            anchors = mix64(
                salt_hashes(
                    self.values[nearest], 2 * np.abs(nearest - anchored_starts) + side
                )
            )
            all_starts.append(anchored_starts)
            all_hashes.append(hashes[anchored_starts] ^ anchors)
        return np.concatenate(all_starts), np.concatenate(all_hashes)


def _continuation_mask(words: Words, kinds: np.ndarray) -> np.ndarray:
    prev_ends = np.roll(words.ends, 1)
    is_adjacent = (words.starts == prev_ends + 1) & _JOINING_BYTES[
        words.data[prev_ends]
    ]
    return (
        is_adjacent
        & (kinds == np.roll(kinds, 1))
        & ((kinds == NAME) | (kinds == NUMBER))
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
