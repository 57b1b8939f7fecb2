"""Licence detection with a positional inverted index, using only native Spark expressions.

The rarest words of each notice are indexed by their offset in it. Each occurrence of an indexed
word in a document votes for the notice start position implied by that offset. Where two votes
agree, the surrounding words are checked for the notice's key phrases. The index scales with the
number of notices and is embedded in the query plan, so texts are never exploded or shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import typed_literal, let
from viewtally.llm.license_notices import NOTICES, LicenseNotice
from viewtally.llm.rows import TEXT_COL, as_text

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NUM_ANCHORS = 2

# A vote packs (notice, start) into one sortable long. The bias allows slightly negative starts.
_NOTICE_STRIDE = 1 << 32
_START_OFFSET_BIAS = 1 << 31

_TEMPLATES_SCHEMA = (
    "array<struct<label: string, length: int, slack: int, phrases: array<string>,"
    " words: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    *,
    slack: int = 4,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the notices matched in ``text``, to every row.

    Each match has zero-based ``start`` and ``end`` word offsets, the ``notice`` index, its
    ``label`` and a ``score``: the fraction of the notice's words present, weighted by inverse
    document frequency over ``docs``. A match must contain every key phrase and reach ``min_score``.
    Words may be shifted by up to ``slack`` positions, unless the notice is a single key phrase,
    which must match exactly.

    Null or empty text yields no words or matches, and long text is never truncated. Rows are
    matched independently, so duplicates are preserved and empty input gives empty output.
    Matches are sorted by start, end and notice. Existing columns with the output names are
    overwritten.
    """
    parsed_notices = [_parse_notice(notice) for notice in notices]
    idf = _compute_idf(docs, {word for words, _ in parsed_notices for word in words})
    index = _build_rare_word_index(parsed_notices, idf)
    templates = typed_literal(
        [
            _build_template(n.label, *parsed, idf, slack)
            for n, parsed in zip(notices, parsed_notices)
        ],
        _TEMPLATES_SCHEMA,
    )

    def match_notices(words: Column) -> Column:
        candidates = let(
            _compute_offset_votes(words, index),
            lambda votes: _filter_supported_votes(votes, slack),
        )
        scored = F.transform(candidates, lambda vote: _verified(words, vote, templates))
        matches = F.filter(scored, lambda match: match["score"] >= min_score)
        unique_matches = F.sort_array(
            let(matches, lambda arr: _deduplicate_matches(arr, templates))
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), unique_matches.alias("found")
        )

    scanned = docs.withColumn("licenses", let(_tokenize_text(), match_notices))
    return scanned.withColumns(
        {
            "n_words": scanned["licenses"]["n_words"],
            "licenses": scanned["licenses"]["found"],
        }
    )


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower(as_text(TEXT_COL)), F.lit(_WORD_PATTERN), 0)


def _parse_notice(notice: LicenseNotice) -> tuple[list[str], list[range]]:
    """Return the words of a notice and the position range of each key phrase."""
    words, phrases = [], []
    for i, segment in enumerate(re.split(r"[\[\]]", notice.wording.lower())):
        segment_words = re.findall(_WORD_PATTERN, segment)
        if i % 2 and segment_words:
            phrases.append(range(len(words), len(words) + len(segment_words)))
        words += segment_words
    if not any(len(phrase) >= _NUM_ANCHORS for phrase in phrases):
        raise ValueError(
            f"a notice for {notice.label} needs a key phrase of two or more words"
        )
    return words, phrases


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each licence word's smoothed IDF. An empty-string sentinel counts all documents."""
    matched_words = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(sorted(vocabulary)))
    )
    occurrences = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freqs = defaultdict(int, occurrences.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _build_rare_word_index(
    parsed_notices: list[tuple[list[str], list[range]]], idf: dict[str, float]
) -> dict[str, list[int]]:
    """Map rare words to their postings, encoded as the votes for an occurrence at position 0.

    Two anchor words per notice come from the same key phrase, so every true match has two equal
    votes.
    """
    index = defaultdict(list)
    for notice_idx, (words, phrases) in enumerate(parsed_notices):
        rarest_first = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        pairs = [
            [p for p in rarest_first if p in phrase][:_NUM_ANCHORS]
            for phrase in phrases
        ]
        anchors = max(
            pairs, key=lambda pair: (len(pair), sum(idf[words[p]] for p in pair))
        )
        for pos in sorted({*anchors, *rarest_first[:_NUM_ANCHORS]}):
            index[words[pos]].append(
                notice_idx * _NOTICE_STRIDE + _START_OFFSET_BIAS - pos
            )
    return index


def _build_template(
    label: str,
    words: list[str],
    phrases: list[range],
    idf: dict[str, float],
    slack: int,
) -> dict:
    vocabulary = sorted(set(words))
    total_idf = sum(idf[word] for word in vocabulary)
    return {
        "label": label,
        "length": len(words),
        "slack": 0 if len(phrases[0]) == len(words) else slack,
        "phrases": [
            f" {' '.join(words[pos] for pos in phrase)} " for phrase in phrases
        ],
        "words": [
            {"word": word, "share": idf[word] / total_idf} for word in vocabulary
        ],
    }


def _compute_offset_votes(words: Column, index: dict[str, list[int]]) -> Column:
    postings = typed_literal(index, "map<string, array<long>>")
    positions = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(list(index)), i))
    )
    votes = F.transform(
        positions,
        lambda i: F.transform(postings[words[i]], lambda posting: posting + i),
    )
    return F.sort_array(F.flatten(votes))


def _filter_supported_votes(votes: Column, slack: int) -> Column:
    return F.array_distinct(
        F.filter(votes, lambda vote, i: F.get(votes, i + 1) - vote <= slack)
    )


def _verified(words: Column, vote: Column, templates: Column) -> Column:
    """Decode a vote into a scored match. The score is null if any key phrase is missing."""
    notice_idx = F.shiftright(vote, 32).cast("int")
    start = (vote % _NOTICE_STRIDE - _START_OFFSET_BIAS).cast("int")
    template = templates[notice_idx]
    end = start + template["length"]
    window_start = F.greatest(start - template["slack"], F.lit(0))

    def score_window(window: Column) -> Column:
        window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        matched_words = F.filter(
            template["words"], lambda entry: F.array_contains(window, entry["word"])
        )
        coverage = F.aggregate(
            matched_words, F.lit(0.0), lambda acc, entry: acc + entry["share"]
        )
        has_phrases = F.forall(
            template["phrases"], lambda phrase: window_text.contains(phrase)
        )
        return F.when(has_phrases, F.round(coverage, 6))

    return F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        F.least(end, F.size(words)).cast("long").alias("end"),
        notice_idx.alias("notice"),
        template["label"].alias("label"),
        let(
            F.slice(words, window_start + 1, end + template["slack"] - window_start),
            score_window,
        ).alias("score"),
    )


def _deduplicate_matches(matches: Column, templates: Column) -> Column:
    """Keep the first match when an edited notice produces duplicates a few words apart."""

    def is_distinct(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        exceeds_slack = (
            match["start"] - previous["start"] > templates[match["notice"]]["slack"]
        )
        return ~previous["notice"].eqNullSafe(match["notice"]) | exceeds_slack

    return F.filter(matches, is_distinct)
