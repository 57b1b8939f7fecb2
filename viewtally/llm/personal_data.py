"""Personal data (PII) detection and masking, using only native Spark expressions and no shuffle.

Regular expressions find candidate spans, checksums validate them, and context words adjust scores.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm import checksums
from viewtally.llm.arrays import let, prefix_scan
from viewtally.llm.rows import TEXT_COL, as_text

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT_GAIN, _DOUBT_LOSS = 0.35, 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "mobile",
    "cell",
    "call",
    "fax",
)

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    ``pattern`` finds leftmost, non-overlapping matches, and those that fail ``check`` are dropped.
    ``score`` is the base confidence, boosted when any ``context`` word is nearby. ``sign`` is a
    cheap prefilter regex that every match must contain, so texts without it can be skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: Sequence[str]
    sign: str = "[0-9]"


def _is_card(value: Column) -> Column:
    return checksums.has_digit_count_between(value, 14, 19) & checksums.passes_luhn(
        value
    )


def _iban_pattern() -> str:
    """Build an IBAN regex with per-country lengths, so trailing digits cannot break the checksum.

    For unlisted countries, the match ends where the four-character groups end.
    """
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}"
        r"(?: (?![A-Z]{4})[A-Z0-9]{4}){0,5}(?: [0-9][A-Z0-9]{0,2})?)"
    )
    return (
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join([*country_patterns, fallback_pattern])})\b"
    )


# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant.
# These kinds are reported regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.85,
        ("email", "mail", "contact", "write"),
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        checksums.is_ip_address,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, _CARD_CONTEXT_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: checksums.has_digit_count_between(value, 10, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + (
    Recognizer(
        "iban",
        _iban_pattern(),
        checksums.passes_mod_97,
        0.85,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # Global, link-local and private addresses. Other ranges identify no device and resemble code.
    Recognizer(
        "ipv6",
        r"(?i)(?<!\w)(?:[23][0-9a-f]{3}|fe80|f[cd][0-9a-f]{2})(?:::?[0-9a-f]{1,4}\b)++",
        checksums.is_ipv6_address,
        0.7,
        _IP_CONTEXT_WORDS,
        sign=":[0-9A-Fa-f]{0,4}:",
    ),
    # Card numbers next to other digits, such as an expiry date, which invalidate the "card" match.
    Recognizer(
        "pan",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.55,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "sin",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}(?![\w-])",
        checksums.passes_luhn,
        0.25,
        ("sin", "social insurance"),
    ),
    Recognizer(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        checksums.passes_routing_check,
        0.25,
        ("routing", "aba"),
    ),
    Recognizer(
        "tel",
        r"(?<![\w+(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        None,
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``, the spans detected in ``text``, and ``masked_text`` to every row.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive) and a ``score``
    from ``min_score`` to 1. Spans are sorted by start, then by recognizer order. They may overlap,
    but consecutive spans with identical offsets are deduplicated. ``masked_text`` replaces each
    group of overlapping spans with a ``<KIND>`` placeholder.

    Null or empty text yields no spans and is unchanged, and long text is never truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    spans = let(
        as_text(TEXT_COL), lambda text: _find_all_spans(text, recognizers, min_score)
    )
    annotated_docs = docs.withColumn("personal_data", spans)
    return annotated_docs.withColumn(
        "masked_text", _mask_spans(F.col(TEXT_COL), F.col("personal_data"))
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def scan_with_prefilter(prefilter: str) -> Column:
        span_arrays = [
            _find_recognizer_spans(text, r, rank)
            for rank, r in enumerate(recognizers)
            if r.sign == prefilter
        ]
        return F.when(text.rlike(prefilter), F.concat(*span_arrays)).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def deduplicate_spans(spans: Column) -> Column:
        def is_distinct(span: Column, i: Column) -> Column:
            previous = F.get(spans, i - 1)
            return (
                (i == 0)
                | (span["start"] != previous["start"])
                | (span["end"] != previous["end"])
            )

        return F.filter(spans, is_distinct)

    candidates = F.concat(
        *map(scan_with_prefilter, dict.fromkeys(r.sign for r in recognizers))
    )
    valid_spans = let(
        F.sort_array(F.filter(candidates, lambda s: s["score"] >= min_score)),
        deduplicate_spans,
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        valid_spans, lambda span: F.struct(*[span[name].alias(name) for name in fields])
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans, deriving offsets from a prefix sum of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, matches[i], gaps[i], gaps[i + 1]).alias(
                    "score"
                ),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(
    recognizer: Recognizer, value: Column, text_before: Column, text_after: Column
) -> Column:
    """Score a match from its context. Return null if it fails validation."""
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(_CONTEXT_BEFORE)),
        F.left(text_after, F.lit(_CONTEXT_AFTER)),
    )
    boost = F.when(
        _contains_any_word(context, recognizer.context), _SUPPORT_GAIN
    ).otherwise(0.0)
    penalty = F.when(
        _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS), _DOUBT_LOSS
    ).otherwise(0.0)
    score = F.round(F.least(recognizer.score + boost - penalty, F.lit(1.0)), 2)
    return F.when(recognizer.check(value), score) if recognizer.check else score


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(False)
    return text.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``<KIND>`` placeholders.

    Slices a character array because taking a substring is linear in its start offset.
    """

    def apply_mask(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    masked = let(
        F.split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: apply_mask(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
