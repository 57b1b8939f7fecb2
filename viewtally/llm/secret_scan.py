"""Detect and redact credentials, including those inside nested encodings."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.decoding import ENCODED_PATTERN, Range, DecodedLayer, inner_layers
from viewtally.llm.rows import TEXT_COL
from viewtally.llm.words import apply_text_kernel

_MIN_ASSIGNED_CHARACTERS = 8

CORE_KINDS = ("assign", "access", "hex")

# Credential patterns: generic forms first, then well-known formats.
_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "pem": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:\s+(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*)*"
        r"(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:(?:\s+[A-Za-z0-9+/=]{1,15}){0,2}\s*-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----)?"
    ),
    "jwt": r"\beyJ[A-Za-z0-9_-]{8,999}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "github": r"\bgh[oprsu]_[A-Za-z0-9]{36,}",
    "slack": r"\bxox[abprs]-[A-Za-z0-9-]{16,}",
    "login": r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@",
}

# Kind reported for an encoded block that is too large to decode fully.
OPAQUE = "opaque"
_KINDS = (*_PATTERNS, OPAQUE)

# Limit on total decoded characters per text: a fixed budget plus a multiple of the text's length.
_DECODE_BUDGET_CHARACTERS = 1 << 24
_DECODE_BUDGET_PER_CHARACTER = 32

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "layers": pa.list_(pa.string()),
    }
)


class SecretSpan(NamedTuple):
    """A secret's offsets in the original text and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start``, ``end`` and ``layers``.

    Offsets are in code points of ``text``, end exclusive. An escaped or UTF-16 secret maps to its
    exact source characters; one in base64 or a compressed stream maps to the whole block. Spans are
    sorted by start, depth and kind. A block that would exceed the decode budget (16 million
    characters plus 32 times the text's length) is reported as ``opaque``, which bounds decoding
    without letting unscanned content pass.

    A null or empty text has no secrets; long texts are not truncated. Rows are scanned
    independently, so duplicates are preserved and empty input returns no rows. An existing
    ``secrets`` column is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [secrets for _, secrets in _scan_batch(texts)], pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("secrets", apply_text_kernel(scan, _SPANS_SCHEMA, TEXT_COL))


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each span of ``text`` that ``find_secrets`` reports with ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_text(text, secrets, marker) if secrets else None
            for text, secrets in _scan_batch(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        TEXT_COL,
        F.coalesce(apply_text_kernel(redact, "string", TEXT_COL), F.col(TEXT_COL)),
    )


def scan_text(text: str) -> list[SecretSpan]:
    """Scan a text and its decoded layers breadth-first, until decoding yields nothing new."""
    layers_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    remaining_budget = _DECODE_BUDGET_CHARACTERS + _DECODE_BUDGET_PER_CHARACTER * len(
        text
    )
    seen = {(text, (0, len(text)))}
    queue = deque([(text, ())])

    def record_span(
        kind: str, inner_range: Range, path: tuple[DecodedLayer, ...]
    ) -> None:
        layers_by_span.setdefault(
            (kind, *_map_to_source_range(inner_range, path)),
            tuple(layer.encoding for layer in path),
        )

    while queue:
        layer_text, path = queue.popleft()
        for kind, inner_range in _find_matches(layer_text):
            record_span(kind, inner_range, path)
        for layer in inner_layers(layer_text, max(remaining_budget, 0)):
            full_range = (0, len(layer.text))
            child_path = (*path, layer)
            # A repeated text and source range means a cycle, or two decoding orders that converge.
            visit_key = (layer.text, _map_to_source_range(full_range, child_path))
            if layer.is_whole and visit_key in seen:
                continue
            remaining_budget -= len(layer.text)
            if remaining_budget < 0 or not layer.is_whole:
                record_span(OPAQUE, full_range, child_path)
            else:
                seen.add(visit_key)
                queue.append((layer.text, child_path))
    secrets = [SecretSpan(*span, layers) for span, layers in layers_by_span.items()]
    return sorted(
        secrets, key=lambda s: (s.start, len(s.layers), _KINDS.index(s.kind), s.end)
    )


def _scan_batch(texts: pa.Array) -> Iterator[tuple[str | None, list[SecretSpan]]]:
    """Scan a batch, converting to Python only the texts that a pattern or decoder could match."""
    candidate_mask = pc.match_substring_regex(
        texts, "|".join([*_PATTERNS.values(), ENCODED_PATTERN])
    )
    for row, is_candidate in enumerate(candidate_mask.to_pylist()):
        text = texts[row].as_py() if is_candidate else None
        yield text, scan_text(text) if is_candidate else []


def _find_matches(text: str) -> Iterator[tuple[str, Range]]:
    for kind, pattern in _PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_CHARACTERS:
                yield kind, match.span()


def _map_to_source_range(span: Range, path: tuple[DecodedLayer, ...]) -> Range:
    for layer in reversed(path):
        span = layer.to_outer(span)
    return span


def _redact_text(text: str, secrets: list[SecretSpan], marker: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], marker]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
