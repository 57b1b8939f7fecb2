"""Decode one layer of URL, Unicode, base64 or compressed data, tracking source offsets."""

import base64
import bz2
import codecs
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote

import zstandard

# Layers are stored as strings. Invalid UTF-8 bytes are preserved as lone surrogates.
_CODEC_ERROR_HANDLER = "surrogateescape"

_URL_ESCAPES = r"(?:%[0-9A-Fa-f]{2})+"

# Backslash escapes, HTML character references, invisible characters and full-width letters.
_UNICODE_ESCAPE = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nrt]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[a-z]{2,8};"
    "|[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
_WHITESPACE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# ASCII text encoded as UTF-16, in either byte order.
_UTF16_RUN = r"(?:[\t-\r -~]\x00){8,}[ -~]?"

# The shortest secret is 18 characters long when base64-encoded.
_BASE64_RUN = "[A-Za-z0-9+/_-]{18,}"
_BASE64 = re.compile(
    rf"{_BASE64_RUN}(?:(?<=[A-Za-z0-9+/]{{60}})\r?\n[A-Za-z0-9+/]+)*={{0,2}}"
)
_PRINTABLE_PATTERN = re.compile(rb"[ -~]{8}|(?:[ -~]\x00){8}|\xef[\xbc\xbd]")

# Matches any text that has a decodable layer. The pattern is also RE2-compatible.
ENCODED_PATTERN = "|".join((_URL_ESCAPES, _UNICODE_ESCAPE, _UTF16_RUN, _BASE64_RUN))

# Magic bytes for each compression format.
_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "zlib": rb"\x78[\x01\x5e\x9c\xda]",
    "bzip2": rb"BZh",
    "xz": rb"\xfd7zXZ\x00",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
_COMPRESSED_PATTERN = re.compile(b"|".join(_SIGNATURES.values()))
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}

# Zstandard has no output limit option, but a chunk of this size expands to about 8 MB at most.
_CHUNK_BYTES = 256

Range = tuple[int, int]


class DecodedLayer(NamedTuple):
    """One decoded layer. ``to_outer`` maps a span of the decoded text to its source span."""

    encoding: str
    text: str
    to_outer: Callable[[Range], Range]
    is_whole: bool = True


def inner_layers(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Apply each decoder once and yield the layers. Decompression stops beyond ``max_bytes``."""
    for encoding, pattern, decode in (
        ("url", _URL_ESCAPES, _decode_url),
        ("unicode", _UNICODE_ESCAPE, _decode_unicode),
    ):
        yield from _unescape_lines(text, encoding, re.compile(pattern), decode)
    if "\0" in text:
        yield from map(_decode_utf16, re.finditer(_UTF16_RUN, text))
    for match in _BASE64.finditer(text):
        for data in _decode_base64_alignments(match[0]):
            yield _make_block_layer("base64", data, match.span())
    data = _as_bytes(text)
    for encoding in _SIGNATURES:
        yield from _decompress_streams(data, encoding, max_bytes)


def _as_bytes(text: str) -> bytes:
    return text.encode(errors=_CODEC_ERROR_HANDLER)


def _as_text(data: bytes) -> str:
    return data.decode(errors=_CODEC_ERROR_HANDLER)


def _is_utf8(data: bytes) -> bool:
    """Check whether ``data`` is valid UTF-8, allowing a truncated final character."""
    with suppress(UnicodeDecodeError):
        codecs.getincrementaldecoder("utf-8")().decode(data)
        return True
    return False


def _make_block_layer(encoding: str, data: bytes, source_span: Range) -> DecodedLayer:
    return DecodedLayer(encoding, _as_text(data), lambda _: source_span)


def _decode_utf16(run: re.Match) -> DecodedLayer:
    start, end = run.span()

    def to_outer(span: Range) -> Range:
        return start + 2 * span[0], min(start + 2 * span[1], end)

    return DecodedLayer("utf16", run[0][::2], to_outer)


def _decode_url(escapes: str) -> str:
    return unquote(escapes, errors=_CODEC_ERROR_HANDLER)


def _decode_unicode(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return _WHITESPACE_ESCAPES.get(escape[1], escape[1])
    code_point = int(escape[2:], 16)
    return (
        escape
        if 0xD800 <= code_point < 0xE000 or code_point > 0x10FFFF
        else chr(code_point)
    )


def _unescape_lines(
    text: str, encoding: str, escape: re.Pattern, decode: Callable[[str], str]
) -> Iterator[DecodedLayer]:
    end = 0
    while first_match := escape.search(text, end):
        start = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end()) + 1 or len(text)
        parts, source_offsets, cursor = [], [], start
        for match in escape.finditer(text, start, end):
            parts += [text[cursor : match.start()], decode(match[0])]
            source_offsets += [cursor, match.start()]
            cursor = match.end()
        parts.append(text[cursor:end])
        yield DecodedLayer(
            encoding,
            "".join(parts),
            _build_offset_mapper(parts, [*source_offsets, cursor, end]),
        )


def _build_offset_mapper(
    parts: list[str], source_offsets: list[int]
) -> Callable[[Range], Range]:
    """Build a mapper from output to source spans. ``parts`` alternates literal and decoded text."""
    starts = [0]
    for part in parts[:-1]:
        starts.append(starts[-1] + len(part))

    def get_source_span(offset: int) -> Range:
        part_index = max(bisect_right(starts, offset) - 1, 0)
        if part_index % 2:
            return source_offsets[part_index], source_offsets[part_index + 1]
        source_offset = source_offsets[part_index] + offset - starts[part_index]
        return source_offset, source_offset + 1

    return lambda span: (get_source_span(span[0])[0], get_source_span(span[1] - 1)[1])


def _decode_base64_alignments(run: str) -> Iterator[bytes]:
    """Decode at all four alignments, since the match may be prefixed with a path or a name."""
    encoded = "".join(run.split()).rstrip("=")
    for offset in range(4):
        aligned = encoded[offset:]
        data = base64.urlsafe_b64decode(
            aligned[: len(aligned) - (len(aligned) % 4 == 1)] + "=="
        )
        if _COMPRESSED_PATTERN.search(data) or _PRINTABLE_PATTERN.search(data):
            yield data


def _decompress_streams(
    data: bytes, encoding: str, max_bytes: int
) -> Iterator[DecodedLayer]:
    """Decompress all streams of one format, at any offset, into a single layer.

    Adjacent streams are concatenated. Input consumed by a corrupt stream is rescanned, so it also
    counts towards ``max_bytes``. Exceeding that limit yields a layer with ``is_whole=False``.
    """
    parts, source_offsets = [], [0]
    start = char_offset = cursor = 0
    for match in re.finditer(_SIGNATURES[encoding], data):
        if match.start() < cursor:
            continue
        char_offset += len(_as_text(data[start : match.start()]))
        start = match.start()
        decompressed, end, is_complete = _decompress_stream(
            data, start, encoding, max_bytes
        )
        max_bytes -= len(decompressed) + (0 if is_complete else end - start)
        if max_bytes < 0:
            remaining_span = (char_offset, len(_as_text(data)))
            yield _make_block_layer(encoding, decompressed, remaining_span)._replace(
                is_whole=False
            )
            break
        # Plain text can contain magic bytes by chance (e.g. x^2) and decompress to garbage.
        if decompressed and (is_complete or not _is_utf8(data[start:end])):
            parts += ["\n" if parts and start != cursor else "", _as_text(decompressed)]
            source_offsets += [
                char_offset,
                char_offset + len(_as_text(data[start:end])),
            ]
        if is_complete:
            cursor = end
    if parts:
        yield DecodedLayer(
            encoding, "".join(parts), _build_offset_mapper(parts, source_offsets)
        )


def _decompress_stream(
    data: bytes, start: int, encoding: str, max_bytes: int
) -> tuple[bytes, int, bool]:
    """Return the decompressed bytes, the final input offset, and whether the stream reached EOF.

    A corrupt stream can still leak a secret, so it is retried byte by byte for partial output.
    """
    for chunk_size in (_CHUNK_BYTES, 1):
        decompressor = _DECOMPRESSORS[encoding]()
        decompressed = bytearray()
        end = start
        with suppress(OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            while (
                end < len(data)
                and len(decompressed) <= max_bytes
                and not decompressor.eof
            ):
                chunk = data[end : end + chunk_size]
                end += len(chunk)
                limit_args = (
                    [] if encoding == "zstd" else [max_bytes + 1 - len(decompressed)]
                )
                decompressed += decompressor.decompress(chunk, *limit_args)
            return (
                bytes(decompressed),
                end - len(decompressor.unused_data),
                decompressor.eof,
            )
    return bytes(decompressed), end, False
