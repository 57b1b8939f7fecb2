import base64
import bz2
import gzip
import json
import lzma
import zlib
from itertools import product
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.spans import assert_report_matches_rules, generate_fuzz_texts
from viewtally.llm import secret_scan
from viewtally.llm.decoding import DecodedLayer
from viewtally.llm.queries import secret_spans
from viewtally.llm.secret_scan import find_secrets, redact_secrets, scan_text

# All credentials in this file are fake test values.
SECRET = "password=made-up-value"
PIECES = [
    *[
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\u212aen",
        "ſecret",
    ],
    *["=", ":", " ", '"', "'", "\n", "é", "😀", "short", "long-enough"],
    *["%3D", "\\u0041", "&amp;", "\N{ZERO WIDTH SPACE}"],
    *["AKIA", "MADEUP000000", "0123456789abcdef", "f"],
]
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "references": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": lambda text: encode_base64(text.encode()),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: base64.encodebytes(lzma.compress(text.encode()))
    .decode()
    .strip(),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}


def test_spans_match_brute_force_on_sample_and_fuzzed_texts(spark, small_dir, tmp_path):
    sample = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    texts = [
        None,
        "",
        *generate_fuzz_texts(PIECES, 5000),
        *[row.text for row in sample],
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_report_matches_rules(
        RULES, collect_by_id(secret_spans(spark, str(tmp_path))), texts
    )


@pytest.mark.parametrize("outer", ENCODERS)
def test_triple_encoded_secrets_map_to_source_spans(outer):
    for middle, inner in product(ENCODERS.values(), repeat=2):
        encoded = ENCODERS[outer](middle(inner(SECRET)))
        spans = [secret[:3] for secret in scan_text(f"é😀 {encoded} end")]
        assert ("assign", 3, 3 + len(encoded)) in spans, encoded


def test_escaped_secrets_map_to_exact_source_offsets():
    escaped = quote(quote(SECRET))
    text = f"one\nq%3D%C3%A9%26{escaped}%26page%3D2"
    ((kind, start, end, layers),) = scan_text(text)
    assert (kind, text[start:end], layers) == ("assign", escaped, ("url", "url"))
    assert scan_text("x pass\u200b\uff57ord=made-up-value")[0][1:] == (
        2,
        25,
        ("unicode",),
    )


def test_decodes_base64_in_url_paths_and_truncated_streams():
    url = f"https://example.org/a/{encode_base64(SECRET.encode())}"
    assert scan_text(url)[0].layers == ("base64",)
    truncated = gzip.compress(f"{SECRET} {generate_text(1, 2000)}".encode())[:-200]
    assert scan_text(encode_base64(truncated))[0].layers == ("base64", "gzip")


@pytest.mark.parametrize("encoding", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_decodes_compressed_streams_after_path_or_name_prefix(encoding):
    encoded = "".join(ENCODERS[encoding](f"{SECRET} {generate_text(1, 300)}").split())
    for prefix, offset, suffix in product(
        ["https://example.org/a/", "state_"], range(4), ["", "/view"]
    ):
        text = f"{prefix}{'v' * offset}{encoded.rstrip('=')}{suffix}"
        (secret,) = scan_text(text)
        assert secret.layers == ("base64", encoding)
        assert secret.start <= len(prefix) and secret.end == len(text)


def test_scans_every_stream_in_block_regardless_of_preceding_bytes():
    compressed = gzip.compress(f"{SECRET} {'and so on ' * 20}".encode())
    benign = gzip.compress(b"nothing to be seen " * 100)
    split_streams = gzip.compress(SECRET[:5].encode()) + gzip.compress(
        SECRET[5:].encode()
    )
    # These streams are deliberately corrupted for the test.
    corrupted = [benign[:-15] + compressed, b"name" + compressed[:-8] + bytes(8)]
    for data in [
        benign * 500 + b"gap" + compressed,
        b"name" + split_streams,
        *corrupted,
    ]:
        assert [secret.kind for secret in scan_text(encode_base64(data))] == ["assign"]
    escaped = quote(compressed)
    assert scan_text(f"é?q={escaped}&p=2") == [
        ("assign", 4, 4 + len(escaped), ("url", "gzip"))
    ]


def test_formula_resembling_zlib_header_is_not_flagged():
    assert scan_text("so x^z+bkj0( k9cxyb") == []


def test_prefixed_repeated_headers_and_decompression_bombs_are_reported_as_opaque():
    for data in (
        b"\x1f\x8b\x08\x08" * 50_000,
        zstandard.compress(b" " * 9_000_000) * 50,
    ):
        assert "opaque" in [
            secret.kind for secret in scan_text(f"state_{encode_base64(data)}")
        ]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_utf16_secrets_in_raw_text_and_base64(codec):
    encoded = encode_base64(SECRET.encode(codec))
    assert scan_text(f"run {encoded}") == [
        ("assign", 4, 4 + len(encoded), ("base64", "utf16"))
    ]
    raw_text = f"a {SECRET} b".encode(codec).decode("latin-1")
    ((_, start, end, _),) = scan_text(raw_text)
    assert raw_text[start:end:2] == SECRET


@pytest.mark.parametrize("depth", [0, 1, 2])
@pytest.mark.parametrize(
    ("label", "headers", "tail"),
    [
        ("PRIVATE KEY", "", ""),
        (
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED\r\nDEK-Info: MADE-UP,0000\r\n\r\n",
            "AA==\n",
        ),
        ("PGP PRIVATE KEY BLOCK", "Version: made up\n\n", "AA==\n=AAAA\n"),
    ],
)
def test_span_covers_entire_private_key_even_when_json_escaped(
    label, headers, tail, depth
):
    body = f"{'MadeUp00' * 8}\n" * 3
    key = f"-----BEGIN {label}-----\n{headers}{body}{tail}-----END {label}-----"
    for _ in range(depth):
        key = json.dumps(key)[1:-1]
    assert ("pem", 4, 4 + len(key)) in [
        secret[:3] for secret in scan_text(f"key {key} end")
    ]


def test_decompression_bomb_is_reported_as_opaque():
    bomb = encode_base64(zstandard.compress(b" " * 200_000_000))
    assert ("opaque", 0, len(bomb)) in [secret[:3] for secret in scan_text(bomb)]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text, _):
        return [DecodedLayer("mirror", text[::-1], lambda _: (0, len(text)))]

    monkeypatch.setattr(secret_scan, "inner_layers", decode_reversed)
    assert scan_text(SECRET[::-1]) == [("assign", 0, len(SECRET), ("mirror",))]


@given(
    st.lists(
        st.sampled_from(PIECES + "%FF %C3 \\ud800 &#xD800; x^ BZh H4sI eJ".split())
    )
)
@settings(deadline=None, database=None)
def test_spans_stay_in_bounds_for_malformed_encodings(pieces):
    text = "".join(pieces)
    assert all(
        0 <= secret.start < secret.end <= len(text) for secret in scan_text(text)
    )


def test_redacts_secrets_only_detectable_after_decoding(spark):
    texts = ["\0".join(SECRET), "\0".join("nothing to be seen"), r"C:\new\table"]
    redacted_df = redact_secrets(documents(spark, texts))
    assert [row.text for row in redacted_df.collect()] == ["[REDACTED]", *texts[1:]]


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, f"{long_text} {ENCODERS['gzip'](SECRET)} end"),
        (None, f"a token={'0f' * 20} b", None, None),
        (None, f"a token={'0f' * 20} b", None, None),
        (2, f"harmless {encode_base64(b'nothing to be seen here')} 100%25"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert [len(row.secrets) for row in find_secrets(docs).collect()] == [
        1,
        2,
        2,
        0,
        0,
        0,
    ]
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        f"{long_text} [REDACTED] end",
        "a [REDACTED] b",
        "a [REDACTED] b",
        rows[3][1],
        None,
        "",
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert find_secrets(documents(spark, [])).collect() == []
