"""Test secret detection through nested encoding and compression. All credentials are fake."""

import base64
import bz2
import gzip
import json
import lzma
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from stayledger.llm import secret_scan
from stayledger.llm.secret_scan import find_secrets, scan_secrets
from stayledger.llm.wrappings import DecodedText
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    records,
)
from tests.support import assert_rows

SECRET = b"password=Made-Up-Value"


def packed(compress):
    return lambda data: base64.b64encode(compress(data))


ENCODERS = [
    base64.b64encode,
    lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    lambda data: b"".join(b"%%%02X" % byte for byte in data),
    lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    lambda data: b"".join(b"&#%d;" % byte for byte in data),
    lambda data: quote(gzip.compress(data + b" " * 99)).encode(),
    *map(
        packed,
        [gzip.compress, zlib.compress, zstandard.compress, bz2.compress, lzma.compress],
    ),
]


def extract_secret_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in find_secrets(text)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 API_KEY' : 'abc.def-1' token=short", [("assign", "abc.def-1")]),
        ("token=token: abcdefgh", []),
        ("to\u212aen=abcdefgh", []),
        ("AKIAMADEUP00000 AKIAMADEUP000000", [("access", "AKIAMADEUP000000")]),
        (f"{'a' * 31} x{'0f' * 16}x", [("hex", "0f" * 16)]),
        (f"secret={'1' * 32}", [("assign", "1" * 32), ("hex", "1" * 32)]),
        ("é?password%3Dmade%2Bup%2B1&next", [("assign", "made%2Bup%2B1")]),
        ("see \\u0041KIAMADEUP000000 here", [("access", "\\u0041KIAMADEUP000000")]),
        (json.dumps(json.dumps({"token": "made-up-1"})), [("assign", "made-up-1")]),
    ],
)
def test_secret_offsets_refer_to_original_text(text, expected):
    assert extract_secret_matches(text) == expected


@given(st.lists(st.sampled_from(ENCODERS), min_size=1, max_size=4))
def test_decodes_nested_encodings(encoders):
    data = SECRET
    for encode in encoders:
        data = encode(data)
    findings = find_secrets(f"héllo {data.decode()} world")
    assert any(kind == "assign" and encodings for kind, _, _, encodings in findings)
    assert all(6 <= start < end <= 6 + len(data) for _, start, end, _ in findings)


def test_detects_base64_in_paths_and_across_lines():
    encoded = base64.b64encode(b"x " * 30 + SECRET + b" y" * 30).decode()
    ((_, matched_text),) = extract_secret_matches(f"files/{encoded}")
    assert (
        base64.b64decode(matched_text + "==").startswith(b"Made-Up-Value")
        and len(matched_text) == 18
    )
    ((_, matched_text),) = extract_secret_matches(
        base64.encodebytes(b"x " * 22 + SECRET + b" y" * 30).decode()
    )
    assert "\n" in matched_text and len(matched_text) < 22


def test_decoding_depth_is_unlimited():
    findings = find_secrets(f"token%{'25' * 1200}3Dmade-up-1")
    assert findings[-1] == ("assign", 2408, 2417, ["url"] * 1201)


def test_recursive_archive_is_decoded_once(monkeypatch):
    recursive_archive = DecodedText("gzip", SECRET.decode(), lambda *_: (0, 4))
    monkeypatch.setattr(secret_scan, "unwrap", lambda *_: [recursive_archive])
    assert find_secrets("blob") == [("assign", 0, 4, ["gzip"])]


def test_reports_decompression_bomb_and_still_finds_other_secrets():
    bomb = packed(gzip.compress)(bytes(40 << 20)).decode()
    encoded_secret = base64.b64encode(SECRET).decode()
    matches = extract_secret_matches(f"{bomb} {encoded_secret} token=made-up-1")
    assert [kind for kind, _ in matches] == ["opaque", "assign", "assign"]


@given(
    st.binary(),
    st.sampled_from([b"\x1f\x8b\x08", b"x\x9c", b"(\xb5/\xfd", b"BZh91AY&SY"]),
)
def test_handles_corrupt_compressed_streams(payload, magic_bytes):
    text = base64.b64encode(magic_bytes + payload).decode() + (
        magic_bytes + payload
    ).decode("latin-1")
    assert all(0 <= start < end <= len(text) for _, start, end, _ in find_secrets(text))


def test_detects_secret_at_end_of_long_document(spark):
    prefix = f"{generate_text(1, 200_000)} 😀 "
    text = prefix + packed(zlib.compress)(SECRET).decode().rstrip("=")
    (finding,) = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, [(1, text)])), "secrets"
    )[1]
    assert tuple(finding.values()) == (
        "assign",
        len(prefix),
        len(text),
        ["base64", "zlib"],
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [(doc_id, [], "result") for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows(scan_secrets(odd_docs).select("doc_id", "secrets", "result"), expected)
    assert records(scan_secrets(no_docs)) == []
