"""Decode one layer of escaping, base64 or compression, mapping the result back to source offsets.

Decoded bytes are held as Latin-1 text, so the same patterns apply to every layer.
"""

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Escape format -> (pattern, function that decodes a match).
_ESCAPES = {
    "url": (re.compile(r"%([0-9A-Fa-f]{2})"), lambda match: chr(int(match[1], 16))),
    "unicode": (
        re.compile(r"\\(x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\\\"'/])"),
        lambda match: chr(int(match[1][1:], 16)) if len(match[1]) > 1 else match[1],
    ),
    "entity": (
        re.compile(r"&#(?:([0-9]{1,6})|[xX]([0-9A-Fa-f]{1,5}));"),
        lambda match: chr(int(match[1]) if match[1] else int(match[2], 16)),
    ),
    "wrapped": (re.compile(r"[\r\n](?<=[A-Za-z0-9+/]{60}[\r\n])\n?"), lambda match: ""),
}

# Compression format -> (magic bytes pattern, streaming decompressor factory).
_COMPRESSION_FORMATS = {
    "gzip": ("\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS + 16)),
    "zlib": ("\x78[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj()),
    "zstd": (r"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=128 << 20)),
}
_COMPRESSION_MAGIC_PATTERN = re.compile(
    "|".join(magic for magic, _ in _COMPRESSION_FORMATS.values())
)
_DECOMPRESSION_ERRORS = (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError)
_INPUT_CHUNK_BYTES = 64

_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_TEXT_OR_COMPRESSED_PATTERN = re.compile(
    rf"[\t\n\r\x20-\x7e]{{12}}|{_COMPRESSION_MAGIC_PATTERN.pattern}"
)


class DecodedText(NamedTuple):
    """`text` decoded from the encoding `wrapping`. `locate` maps its spans to source spans."""

    wrapping: str
    text: str
    locate: Callable[[int, int], Span]


def _unescape(
    text: str, encoding: str, pattern: re.Pattern, decode_match: Callable
) -> DecodedText:
    boundaries, shifts = [], [0]

    def replace(match: re.Match) -> str:
        replacement = decode_match(match)
        shifts.append(shifts[-1] + len(match[0]) - len(replacement))
        # A deleted match falls between two characters and is excluded from the span of each.
        boundaries.append(match.end() - shifts[-1] - len(replacement) / 2)
        return replacement

    def to_source_span(start: int, end: int) -> Span:
        return (
            start + shifts[bisect_right(boundaries, start)],
            end + shifts[bisect_left(boundaries, end)],
        )

    return DecodedText(encoding, pattern.sub(replace, text), to_source_span)


def _base64_span(origin: int, start: int, end: int) -> Span:
    return origin + start * 4 // 3, origin + (end * 4 + 2) // 3


def _decode_base64(text: str) -> Iterator[DecodedText]:
    """Decode each base64 match at all four alignments, as it may start with a path or word."""
    for match in _BASE64_PATTERN.finditer(text):
        for origin in range(match.start(), match.start() + 4):
            encoded = text[origin : match.end() - ((match.end() - origin) % 4 == 1)]
            decoded = base64.urlsafe_b64decode(encoded + "==").decode("latin-1")
            if _TEXT_OR_COMPRESSED_PATTERN.search(decoded):
                yield DecodedText("base64", decoded, partial(_base64_span, origin))


def _decompress(text: str, origin: int, codec: str, max_chars: int) -> DecodedText:
    """Decompress the stream at `origin` until it ends, fails or its output exceeds `max_chars`."""
    decompressor, output, end = _COMPRESSION_FORMATS[codec][1](), bytearray(), origin
    # zstandard has no output limit argument, but one small chunk expands to a few megabytes at most.
    limit_args = () if codec == "zstd" else (max_chars + 1,)
    while end < len(text) and len(output) <= max_chars and not decompressor.eof:
        chunk = text[end : end + _INPUT_CHUNK_BYTES].encode("latin-1", "replace")
        try:
            output += decompressor.decompress(chunk, *limit_args)
        except _DECOMPRESSION_ERRORS:
            break
        end += len(chunk) - len(decompressor.unused_data)
    return DecodedText(codec, output.decode("latin-1"), lambda *_: (origin, end))


def unwrap(text: str, max_chars: int) -> Iterator[DecodedText]:
    """Yield every single-layer decoding of `text`. Results over `max_chars` may be truncated."""
    for encoding, (pattern, decode_match) in _ESCAPES.items():
        if pattern.search(text):
            yield _unescape(text, encoding, pattern, decode_match)
    yield from _decode_base64(text)
    for encoding, (magic, _) in _COMPRESSION_FORMATS.items():
        for match in re.finditer(magic, text):
            yield _decompress(text, match.start(), encoding, max_chars)
