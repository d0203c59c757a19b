"""Detect credentials in text, including those nested in multiple layers of encoding."""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct

from stayledger.llm.frames import map_values, with_struct_fields
from stayledger.llm.texts import null_to_empty
from stayledger.llm.wrappings import Span, DecodedText, unwrap

OPAQUE = "opaque"
EXTRA_DECODE_CHARS = 16 << 20

_MAX_EXPANSION_RATIO = 32
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, wrappings: array<string>>>"
)


class SecretRule(NamedTuple):
    """A rule that flags leftmost matches of `pattern` whose `group` has at least `min_chars`.

    The finding spans that capture group, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    whole_match: bool = False


# Credential assignments, cloud access key ids, and long hexadecimal tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)


class _Layer(NamedTuple):
    content: DecodedText
    parent: "_Layer | None" = None

    def outwards(self) -> Iterator[DecodedText]:
        layer = self
        while layer.parent:
            yield layer.content
            layer = layer.parent

    def in_document(self, span: Span) -> Span:
        for decoded in self.outwards():
            span = decoded.locate(*span)
        return span

    def origin(self) -> Span:
        return self.in_document((0, len(self.content.text)))

    def wrappings(self) -> list[str]:
        return [decoded.wrapping for decoded in self.outwards()][::-1]


def _iter_rule_matches(
    text: str, rules: Sequence[SecretRule]
) -> Iterator[tuple[int, Span]]:
    for rule_idx, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.min_chars:
                yield rule_idx, match.span(0 if rule.whole_match else rule.group)


def find_secrets(
    text: str,
    rules: Sequence[SecretRule] = RULES,
    spare_chars: int = EXTRA_DECODE_CHARS,
) -> list[tuple[str, int, int, list[str]]]:
    """Scan a single text and return its findings, as described in `scan_secrets`."""
    kinds = [rule.kind for rule in rules] + [OPAQUE]
    char_budget = spare_chars + _MAX_EXPANSION_RATIO * len(text)
    queue = deque([_Layer(DecodedText("", text, None))])
    seen = set()
    findings = {}
    while queue:
        layer = queue.popleft()
        for rule_idx, span in _iter_rule_matches(layer.content.text, rules):
            findings.setdefault((rule_idx, layer.in_document(span)), layer)
        for decoded in unwrap(layer.content.text, char_budget):
            child = _Layer(decoded, layer)
            source_span = child.origin()
            # Repeated content from the same span means a cycle, or the same decodings reordered.
            if not decoded.text or (source_span, decoded.text) in seen:
                continue
            if len(decoded.text) > char_budget:
                findings.setdefault(
                    (len(rules), source_span), _Layer(decoded._replace(text=""), layer)
                )
                char_budget //= 2
                continue
            char_budget -= len(decoded.text)
            seen.add((source_span, decoded.text))
            queue.append(child)
    sorted_keys = sorted(findings, key=lambda finding: (finding[1][0], finding))
    return [
        (kinds[idx], *span, findings[idx, span].wrappings())
        for idx, span in sorted_keys
    ]


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    spare_chars: int = EXTRA_DECODE_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` array of findings: `kind`, `start`, `end` and `wrappings` (outermost first).

    URL and Unicode escapes, base64 and compressed streams are decoded recursively, and every layer
    is scanned. Spans are end-exclusive code point offsets into the original text. Findings are
    sorted by start, then by position in `rules`. A finding in compressed data spans all that data.

    The total decoded size is limited to 32 times the text length plus `spare_chars`. A layer that
    exceeds this budget, such as a decompression bomb, is reported as `opaque` rather than treated
    as clean. Null or empty text has no findings.
    """
    scan_fn = partial(find_secrets, rules=rules, spare_chars=spare_chars)
    findings = map_values(
        _FINDINGS_SCHEMA, scan_fn, make_valid_utf8(null_to_empty(text_column))
    )
    return with_struct_fields(docs, struct(findings.alias("secrets")))
