"""Render conversations as training text with a loss mask.

Spark escapes, sorts and groups the turns. The output is then assembled column by column: offsets
are computed from the segment lengths, and markers, roles and contents are scattered into one
preallocated Arrow buffer.
"""

import re
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
)

from stayledger.llm.frames import lengths_to_offsets, sliced_udf, with_struct_fields
from stayledger.llm.texts import null_to_empty
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

_RENDERED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)

# Indices into a turn's segments: opening, role, separator, content, closing.
_CONTENT, _CLOSING = 3, 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, content and `closing`.

    Roles and contents are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker, so every marker in the output is a real delimiter.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>\n"

    def __post_init__(self):
        markers = self._markers()
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in product(markers, repeat=2)
            for size in range(1, len(right))
        )
        has_nested = any(left in right for left, right in permutations(markers, 2))
        if (
            has_overlap
            or has_nested
            or any(len(marker) < 2 or "\\" in marker for marker in markers)
        ):
            raise ValueError(
                "Markers need two characters, no backslash, and must not overlap"
            )

    def _markers(self) -> list[str]:
        return [marker.strip() for marker in astuple(self)]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in `text`."""
        marker_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self._markers()
        ]
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse `rendered` text into one (role, content) pair per turn."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, astuple(self))), rendered, re.DOTALL
        )
        return [
            (self.unescape(role), self.unescape(content)) for role, content in turns
        ]


def _compute_turn_offsets(
    segments: list[pa.Array | pa.Scalar], length_fn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the turn offsets, including the final end offset, and each turn's segment offsets."""
    sizes = map(length_fn, segments)
    columns = [
        size.as_py() if isinstance(size, pa.Scalar) else size.to_numpy()
        for size in sizes
    ]
    offsets = lengths_to_offsets(np.column_stack(np.broadcast_arrays(*columns)))
    return offsets[:: len(segments)], offsets[:-1].reshape(-1, len(segments))


def _scatter(
    output: np.ndarray, starts: np.ndarray, segment: pa.Array | pa.Scalar
) -> None:
    if isinstance(segment, pa.Scalar):
        marker = np.frombuffer(segment.as_buffer(), np.uint8)
        output[starts[:, None] + np.arange(len(marker))] = marker
        return
    strings = segment.cast(pa.string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    source_indices = np.arange(offsets[0], offsets[-1])
    target_indices = source_indices + np.repeat(starts - offsets[:-1], np.diff(offsets))
    output[target_indices] = np.frombuffer(data_buffer, np.uint8)[
        offsets[0] : offsets[-1]
    ]


def assemble(template: ChatTemplate, conversations: pa.ListArray) -> pa.StructArray:
    """Render lists of turns, each with an escaped `role` and `content` and a `trained` flag."""
    turns = conversations.flatten()
    conv_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    opening, separator, closing = map(pa.scalar, astuple(template))
    segments = [
        opening,
        turns.field("role"),
        separator,
        turns.field("content"),
        closing,
    ]

    turn_byte_offsets, segment_byte_offsets = _compute_turn_offsets(
        segments, pc.binary_length
    )
    buffer = pa.allocate_buffer(turn_byte_offsets[-1])
    for segment, starts in zip(segments, segment_byte_offsets.T):
        _scatter(np.frombuffer(buffer, np.uint8), starts, segment)
    offsets_buffer = pa.py_buffer(turn_byte_offsets[conv_offsets].astype(np.int32))
    text = pa.StringArray.from_buffers(len(conversations), offsets_buffer, buffer)

    turn_char_offsets, segment_char_offsets = _compute_turn_offsets(
        segments, pc.utf8_length
    )
    base_offsets = np.repeat(
        turn_char_offsets[conv_offsets[:-1]], np.diff(conv_offsets)
    )
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    span_bounds = [
        (segment_char_offsets[:, index] - base_offsets)[is_trained]
        for index in (_CONTENT, _CLOSING)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[conv_offsets], spans
    )
    return pa.StructArray.from_arrays([text, loss_spans], ["text", "loss_spans"])


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    section_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one row per conversation.

    The result has `conv_id`, `section`, `part`, `whole`, `text` and `loss_spans`. The spans cover
    the content of `trained_role` turns, as end-exclusive code point offsets into `text`.

    Oversized conversations are split rather than truncated or collected in one task. Every
    `section_turns` turn numbers form a section, which starts a new part every `part_bytes`. These
    rows have `whole` set to false; concatenating them by section and part gives the full text.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows become repeated turns. Null ids are grouped as one conversation. Other
    columns are ignored.
    """
    role, content = (make_valid_utf8(null_to_empty(name)) for name in ("role", "text"))
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        coalesce(floor(col("turn") / section_turns), lit(2**63 - 1)).alias("section"),
        "turn",
        role.alias("role"),
        content.alias("content"),
        (octet_length(concat(role, content)) + len("".join(astuple(template)))).alias(
            "size"
        ),
    )
    fits_one_part = (F.min("section") == F.max("section")) & (
        F.sum("size") <= part_bytes
    )
    oversized = materialize(
        turns.groupBy("conversation")
        .agg(fits_one_part.alias("whole"))
        .filter("NOT whole")
    )

    turn_window = Window.partitionBy("conversation", "section").orderBy(
        asc_nulls_last("turn"), "role", "content"
    )
    cumulative_size = F.sum("size").over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = struct(
        "offset",
        template.escape(col("role")).alias("role"),
        template.escape(col("content")).alias("content"),
        (col("role") == trained_role).alias("trained"),
    )
    parts = (
        turns.withColumn("offset", cumulative_size - col("size"))
        .groupBy(
            "conversation", "section", floor(col("offset") / part_bytes).alias("part")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    rendered = sliced_udf(_RENDERED_SCHEMA, lambda: partial(assemble, template))(
        "turns"
    )
    return with_struct_fields(
        skew_join(parts, oversized, ["conversation"], "left"), rendered
    ).select(
        "conversation.conv_id",
        "section",
        "part",
        isnull("whole").alias("whole"),
        "text",
        "loss_spans",
    )
