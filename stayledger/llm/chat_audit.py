"""Parse formatted conversations into digests for validation against the source data."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.llm.chat import ChatTemplate

_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_BATCH_ROWS = 4096


def _digest_conversation(template: ChatTemplate, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            content = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(content)
            loss_hash.update(content.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_sorted_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": conv_id} | _digest_conversation(template, conversation)
        for conv_id, conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of the text and loss mask of each `format_chats` conversation.

    `turns_sha256` covers each turn's role and content, each followed by a line feed. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. Whole conversations need no
    shuffle. Split conversations are hashed incrementally, so they are never fully held in memory.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    digest_batches = partial(_digest_sorted_batches, template, to_arrow_schema(schema))
    split_parts = formatted.where("NOT whole").repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "section", "part")
    return (
        formatted.where("whole").union(sorted_parts).mapInArrow(digest_batches, schema)
    )
