"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases found in a language's exemplar text. Each phrase
costs roughly the bits needed for a pointer into that exemplar, which makes exemplars of different
sizes comparable. The predicted language is the one with the lowest cost per byte.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from stayledger.llm.frames import map_values, sliced_udf, with_struct_fields
from stayledger.llm.sampling import label_counts, sample_per_label
from stayledger.llm.suffix_automaton import build_automaton, count_phrases
from stayledger.llm.texts import to_utf8_bytes

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PASSAGE_PATTERN = r"(?s).{1,160}\p{L}{0,40}"
_PHRASE_LENGTH_BITS = 8
_SLICE_BYTES = 8 << 20


class LanguageProfile(NamedTuple):
    """The suffix automaton of a language's exemplar text, and its cost per phrase in bits."""

    name: str
    phrase_bits: float
    automaton: np.ndarray


def letters_of(text: bytes) -> bytes:
    """Lowercase `text` and collapse ASCII non-letters to single spaces; empty if it has no letters."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return b""
    return b" ".join(
        [b"", *decoded.lower().encode().translate(_LETTER_BYTES).split(), b""]
    )


def _index_exemplar(exemplar: bytes) -> tuple[float, bytes]:
    normalised = letters_of(exemplar)
    return (
        np.log2(len(normalised) + 1) + _PHRASE_LENGTH_BITS,
        build_automaton(normalised).tobytes(),
    )


def train_language_profiles(
    docs: DataFrame,
    rows_per_language: int = 1000,
    exemplar_bytes: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> list[LanguageProfile]:
    """Build one automaton per language from a sample of `rows_per_language` labelled documents.

    Each exemplar holds up to `exemplar_bytes` of distinct passages drawn from across the sample, so
    long or heavily duplicated documents do not dominate it. An automaton uses at most 36 bytes per
    exemplar byte. Rows with no label or no letters are ignored.
    """
    labelled_df = docs.filter(col(text_column).rlike(r"\p{L}")).select(
        col(id_column).alias("id"),
        col(label_column).alias("label"),
        col(text_column).alias("text"),
    )
    sample_df = sample_per_label(
        labelled_df, label_counts(labelled_df), rows_per_language
    )
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages_df = (
        sample_df.select("label", passage)
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )

    hash_order_window = Window.partitionBy("label").orderBy(
        xxhash64("passage"), "passage"
    )
    cumulative_df = passages_df.withColumn(
        "end", F.sum(octet_length("passage") + 1).over(hash_order_window)
    )
    exemplar = array_join(sort_array(collect_list("passage")), " ").alias("exemplar")
    exemplars_df = (
        cumulative_df.filter(col("end") <= exemplar_bytes)
        .groupBy("label")
        .agg(exemplar)
    )
    index = map_values(
        "struct<bits: double, edges: binary>",
        _index_exemplar,
        to_utf8_bytes("exemplar"),
    )
    return [
        LanguageProfile(name, bits, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, (bits, edges) in sorted(exemplars_df.select("label", index).collect())
    ]


def _predict(languages: list[tuple], texts: pa.Array) -> list[tuple]:
    undetermined = (UNDETERMINED, 0.0, None)
    if not languages:
        return [undetermined] * len(texts)
    names, phrase_bits, automata = zip(*languages)
    normalised = list(map(letters_of, texts.to_pylist()))
    costs = count_phrases(automata, normalised) * np.array(phrase_bits)
    best_costs, second_costs = np.sort(
        np.pad(costs, [(0, 0), (0, 1)], constant_values=np.inf)
    )[:, :2].T
    return [
        (
            (names[best_index], 1 - best_cost / second_cost, best_cost / len(text))
            if text
            else undetermined
        )
        for text, best_index, best_cost, second_cost in zip(
            normalised, costs.argmin(axis=1), best_costs, second_costs
        )
    ]


def identify_language(
    docs: DataFrame, languages: list[LanguageProfile], text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `bits_per_byte`, and `score`, its relative margin over the second best.

    Ties are broken by the order of `languages`. Texts that are null or have no letters get `und`
    with score 0, as do all texts if `languages` is empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        list(map(tuple, languages))
    )
    predict_udf = sliced_udf(
        _PREDICTION_SCHEMA,
        lambda: partial(_predict, broadcast_profiles.value),
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, predict_udf(to_utf8_bytes(text_column)))
