"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Spark splits the texts into words, and the tokenizer encodes each distinct word once. The token ids
are joined back in two steps. The most frequent words, including every hot key, are broadcast and
used to convert each text to an outline: packed word indices, with a placeholder (gap) for each rare
word. Only the rare words need a shuffle join, after which their ids fill the gaps by position.

Both broadcast joins (words to indices and ids to pieces) run on Arrow lists, because exploding to
one row per token would cost over ten times as much as the join itself.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
)
from tokenizers import Tokenizer, decoders

from stayledger.llm import varint
from stayledger.llm.frames import lengths_to_offsets, sliced_udf, with_struct_fields
from stayledger.llm.texts import null_to_empty, row_key
from stayledger.sources.scratch import materialize_with_shuffle_cleanup

MAX_COMMON_WORDS = 1_000_000

# A word includes its leading whitespace and ends at the next whitespace, or between a-z and a
# period or comma. No normalizer, special token or merge crosses such a boundary.
_WORD_PATTERN = r"\s*+(?:[^\s.,]++(?<=[a-z])|\S*+)"
_PROBE_TEXT = "It's a probe,  with\nbreaks. "
_MAX_COMMON_WORD_BYTES = 32
_TIERS_PER_DOUBLING = 16
# Use large slices because the common-word hash table is rebuilt for each one.
_WORD_SLICE_BYTES = 8 << 20
_PACK_SLICE_BYTES = 256 << 10
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file on the driver, with truncation and padding disabled.

    Raises ValueError if words encode differently in isolation, which rules out a word lookup table.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids = [
        token_id
        for word in regex.findall(_WORD_PATTERN, _PROBE_TEXT)
        for token_id in _encode_text(tokenizer, word)
    ]
    if per_word_ids != _encode_text(tokenizer, _PROBE_TEXT):
        raise ValueError(f"The tokenizer in {path} does not encode words independently")
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pre_tokenize(text_column: str, tokenizer: Tokenizer) -> Column:
    """Split each text into one or more words, with a fast path if the tokenizer drops whitespace."""
    text = null_to_empty(text_column)
    if _encode_text(tokenizer, "a \n b") != _encode_text(tokenizer, "a") + _encode_text(
        tokenizer, "b"
    ):
        return regexp_extract_all(text, lit(f"(?U){_WORD_PATTERN}"), 0)
    space_delimited = regexp_replace(
        replace(text, lit("\n"), lit(" ")), "[.,](?<=[a-z].)", " $0"
    )
    return split(space_delimited, " ")


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(max(tokenizer.get_vocab().values()))


def _encode_words(
    tokenizer: Tokenizer, id_type: np.dtype, words: pa.Array
) -> list[bytes]:
    return [
        array(id_type.char, _encode_text(tokenizer, word)).tobytes()
        for word in words.to_pylist()
    ]


def build_word_table(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Return each distinct `word` with its frequency (`uses`) and token `ids` packed as bytes."""
    id_type = _token_id_dtype(tokenizer)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    encode_udf = sliced_udf(
        "binary",
        lambda: partial(
            _encode_words, Tokenizer.from_str(tokenizer_broadcast.value), id_type
        ),
    )
    words = docs.select(
        explode_outer(_pre_tokenize(text_column, tokenizer)).alias("word")
    )
    return (
        words.groupBy("word")
        .agg(count("*").alias("uses"))
        .withColumn("ids", encode_udf("word"))
    )


def _is_common(table: DataFrame, max_words: int) -> Column:
    """Build a predicate matching at most `max_words` of the most frequent short words in `table`."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    frequency_tier = floor(log2("uses") * _TIERS_PER_DOUBLING)
    remaining = max_words
    for tier, word_count in sorted(
        table.filter(is_short).groupBy(frequency_tier).count().collect(), reverse=True
    ):
        remaining -= word_count
        if remaining < 0:
            return is_short & (frequency_tier > tier)
    return is_short


def _broadcast_common(common: DataFrame) -> Broadcast:
    """Broadcast the common words as Parquet bytes, most frequent first to get the shortest varints."""
    words = common.toArrow().sort_by([("uses", "descending")])
    sink = pa.BufferOutputStream()
    encoding_options = {
        "use_dictionary": False,
        "column_encoding": "DELTA_LENGTH_BYTE_ARRAY",
    }
    pq.write_table(
        words.select(["word", "ids"]), sink, compression="zstd", **encoding_options
    )
    return common.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _read_common_column(common: Broadcast, column: str) -> pa.Array:
    parquet_file = pq.ParquetFile(pa.BufferReader(common.value))
    return parquet_file.read([column], use_threads=False)[column].combine_chunks()


def _pack_word_indices(common: pa.Array, texts: pa.ListArray) -> pa.ListArray:
    """Return each text's packed 1-based indices into `common` (0 if rare), then its rare words."""
    words = texts.flatten()
    offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    word_indices = pc.index_in(words, common).fill_null(-1).to_numpy() + 1
    rare_positions = np.flatnonzero(word_indices == 0)
    parts = pa.concat_arrays(
        [
            words.take(rare_positions).cast(pa.binary()),
            varint.pack(word_indices, offsets),
        ]
    )
    rare_offsets = np.searchsorted(rare_positions, offsets)
    order = np.insert(
        np.arange(len(rare_positions)),
        rare_offsets[:-1],
        np.arange(len(rare_positions), len(parts)),
    )
    return pa.ListArray.from_arrays(
        rare_offsets + np.arange(len(offsets)), parts.take(order)
    )


def _assemble_token_ids(
    common: pa.Array, id_type: np.dtype, outlines: pa.Array, gaps: pa.Array
) -> pa.Array:
    """Expand packed word indices into token ids from `common`, or from `gaps` for rare words."""
    word_indices, offsets = varint.unpack(outlines)
    is_rare = word_indices == 0
    common_ids = common.take(pa.array(word_indices - 1, mask=is_rare))
    ids_per_word = pc.replace_with_mask(common_ids, is_rare, gaps.flatten())
    ids_per_text = pc.binary_join(
        pa.ListArray.from_arrays(offsets, ids_per_word), b""
    ).to_pylist()
    ids = np.frombuffer(b"".join(ids_per_text), id_type).astype(np.int32)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, ids_per_text))) // id_type.itemsize, ids
    )


def _has_unique_ids(docs: DataFrame, id_column: str) -> bool:
    return docs.agg(count("*") == count_distinct(id_column)).first()[0]


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_common_words: int = MAX_COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the token `ids` of its text, without adding special tokens.

    Null text gives no tokens. Rows that share an id keep their own results. No other columns are
    returned. `max_common_words` limits the broadcast size and does not affect the result.
    """
    word_table = materialize_with_shuffle_cleanup(
        build_word_table(docs, tokenizer, text_column)
    )
    is_common = _is_common(word_table, max_common_words)
    common_broadcast = _broadcast_common(word_table.filter(is_common))

    # The row key is shuffled twice per rare word, so reduce it to the id when ids are unique.
    key = row_key(id_column, text_column)
    if _has_unique_ids(docs, id_column):
        key = key.dropFields("content")

    # Keep the packed indices and rare words in one column, so both branches reuse one shuffle.
    pack_udf = sliced_udf(
        "array<binary>",
        lambda: partial(
            _pack_word_indices, _read_common_column(common_broadcast, "word")
        ),
        _WORD_SLICE_BYTES,
    )
    keyed_docs = docs.select(key, pack_udf(_pre_tokenize(text_column, tokenizer)))
    packed_docs = keyed_docs.toDF("key", "parts").repartition("key")

    rare_words = packed_docs.selectExpr(
        "key", "posexplode(slice(parts, 2, size(parts))) (position, word)"
    )
    encoded_words = rare_words.join(
        word_table.filter(~is_common).selectExpr("binary(word) AS word", "ids"), "word"
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids = (
        encoded_words.repartition("key").groupBy("key").agg(ordered_ids.alias("gaps"))
    )

    id_type = _token_id_dtype(tokenizer)
    assemble_udf = sliced_udf(
        "array<int>",
        lambda: partial(
            _assemble_token_ids, _read_common_column(common_broadcast, "ids"), id_type
        ),
        _PACK_SLICE_BYTES,
    )
    ids = assemble_udf(col("parts")[0], "gaps").alias("ids")
    return packed_docs.join(rare_ids, "key", "left").select(
        col("key.id").alias(id_column), ids
    )


def _decode_byte_level_token(piece: str) -> bytes:
    """Map visible Latin-1 characters to their bytes, and code points from 256 to the other bytes."""
    return bytes(
        _NON_PRINTABLE_BYTES[code - 256] if code > 255 else code
        for code in map(ord, piece)
    )


def _decode(
    table: pa.RecordBatch, separator: bytes, ids: pa.ListArray
) -> pa.BinaryArray:
    pieces = table["piece"].take(pc.index_in(ids.flatten(), table["id"]))
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    unknown_positions = pc.indices_nonzero(pieces.is_null()).to_numpy()
    piece_lists = pa.ListArray.from_arrays(
        offsets - np.searchsorted(unknown_positions, offsets), pieces.drop_null()
    )
    return pc.binary_join(piece_lists, separator)


def decode_ids(
    encoded: DataFrame, tokenizer: Tokenizer, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, including special tokens.

    Byte-level tokenizers restore the original bytes. Without a decoder, pieces are joined with
    spaces. Unknown and null ids are skipped, and a null list decodes to an empty string.
    """
    if tokenizer.decoder is None:
        separator, piece_to_bytes = b" ", str.encode
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        separator, piece_to_bytes = b"", _decode_byte_level_token
    else:
        raise ValueError(
            f"Pieces cannot be decoded one by one with {tokenizer.decoder}"
        )
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    vocabulary = tokenizer.get_vocab()
    piece_bytes = [
        piece.encode() if piece in added_tokens else piece_to_bytes(piece)
        for piece in vocabulary
    ]
    pieces = pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": piece_bytes}
    )
    pieces_broadcast = encoded.sparkSession.sparkContext.broadcast(pieces)

    decode_udf = sliced_udf(
        "binary", lambda: partial(_decode, pieces_broadcast.value, separator)
    )
    decoded = make_valid_utf8(decode_udf(ids_column).cast("string"))
    return with_struct_fields(encoded, struct(decoded.alias("decoded")))
