"""Tests that word-table encoding and decoding match running the tokenizer on full texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from stayledger.llm import varint
from stayledger.llm.bpe import (
    decode_ids,
    encode_texts,
    load_tokenizer,
    build_word_table,
)
from stayledger.llm.frames import lengths_to_offsets
from stayledger.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan, rows

TEXT_FRAGMENTS = [
    *"the The it's I'LL 12 3.5 a.b ... , . ' 's é ΟΔΟΣ İ ß 日本 😀 </w> <| |>".split(),
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "\u0301",
        "J\u030c",
        "\u1100\u1161",
    ],
    *"     \n\n\t\r\x00\x0b\x1c\x85\u00a0\u180e\u2000\u200b\u2028\u3000\ufeff",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return load_tokenizer(get_tokenizer_path(request.param))


def expected_tokens(docs, tokenizer) -> list[tuple]:
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@given(st.lists(st.lists(st.integers(0, 2**31 - 1))))
def test_varint_round_trip(lists):
    values = np.array(sum(lists, []), np.int32)
    offsets = lengths_to_offsets(list(map(len, lists)))
    unpacked = varint.unpack(varint.pack(values, offsets))
    assert [array.tolist() for array in unpacked] == [values.tolist(), offsets.tolist()]


@pytest.mark.parametrize("max_common_words", [0, 200, 10**6])
def test_encoding_is_independent_of_common_word_limit(
    spark, tokenizer, max_common_words
):
    rng = random.Random(5)
    docs = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))))
        for doc_id in range(1500)
    ]
    docs.append((-1, "x" * 20_000))
    encoded_df = encode_texts(
        create_documents_df(spark, docs), tokenizer, max_common_words
    )
    assert_rows(decode_ids(encoded_df, tokenizer), expected_tokens(docs, tokenizer))


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = build_word_table(
        create_documents_df(spark, [(1, "so be it, be it"), (2, "so be")]), tokenizer
    )
    word_counts = sorted(
        (word.strip(), count) for word, count in rows(words_df, "word", "uses") if word
    )
    assert word_counts == [(",", 1), ("be", 3), ("it", 2), ("so", 2)]


def test_encoding_plan_reuses_exchange(spark, tokenizer):
    docs_df = spark.range(99).selectExpr(
        "nullif(id, -1) AS doc_id", "'common word ' || id AS text"
    )
    assert "ReusedExchange" in get_final_plan(
        encode_texts(docs_df, tokenizer, max_common_words=5)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer):
    encoded_df = encode_texts(odd_docs, tokenizer, max_common_words=50)
    assert_rows(
        decode_ids(encoded_df, tokenizer), expected_tokens(EDGE_CASE_ROWS, tokenizer)
    )
    assert records(decode_ids(encode_texts(no_docs, tokenizer), tokenizer)) == []


def test_decoding_skips_invalid_token_ids(spark, tokenizer):
    tokens_df = create_small_df(
        spark, zip([None, [], [64, None, 10**6, -1, 65]]), "tokens array<bigint>"
    )
    decoded_df = decode_ids(with_conflicting_columns(tokens_df), tokenizer, "tokens")
    assert rows(decoded_df, "decoded") == [("",), ("",), (tokenizer.decode([64, 65]),)]


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(str(tmp_path / "prefixing.json"))
