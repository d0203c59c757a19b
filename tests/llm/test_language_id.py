"""Test cross-parsing against brute force, and language identification on synthetic languages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayledger.llm.language_id import identify_language, train_language_profiles
from stayledger.llm.sampling import label_counts, sample_per_label
from stayledger.llm.suffix_automaton import BLOCK_BYTES, build_automaton, count_phrases
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import rows

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe zu an el",
    "bb": "sch ung ei ber ge ü ta keit an ne",
    "cc": "да не по ско ра ви ть ка",
}


def count_phrases_brute_force(reference: bytes, text: bytes) -> int:
    phrase_count = start = 0
    for end in range(len(text)):
        if end % BLOCK_BYTES == 0 or text[start : end + 1] not in reference:
            phrase_count, start = phrase_count + 1, end
    return phrase_count


def encoded_text_strategy(alphabet: str):
    return st.text(alphabet, max_size=60).map(str.encode)


@given(
    st.lists(encoded_text_strategy("abé"), min_size=1),
    st.lists(encoded_text_strategy("abéz"), min_size=1),
)
def test_phrase_counts_match_brute_force(references, texts):
    texts = [*texts, texts[0] * 40]
    phrase_counts = count_phrases(list(map(build_automaton, references)), texts)
    assert phrase_counts.tolist() == [
        [count_phrases_brute_force(reference, text) for reference in references]
        for text in texts
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"aa": 300, "bb": 20, "cc": 3}
    labels = [lang for lang, count in doc_counts.items() for _ in range(count)]
    valid_rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    edge_case_rows = [
        (-1, "q", "tiny"),
        (-2, None, "null"),
        (-3, "12", "digits"),
        (None, "text", None),
    ]
    return with_conflicting_columns(
        create_documents_df(spark, valid_rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return train_language_profiles(labelled)


def test_identifies_unseen_texts_regardless_of_training_size(spark, languages):
    assert [language.name for language in languages] == ["aa", "bb", "cc", "tiny"]
    labels = list(SYLLABLES) * 30
    unseen_docs = [
        (n, generate_text(-n - 1000, 12, SYLLABLES[lang]).upper())
        for n, lang in enumerate(labels)
    ]
    predictions_df = identify_language(
        create_documents_df(spark, unseen_docs), languages
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == dict(enumerate(labels))


def test_prediction_uses_full_text(spark, languages):
    text = f"{generate_text(1, 3000, SYLLABLES['bb'])} {generate_text(2, 20_000, SYLLABLES['aa'])}"
    predictions_df = identify_language(
        create_documents_df(spark, [(1, text)]), languages
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == {1: "aa"}


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    examples_df = labelled.select(col("doc_id").alias("id"), col("lang").alias("label"))
    counts = label_counts(examples_df)
    sample_df = sample_per_label(examples_df, counts, 10)
    assert label_counts(sample_df) == {
        label: min(count, 10) for label, count in counts.items()
    }
    assert rows(sample_df) == rows(
        sample_per_label(examples_df.repartition(7), counts, 10)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, languages):
    predictions = records(identify_language(odd_docs, languages))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= 1 and row["label"] == "label"
    assert records(identify_language(no_docs, languages)) == []
    untrained_predictions_df = identify_language(
        odd_docs, train_language_profiles(no_docs)
    )
    assert set(rows(untrained_predictions_df, "lang_pred", "score")) == {("und", 0.0)}
