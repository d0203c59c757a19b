"""Test the compression-based toxicity classifier on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pytest

from stayledger.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from stayledger.llm.word_compression import (
    make_compressed_length_fn,
    windows,
    word_codes,
)
from stayledger.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import rows

INSULTS = ["grob", "Blagh!", "fnordish", "wxyzzle"]


def text(seed: int, is_toxic: bool, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randrange(10, 300)).split()
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def create_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    docs = [(n, text(n, n % 5 == 0)) for n in range(600)]
    near_duplicates = [
        (-n, f"{text(5, True)} an innocent bystander word in copy {n}")
        for n in range(1, 80)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (2, 0), (9999, 1), (7000, 0)]
    return (
        with_conflicting_columns(
            create_documents_df(
                spark, [*docs, *near_duplicates, (7000, None), (None, "grob")]
            )
        ),
        with_conflicting_columns(create_labels_df(spark, labels + edge_case_labels)),
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_codes_in_both_dictionaries_give_no_compression_gain():
    shared_codes = np.unique(word_codes(generate_text(0, 99).encode())).tobytes()
    toxic_codes = word_codes(b"grob")
    non_toxic_length_fn = make_compressed_length_fn(shared_codes)
    toxic_length_fn = make_compressed_length_fn(toxic_codes.tobytes() + shared_codes)
    text_windows = windows(f"{generate_text(1, 16_000)} grob".encode(), 16)
    *other_gains, last_gain = non_toxic_length_fn(text_windows) - toxic_length_fn(
        text_windows
    )
    assert not any(other_gains) and last_gain > 10


def test_classifies_holdout_texts(spark, model):
    docs_df = create_documents_df(
        spark, [(n, text(n, n % 2)) for n in range(1000, 1400)]
    )
    assert collect_by_doc_id(score_toxicity(docs_df, model), "predicted") == {
        n: n % 2 for n in range(1000, 1400)
    }
    assert set(collect_by_doc_id(drop_toxic(docs_df, model), "text")) == set(
        range(1000, 1400, 2)
    )


def test_windows_flag_insults_and_variants_but_not_benign_words_from_duplicates(
    spark, model
):
    texts = [
        f"{generate_text(1, 160_000)} grob",
        "fnordisher",
        "an innocent bystander word",
    ]
    toxic_windows = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "toxic_windows",
    )
    assert toxic_windows == {0: [10_000], 1: [0], 2: []}


def test_training_does_not_depend_on_partitioning(training, model):
    retrained_model = train_toxicity_model(*(df.repartition(5) for df in training))
    assert (
        retrained_model[:2] == model[:2]
        and retrained_model.weights.tolist() == model.weights.tolist()
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, model):
    scored_rows = records(score_toxicity(odd_docs, model))
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] < 0.5 for row in scored_rows
    )
    assert {row["score"] for row in scored_rows if not row["text"]} == {0}
    assert_columns_preserved(drop_toxic(odd_docs, model), odd_docs)
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    assert records(score_toxicity(no_docs, model)) == []


@pytest.mark.parametrize("labels", [[], [(6, 1), (7, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, odd_docs, labels):
    untrained_model = train_toxicity_model(odd_docs, create_labels_df(spark, labels))
    assert set(
        rows(score_toxicity(odd_docs, untrained_model), "score", "predicted")
    ) == {(0.0, 0)}
