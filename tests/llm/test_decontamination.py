"""Test automaton-based decontamination against brute-force n-gram matching on synthetic data."""

import random

import pytest

from stayledger.llm.decontamination import (
    extract_benchmark_items,
    drop_contaminated,
    find_contamination,
)
from stayledger.session import create_small_df
from stayledger.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, get_final_plan, rows


def create_items_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def expected_overlap(docs, items, ngram_size: int) -> list[tuple]:
    ngrams = [
        (item_id, words[start : start + ngram_size])
        for item_id, words in ((item_id, words_of(text)) for item_id, text in items)
        for start in range(max(len(words) - ngram_size + 1, 1))
        if words
    ]
    expected = []
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = words_of(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return expected


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_overlap_matches_brute_force_with_one_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(4)

    def random_text(num_words: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "ab", "b", "é", "É", "1", "-", "b_a"], k=num_words)
        )

    items = [(n % 20, random_text(rng.randrange(2, 9))) for n in range(25)]
    docs = [(n, random_text(rng.randrange(80))) for n in range(150)]
    overlap_df = find_contamination(
        create_documents_df(spark, docs),
        create_items_df(spark, items),
        4,
        automaton_bytes,
    )
    expected = expected_overlap(docs, items, 4)
    assert_rows(overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)


def test_multiple_automata_avoid_materializing_clean_texts(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("stayledger.llm.decontamination.materialize", materialize_spy)
    items = [(n, f"riddle number {n}") for n in range(12)]
    docs_df = create_documents_df(
        spark, [*items, *((n, generate_text(n, 30)) for n in range(12, 500))]
    )
    clean_df = drop_contaminated(
        docs_df, create_items_df(spark, items), automaton_bytes=100
    )
    assert sorted(rows(clean_df, "doc_id")) == list(zip(range(12, 500)))
    assert 0 < sum(df.count() for df in materialized_dfs if "text" in df.columns) < 25


def test_question_and_answer_passage_offsets_refer_to_original_text(spark):
    schema = "name string, question string, answer string"
    benchmark_df = create_small_df(
        spark, [("q1", "Who brews café noir?", "The tall baker")], schema
    )
    items_df = extract_benchmark_items(benchmark_df, "name", ["question", "answer"])
    text = "😀 Well... WHO  brews\ncafé, noir!! Surely (the TALL baker), not the tall bakery."
    (row,) = records(
        find_contamination(create_documents_df(spark, [(1, text)]), items_df)
    )
    passages = [text[passage["start"] : passage["end"]] for passage in row["passages"]]
    assert passages == ["WHO  brews\ncafé, noir", "the TALL baker"]
    assert (row["n_hit"], row["item_ids"]) == (7, ["q1"])


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix = " ".join(generate_text(5, 80_000).split()[-11:])
    items = [(1, suffix), (1, suffix), (2, None), (3, "?"), (None, "one"), (4, "123")]
    expected = expected_overlap(EDGE_CASE_ROWS, items, 10)
    for automaton_bytes in (10**6, 30):
        overlap_df = find_contamination(
            odd_docs, create_items_df(spark, items), 10, automaton_bytes
        )
        assert_rows(
            overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
        )

    clean_df = drop_contaminated(odd_docs, create_items_df(spark, items))
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[2]])
    assert_columns_preserved(clean_df, odd_docs)
    assert get_final_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_final_plan(clean_df)

    assert drop_contaminated(odd_docs, create_items_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert records(find_contamination(no_docs, create_items_df(spark, items))) == []
