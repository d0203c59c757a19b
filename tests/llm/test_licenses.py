"""Test that the rare-word index finds every brute-force match and detects edited notices."""

import random
import re

import pytest

from stayledger.llm.license_templates import (
    COMMON_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.texts import extract_words as words_in
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    records,
    words_of,
)
from tests.support import assert_rows, get_final_plan


def test_license_name_positions_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [
        "MIT",
        "apache",
        "General",
        "PUBLIC",
        "license",
        "License,",
        "licensé",
        "_",
        "x\n",
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(200)
    ]
    matches_by_doc = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, enumerate(texts)), COMMON_NAMES),
        "licenses",
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        expected = [
            (template.label, start)
            for template, phrase in (
                (name_template, words_of(name_template.text))
                for name_template in COMMON_NAMES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert [
            (match["label"], match["start"]) for match in matches_by_doc[doc_id]
        ] == expected
    assert {
        match["label"] for matches in matches_by_doc.values() for match in matches
    } == {"mit", "apache", "gpl"}


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(1, 7)}\n{template.text}\n{generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    matches_by_doc = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, enumerate(texts))), "licenses"
    )
    for index, template in enumerate(TEMPLATES):
        assert (
            dict(template=index, label=template.label, start=7, score=1)
            in matches_by_doc[index]
        )


def test_edited_notice_matches_once_unless_key_phrase_is_missing(spark):
    notice = next(template.text for template in NOTICES if template.label == "bsd")
    texts = [
        notice.replace(
            "with or without modification", "whether with or without any change"
        ),
        notice.replace("are permitted", "are not permitted"),
        "Both source and binary forms are permitted.",
    ]
    matches_by_doc = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, enumerate(texts))), "licenses"
    )
    (fuzzy_match,) = matches_by_doc[0]
    assert fuzzy_match["label"] == "bsd" and 0.7 <= fuzzy_match["score"] < 1
    assert matches_by_doc[1] == matches_by_doc[2] == []


def test_finds_every_occurrence_of_repeated_license_name(spark):
    (row,) = records(
        scan_licenses(create_documents_df(spark, [(1, "MIT License " * 30_000)]))
    )
    assert [match["start"] for match in row["licenses"]] == list(range(0, 60_000, 2))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, len(words_of(text)), [], "key") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        scan_licenses(odd_docs).select("doc_id", "n_words", "licenses", "key"), expected
    )
    assert records(scan_licenses(no_docs)) == []


def test_scan_plan_has_no_python_udf_or_shuffle(odd_docs):
    assert not re.search(
        "Python|Arrow|Exchange", get_final_plan(scan_licenses(odd_docs))
    )


def test_text_is_tokenized_once_without_regexp_functions(odd_docs):
    plan = get_final_plan(scan_licenses(odd_docs.repartition(2)))
    assert "regexp" not in plan
    assert plan.count("translate(") == plan.count("split(") == 1


def test_only_ascii_characters_are_lowercased_or_used_as_delimiters(spark):
    characters = [*map(chr, range(0x250)), *"\u03a3\u2003\u2028\u212a\ufffd日😀"]
    texts = [f"{char}Ab{char}{char}cD {char}" for char in characters]
    texts += [text for _, text in EDGE_CASE_ROWS]
    words_by_doc = collect_by_doc_id(
        create_documents_df(spark, enumerate(texts)).withColumn(
            "words", words_in("text")
        ),
        "words",
    )
    assert words_by_doc == dict(enumerate(map(words_of, texts)))


def test_rejects_key_phrase_missing_from_template(no_docs):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            no_docs, [LicenseTemplate("x", "some licence text", ("other words",))]
        )
