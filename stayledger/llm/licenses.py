"""Detect licence names and notices using a positional index of their rare words.

The index maps licence words with a high inverse document frequency (IDF) to their offsets in the
templates. Each occurrence of such a word in a document votes for the template start position it
implies. Where two votes agree, the template's key phrases are verified and its words are scored.
Matching uses only built-in expressions on each document's row, so no text is shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    concat,
    contains,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stayledger.llm import texts
from stayledger.llm.frames import with_struct_fields
from stayledger.llm.license_templates import TEMPLATES, LicenseTemplate

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATE_DETAILS_SCHEMA = """array<struct<label: string, size: int, slack: int, key_phrases: array<string>,
    weights: array<struct<word: string, weight: double>>>>"""


def _tokenize(text: str) -> list[str]:
    return [word.decode() for word in texts.split_words(text.encode())]


def _extract_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    phrases = [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]
    padded_text = _join_with_padding(_tokenize(template.text))
    if any(
        len(phrase) < 2 or _join_with_padding(phrase) not in padded_text
        for phrase in phrases
    ):
        raise ValueError(
            f"A key phrase must be two or more words of its template: {template}"
        )
    return phrases


def _join_with_padding(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _typed_literal(value: list | dict, ddl: str) -> Column:
    return from_json(lit(json.dumps(value)), ddl)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if lambdas in `func` use it repeatedly."""
    return transform(array(value), func)[0]


def compute_idf(
    docs: DataFrame, text_column: str, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the inverse document frequency of each word in `vocabulary` over all `docs`."""
    matched_words = F.filter(
        texts.extract_words(text_column), lambda word: word.isin(*sorted(vocabulary))
    )
    # Append an empty-string sentinel to each document so the same scan also counts the documents.
    exploded_words = explode(array_append(array_distinct(matched_words), "")).alias(
        "word"
    )
    doc_counts = defaultdict(
        int, docs.select(exploded_words).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Index each template's highest-IDF words, down to the second rarest of one of its key phrases.

    This guarantees two votes for the same position in any document that contains the key phrases.
    """
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        min_idf = max(
            sorted(map(idf.get, phrase))[-2]
            for phrase in _extract_key_phrases(template)
        )
        for offset, word in enumerate(_tokenize(template.text)):
            if idf[word] >= min_idf:
                postings[word].append({"template": template_index, "offset": offset})
    return postings


def _build_template_details(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    words = _tokenize(template.text)
    phrases = _extract_key_phrases(template)
    distinct_words = sorted(set(words))
    total_idf = sum(map(idf.get, distinct_words))
    return {
        "label": template.label,
        "size": len(words),
        "slack": max(len(words) - sum(map(len, phrases)), 0) // 3,
        "key_phrases": list(map(_join_with_padding, phrases)),
        "weights": [
            {"word": word, "weight": idf[word] / total_idf} for word in distinct_words
        ],
    }


def _find_candidates(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return the sorted (`template`, `start`) pairs with votes from at least two indexed words."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)
    indexed_positions = transform(
        words, lambda word, position: when(word.isin(*postings), position)
    )

    def get_votes(position: Column) -> Column:
        return transform(
            index[words[position]],
            lambda posting: struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
            ),
        )

    def find_repeated_votes(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: (vote == get(votes, i + 1))
            & ~vote.eqNullSafe(get(votes, i - 1)),
        )

    return _bind_once(
        sort_array(flatten(transform(array_compact(indexed_positions), get_votes))),
        find_repeated_votes,
    )


def _score_candidate(words: Column, candidate: Column, template: Column) -> Column:
    """Score `candidate` by the weight of nearby template words, or 0 if a key phrase is missing."""
    start = greatest(candidate["start"] - template["slack"], lit(0))
    end = candidate["start"] + template["size"] + template["slack"]

    def score_window(window: Column) -> Column:
        padded_text = concat(lit(" "), array_join(window, " "), lit(" "))
        matched_weights = F.filter(
            template["weights"], lambda entry: array_contains(window, entry["word"])
        )
        total_weight = aggregate(
            matched_weights, lit(0.0), lambda acc, entry: acc + entry["weight"]
        )
        has_key_phrases = forall(
            template["key_phrases"], lambda phrase: contains(padded_text, phrase)
        )
        return when(has_key_phrases, F.round(total_weight, 6)).otherwise(0.0)

    return struct(
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        greatest(candidate["start"], lit(0)).cast("long").alias("start"),
        _bind_once(F.slice(words, start + 1, end - start), score_window).alias("score"),
    )


def _deduplicate_matches(matches: Column, details: Column) -> Column:
    """Keep one match per notice when inserted or missing words produce several start positions."""

    def is_new_match(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        within_slack = (
            match["start"] - previous["start"] <= details[match["template"]]["slack"]
        )
        return ~(match["template"].eqNullSafe(previous["template"]) & within_slack)

    return F.filter(matches, is_new_match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and a `licenses` array with every match of the `templates`.

    Each match has the `template` index, its `label`, the implied zero-based `start` word, and a
    `score`: the IDF-weighted fraction of template words present. A match must contain all key
    phrases verbatim and score at least `min_score`. Matches are sorted by template and start, and
    may overlap. Null or empty texts have no words and no matches.
    """
    vocabulary = {word for template in templates for word in _tokenize(template.text)}
    idf = compute_idf(docs, text_column, vocabulary)
    postings = _build_postings(templates, idf)
    details = _typed_literal(
        [_build_template_details(template, idf) for template in templates],
        _TEMPLATE_DETAILS_SCHEMA,
    )

    def scan(words: Column) -> Column:
        scored_candidates = transform(
            _find_candidates(words, postings),
            lambda candidate: _score_candidate(
                words, candidate, details[candidate["template"]]
            ),
        )
        valid_matches = F.filter(
            scored_candidates, lambda match: match["score"] >= max(min_score, 1e-6)
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            _bind_once(
                valid_matches, lambda matches: _deduplicate_matches(matches, details)
            ).alias("licenses"),
        )

    return with_struct_fields(docs, _bind_once(texts.extract_words(text_column), scan))
