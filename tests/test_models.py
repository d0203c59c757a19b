"""Test holdout accuracy of the trained models and their behaviour on degenerate input."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from stayledger.models import (
    naive_bayes,
    pretrained,
    prices,
    review_classifiers,
    segments,
    topics,
)
from stayledger.models.lexicon_additions import propose_lexicon_additions
from stayledger.operators.analysis import build_word_list_analyzer
from stayledger.plans import gold, silver
from stayledger.queries import learning, text
from stayledger.queries.dataset import Dataset
from tests.support import create_input_df, listing, review, rows, run_sql

ID_AS_LETTERS_SQL = "translate(string(id), '0123456789', 'abcdefghij')"


def accuracy(pairs) -> float:
    return statistics.fmean(label == predicted for label, predicted in pairs)


def held_out(predictions) -> list[tuple]:
    return [
        (label, predicted)
        for _, split, label, predicted in rows(predictions)
        if split == "test"
    ]


def build_silver_reviews(spark, raw):
    return silver.silver_reviews(create_input_df(spark, "reviews_raw", raw))


def build_silver_listings(spark, raw):
    return silver.silver_listings(create_input_df(spark, "listings_raw", raw))


def test_language_classifier_holdout_accuracy(spark, sample_dir):
    pairs = held_out(learning.learn_review_language(spark, sample_dir))
    assert accuracy(pairs) >= 0.93
    assert accuracy(pair for pair in pairs if pair[0] != "en") >= 0.75


def test_sentiment_classifier_holdout_accuracy_and_macro_recall(spark, sample_dir):
    pairs = held_out(learning.learn_review_sentiment(spark, sample_dir))
    recalls = [
        accuracy(p for p in pairs if p[0] == label) for label in {p[0] for p in pairs}
    ]
    assert accuracy(pairs) >= 0.85
    assert len(recalls) == 3 and statistics.fmean(recalls) >= 0.7


def test_classifier_fits_only_training_rows_and_is_persisted(spark, store):
    raw = [
        review(1, "the house", date="2024-12-31"),
        review(2, "la maison", date="2024-12-31"),
        review(3, "das Haus", date="2025-01-01"),
        review(4, "maison", date=None),
        review(None, "42"),
    ]
    languages = {1: "en", 2: "fr", 3: "de", 4: "fr", 9: "it"}
    labels = [{"review_id": key, "lang": lang} for key, lang in languages.items()]
    predictions = review_classifiers.LANGUAGE.learn(
        build_silver_reviews(spark, raw),
        create_input_df(spark, "review_labels", labels),
        store,
    )
    assert rows(predictions) == [
        (1, "train", "en", "en"),
        (2, "train", "fr", "fr"),
        (3, "test", "de", "unknown"),
        (4, "test", "fr", "fr"),
        (None, "unlabelled", None, "unknown"),
    ]
    new_reviews = build_silver_reviews(spark, [review(7, "a HOUSE")])
    assert rows(review_classifiers.LANGUAGE.apply(new_reviews, store)) == [(7, "en")]


def test_naive_bayes_keeps_full_vocabulary_and_predicts_without_broadcast(
    spark, monkeypatch
):
    examples = spark.range(264_000).selectExpr(
        "id", "IF(id % 2 = 0, 'en', 'fr') AS lang", f"{ID_AS_LETTERS_SQL} AS text"
    )
    model = naive_bayes.train(examples, "text", "lang")
    assert model.filter("term RLIKE '^[a-z]+$'").count() == 264_000
    monkeypatch.setattr(naive_bayes, "MAX_BROADCAST_WEIGHTS", 0)
    predictions = naive_bayes.predict(examples, "text", model, "guess", "unknown")
    assert accuracy(rows(predictions, "lang", "guess")) == 1


def test_sentiment_defaults_to_neutral_without_training_rows(spark, store):
    reviews = build_silver_reviews(spark, [review(1, date="2020-01-01")])
    labels = create_input_df(
        spark, "review_labels", [{"review_id": 1, "sentiment": "positive"}]
    )
    predictions = review_classifiers.SENTIMENT.learn(reviews, labels, store)
    assert rows(predictions) == [(1, "unlabelled", None, "Neutral")]


def test_price_model_beats_median_baseline_on_holdout(spark, sample_dir):
    results = rows(learning.learn_nightly_price(spark, sample_dir))
    median = statistics.median(
        float(price) for _, split, price, _ in results if split == "train"
    )
    holdout = [
        (float(price), predicted)
        for _, split, price, predicted in results
        if split == "test"
    ]
    error = sum(abs(math.log(predicted / price)) for price, predicted in holdout)
    assert error <= 0.85 * sum(abs(math.log(median / price)) for price, _ in holdout)


def test_every_priced_listing_has_positive_predicted_price(spark, awkward_dir):
    listings = run_sql(awkward_dir, "silver_listings").to_pylist()
    priced_ids = {
        row["listing_id"] for row in listings if row["price_per_night"] > 0
    } - {None}
    results = rows(
        learning.learn_nightly_price(spark, awkward_dir), "listing_id", "expected_price"
    )
    assert sorted(key for key, _ in results) == sorted(priced_ids)
    assert all(0 < predicted < math.inf for _, predicted in results)


def test_holdout_prices_do_not_leak_into_training(spark):
    def predict(*raw):
        predictions = prices.predict_prices(build_silver_listings(spark, list(raw)))
        return dict(rows(predictions, "listing_id", "expected_price"))

    holdout = listing(
        5, price="9000", room_type="Castle", neighbourhood_cleansed="Moat"
    )
    assert predict(holdout) == {5: None}
    assert predict(listing(1, price="50"), holdout) == pytest.approx({1: 50, 5: 50})


def test_segments_are_compact_and_report_distance_to_assigned_centroid(spark, data_dir):
    fields = "price_per_night", "accommodates", "availability_365", "number_of_reviews"
    features = {}
    for row in run_sql(data_dir, "silver_listings").to_pylist():
        price, capacity, availability, reviews = values = [row[name] for name in fields]
        if None not in values and price > 0 and reviews >= 0:
            features[row["listing_id"]] = [
                math.log(price),
                capacity,
                availability,
                math.log1p(reviews),
            ]
    ids, segment_ids, sizes, distances = zip(
        *rows(learning.listing_segments(spark, data_dir))
    )
    assert Counter(ids) == Counter(features.keys())
    points, labels = np.array([features[key] for key in ids]), np.array(segment_ids) - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    counts = np.bincount(labels)
    assert list(counts) == sorted(counts, reverse=True) and list(
        counts[labels]
    ) == list(sizes)
    assert np.allclose(centroid_distances[np.arange(len(labels)), labels], distances)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.9
    assert np.square(distances).sum() <= 0.55 * np.square(points).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_segment_count_matches_distinct_feature_vectors(spark, distinct):
    capacities = [
        capacity for capacity in range(distinct) for _ in range(1 if capacity else 200)
    ]
    raw = [
        listing(n, accommodates=capacity, availability_365=9, number_of_reviews=0)
        for n, capacity in enumerate(capacities)
    ]
    actual = rows(segments.listing_segments(build_silver_listings(spark, raw)))
    assert {row[1] for row in actual} == set(range(1, distinct + 1))
    assert all(row[3] == pytest.approx(0) for row in actual)


def test_lexicon_additions_include_only_predictive_tokens(spark, awkward_dir):
    # Synthetic reviews in which only "airy" and "mould" carry sentiment missing from the lexicon.
    sentiments = {
        "the room was airy": "Positive",
        "the room was not airy": "Negative",
        "the room was mould": "Negative",
        "the room was there": "Neutral",
        "the room was great host": "Positive",
        "the room was not mould": "Positive",
    }
    examples = list(enumerate(list(sentiments) * 20))
    reviews = build_silver_reviews(
        spark, [review(n, f"{comment} {n}") for n, comment in examples]
    )
    labels = [
        {"review_id": n, "sentiment": sentiments[comment]} for n, comment in examples
    ]
    lexicon = Dataset(spark, awkward_dir).lexicon
    proposals = propose_lexicon_additions(
        reviews, create_input_df(spark, "review_labels", labels), lexicon
    )
    weights = dict(rows(proposals, "token", "weight"))
    assert weights.keys() == {"airy", "mould"}
    assert weights["mould"] < 0 < weights["airy"]


def test_lexicon_additions_exclude_tokens_without_validation_gain(spark, awkward_dir):
    reviews = build_silver_reviews(
        spark,
        [review(n, f"the room was {('airy', 'there')[n % 2]} {n}") for n in range(200)],
    )
    is_positive = "review_id % 2 = 0 AND xxhash64(processed_comments) % 3 != 0"
    labels = reviews.selectExpr(
        "review_id", f"IF({is_positive}, 'Positive', 'Neutral') AS sentiment"
    )
    assert (
        rows(
            propose_lexicon_additions(
                reviews, labels, Dataset(spark, awkward_dir).lexicon
            )
        )
        == []
    )


def test_lexicon_additions_improve_holdout_accuracy(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    labels = data.table("review_labels")
    is_train = "review_date < DATE '2025-01-01'"
    additions = propose_lexicon_additions(
        data.labelled_reviews.filter(is_train), labels, data.lexicon
    )
    holdout = data.labelled_reviews.filter(f"NOT {is_train}").join(
        labels.dropna(), "review_id"
    )

    def evaluate_lexicon(lexicon) -> float:
        analyzer = build_word_list_analyzer(data.table("language_words"), lexicon)
        scored = gold.gold_review_sentiment(holdout, analyzer)
        return accuracy(rows(scored, "sentiment", "sentiment_label"))

    baseline = data.table("sentiment_lexicon")
    assert evaluate_lexicon(
        baseline.union(additions.select(*baseline.columns))
    ) > evaluate_lexicon(baseline)


def test_topics_cluster_similar_nouns_and_separate_praise_from_criticism(
    spark, awkward_dir
):
    comments = [
        f"The {bedding} was great, but it is a dirty walk to the {place}."
        for bedding in ("mattress", "pillow", "duvet")
        for place in ("station", "park")
    ]
    reviews = build_silver_reviews(
        spark, [review(n, comment) for n, comment in enumerate(comments)]
    )
    topics_df = topics.review_topics(reviews, Dataset(spark, awkward_dir).lexicon)
    assert rows(topics_df, "topic_words", "praised", "criticised") == [
        ("duvet mattress pillow", 6, 0),
        ("park station", 0, 6),
        ("walk", 0, 6),
    ]


def test_topics_retain_all_listings_and_rare_complaints(spark, awkward_dir):
    # Synthetic reviews: 700 listings with a unique noun each, a very common noun, and a rare one.
    text_sql = f"""CASE WHEN id < 700 THEN 'The q' || {ID_AS_LETTERS_SQL} || ' was great'
        WHEN id = 700 THEN 'Bad because of bedbugs' WHEN id = 701 THEN 'Great!'
        ELSE 'Our host is great ' || id END"""
    columns = "least(id, 702) AS listing_id", f"{text_sql} AS processed_comments"
    reviews = spark.range(4000).selectExpr(*columns)
    topics_df = topics.review_topics(reviews, Dataset(spark, awkward_dir).lexicon)
    actual = rows(topics_df, "listing_id", "topic", "praised", "criticised")
    assert sorted(row[0] for row in actual) == list(range(703))
    expected_tail = [
        (700, "bedbugs", 0, 1),
        (701, topics.OVERALL, 1, 0),
        (702, "host", 3298, 0),
    ]
    assert sorted(actual)[700:] == expected_tail
    assert sum(row[1] == topics.OVERALL for row in actual) == 1


def test_topic_purity_on_labelled_clauses(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    english_reviews = data.detected.filter("detected_lang = 'en'")
    topic_model = topics.find_topics(
        topics.split_clauses(english_reviews, data.lexicon), data.lexicon
    )
    labelled = spark.read.parquet(data.path("topic_labels")).dropna()
    clause_reviews = labelled["hand_topic", "clause_text"].toDF(
        "listing_id", "processed_comments"
    )
    mentions = topics.clause_topics(
        topics.split_clauses(clause_reviews, data.lexicon), topic_model
    )
    label_counts = defaultdict(Counter)
    for topic, label, count in rows(mentions, "topic", "listing_id", "times"):
        label_counts[topic][label] += count
    majority_count = sum(max(counts.values()) for counts in label_counts.values())
    assert majority_count >= 0.7 * sum(
        counts.total() for counts in label_counts.values()
    )
    assert len(label_counts) < 30


def test_topic_shares_sum_to_one_per_listing(spark, data_dir):
    shares = defaultdict(float)
    for row in learning.review_topics(spark, data_dir).collect():
        assert row.praised + row.criticised <= row.mentions
        shares[row.listing_id] += row.mention_share
    assert shares and all(total == pytest.approx(1) for total in shares.values())


def test_pretrained_model_accuracy_on_labelled_reviews(spark, sample_dir):
    labels = Dataset(spark, sample_dir).table("review_labels").dropna()
    scored = text.pretrained_text_scoring(spark, sample_dir).join(labels, "review_id")
    assert accuracy(rows(scored, "sentiment", "sentiment_label")) >= 0.8


def test_incremental_scoring_requires_same_model(spark, store, analyzer):
    model = pretrained.TextModel("first", analyzer)
    pretrained.score_incrementally(
        build_silver_reviews(spark, [review(1)]), store, model
    )
    next_batch = build_silver_reviews(spark, [review(1), review(2)])
    with pytest.raises(pretrained.ModelMismatchError):
        pretrained.score_incrementally(next_batch, store, model._replace(name="second"))
    scored = pretrained.score_incrementally(next_batch, store, model)
    assert rows(scored, "review_id", "scored_by") == [(1, "first"), (2, "first")]
