"""Topic extraction and aspect-based sentiment analysis for English reviews.

Aspects are nouns (Hu and Liu, KDD 2004). Nouns that share contexts, such as "station" and "park",
are similar: each is linked to the most similar noun of higher frequency, and the connected
components form the topics. Everything is derived from a single bigram count, with no minimum
frequency for nouns. One review may praise the host and criticise the bed, so sentiment is scored
per clause.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    inline_outer,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    xxhash64,
)

from stayledger.functions.labels import ENGLISH, NEUTRAL_THRESHOLD
from stayledger.functions.text import words
from stayledger.models.stock import stop_words
from stayledger.operators.components import connected_components, with_component
from stayledger.operators.counting import count_by_key
from stayledger.operators.joins import skew_join
from stayledger.operators.ranking import keep_latest, top_n_per_group
from stayledger.operators.sentiment import (
    CONTRAST_WORD,
    DEGREE,
    VALENCE,
    score_sentiment_from_tokens,
)
from stayledger.operators.word_lists import WordList
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.sources.scratch import materialize

# Fallback topic for clauses that contain no noun, such as "Wonderful!".
OVERALL = "(overall)"

MIN_SIMILARITY = 0.6

_CLAUSE_DELIMITER_PATTERN = rf"[.!?;\n]+| (?i:{CONTRAST_WORD}) "

# Noun heuristics: a noun often follows a determiner or valence word, rarely follows a degree
# modifier like "very", and usually ends its phrase.
_DETERMINERS = (
    "the",
    "this",
    "that",
    "our",
    "my",
    "their",
    "his",
    "her",
    "your",
    "a",
    "an",
    "of",
)
_MIN_DETERMINER_SHARE = 0.25
_MAX_GRADED_SHARE = 0.02
_MIN_PHRASE_END_SHARE = 0.5

_TOP_WORDS_PER_TOPIC = 5


def split_clauses(reviews: DataFrame, lexicon: WordList) -> DataFrame:
    """Return each listing's distinct clauses with a `clause` id, `_words`, `tone` and `times`."""
    texts = reviews.select(
        "listing_id",
        explode(split(REVIEW_TEXT, _CLAUSE_DELIMITER_PATTERN)).alias("text"),
    )
    clause_counts = count_by_key(
        texts.filter("text RLIKE '[A-Za-z]'"), texts.columns, "times"
    )
    scored = score_sentiment_from_tokens(
        clause_counts.withColumn("_words", words(col("text"))), "text", lexicon
    )
    clauses = scored.selectExpr("listing_id", "_words", "compound AS tone", "times")
    return materialize(clauses.withColumn("clause", monotonically_increasing_id()))


def _count_bigrams(clauses: DataFrame) -> DataFrame:
    """Count each (`first`, `second`) bigram as `uses`. Empty strings mark clause boundaries."""
    tokens = clauses.selectExpr(
        "_words", "posexplode(array_append(_words, '')) AS (i, second)"
    )
    bigrams = tokens.withColumn("first", expr("coalesce(get(_words, i - 1), '')"))
    return materialize(count_by_key(bigrams, ["first", "second"], "uses"))


def _detect_nouns(bigrams: DataFrame, lexicon: WordList) -> DataFrame:
    """Return each word that passes the noun heuristics as `noun`, with its `total` frequency."""
    function_words = ("", *stop_words(ENGLISH))
    has_noun_cue_sql = (
        f"first IN {_DETERMINERS} OR {lexicon.contains('first', [VALENCE])}"
    )
    with_lexicon = lexicon.attach(
        bigrams.withColumn("_words", array("first", "second")), "_words"
    )
    left_context_stats = (
        with_lexicon.filter(f"second NOT IN {function_words}")
        .filter(f"NOT {lexicon.contains('second', lexicon.groups)}")
        .groupBy(col("second").alias("noun"))
        .agg(
            F.sum("uses").alias("total"),
            expr(f"sum(IF({has_noun_cue_sql}, uses, 0)) AS introduced"),
            expr(f"sum(IF({lexicon.contains('first', [DEGREE])}, uses, 0)) AS graded"),
        )
    )
    right_context_stats = bigrams.groupBy(col("first").alias("noun")).agg(
        expr(f"sum(IF(second IN {function_words}, uses, 0)) AS phrase_ends")
    )
    nouns = left_context_stats.join(right_context_stats, "noun").filter(f"""
        introduced >= total * {_MIN_DETERMINER_SHARE} AND graded <= total * {_MAX_GRADED_SHARE}
        AND phrase_ends >= total * {_MIN_PHRASE_END_SHARE}""")
    return materialize(nouns.select("noun", "total"))


def _build_context_vectors(bigrams: DataFrame, nouns: DataFrame) -> DataFrame:
    """Build a unit vector per noun, with a `weight` for each `context` (previous or next word)."""
    contexts = bigrams.selectExpr(
        "uses",
        "stack(2, second, first || ' _', first, '_ ' || second) AS (noun, context)",
    )
    weight = expr("sqrt(uses / (2 * total))")
    return materialize(
        skew_join(contexts, nouns, ["noun"]).withColumn("weight", weight)
    )


def _find_nearest_exemplars(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return the most similar exemplar (`model`) for each `noun`, if any meets `min_similarity`.

    Candidates are limited to the top noun in each of its contexts, avoiding an all-pairs join.
    """
    top_noun = F.max(struct("uses", "total", "noun")).alias("leader")
    candidates = (
        skew_join(profiles, profiles.groupBy("context").agg(top_noun), ["context"])
        .filter("(leader.total, leader.noun) > (total, noun)")
        .selectExpr("noun", "leader.noun AS model")
        .distinct()
    )
    noun_vectors = skew_join(
        profiles.select("noun", "context", "weight"), candidates, ["noun"]
    )
    exemplar_vectors = profiles.selectExpr(
        "noun AS model", "context", "weight AS model_weight"
    )
    cosine = expr("round(sum(weight * model_weight), 9) AS similarity")
    similarities = (
        skew_join(noun_vectors, exemplar_vectors, ["model", "context"])
        .groupBy("noun", "model")
        .agg(cosine)
    )
    matches = similarities.filter(col("similarity") >= min_similarity)
    return keep_latest(matches, ["noun"], [desc("similarity"), "model"])


def find_topics(
    clauses: DataFrame, lexicon: WordList, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Assign each `noun` in `clauses` a `topic`, named after the most frequent of its `topic_words`.

    `min_similarity` is a cosine similarity threshold; lower values give fewer, broader topics.
    """
    bigrams = _count_bigrams(clauses)
    nouns = _detect_nouns(bigrams, lexicon)
    exemplars = _find_nearest_exemplars(
        _build_context_vectors(bigrams, nouns), min_similarity
    )
    edges = exemplars.select(
        xxhash64("noun").alias("noun"), xxhash64("model").alias("model")
    )
    components = connected_components(edges, "noun", "model")
    clustered = with_component(
        nouns.withColumn("node", xxhash64("noun")), "node", components
    )

    by_frequency = [desc("total"), "noun"]
    top_nouns = top_n_per_group(
        clustered, ["component"], by_frequency, _TOP_WORDS_PER_TOPIC, "n"
    )
    topic_words = sort_array(collect_list(struct("n", "noun")))["noun"]
    topic_names = top_nouns.groupBy("component").agg(
        topic_words[0].alias("topic"), array_join(topic_words, " ").alias("topic_words")
    )
    noun_topics = skew_join(clustered, topic_names, ["component"])
    return materialize(noun_topics.select("noun", "topic", "topic_words"))


def clause_topics(clauses: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per clause and mentioned `topic`, using `OVERALL` if it mentions none."""
    tokens = clauses.select("clause", explode("_words").alias("noun"))
    content_words = tokens.filter(~col("noun").isin(stop_words(ENGLISH)))
    topic = struct("topic", "topic_words")
    by_clause = skew_join(content_words, topics, ["noun"]).groupBy("clause")
    joined = clauses.join(
        by_clause.agg(collect_set(topic).alias("topics")), "clause", "left"
    )
    mentions = joined.select(*clauses.columns, inline_outer("topics"))
    return mentions.fillna(OVERALL, ["topic", "topic_words"])


def review_topics(
    reviews: DataFrame, lexicon: WordList, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Count total, positive and negative mentions in English `reviews` per listing and topic.

    Every listing whose reviews contain a word is included. `mention_share` is the topic's fraction
    of the listing's total mentions.
    """
    clauses = split_clauses(reviews.dropna(subset="listing_id"), lexicon)
    mentions = clause_topics(clauses, find_topics(clauses, lexicon, min_similarity))
    topic_counts = materialize(
        mentions.groupBy("listing_id", "topic", "topic_words").agg(
            F.sum("times").alias("mentions"),
            expr(f"sum(IF(tone >= {NEUTRAL_THRESHOLD}, times, 0)) AS praised"),
            expr(f"sum(IF(tone <= -{NEUTRAL_THRESHOLD}, times, 0)) AS criticised"),
        )
    )
    totals = topic_counts.groupBy("listing_id").agg(F.sum("mentions").alias("total"))
    share = expr("mentions / total AS mention_share")
    return skew_join(topic_counts, totals, ["listing_id"]).select(
        *topic_counts.columns, share
    )
