"""Learn missing sentiment lexicon entries from disagreements between hand labels and scores.

A word that only co-occurs with sentiment words, as "host" does with "friendly", must get no weight.
Each review is therefore compared with others in the same score bin, and its residual is attributed
to its gradable words or, if it has none, to its single strongest word. A word is gradable if it
takes degree modifiers, as in "very snug"; such words are nearly always subjective
(Hatzivassiloglou and Wiebe, COLING 2000), so they have a lower significance threshold.

A third of the texts is held out for validation. A proposed word is kept only if adding it fixes
more validation labels than it breaks, by a margin of two standard errors unless it is gradable.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    rank,
    var_pop,
    when,
)

from stayledger.functions.labels import (
    ENGLISH,
    NEGATIVE,
    NEUTRAL,
    NEUTRAL_THRESHOLD,
    POSITIVE,
)
from stayledger.functions.text import words
from stayledger.models.stock import stop_words
from stayledger.operators.joins import skew_join
from stayledger.operators.sentiment import (
    DEGREE,
    NEGATION_SCALE_PERCENT,
    NORMALIZATION_ALPHA,
    IDENTITY_SCALE_PERCENT,
    VALENCE,
    is_negated_sql,
    score_sentiment_from_tokens,
)
from stayledger.operators.word_lists import WordList
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.sources.scratch import materialize

_LABEL_POLARITY = {POSITIVE: 1, NEUTRAL: 0, NEGATIVE: -1}

# Width of the lexicon score bins within which reviews are compared.
_SCORE_BIN_WIDTH = 0.2

_VALIDATION_FOLDS = 3

_MIN_GRADED_SHARE = 0.05
_MIN_Z_GRADABLE = 1.5

_MIN_VALENCE = 0.7
_MAX_VALENCE = 4.0

# Approximate valence that a word needs to shift a label's polarity by one step.
_VALENCE_PER_STEP = 2.0


def _build_examples(
    reviews: DataFrame, hand_labels: DataFrame, lexicon: WordList
) -> DataFrame:
    """Return the polarity, score bin and out-of-lexicon words of each distinct labelled text."""
    polarity = coalesce(
        *(when(col("sentiment") == k, v) for k, v in _LABEL_POLARITY.items())
    )
    polarities = hand_labels.select("review_id", polarity.alias("verdict")).dropna()
    examples = (
        reviews.join(polarities, "review_id")
        .groupBy(REVIEW_TEXT, "verdict")
        .agg(F.min("review_id").alias("example"))
    )
    tokenized = examples.withColumn("_words", words(col(REVIEW_TEXT)))
    # A mention is a token, prefixed with "-" if negated and suffixed with "+" after a degree modifier.
    unlisted_sql = f"""
        array_distinct(array_compact(transform(_words, (w, i) -> CASE
            WHEN w IN {tuple(stop_words(ENGLISH))} THEN NULL
            WHEN {lexicon.contains("w", lexicon.groups)} THEN NULL
            ELSE IF({is_negated_sql(lexicon)}, '-', '') || w
                || IF({lexicon.contains("get(_words, i - 1)", [DEGREE])}, '+', '')
            END))) AS unlisted"""
    score_bin_sql = (
        f"int(sign(compound) * ceil(abs(compound) / {_SCORE_BIN_WIDTH})) AS band"
    )
    scored = lexicon.attach(
        score_sentiment_from_tokens(tokenized, REVIEW_TEXT, lexicon), "_words"
    )
    is_validation_sql = (
        f"xxhash64({REVIEW_TEXT}) % {_VALIDATION_FOLDS} = 0 AS validates"
    )
    features = scored.selectExpr(
        "example", "verdict", "compound", is_validation_sql, score_bin_sql, unlisted_sql
    )
    return materialize(features)


def _compute_token_residuals(examples: DataFrame) -> DataFrame:
    """Return each example's out-of-lexicon tokens with its residual and its bin's `variance`.

    The residual (`surprise`) is the label polarity minus the mean for the score bin. Its sign is
    flipped for negated tokens.
    """
    bin_stats = examples.groupBy("band").agg(
        avg("verdict").alias("usual"), var_pop("verdict").alias("variance")
    )
    mentions = skew_join(examples, bin_stats, ["band"]).withColumn(
        "mention", explode("unlisted")
    )
    return mentions.selectExpr(
        "example",
        "btrim(mention, '+-') AS token",
        "endswith(mention, '+') AS graded",
        "verdict",
        "IF(startswith(mention, '-'), usual - verdict, verdict - usual) AS surprise",
        "variance",
    )


def _propose_entries(residuals: DataFrame) -> DataFrame:
    # Adding 1 to the variance shrinks words with little evidence towards zero.
    residual_sql = "sum(surprise)"
    variance_sql = "(sum(variance) + 1)"
    weight_sql = f"{_VALENCE_PER_STEP} * {residual_sql} / {variance_sql}"
    return residuals.groupBy("token").agg(
        lit(VALENCE).alias("kind"),
        expr(
            f"round(greatest(least({weight_sql}, {_MAX_VALENCE}), -{_MAX_VALENCE}), 1) AS weight"
        ),
        expr("count(*) AS texts"),
        expr("count_if(verdict > 0) AS positive_texts"),
        expr("count_if(verdict < 0) AS negative_texts"),
        expr(f"count_if(graded) >= count(*) * {_MIN_GRADED_SHARE} AS gradable"),
        expr(f"round({residual_sql} / sqrt({variance_sql}), 3) AS z_score"),
    )


def _validate_proposals(proposals: DataFrame, examples: DataFrame) -> DataFrame:
    """Keep the `proposals` that, added individually, fix more `examples` than they break."""

    def matches_label_sql(compound: str) -> str:
        return f"(IF(abs({compound}) < {NEUTRAL_THRESHOLD}, 0, sign({compound})) = verdict)"

    mentions = examples.withColumn("mention", explode("unlisted"))
    tokens = mentions.withColumn("token", btrim("mention", lit("+-")))
    raw_score_sql = f"compound * sqrt({NORMALIZATION_ALPHA} / greatest(1 - compound * compound, 1e-6))"
    delta_sql = f"weight * IF(startswith(mention, '-'), {NEGATION_SCALE_PERCENT / IDENTITY_SCALE_PERCENT}, 1)"
    rescored = skew_join(tokens, proposals, ["token"]).withColumn(
        "s", expr(f"{raw_score_sql} + {delta_sql}")
    )
    correct_before = matches_label_sql("compound")
    correct_after = matches_label_sql(f"s / sqrt(s * s + {NORMALIZATION_ALPHA})")
    outcomes = rescored.groupBy(*proposals.columns).agg(
        expr(f"count_if({correct_after} AND NOT {correct_before}) AS corrected"),
        expr(f"count_if({correct_before} AND NOT {correct_after}) AS spoiled"),
    )
    return outcomes.filter(
        "corrected - spoiled > IF(gradable, 0, 2 * sqrt(corrected + spoiled))"
    )


def propose_lexicon_additions(
    reviews: DataFrame, hand_labels: DataFrame, lexicon: WordList, min_texts: int = 5
) -> DataFrame:
    """Propose lexicon rows (`token`, `kind`, `weight`), with counts of distinct supporting texts.

    `z_score` is how many standard errors those texts' labels lie from their score bins' means.
    """
    labelled = _build_examples(reviews, hand_labels, lexicon)
    training = labelled.filter("NOT validates")
    # Bayesian information criterion: with more texts, more words can look significant by chance.
    min_z = math.sqrt(math.log1p(training.count()))
    is_significant_sql = f"""
        texts >= {min_texts} AND abs(weight) >= {_MIN_VALENCE}
        AND abs(z_score) >= IF(gradable, {_MIN_Z_GRADABLE}, {min_z})"""
    residuals = _compute_token_residuals(training)
    candidates = (
        _propose_entries(residuals)
        .filter(is_significant_sql)
        .select("token", "gradable", "weight")
    )
    attribution_window = Window.partitionBy("example").orderBy(
        desc("gradable"), F.abs("weight").desc(), "token"
    )
    candidate_residuals = skew_join(residuals, candidates, ["token"])
    ranked = candidate_residuals.withColumn("place", rank().over(attribution_window))
    proposals = _propose_entries(ranked.filter("gradable OR place = 1")).filter(
        is_significant_sql
    )
    return _validate_proposals(proposals, labelled.filter("validates"))
