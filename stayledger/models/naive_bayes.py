"""A multinomial naive Bayes text classifier whose model is stored as a table.

Training is one aggregation and prediction is one join. Log-probabilities are stored as fixed-point
integers (millionths), so their sums are exact and identical texts always get the same prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    log,
    when,
    xxhash64,
)

from stayledger.operators.terms import explode_words
from stayledger.sources.scratch import materialize

# Models with more weights than this (8 bytes each) fall back to a shuffle join.
MAX_BROADCAST_WEIGHTS = 2**23

# Sentinel term at the start of every text. Its weights are the class priors.
_START_TOKEN = "^"
_WEIGHT_SCALE = 1_000_000


def _extract_terms(df: DataFrame, column: str, phrases: bool) -> DataFrame:
    start_token = when(isnull("phrase"), _START_TOKEN)
    second_term = start_token.otherwise(col("phrase")) if phrases else start_token
    terms = explode_words(df, column).withColumn(
        "term", explode(array("word", second_term))
    )
    return terms.dropna(subset="term")


def train(
    examples: DataFrame,
    column: str,
    label: str,
    phrases: bool = False,
    smoothing: float = 0.2,
) -> DataFrame:
    """Train a model to predict `label` from the unigrams, and optionally bigrams, of `column`.

    The model has one row per `term`, with `weights` in the same order as `labels`.
    """
    labels = sorted(row[0] for row in examples.select(label).distinct().collect())
    counts_array = array(*(count_if(col(label) == name) for name in labels))
    by_term = _extract_terms(examples, column, phrases).groupBy("term")
    term_counts = materialize(
        by_term.agg(counts_array.cast("array<bigint>").alias("uses"))
    )
    label_counts = [get("uses", i) for i in range(len(labels))]
    vocab_size, *totals = term_counts.agg(count("*"), *map(F.sum, label_counts)).first()

    def scaled_log_prob(i: int) -> Column:
        denominator = when(col("term") == _START_TOKEN, 1.0).otherwise(
            totals[i] + smoothing * vocab_size
        )
        return log((label_counts[i] + smoothing) / denominator) * _WEIGHT_SCALE

    return term_counts.select(
        "term",
        array(*map(scaled_log_prob, range(len(labels))))
        .cast("array<bigint>")
        .alias("weights"),
        lit(labels).cast("array<string>").alias("labels"),
        lit(phrases).alias("phrases"),
    )


def predict(
    df: DataFrame, column: str, model: DataFrame, name: str, default: str
) -> DataFrame:
    """Replace `column` with its predicted label as `name`, or `default` if it has no known term.

    The other columns of `df` must form a unique key.
    """
    keys = df.drop(column).columns
    metadata = model.select("labels", "phrases").first()
    if metadata is None:
        return df.select(*keys, lit(default).alias(name))
    weights = model.select(xxhash64("term").alias("term"), "weights")
    if model.count() * len(metadata.labels) <= MAX_BROADCAST_WEIGHTS:
        weights = broadcast(weights)
    label_scores = [F.sum(get("weights", i)) for i in range(len(metadata.labels))]
    scores = (
        _extract_terms(df, column, metadata.phrases)
        .withColumn("term", xxhash64("term"))
        .join(weights, "term")
        .groupBy(*keys)
        .agg(array(*label_scores).alias("scores"), count("*").alias("terms"))
    )
    best_index = expr("int(array_position(scores, array_max(scores))) - 1")
    prediction = when(col("terms") > 1, get(lit(metadata.labels), best_index))
    return scores.select(*keys, prediction.otherwise(default).alias(name))
