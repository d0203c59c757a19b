"""Review sentiment reports, over time and by listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    inline,
    length,
    lit,
    month,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from stayledger.functions.labels import (
    NEGATIVE,
    POSITIVE,
    has_label,
    is_english,
    mean_score,
    scaled_score,
)
from stayledger.functions.measures import finite_or_null, wilson_lower_bound
from stayledger.functions.text import words
from stayledger.operators.counting import count_by_label, share_of_group_total
from stayledger.operators.ranking import top_n_overall
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.sources.scratch import materialize

RATING_COLUMNS = (
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_communication",
    "review_scores_location",
)


def monthly_sentiment_trend(scored_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate review volume and sentiment by neighbourhood and month, with prior-year volume."""
    measures = {
        "reviews": count("*"),
        "pos_reviews": count_if(has_label(POSITIVE)),
        "neg_reviews": count_if(has_label(NEGATIVE)),
        "english": count_if(is_english()),
        "points": F.sum(when(is_english(), scaled_score())),
    }
    per_listing_df = (
        scored_df.dropna(subset="review_date")
        .groupBy("listing_id", trunc("review_date", "month").alias("review_month"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    monthly_df = (
        per_listing_df.join(
            listings.select("listing_id", "neighbourhood"), "listing_id"
        )
        .groupBy("neighbourhood", "review_month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    month_window = Window.partitionBy("neighbourhood", month("review_month"))
    prior_year_window = month_window.orderBy(year("review_month")).rangeBetween(-1, -1)
    return monthly_df.select(
        "neighbourhood",
        "review_month",
        "reviews",
        "pos_reviews",
        "neg_reviews",
        mean_score(col("points"), col("english")).alias("avg_score"),
        coalesce(F.sum("reviews").over(prior_year_window), lit(0)).alias(
            "reviews_year_before"
        ),
    )


def review_language_mix(reviews_df: DataFrame) -> DataFrame:
    """Aggregate reviews by year and language. Only English reviews get a sentiment score."""
    mix_df = reviews_df.groupBy(
        year("review_date").alias("review_year"), "detected_lang"
    ).agg(
        count("*").alias("reviews"),
        count_distinct("listing_id").alias("listings"),
        avg(length(REVIEW_TEXT)).alias("avg_length"),
    )
    return mix_df.withColumn(
        "year_share", share_of_group_total("reviews", ["review_year"])
    )


def _rating_correlation_stats(rating_column: str) -> Column:
    rating = finite_or_null(col(rating_column))
    sentiment = when(rating.isNotNull(), col("sentiment"))
    has_variance = (F.min(rating) < F.max(rating)) & (
        F.min(sentiment) < F.max(sentiment)
    )
    stddev_product = stddev_pop(rating) * stddev_pop(sentiment)
    correlation = try_divide(covar_pop(rating, sentiment), stddev_product)
    return struct(
        lit(rating_column).alias("rating_column"),
        count(rating).alias("listings"),
        avg(rating).alias("avg_rating"),
        avg(sentiment).alias("avg_sentiment"),
        when(has_variance, correlation).alias("correlation"),
    )


def sentiment_rating_correlation(
    scored_df: DataFrame, listings: DataFrame, min_reviews: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between listings' mean sentiment and each star rating."""
    sentiment_df = (
        scored_df.filter(is_english())
        .groupBy("listing_id")
        .agg(
            count("*").alias("reviews"),
            mean_score(F.sum(scaled_score()), count("*")).alias("sentiment"),
        )
        .filter(col("reviews") >= min_reviews)
    )
    corr_stats = array(*map(_rating_correlation_stats, RATING_COLUMNS)).alias(
        "agreements"
    )
    return (
        listings.join(sentiment_df, "listing_id")
        .agg(corr_stats)
        .select(inline("agreements"))
    )


def most_criticised_listings(gold_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` listings by the Wilson lower bound of their negative review share.

    Using the lower bound keeps a listing with a single bad review from ranking first.
    """
    neg_count = col("neg_reviews")
    sample_size = col("pos_reviews") + col("neg_reviews")
    with_bound_df = gold_df.filter(neg_count > 0).withColumn(
        "negative_bound", wilson_lower_bound(neg_count, sample_size)
    )
    # Round to nine decimal places so floating-point noise does not break ties.
    order_by = [-F.round("negative_bound", 9), "listing_id"]
    detail_columns = [
        "neighbourhood",
        "review_scores_rating",
        "pos_reviews",
        "neg_reviews",
    ]
    candidates_df = with_bound_df.select(
        "listing_id", *detail_columns, "negative_bound"
    )
    ranked_df = top_n_overall(candidates_df, order_by, n, "criticism_rank")
    return ranked_df.select(
        "listing_id", "criticism_rank", *detail_columns, "negative_bound"
    )


def complaint_words(
    scored_df: DataFrame, stopwords_df: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compute each word's lift in negative versus positive reviews, excluding stop words."""
    # Append an empty-string sentinel to every review; its counts give the total for each label.
    review_words = array_append(array_distinct(words(col(REVIEW_TEXT))), "")
    tokens_df = scored_df.filter(
        col("sentiment_label").isin(NEGATIVE, POSITIVE)
    ).select("sentiment_label", explode(review_words).alias("word"))
    aliases = {NEGATIVE: "neg_reviews", POSITIVE: "pos_reviews"}
    counts_df = materialize(
        count_by_label(tokens_df, ["word"], "sentiment_label", aliases, "reviews")
    )

    def smoothed_rate(column: str) -> Column:
        return (col(column) + 1) / (
            counts_df.filter("word = ''").select(column).scalar() + 2
        )

    lift = smoothed_rate("neg_reviews") / smoothed_rate("pos_reviews")
    return (
        counts_df.filter((col("word") != "") & (col("neg_reviews") >= min_reviews))
        .join(stopwords_df, "word", "left_anti")
        .select("word", "neg_reviews", "pos_reviews", lift.alias("lift"))
    )


def rolling_listing_sentiment(scored_df: DataFrame) -> DataFrame:
    """Compute the rolling 90-day review count and negative share per listing and review date."""
    keys = ["listing_id", "review_date"]
    daily_df = count_by_label(
        scored_df.dropna(subset=keys),
        keys,
        "sentiment_label",
        {NEGATIVE: "negative"},
        "day_reviews",
    )
    listing_window = Window.partitionBy("listing_id").orderBy("day")
    window_90d = listing_window.rangeBetween(-89, Window.currentRow)
    total_90d = F.sum("day_reviews").over(window_90d)
    neg_90d = F.sum("negative").over(window_90d)
    return daily_df.withColumn("day", unix_date("review_date")).select(
        *keys,
        "day_reviews",
        total_90d.alias("reviews_90d"),
        neg_90d.alias("neg_reviews_90d"),
        (neg_90d / total_90d).alias("negative_share_90d"),
        F.sum("day_reviews").over(listing_window).alias("reviews_to_date"),
    )
