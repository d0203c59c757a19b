"""Guest behaviour and listing activity reports derived from reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    when,
    year,
)

from stayledger.functions.labels import (
    SCORE_DECIMAL_PLACES,
    is_english,
    mean_score,
    scaled_score,
)
from stayledger.operators.counting import count_by_key
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 3


def guest_return_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly guest retention, with cohorts defined by the year of the first review."""
    valid_reviews = reviews.dropna(subset=["reviewer_id", "review_date"])
    yearly_counts = count_by_key(
        valid_reviews.withColumn("year", year("review_date")),
        ["reviewer_id", "year"],
        "reviews",
    )
    cohorts = (
        yearly_counts.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("reviewer_id"))
        )
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(count("*").alias("guests"), F.sum("reviews").alias("reviews"))
    )
    cohort_size = F.max("guests").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("retention", col("guests") / cohort_size)


def listing_activity_spells(reviews: DataFrame, max_gap_days: int = 180) -> DataFrame:
    """Sessionize each listing's reviews into activity periods, split at gaps over `max_gap_days`.

    The window runs over a listing's distinct review dates, which bounds its partition size.
    """
    keys = ["listing_id", "review_date"]
    valid_reviews = reviews.dropna(subset=keys).select(*keys, "reviewer_id")
    window = Window.partitionBy("listing_id").orderBy("review_date")
    is_same_period = (
        datediff("review_date", lag("review_date").over(window)) <= max_gap_days
    )
    period_number = F.sum(when(is_same_period, 0).otherwise(1)).over(window).cast("int")
    review_dates = (
        valid_reviews.select(*keys).distinct().withColumn("spell_number", period_number)
    )
    return (
        skew_join(valid_reviews, review_dates, keys)
        .groupBy("listing_id", "spell_number")
        .agg(
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            count("*").alias("reviews"),
            count_distinct("reviewer_id").alias("guests"),
        )
    )


def _aggregate_single_listing_guests(pairs: DataFrame) -> DataFrame:
    """Collapse single-listing guests into one row per listing and review count.

    Effects are linear in `excess`, so its mean weighted by `guests` gives the same result as the
    individual rows. Most guests review only one listing, so each iteration handles far fewer rows.
    """
    listings_per_guest = count_by_key(pairs, ["reviewer_id"], "listings")
    guest_key = when(col("listings") > 1, col("reviewer_id")).alias("identity")
    return (
        skew_join(pairs, listings_per_guest, ["reviewer_id"])
        .groupBy("listing_id", "reviews", guest_key)
        .agg(
            F.min("reviewer_id").alias("reviewer_id"),
            avg("excess").alias("excess"),
            count("*").alias("guests"),
        )
        .drop("identity")
    )


def guest_adjusted_scores(
    scored: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Compute each listing's mean sentiment, adjusted for guest bias.

    A score is modelled as the global mean plus a listing effect and a guest effect, fitted by
    alternating least squares. `damping` acts as that many average reviews, shrinking small
    samples towards the global mean.
    """
    totals = materialize(
        scored.filter(is_english())
        .dropna(subset=["listing_id", "reviewer_id"])
        .groupBy("listing_id", "reviewer_id")
        .agg(count("*").alias("reviews"), F.sum(scaled_score()).alias("points"))
    )
    global_mean = (
        totals.agg(mean_score(F.sum("points"), F.sum("reviews"))).first()[0] or 0.0
    )
    residual = col("points") / 10**SCORE_DECIMAL_PLACES - col("reviews") * global_mean
    pairs = materialize(
        _aggregate_single_listing_guests(totals.withColumn("excess", residual))
    )

    def fit_listing_effects(with_guest_effects: DataFrame) -> DataFrame:
        effect = f"sum(guests * (excess - reviews * effect)) / (sum(guests * reviews) + {damping})"
        return with_guest_effects.groupBy("listing_id").agg(
            expr(effect).alias("effect"), expr("sum(guests * reviews) AS all_reviews")
        )

    def fit_guest_effects(with_listing_effects: DataFrame) -> DataFrame:
        effect = f"sum(excess - reviews * effect) / (sum(reviews) + {damping})"
        return with_listing_effects.groupBy("reviewer_id").agg(
            expr(effect).alias("effect")
        )

    listing_effects = fit_listing_effects(pairs.withColumn("effect", lit(0.0)))
    for iteration in range(1, iterations):
        guest_effects = fit_guest_effects(
            skew_join(pairs, listing_effects, ["listing_id"])
        )
        listing_effects = fit_listing_effects(
            skew_join(pairs, guest_effects, ["reviewer_id"])
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            listing_effects = materialize(listing_effects)
    return listing_effects.select(
        "listing_id",
        col("all_reviews").alias("reviews"),
        (col("effect") + global_mean).alias("adjusted_score"),
    )
