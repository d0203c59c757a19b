"""Estimates from sketches and samples, for cases where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
    year,
)

from stayledger.operators.counting import count_by_key
from stayledger.operators.joins import skew_join
from stayledger.operators.ranking import top_n_per_group
from stayledger.operators.terms import explode_words
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.sources.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000

# Tracking this many phrases bounds each count's error at 1/4000 of all occurrences.
_MAX_TRACKED_PHRASES = 12_000


def guest_sketches(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of guests for each neighbourhood and year."""
    valid_reviews = reviews.dropna(subset=["reviewer_id", "review_date"])
    return (
        skew_join(
            valid_reviews,
            listings.select("listing_id", "neighbourhood"),
            ["listing_id"],
        )
        .groupBy("neighbourhood", year("review_date").alias("review_year"))
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("reviewer_id", _HLL_LG_CONFIG_K).alias("guests"),
        )
    )


def approx_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per neighbourhood and year, with totals, from `guest_sketches`.

    `rollup_level` is a bitmask: 2 means all neighbourhoods and 1 means all years.
    """
    cube = sketches.cube("neighbourhood", "review_year").agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("reviews").alias("reviews"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("guests_estimate"),
    )
    return cube.select(
        "rollup_level", "neighbourhood", "review_year", "reviews", "guests_estimate"
    )


def approx_price_percentiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate nightly price percentiles by room type and licence status."""
    fractions = [percent / 100 for percent in percentiles]
    price_stats = gold.groupBy("room_type", "license_status").agg(
        count("*").alias("listings"),
        percentile_approx("price_per_night", fractions, _PERCENTILE_ACCURACY).alias(
            "prices"
        ),
    )
    return price_stats.select("*", posexplode("prices")).select(
        "room_type",
        "license_status",
        get(lit(list(percentiles)), "pos").alias("price_percentile"),
        "listings",
        col("col").alias("price_estimate"),
    )


def frequent_phrases(scored: DataFrame, n: int = 25) -> DataFrame:
    """Return the `n` most frequent bigrams for each sentiment label.

    Each task emits one frequent-items sketch per label. If a sketch is incomplete and fewer than
    `n` phrases exceed its error bound, only that label falls back to an exact count.
    """
    phrases = explode_words(scored, REVIEW_TEXT).dropna(subset="phrase")
    sketch = expr(
        f"approx_top_k(phrase, {_MAX_TRACKED_PHRASES}, {_MAX_TRACKED_PHRASES}) AS frequent"
    )
    sketches = materialize(
        phrases.groupBy("sentiment_label").agg(
            count("*").alias("total_phrases"), sketch
        )
    )
    label_cols = ["sentiment_label", "total_phrases"]
    is_complete = (
        "aggregate(frequent.count, 0L, (total, uses) -> total + uses) = total_phrases"
    )
    is_sufficient = f"size(frequent) >= {n} OR {is_complete}"
    counts = sketches.filter(is_sufficient).select(*label_cols, inline("frequent"))
    if not (
        fallback_labels := sketches.filter(f"NOT ({is_sufficient})").select(*label_cols)
    ).isEmpty():
        fallback_phrases = phrases.join(broadcast(fallback_labels), "sentiment_label")
        counts = counts.union(
            count_by_key(fallback_phrases, [*label_cols, "phrase"], "count")
        )
    estimates = counts.toDF(*label_cols, "phrase", "count_estimate")
    order = desc("count_estimate")
    ranked = top_n_per_group(
        estimates, ["sentiment_label"], [order, "phrase"], n, "phrase_rank"
    )
    return ranked.select(
        "sentiment_label", "phrase_rank", "phrase", "count_estimate", "total_phrases"
    )


def sentiment_audit_sample(
    scored: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a random sample of reviews, stratified by language and label, for manual checking.

    Reviews are ranked by a seeded hash of their ids, so the sample does not depend on row order.
    `sample_weight` is the number of reviews that each sampled review represents.
    """
    stratum_cols = ["detected_lang", "sentiment_label"]
    reviews = scored.select(*stratum_cols, "review_id", REVIEW_TEXT)
    sample_hash = xxhash64(lit(seed), "review_id")
    sampled = top_n_per_group(
        reviews, stratum_cols, [sample_hash, "review_id"], per_stratum, "draw_number"
    )
    stratum_size = col("stratum_size")
    return sampled.join(
        count_by_key(reviews, stratum_cols, "stratum_size"), stratum_cols
    ).select(
        *stratum_cols,
        "draw_number",
        "review_id",
        REVIEW_TEXT,
        stratum_size,
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("sample_weight"),
    )
