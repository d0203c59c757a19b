"""Market reports on listing supply, pricing and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
)

from stayledger.functions.geo import has_valid_coordinates
from stayledger.functions.licenses import is_active
from stayledger.functions.measures import (
    MONEY_TYPE,
    exact_mean,
    sum_money,
    safe_divide,
    total_revenue,
)
from stayledger.operators.joins import join_group_values
from stayledger.operators.neighbours import find_nearest_neighbours
from stayledger.operators.quantiles import (
    exact_median,
    values_at_ranks,
    with_descending_rank,
)
from stayledger.operators.ranking import top_n_per_group
from stayledger.plans.gold import PUBLISHED_COUNTS
from stayledger.sources.scratch import materialize

_MARKET_KEYS = ["neighbourhood", "room_type"]


def review_totals() -> list[Column]:
    """Return aggregate expressions that sum the review counts of gold listings."""
    return [F.sum(name).alias(name) for name in PUBLISHED_COUNTS.values()]


def dashboard_cube(gold_df: DataFrame) -> DataFrame:
    """Aggregate the dashboard metrics for every combination of its three filters.

    `rollup_level` is a bitmask of the rolled-up dimensions (4 = neighbourhood, 2 = room type,
    1 = licence status), which distinguishes a subtotal from a null value.
    """
    dimensions = [*_MARKET_KEYS, "license_status"]
    cube_df = gold_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        count("*").alias("listings"),
        count_distinct("host_id").alias("hosts"),
        exact_mean("price_per_night").alias("avg_price"),
        total_revenue(),
        *review_totals(),
    )
    return cube_df.select("rollup_level", *cube_df.drop("rollup_level").columns)


def neighbourhood_ranking(gold_df: DataFrame) -> DataFrame:
    """Rank neighbourhoods by estimated revenue, with median price and active licence share."""
    totals_df = gold_df.groupBy("neighbourhood").agg(
        count("*").alias("listings"),
        (count_if(is_active()) / count("*")).alias("active_share"),
        total_revenue(),
    )
    medians_df = exact_median(
        gold_df, ["neighbourhood"], "price_per_night", "median_price"
    )
    neighbourhoods_df = materialize(
        join_group_values(totals_df, medians_df, ["neighbourhood"])
    )
    overall_revenue = neighbourhoods_df.agg(F.sum("est_revenue")).scalar()
    return with_descending_rank(
        neighbourhoods_df, "est_revenue", "revenue_rank"
    ).select(
        "neighbourhood",
        "listings",
        "median_price",
        "active_share",
        "est_revenue",
        safe_divide(col("est_revenue"), overall_revenue).alias("revenue_share"),
        "revenue_rank",
    )


def top_earning_listings(gold_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` listings by estimated revenue in each neighbourhood."""
    order_by = [desc("my_est_annual_revenue"), asc_nulls_last("listing_id")]
    with_revenue_df = gold_df.filter(isnotnull("my_est_annual_revenue"))
    return top_n_per_group(
        with_revenue_df, ["neighbourhood"], order_by, n, "revenue_rank"
    ).select(
        "neighbourhood",
        "revenue_rank",
        "listing_id",
        "host_id",
        "room_type",
        "price_per_night",
        "license_status",
        "my_est_annual_revenue",
    )


def price_outliers(listings: DataFrame, min_group_size: int = 8) -> DataFrame:
    """Return listings priced outside Tukey's fences for their neighbourhood and room type."""
    quartile_ranks = {"q1": lambda n: ceil(n / 4), "q3": lambda n: ceil(3 * n / 4)}
    prices_df = listings.select("listing_id", *_MARKET_KEYS, "price_per_night")
    quartiles_df = values_at_ranks(
        prices_df, _MARKET_KEYS, "price_per_night", quartile_ranks
    )
    eligible_groups_df = quartiles_df.filter(col("group_size") >= min_group_size)
    outlier_side = expr("""
        CASE WHEN price_per_night > q3 + 1.5 * (q3 - q1) THEN 'high'
             WHEN price_per_night < q1 - 1.5 * (q3 - q1) THEN 'low' END""")
    joined_df = join_group_values(prices_df, eligible_groups_df, _MARKET_KEYS)
    return joined_df.withColumn("side", outlier_side).dropna(subset="side")


def revenue_estimate_gap(gold_df: DataFrame) -> DataFrame:
    """Compare our availability-based revenue to the publisher's, by neighbourhood and room type.

    `blocked_listings` counts listings with zero availability and zero publisher revenue. They are
    closed, but our estimate treats them as fully booked.
    """
    own_est = col("my_est_annual_revenue")
    publisher_est = col("estimated_revenue_l365d")
    gaps_df = gold_df.withColumn("gap", own_est - publisher_est).dropna(subset="gap")
    totals_df = gaps_df.groupBy(*_MARKET_KEYS).agg(
        count("*").alias("listings"),
        sum_money(own_est).alias("own_revenue"),
        sum_money(publisher_est.cast(MONEY_TYPE)).alias("publisher_revenue"),
        count_if((col("availability_365") == 0) & (publisher_est == 0)).alias(
            "blocked_listings"
        ),
    )
    medians_df = exact_median(gaps_df, _MARKET_KEYS, "gap", "median_gap")
    return join_group_values(totals_df, medians_df, _MARKET_KEYS).select(
        *_MARKET_KEYS,
        "listings",
        "own_revenue",
        "publisher_revenue",
        safe_divide(col("own_revenue"), col("publisher_revenue")).alias(
            "revenue_ratio"
        ),
        "median_gap",
        "blocked_listings",
    )


def nearby_price_comparison(
    listings: DataFrame, k: int = 5, radius: int = 1000
) -> DataFrame:
    """Compare each listing's price to its `k` nearest neighbours of the same room type."""
    valid_df = listings.dropna(subset=["listing_id", "room_type"]).filter(
        has_valid_coordinates()
    )
    points_df = valid_df.selectExpr(
        "listing_id AS id",
        "room_type AS group",
        "latitude",
        "longitude",
        "price_per_night AS value",
    )
    sum_sql = f"aggregate(neighbours.value, CAST(0 AS {MONEY_TYPE}), (total, price) -> total + price)"
    return find_nearest_neighbours(materialize(points_df), k, radius).selectExpr(
        "id AS listing_id",
        "value AS price_per_night",
        "size(neighbours) AS comparables",
        "get(neighbours, 0).id AS nearest_listing_id",
        "get(neighbours, 0).metres AS nearest_metres",
        f"try_divide(double({sum_sql}), size(neighbours)) AS comparable_price",
    )
