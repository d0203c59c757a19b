"""Reports on host portfolios, market concentration, superhosts and operator networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from stayledger.functions.licenses import is_active
from stayledger.functions.measures import (
    exact_mean,
    finite_or_null,
    sum_money,
    safe_divide,
    total_revenue,
)
from stayledger.functions.parsing import parse_percent
from stayledger.operators.components import connected_components, with_component
from stayledger.operators.counting import count_by_key
from stayledger.operators.joins import skew_join
from stayledger.reports.market import review_totals
from stayledger.sources.scratch import materialize


def host_portfolios(gold: DataFrame) -> DataFrame:
    """Summarise each host's listings, licences, estimated revenue, reviews and top listing."""
    revenue = col("my_est_annual_revenue")
    revenue_sort_key = struct(
        revenue.isNull(), -revenue, isnull("listing_id"), "listing_id"
    )
    return (
        gold.dropna(subset="host_id")
        .groupBy("host_id")
        .agg(
            count("*").alias("listings"),
            count_if(is_active()).alias("active_listings"),
            count_distinct("neighbourhood").alias("neighbourhoods"),
            total_revenue(),
            *review_totals(),
            F.min(revenue_sort_key)["listing_id"].alias("top_listing_id"),
        )
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Measure host concentration and the share of multi-listing hosts' listings per neighbourhood.

    `concentration` is the Herfindahl index: the sum of the hosts' squared shares.
    """
    host_counts = count_by_key(
        listings.dropna(subset="host_id"), ["neighbourhood", "host_id"], "held"
    )
    host_totals = host_counts.groupBy("host_id").agg(
        F.sum("held").alias("held_anywhere")
    )
    listing_count = col("held")
    total_listings = F.sum("held")
    return (
        skew_join(host_counts, host_totals, ["host_id"])
        .groupBy("neighbourhood")
        .agg(
            total_listings.alias("listings"),
            count("*").alias("hosts"),
            F.min(struct(-listing_count, "host_id"))["host_id"].alias("top_host_id"),
            (F.max(listing_count) / total_listings).alias("top_host_share"),
            (F.sum(listing_count**2) / total_listings**2).alias("concentration"),
            (expr("sum(IF(held_anywhere > 1, held, 0))") / total_listings).alias(
                "multi_listing_share"
            ),
        )
    )


def superhost_comparison(gold: DataFrame) -> DataFrame:
    """Compare acceptance rate, price, rating and sentiment by superhost flag and response time."""
    total_reviews = F.sum("total_reviews")
    return gold.groupBy("host_is_superhost", "host_response_time").agg(
        count("*").alias("listings"),
        avg(parse_percent(col("host_acceptance_rate"))).alias("avg_acceptance"),
        exact_mean("price_per_night").alias("avg_price"),
        avg(finite_or_null(col("review_scores_rating"))).alias("avg_rating"),
        safe_divide(F.sum("pos_reviews"), total_reviews).alias("positive_share"),
        safe_divide(F.sum("neg_reviews"), total_reviews).alias("negative_share"),
    )


def operator_networks(gold: DataFrame) -> DataFrame:
    """Group hosts into networks: connected components over shared registered licences.

    Hosts sharing a licence are linked to the one with the lowest id rather than pairwise.
    """
    host_licenses = materialize(
        gold.dropna(subset="host_id")
        .groupBy("host_id", when(is_active(), col("str_license")).alias("license"))
        .agg(count("*").alias("listings"), total_revenue())
    )
    licensed = host_licenses.dropna(subset="license")
    min_host_ids = licensed.groupBy("license").agg(F.min("host_id").alias("first_user"))
    edges = skew_join(licensed, min_host_ids, ["license"])
    hosts = host_licenses.groupBy("host_id").agg(
        F.sum("listings").alias("listings"), F.sum("est_revenue").alias("est_revenue")
    )
    members = with_component(
        hosts, "host_id", connected_components(edges, "host_id", "first_user")
    )
    networks = members.groupBy("component").agg(
        count("*").alias("network_hosts"),
        F.sum("listings").alias("network_listings"),
        sum_money("est_revenue").alias("network_revenue"),
    )
    return skew_join(members, networks, ["component"]).select(
        "host_id",
        col("component").alias("network_id"),
        "network_hosts",
        "network_listings",
        "network_revenue",
    )
