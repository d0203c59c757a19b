"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from stayledger.operators import incremental
from stayledger.operators.incremental import anti_join_by_keys
from stayledger.operators.joins import skew_join, unseen_rows
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.plans import gold, silver
from stayledger.queries import builds
from stayledger.queries.catalog import all_queries
from stayledger.queries.dataset import Dataset
from stayledger.reports import maps
from stayledger.schemas import REVIEWS_FEED
from stayledger.sources.scratch import materialize
from tests.support import get_final_plan, rows

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def largest_task_share(df) -> float:
    sizes = (
        df.select(spark_partition_id().alias("task")).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


def test_report_requires_no_broadcast_cartesian_product_or_python_udf(data, settings):
    settings(NO_BROADCAST_SETTINGS)
    assert not re.search("Broadcast|Cartesian|Python", get_final_plan(data.report))


def test_scoring_cleans_and_tokenizes_once_without_extra_shuffle(data):
    cleaned = silver.silver_reviews(data.table("reviews_raw"))
    scored = gold.gold_review_sentiment(cleaned, data.analyzer)
    plan = get_final_plan(scored.where("sentiment_label = 'Negative'"))
    assert plan.count("Exchange ") == 1
    assert plan.count("[a-z]+") == 1
    assert plan.count("<[^>]+>") == 1


@pytest.mark.parametrize("table", ["listings", "reviews", "registry"])
def test_versions_are_partially_deduplicated_before_shuffle(data, table):
    after_shuffle, before_shuffle, *_ = get_final_plan(getattr(data, table)).split(
        "Exchange "
    )
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)
    assert "Window " in after_shuffle


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_final_plan(
        repartition_if_needed(spark.range(99, numPartitions=2 * cores), 2)
    )
    assert "Exchange" in get_final_plan(
        repartition_if_needed(spark.range(99, numPartitions=1), 2)
    )


def test_single_delivery_read_uses_predicate_pushdown(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    file_plan = get_final_plan(data.deliveries.rows(REVIEWS_FEED, [data.run_date]))
    assert re.search(r"feed_records.*PushedFilters: .*EqualTo\(file_id,", file_plan)
    date_plan = get_final_plan(data.delivery("reviews_raw", data.run_date))
    assert "EqualTo(snapshot_date," in date_plan


def test_report_scan_prunes_unused_columns(data, store):
    stored = gold.publish_listings(data.listings, data.registry, data.scored, store)
    scanned = re.search(
        r"FileScan parquet \[(.*?)\]", get_final_plan(maps.listing_heat_map(stored))
    )[1]
    expected = ["latitude", "longitude", "license_status", "my_est_annual_revenue"]
    assert re.findall(r"(\w+)#", scanned) == expected


@pytest.mark.parametrize(
    "name, column",
    [
        ("review_listing_as_of", "comments"),
        ("listing_activity_spells", "comments"),
        ("price_outliers", "price"),
        ("revenue_estimate_gap", "price"),
        ("host_concentration", "price"),
        ("license_near_matches", "price"),
    ],
)
def test_reused_input_is_cleaned_once(spark, sample_dir, name, column):
    plan = get_final_plan(all_queries()[name](spark, sample_dir))
    assert len(re.findall(rf"FileScan parquet \[\S*\b{column}#", plan)) == 1


def test_anti_join_with_few_new_rows_avoids_shuffling_large_table(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    existing = spark.range(50_000)
    incoming = spark.range(50_003).selectExpr(
        "nullif(id, 50001) AS id", "string(id) AS text"
    )
    new_rows = anti_join_by_keys(incoming, existing, ["id"], materialize)
    assert rows(new_rows) == [(50_000, "50000"), (50_002, "50002"), (None, "50001")]
    assert "SortMergeJoin" not in get_final_plan(new_rows)


def test_restarted_refresh_does_not_repeat_cleaning_or_deduplication(data, monkeypatch):
    cleaned_counts = []
    incoming_plans = []
    review_versions = silver.review_versions

    def spy_review_versions(raw, **options):
        cleaned_counts.append(raw.count())
        return review_versions(raw, **options)

    def spy_unseen_rows(incoming, existing, keys):
        incoming_plans.append(get_final_plan(incoming))
        return unseen_rows(incoming, existing, keys)

    monkeypatch.setattr(silver, "review_versions", spy_review_versions)
    monkeypatch.setattr(incremental, "unseen_rows", spy_unseen_rows)
    builds.refresh_gold_after_stop(data.spark, data.folder)
    assert sum(cleaned_counts) == data.table("reviews_raw").count()
    assert ["Exchange" in plan for plan in incoming_plans] == [False, False]


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark, settings):
    settings(LOW_SKEW_THRESHOLD_SETTINGS)
    facts = spark.range(90_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined = skew_join(facts, facts.groupBy("key").count(), ["key"])
    assert largest_task_share(joined.where("id + count > 0")) < 0.1


def test_null_licenses_do_not_skew_registry_join(spark, settings):
    settings(NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    listings = spark.range(8000).selectExpr(
        "id AS listing_id", "IF(id = 1, 'A', NULL) str_license"
    )
    registry = spark.range(9).selectExpr("chr(65 + id) AS registration_number")
    matched = gold.match_registry(listings, registry)
    assert largest_task_share(matched.where("registration_number IS NULL")) < 0.2
