"""Tests for incremental scoring, restarts, merges and the CLI."""

import gzip
import shutil
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct

from stayledger import cli
from stayledger.plans import gold, merges, publishing, refresh, silver, tables
from stayledger.queries.dataset import INPUT_TABLES, Dataset
from stayledger.schemas import FEEDS
from stayledger.sources.csv_feeds import MissingFeedError
from stayledger.sources.landing import resolve_date
from stayledger.sources.store import read_table
from tests.support import (
    parse_iso_date,
    get_final_plan,
    create_input_df,
    listing,
    review,
    rows,
    run_sql,
    write_parquet,
)

MAY = parse_iso_date("2025-05-01")
JUNE = parse_iso_date("2025-06-01")
JULY = parse_iso_date("2025-07-01")

# Synthetic CSV exports for one delivery: listings, reviews and the registry.
EXPORTS = (
    "id,price,availability_365,license\n1,$10,360, str-1\n2,$20,365,\n",
    "listing_id,id,comments\n1,1,It was great\n1,2,It was bad\n9,3,It was great\n",
    "_id,operator_registration_number\n1,STR-1\n",
)


def publish(root: Path, date, exports=EXPORTS) -> str:
    delivery_dir = root / date.isoformat()
    delivery_dir.mkdir()
    for feed, export in zip(FEEDS, exports):
        compress = gzip.compress if feed.compression == "gzip" else bytes
        (delivery_dir / feed.file_name).write_bytes(compress(export.encode()))
    return str(root)


def build_silver_reviews(spark, *records):
    return silver.silver_reviews(create_input_df(spark, "reviews_raw", list(records)))


def get_table_versions(store) -> list[int]:
    return [store.version(table) for table in tables.REFRESHED_TABLES]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_scores_each_review_id_once_including_null(
    spark, store, analyzer, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})

    def score(*records):
        scored_df = gold.score_new_reviews(
            build_silver_reviews(spark, *records), store, analyzer
        )
        return rows(scored_df, "review_id", "sentiment_label")

    score(review(1), review(2), review(None))
    next_batch = (
        review(2, "It was bad"),
        review(None),
        review(3, "It was bad", date="2016-01-01"),
    )
    expected = [(1, "Positive"), (2, "Positive"), (3, "Negative"), (None, "Positive")]
    assert score(*next_batch) == expected
    assert score(*next_batch) == expected
    stored_dtypes = dict(read_table(store, tables.SCORED_REVIEWS).dtypes)
    assert stored_dtypes["results"] == "struct<lang:string,score:double>"


def test_scoring_catches_up_after_skipped_run(spark, store, awkward_dir):
    data = Dataset(spark, awkward_dir)
    first_date, _, last_date = data.run_dates("reviews_raw")
    for date in (first_date, last_date):
        bronze_df = data.delivered_by("reviews_raw", date)
        scored_df = gold.score_bronze_reviews(bronze_df, store, data.analyzer, date)
    assert rows(scored_df, "review_id") == rows(data.reviews, "review_id")
    assert set(rows(scored_df, "scored_on")) == {(first_date,), (last_date,)}


def test_scoring_prunes_fully_processed_deliveries(
    spark, store, tmp_path, analyzer, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    old_records = [
        review(1),
        review(2, "No review"),
        review(3, None),
        review(4, date="soon"),
    ]
    history = [*old_records, review(5, snapshot_date=JUNE)]
    write_parquet(tmp_path / "reviews_raw.parquet", "reviews_raw", history)
    data, plans = Dataset(spark, str(tmp_path)), []

    def spy_analyzer(reviews, column):
        plans.append(get_final_plan(reviews))
        return analyzer(reviews, column)

    for date in (MAY, JUNE, JUNE):
        scored_df = gold.score_bronze_reviews(
            data.delivered_by("reviews_raw", date), store, spy_analyzer
        )
    assert rows(scored_df, "review_id") == [(1,), (5,)]
    assert f"GreaterThanOrEqual(snapshot_date,{JUNE})" in plans[1]
    assert "FileScan" not in plans[2]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_bronze_reviews_are_scored_by_first_run_with_valid_version(
    spark, store, analyzer, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})

    def score(date, *records):
        bronze_df = create_input_df(spark, "reviews_raw", list(records))
        scored_df = gold.score_bronze_reviews(bronze_df, store, analyzer, date)
        return rows(scored_df, "review_id", "sentiment_label", "scored_on")

    first_batch = review(1), review(2, "No review"), review(None, None)
    next_batch = (
        review(1, "It was bad", date="2025-02-01", snapshot_date=JULY),
        review(2, snapshot_date=JULY),
        review(None, snapshot_date=JULY),
        review(3, snapshot_date=JULY),
        review(3, "It was bad", date="2025-02-01", snapshot_date=JUNE),
    )
    assert score(MAY) == []
    assert score(MAY, *first_batch) == [(1, "Positive", MAY)]
    expected = [(1, "Positive", MAY), (2, "Positive", JULY), (3, "Negative", JULY)]
    assert score(JULY, *first_batch, *next_batch, *next_batch) == [
        *expected,
        (None, "Positive", JULY),
    ]
    assert (4, "Positive", JULY) in score(
        JULY, *first_batch, *next_batch, review(4, snapshot_date=None)
    )
    assert (5, "Positive", JULY) in score(
        JULY, *first_batch, *next_batch, review(5, snapshot_date=MAY)
    )


def test_corrupt_scored_table_is_not_treated_as_initial_load(spark, store, analyzer):
    gold.score_new_reviews(build_silver_reviews(spark, review(1)), store, analyzer)
    # Simulate a corrupt Parquet file.
    (Path(store.location(tables.SCORED_REVIEWS)) / "part-9.parquet").write_text(
        "not Parquet"
    )
    files_before = sorted(Path(store.root).rglob("*.parquet"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        gold.score_new_reviews(
            build_silver_reviews(spark, review(1), review(2)), store, analyzer
        )
    assert sorted(Path(store.root).rglob("*.parquet")) == files_before


def test_refresh_defaults_to_today_and_is_idempotent(store, tmp_path, analyzer):
    landing_dir = publish(tmp_path, resolve_date())
    columns = (
        "listing_id",
        "license_status",
        "my_est_annual_revenue",
        *gold.PUBLISHED_COUNTS.values(),
    )
    expected = [
        (1, "Active", Decimal(50), 2, 1, 1),
        (2, "Inactive", Decimal(0), 0, 0, 0),
    ]
    for _ in range(2):
        assert (
            rows(refresh.refresh_all(store, landing_dir, analyzer), *columns)
            == expected
        )
        counts = [read_table(store, table).count() for table in tables.REFRESHED_TABLES]
        assert counts == [2, 3, 1, 2, 3, 1, 3, 2]


def test_missing_feed_fails_before_any_table_is_written(store, tmp_path, analyzer):
    with pytest.raises(MissingFeedError):
        refresh.refresh_all(store, publish(tmp_path, MAY, EXPORTS[:2]), analyzer, MAY)
    assert not any(get_table_versions(store))


def test_failed_stage_skips_downstream_stages(store, tmp_path, analyzer):
    landing_dir = publish(tmp_path, MAY, ("id,price\n1,on request\n", *EXPORTS[1:]))
    with pytest.raises(silver.MalformedRowsError):
        refresh.refresh_all(store, landing_dir, analyzer, MAY, strict=True)
    assert store.has(tables.BRONZE_LISTINGS)
    assert not store.has(tables.SCORED_REVIEWS) and not store.has(tables.GOLD_LISTINGS)


def test_gold_refresh_recovers_from_failure_after_scoring(
    spark, store, tmp_path, analyzer, monkeypatch
):
    refresh.refresh_all(store, publish(tmp_path, MAY), analyzer, MAY)
    silver.build_reviews(
        create_input_df(spark, "reviews_raw", [review(4, listing_id=2)]), store
    )

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "publish_listings", fail_publish)
        refresh.refresh_gold(store, analyzer)
    columns = "listing_id", "total_reviews"
    assert rows(read_table(store, tables.GOLD_LISTINGS), *columns) == [(1, 2), (2, 0)]
    assert rows(refresh.refresh_gold(store, analyzer), *columns) == [(1, 2), (2, 1)]


def ids_by_public_name(data_dir: Path) -> dict[str, list]:
    id_columns = {
        "raw.listings_raw": pq.read_table(data_dir / "listings_raw.parquet")["id"],
        "raw.reviews_raw": pq.read_table(data_dir / "reviews_raw.parquet")["id"],
        "raw.str_reg_raw": pq.read_table(data_dir / "str_reg_raw.parquet")["_id"],
        "silver.listings_silver": run_sql(data_dir, "silver_listings")["listing_id"],
        "silver.reviews_silver": run_sql(data_dir, "silver_reviews")["review_id"],
        "silver.str_reg_silver": run_sql(data_dir, "silver_registrations")["_id"],
        "gold.listings_gold": run_sql(data_dir, "licensed_listings")["listing_id"],
    }
    return {name: column.to_pylist() for name, column in id_columns.items()}


def replay_in_sql(data_dir: str, work_dir: Path) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected backfill log and per-table totals using DuckDB and a dict of scores."""
    files = pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()
    bronze = {
        "listings_raw": "listings",
        "reviews_raw": "reviews",
        "str_reg_raw": "registrations",
    }
    records_by_table = {
        t: run_sql(data_dir, f"loaded_{name}").to_pylist() for t, name in bronze.items()
    }
    scores, listings, run_log, ids_by_table, totals = {}, [], [], {}, []
    for date in sorted({file["snapshot_date"] for file in files}):
        landed_files = {
            file["file_name"] for file in files if file["snapshot_date"] == date
        }
        is_complete = all(feed.file_name in landed_files for feed in FEEDS)
        previous_count = len(scores)
        if is_complete:
            snapshot_dir = work_dir / date.isoformat()
            for table, records in records_by_table.items():
                snapshot_records = [
                    row for row in records if row["snapshot_date"] == date
                ]
                write_parquet(
                    snapshot_dir / f"{table}.parquet", table, snapshot_records
                )
            for table in INPUT_TABLES.keys() - bronze.keys():
                (snapshot_dir / f"{table}.parquet").symlink_to(
                    f"{data_dir}/{table}.parquet"
                )
            listings = run_sql(snapshot_dir, "licensed_listings").to_pylist()
            for row in run_sql(snapshot_dir, "gold_review_sentiment").to_pylist():
                scores.setdefault(row["review_id"], row)
            ids_by_table = ids_by_public_name(snapshot_dir) | {
                "gold.reviews_sentiment": list(scores)
            }
        for name, ids in ids_by_table.items():
            totals.append((date, *name.split("."), len(ids), sum(filter(None, ids))))
        listing_ids = {row["listing_id"] for row in listings} - {None}
        label_counts = Counter(
            s["sentiment_label"]
            for s in scores.values()
            if s["listing_id"] in listing_ids
        )
        run_summary = (
            date,
            "done" if is_complete else "failed",
            len(scores) - previous_count,
            len(scores),
        )
        active_count = sum(row["license_status"] == "Active" for row in listings)
        revenue = sum(row["my_est_annual_revenue"] or 0 for row in listings)
        review_counts = (
            label_counts.total(),
            label_counts["Positive"],
            label_counts["Negative"],
        )
        run_log.append(
            (*run_summary, len(listings), active_count, revenue, *review_counts)
        )
    return run_log, totals


def test_registers_tables_from_store_root_once_all_exist(store, tmp_path, analyzer):
    refresh.refresh_bronze_silver(store, publish(tmp_path, MAY), MAY)
    assert (
        publishing.register_published_tables(store.spark, store.root, "copied_") == []
    )
    refresh.refresh_gold(store, analyzer)
    new_session = store.spark.newSession()
    copied_root = shutil.copytree(store.root, tmp_path / "copy")
    assert (
        len(
            publishing.register_published_tables(
                new_session, str(copied_root), "copied_"
            )
        )
        == 8
    )
    assert new_session.table("copied_gold.reviews_sentiment").count() == 3


def test_listing_upsert_ignores_stale_and_duplicate_records(spark, store):
    def upsert(date, *records):
        merged_df = merges.upsert_listings(
            create_input_df(spark, "listings_raw", list(records)), date, store
        )
        audit_columns = "first_seen", "last_changed", "updates"
        return rows(merged_df, "listing_id", "price_per_night", *audit_columns)

    upsert(MAY, listing(1, price="1"), listing(None, price="2"))
    updated_listing = listing(1, price="3", last_scraped="2025-05-30")
    expected = [(1, 3, MAY, JUNE, 1), (None, 2, MAY, MAY, 0)]
    assert upsert(JUNE, updated_listing) == expected
    assert (
        upsert(
            JULY, updated_listing, listing(None, price="1", last_scraped="2024-01-01")
        )
        == expected
    )


def test_sync_scores_only_new_and_edited_texts(spark, store, analyzer):
    def echo_analyzer(df, column):
        results_col = struct(col(column).alias("lang"), lit(0.0).alias("score"))
        return df.withColumn("results", results_col)

    initial_df = build_silver_reviews(
        spark, review(1), review(2), review(3), review(None)
    )
    assert (
        rows(merges.sync_scored_reviews(initial_df, store, analyzer), "action")
        == [("inserted",)] * 4
    )
    updated_df = build_silver_reviews(
        spark,
        review(1, "edited"),
        review(2, listing_id=7),
        review(4, "added"),
        review(None),
    )
    actions = dict(
        rows(
            merges.sync_scored_reviews(updated_df, store, echo_analyzer),
            "review_id",
            "action",
        )
    )
    assert actions == {
        1: "rescored",
        2: "updated",
        3: "deleted",
        4: "inserted",
        None: "kept",
    }
    assert set(
        rows(merges.sync_scored_reviews(updated_df, store, analyzer), "action")
    ) == {("kept",)}
    stored_df = read_table(store, tables.SCORED_REVIEWS)
    expected = [(1, 1, "edited"), (2, 7, "en"), (4, 1, "added"), (None, 1, "en")]
    assert rows(stored_df, "review_id", "listing_id", "detected_lang") == expected


def test_cli_runs_end_to_end_from_landed_files_to_sql(spark, store, tmp_path):
    path_args = ["--landing", publish(tmp_path, MAY), "--store", store.root]
    cli.main(["load", *path_args, "--date", "2025-05-01"])
    cli.main(["score", "--store", store.root])
    cli.main(["backfill", *path_args])
    statement = "SELECT listing_id, pos_reviews, neg_reviews FROM gold_listings"
    cli.main(
        ["sql", statement, "--store", store.root, "--output", str(tmp_path / "out")]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, 1, 1), (2, 0, 0)]


def test_cli_loads_named_scorer_without_fallback(spark, store, tmp_path, caplog):
    command = [
        "watch",
        "--landing",
        publish(tmp_path, MAY),
        "--store",
        store.root,
        "--catalog",
    ]
    with pytest.raises(AttributeError):
        cli.main([*command, "--scorer", "stayledger.operators.scorers:absent"])
    assert not any(get_table_versions(store))
    cli.main([*command, "--scorer", "stayledger.operators.scorers:punctuation_scorer"])
    assert (
        rows(spark.table("gold.reviews_sentiment"), "detected_lang") == [("other",)] * 3
    )
    assert "catalog is in memory" in caplog.text


def test_cli_lists_and_runs_named_queries(spark, awkward_dir, capsys):
    cli.main(["list"])
    assert "classify_licenses" in capsys.readouterr().out
    cli.main(["query", "classify_licenses", "--data", awkward_dir])
    assert "Gov Approved" in capsys.readouterr().out
