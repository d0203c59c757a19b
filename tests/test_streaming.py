"""Tests that streaming and batch results match regardless of batching, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stayledger.operators.analysis import analyze_text
from stayledger.operators.language import build_language_profiles
from stayledger.operators.sentiment import sentiment_lexicon
from stayledger.plans import refresh, tables
from stayledger.queries.dataset import INPUT_TABLES, Dataset
from stayledger.schemas import REVIEWS_FEED
from stayledger.session import create_small_df
from stayledger.sources.landing import write_landing_receipt, land_deliveries
from stayledger.sources.scratch import materialize
from stayledger.sources.store import Store, read_table
from stayledger.streaming import current, demand, ingest
from stayledger.streaming.io import KeyedTable, read_parquet_stream
from tests.awkward_data import DELIVERY_DATES
from tests.support import (
    assert_matches_sql,
    listing,
    review,
    rows,
    run_sql,
    write_parquet,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def own_scratch(tmp_path_factory, monkeypatch):
    """Provide an isolated checkpoint directory that no other application writes to."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "stayledger.sources.scratch._shared_root", lambda spark: str(scratch_dir)
    )
    return scratch_dir


def delete_last_checkpoint_commit(store: Store) -> None:
    """Simulate a crash between a micro-batch's writes and its checkpoint commit."""
    commit = max(
        Path(store.root).glob("*/*/_checkpoint/commits/[0-9]*"),
        key=lambda c: int(c.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed_in_parts(spark, store, tmp_path):
    """Return a runner that restarts a query for each input batch, replaying the previous batch."""

    def run_batches(table: str, batches: list[list[dict]], start_query) -> None:
        input_dir = tmp_path / "inbox"
        for batch_id, batch in enumerate(batches):
            if batch_id:
                delete_last_checkpoint_commit(store)
            write_parquet(input_dir / f"{batch_id}.parquet", table, batch)
            start_query(
                read_parquet_stream(spark, str(input_dir), INPUT_TABLES[table])
            ).awaitTermination()

    return run_batches


def split_into_shuffled_batches(data: Dataset, table: str) -> list[list[dict]]:
    records = pq.read_table(data.path(table)).to_pylist()
    random.Random(1).shuffle(records)
    return [records[start::3] for start in range(3)]


def assert_final_state_matches_sql(df, data: Dataset, query_name: str) -> None:
    columns = run_sql(data.folder, query_name).column_names
    assert_matches_sql(df.select(*columns), data.folder, query_name)


def test_listing_status(data, store, feed_in_parts):
    registry_df = materialize(data.registry)
    feed_in_parts(
        "listings_raw",
        split_into_shuffled_batches(data, "listings_raw"),
        lambda stream_df: current.track_listing_status(stream_df, registry_df, store),
    )
    assert_final_state_matches_sql(
        current.get_live_listings_table(store).read(), data, "stream_listing_status"
    )


def test_weekly_volume(data, store, feed_in_parts):
    listings_df = materialize(data.listings)
    feed_in_parts(
        "reviews_raw",
        split_into_shuffled_batches(data, "reviews_raw"),
        lambda stream_df: demand.track_weekly_volume(stream_df, listings_df, store),
    )
    assert_final_state_matches_sql(
        demand.get_weekly_volume_table(store).read(),
        data,
        "stream_weekly_review_volume",
    )


@pytest.mark.parametrize("max_inline", [1000, 0], ids=["inline", "joined"])
def test_alerts(data, store, feed_in_parts, own_scratch, max_inline):
    profiles = build_language_profiles(data.table("language_words"), max_inline)
    lexicon = sentiment_lexicon(data.table("sentiment_lexicon"), max_inline)
    analyzer = partial(analyze_text, profiles=profiles, lexicon=lexicon)
    scratch_before = set(own_scratch.iterdir())
    feed_in_parts(
        "reviews_raw",
        split_into_shuffled_batches(data, "reviews_raw"),
        lambda stream_df: demand.raise_negative_review_alerts(
            stream_df, store, analyzer
        ),
    )
    assert set(own_scratch.iterdir()) == scratch_before
    alerts_df = read_table(store, tables.NEGATIVE_REVIEW_ALERTS)
    assert_final_state_matches_sql(alerts_df, data, "stream_negative_review_alerts")


def test_batch_refresh_reuses_streamed_scores(data, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for dates in (DELIVERY_DATES[:1], DELIVERY_DATES[1:]):
        for date in dates:
            ingest.deliver_reviews(data.delivery("reviews_raw", date), input_dir, date)
        ingest.score_arriving_reviews(
            store, input_dir, data.analyzer
        ).awaitTermination()
        delete_last_checkpoint_commit(store)
    silver_tables = refresh.Silver(data.listings, data.reviews, data.registry)
    report_df = refresh.refresh_gold(store, data.analyzer, silver_tables)
    scored_df = read_table(store, tables.SCORED_REVIEWS)
    assert_final_state_matches_sql(scored_df, data, "stream_score_new_reviews")
    (reported_count,) = report_df.agg(F.sum("total_reviews")).first()
    assert reported_count == scored_df.join(report_df, "listing_id").count()


def test_delivery_spanning_triggers_is_scored_only_when_complete(
    spark, store, tmp_path, analyzer
):
    input_dir = str(tmp_path / "inbox")
    delivery_path = f"{DELIVERY_DATES[0]}/{ingest.TYPED_REVIEWS}"
    for file_index, record in enumerate(
        [review(1), review(1, "It was bad", date="2025-02-01")]
    ):
        write_parquet(
            Path(input_dir, delivery_path, f"{file_index}.parquet"),
            "reviews_raw",
            [record],
        )
        ingest.score_arriving_reviews(store, input_dir, analyzer).awaitTermination()
        assert not store.has(tables.SCORED_REVIEWS)
    Path(input_dir, delivery_path, "_SUCCESS").touch()
    write_landing_receipt(spark, input_dir, delivery_path)
    ingest.score_arriving_reviews(store, input_dir, analyzer).awaitTermination()
    assert rows(read_table(store, tables.SCORED_REVIEWS), "sentiment_label") == [
        ("Negative",)
    ]


@pytest.mark.parametrize("job", ["status", "counts", "volume"])
def test_micro_batch_updates_only_incoming_keys(spark, data, store, tmp_path, job):
    start_query = {
        "status": partial(current.track_listing_status, registry=data.registry),
        "counts": partial(current.track_sentiment_counts, analyzer=data.analyzer),
        "volume": partial(demand.track_weekly_volume, listings=data.listings),
    }[job]
    table, make_record = (
        ("listings_raw", listing) if job == "status" else ("reviews_raw", review)
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), INPUT_TABLES[table])
    for batch_id, ids in enumerate([range(500), [500], [501, 502]]):
        if batch_id == 2:
            # Corrupt the existing files so the batch fails if it reads any stored row.
            for file in Path(store.root).glob("live/*/run-*/*.parquet"):
                file.write_text("not Parquet")
        write_parquet(
            tmp_path / f"inbox/{batch_id}.parquet", table, list(map(make_record, ids))
        )
        query = start_query(stream_df, store=store)
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (503, 2)


def test_counts_update_exactly_once_after_mid_batch_crash(
    spark, store, tmp_path, analyzer, monkeypatch
):
    def run_stream():
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), INPUT_TABLES["reviews_raw"]
        )
        current.track_sentiment_counts(stream_df, store, analyzer).awaitTermination()

    def fail_counts_publish(self, table, version, original_publish=Store.publish):
        if table == tables.LIVE_SENTIMENT_COUNTS:
            raise InterruptedError
        original_publish(self, table, version)

    write_parquet(tmp_path / "inbox/1.parquet", "reviews_raw", [review(1)])
    run_stream()
    updated_review = review(1, "It was bad", listing_id=2, date="2025-02-01")
    write_parquet(tmp_path / "inbox/2.parquet", "reviews_raw", [updated_review])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", fail_counts_publish)
        run_stream()
    assert rows(current.read_live_sentiment_counts(store)) == [(1, 1, 1, 0, 0, 0)]
    run_stream()
    assert rows(current.read_live_sentiment_counts(store)) == [(2, 1, 0, 1, 0, 0)]


def test_files_are_ingested_exactly_once_across_restart_and_redelivery(
    data, store, tmp_path
):
    landing_dir = str(tmp_path / "landing zone")
    query = ingest.load_landed_reviews(store, landing_dir, interval="1 second")
    try:
        land_deliveries(data.deliveries, landing_dir, DELIVERY_DATES[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_checkpoint_commit(store)
    land_deliveries(data.deliveries, landing_dir, DELIVERY_DATES[:2], [REVIEWS_FEED])
    ingest.load_landed_reviews(store, landing_dir).awaitTermination()
    assert_final_state_matches_sql(
        ingest.read_review_history(store), data, "stream_landed_reviews"
    )


@pytest.mark.parametrize("adds", [False, True], ids=["replacing", "adding"])
def test_keyed_table_merges_batches_with_bounded_directory_count(spark, store, adds):
    table = KeyedTable(
        store, "live/numbers", ["key"], {"value": F.sum} if adds else None
    )
    expected = {}
    for batch_id, key in enumerate([1, None, 2, None, 3, 2, 2, 1, 3]):
        table.apply(
            create_small_df(spark, [(key, batch_id)], "key int, value bigint"), batch_id
        )
        expected[key] = batch_id + adds * expected.get(key, 0)
        assert rows(table.read()) == sorted(expected.items(), key=repr)
    assert len(list(Path(store.folder(table.table)).glob("run-*"))) == 4
