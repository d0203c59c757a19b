"""Test feed landing and bronze loading with synthetic records, some deliberately malformed."""

import gzip
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stayledger.plans import bronze, intake, tables
from stayledger.queries import loading_steps
from stayledger.queries.dataset import Dataset
from stayledger.schemas import FEEDS, LISTINGS_FEED, REGISTRY_FEED, REVIEWS_FEED
from stayledger.sources import csv_feeds
from stayledger.sources.deliveries import DeliveredFile, Deliveries
from stayledger.sources.landing import (
    land_deliveries,
    land_files,
    land_snapshot,
    list_landed_dates,
)
from stayledger.sources.store import read_date_partitions, read_table
from tests.support import assert_rows, parse_iso_date, create_input_df, rows

MAY = parse_iso_date("2025-05-01")
JUNE = parse_iso_date("2025-06-01")


def create_deliveries(spark, *files) -> Deliveries:
    headers, records = [], []
    for file_id, (date, name, header, texts) in enumerate(files):
        headers.append(DeliveredFile(file_id, date, name, header)._asdict())
        for text in texts:
            records.append(
                dict(record_id=len(records), file_id=file_id, record_text=text)
            )
    return Deliveries(
        create_input_df(spark, "feed_files", headers),
        create_input_df(spark, "feed_records", records),
    )


def read_part_files(folder: Path) -> list[bytes]:
    return [part_file.read_bytes() for part_file in sorted(folder.glob("part-*"))]


def test_landing_writes_header_per_part_file_and_preserves_records(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "2",
        }
    )
    texts = [f' {n} ,"é""\\"' for n in range(40)]
    deliveries = create_deliveries(
        spark, (MAY, REVIEWS_FEED.file_name, "id,comments", [*texts, ""])
    )
    [landed] = land_deliveries(deliveries, str(tmp_path))
    parts = [
        gzip.decompress(p).decode().split("\n")
        for p in read_part_files(tmp_path / landed.landed_path)
    ]
    assert len(parts) > 2
    assert {(part[0], part[-1]) for part in parts} == {("id,comments", "")}
    assert sorted(line for part in parts for line in part[1:-1]) == sorted(texts)
    assert (landed.records, landed.record_bytes) == (40, len("".join(texts).encode()))


def test_landing_rerun_overwrites_only_its_snapshot_date(spark, tmp_path):
    name = REGISTRY_FEED.file_name
    root = str(tmp_path)
    land_deliveries(
        create_deliveries(spark, (MAY, name, "_id", ["1"]), (JUNE, name, "_id", ["2"])),
        root,
    )
    may_parts = read_part_files(tmp_path / "2025-05-01" / name)
    land_deliveries(
        create_deliveries(
            spark, (JUNE, name, "_id", []), (JUNE, "other.csv", "a", ["1"])
        ),
        root,
    )
    assert read_part_files(tmp_path / "2025-05-01" / name) == may_parts
    assert read_part_files(tmp_path / "2025-06-01" / name) == [b"_id\n"]
    assert not (tmp_path / "2025-06-01" / "other.csv").exists()
    assert list_landed_dates(spark, root) == [MAY, JUNE]


def test_landing_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "2025-05-01").write_text("a file where the folder should be")
    with pytest.raises((PySparkException, Py4JJavaError)):
        land_deliveries(
            create_deliveries(spark, (MAY, REVIEWS_FEED.file_name, "id", ["1"])),
            str(tmp_path),
        )


def test_single_source_file_resolves_columns_by_name(store, tmp_path):
    content = 'Comments,,a.b,ID\n"x\r\n""y""\\",0,0,1.5\nNULL,0,0,2,more\n\nshort\nbad,0,0,oops\n'
    (tmp_path / "2025-05-01").mkdir()
    (tmp_path / "2025-05-01" / REVIEWS_FEED.file_name).write_bytes(
        gzip.compress(content.encode())
    )
    loaded = bronze.reload_snapshot(store, str(tmp_path), REVIEWS_FEED, MAY)
    expected = [(2, 'x\r\n"y"\\', None), (2, None, None), (None, "short", None)]
    assert rows(loaded, "id", "comments", "listing_id") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_valid_csv_round_trips_through_all_load_paths(spark, store, tmp_path, line_end):
    rng = random.Random(4)
    alphabet = '""",, \\\r\n\t\x00\x85\u2028\ufeff\uffff#aé😀'

    def random_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(7)))

    def encode_field(value: str) -> str:
        needs_quotes = any(char in value for char in '",\r\n') or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    values = [(random_text(), random_text(), random_text()) for _ in range(20_000)]
    records = [",".join(map(encode_field, row)) for row in values]
    columns = "date", "reviewer_name", "comments"
    deliveries = create_deliveries(
        spark, (MAY, REVIEWS_FEED.file_name, ",".join(columns), records)
    )
    land_files(deliveries, deliveries.manifest, str(tmp_path), line_end)
    landed = bronze.reload_snapshot(store, str(tmp_path), REVIEWS_FEED, MAY)
    land_snapshot(landed, str(tmp_path), REVIEWS_FEED, JUNE)
    exported = bronze.reload_snapshot(store, str(tmp_path), REVIEWS_FEED, JUNE)
    for loaded in (deliveries.rows(REVIEWS_FEED), landed, exported):
        assert_rows(
            loaded.select(*columns),
            [[value or None for value in row] for row in values],
        )


def test_all_feeds_load_identically_with_lf_and_crlf(
    spark, store, tmp_path, awkward_dir
):
    data, results = Dataset(spark, awkward_dir), []
    latest_files = [
        file for file in data.deliveries.manifest if file.snapshot_date == data.run_date
    ]
    for line_end in ("\n", "\r\n"):
        land_files(data.deliveries, latest_files, str(tmp_path), line_end)
        results.append(
            [rows(df) for df in bronze.reload_all(store, str(tmp_path), data.run_date)]
        )
    assert results[0] == results[1] and all(results[0])


@pytest.mark.parametrize(
    "texts", [['a\r\n"1\r\n2\r\n'], ["a,b\r\n1,2\r\n", "b,a\r\n2,1\r\n"]]
)
def test_crlf_read_raises_on_unclosed_quote_or_header_mismatch(spark, tmp_path, texts):
    for index, content in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_feeds.read_csv_lenient(spark, str(tmp_path)).collect()


def test_ingestion_writes_intake_tables_and_rerun_overwrites_them(store, tmp_path):
    def ingest(content: bytes) -> list[tuple]:
        (folder / REVIEWS_FEED.file_name).write_bytes(gzip.compress(content))
        summary = intake.ingest_snapshots(store, str(tmp_path))
        return rows(
            summary, "file_name", "records", "inferred_schema", "loaded", "rejected"
        )

    def read_rows(table: str, schema: str) -> list[tuple]:
        return rows(read_date_partitions(store, table, schema))

    (folder := tmp_path / "2025-05-01").mkdir()
    (folder / "notes.csv").write_bytes(b"\xef\xbb\xbfday\n2025-01-01")
    assert ingest(b'id,comments\r\n1,"a\r\n\r\nb\r"\r\n\r\noops,"x\ny"\r\n') == [
        ("notes.csv", 1, "day:date", None, None),
        (REVIEWS_FEED.file_name, 2, "id:string,comments:string", 1, 1),
    ]
    assert read_rows(tables.INTAKE_REVIEWS, "id bigint, comments string") == [
        (1, "a\r\n\r\nb\r")
    ]
    rejected = read_rows(tables.INTAKE_REJECTS, "bad_column string, record_text string")
    assert rejected == [("id", 'oops,"x\ny"')]
    assert len(read_rows(tables.INTAKE_PREVIEWS, "field_value string")) == 5

    ingest(b"id\n2\n")
    assert read_rows(tables.INTAKE_REVIEWS, "id bigint") == [(2,)]
    assert read_rows(tables.INTAKE_REJECTS, "reason string") == []


def test_strict_read_drops_ragged_records_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n3\n4,5,\n6,\n")
    df = csv_feeds.read_csv_strict(spark, str(tmp_path / "a.csv"))
    assert rows(df, "a") == [("1",), ("6",)]
    assert df.count() == 2


def test_read_raises_on_part_file_header_mismatch(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_feeds.read_csv_lenient(spark, str(tmp_path)).collect()


def test_missing_or_partially_written_feed_preserves_existing_table(
    spark, store, tmp_path
):
    land_deliveries(
        create_deliveries(spark, (MAY, REVIEWS_FEED.file_name, "id", ["1"])),
        str(tmp_path),
    )
    bronze.reload_snapshot(store, str(tmp_path), REVIEWS_FEED, MAY)
    partial_dir = tmp_path / "2025-06-01" / REVIEWS_FEED.file_name
    (partial_dir / "_temporary").mkdir(parents=True)
    (partial_dir / "part-0.txt").write_text("id\n2\n")
    for date in (JUNE, parse_iso_date("2025-07-01")):
        with pytest.raises(csv_feeds.MissingFeedError):
            bronze.reload_snapshot(store, str(tmp_path), REVIEWS_FEED, date)
    assert rows(read_table(store, tables.BRONZE_REVIEWS), "id") == [(1,)]


def test_every_record_is_either_loaded_or_quarantined(spark, store, awkward_dir):
    data = Dataset(spark, awkward_dir)
    loaded = bronze.reload_all(store, data.land(*FEEDS), data.run_date)
    rejected = rows(
        bronze.quarantine_rejects(data.deliveries, store), "snapshot_date", "file_name"
    )
    for feed, table in zip(FEEDS, loaded):
        records = data.deliveries.records_of(
            data.deliveries.files_of(feed, [data.run_date])
        )
        assert (
            table.count() + rejected.count((data.run_date, feed.file_name))
            == records.count()
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_schema_inference_scans_all_records(spark, tmp_path, line_end):
    records = ["1,1,2025-01-01,1"] * 500 + ['NULL,1.5,,"one\ntwo"']
    (tmp_path / "a.csv").write_text(line_end.join(["a,b,c,d", *records]))
    expected = [
        (1, "a", "int"),
        (2, "b", "double"),
        (3, "c", "date"),
        (4, "d", "string"),
    ]
    assert rows(csv_feeds.infer_csv_schema(spark, str(tmp_path))) == expected


def test_inferred_columns_match_source_header(spark, data_dir):
    header = Dataset(spark, data_dir).deliveries.files_of(LISTINGS_FEED)[-1].header_text
    inferred = sorted(
        rows(loading_steps.infer_csv_schema(spark, data_dir), "position", "name")
    )
    assert inferred == list(enumerate(header.split(","), start=1))
