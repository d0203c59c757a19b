"""The landing zone: one folder per run date, containing that date's snapshot of each feed.

Neither gzip nor multi-line CSV is splittable, so a landed feed is a folder of part files, each with
its own header. It is written and read with one task per part file. Once all parts are committed,
a receipt file under `receipts` notifies the streaming queries that monitor the landing zone.
"""

import datetime as dt
import fnmatch
import uuid
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from stayledger.schemas import FEEDS, Feed, infer_compression
from stayledger.session import run_concurrently, create_small_df
from stayledger.sources.csv_records import read_header_line, read_records
from stayledger.sources.deliveries import DeliveredFile, Deliveries
from stayledger.sources.files import create_file_atomically, is_file, list_names
from stayledger.sources.scratch import materialize

DATE_FOLDER_PATTERN = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
RECEIPTS_FOLDER = "receipts"

# A write keeps `_temporary` until all part files are committed, then adds `_SUCCESS`.
_TEMPORARY_FOLDER = "_temporary"
_SUCCESS_MARKER = "_SUCCESS"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

_FILES_SCHEMA = (
    "file_id bigint, snapshot_date date, file_name string, header_text string"
)
_RECORDS_SCHEMA = "record_id bigint, record_text string, file_id bigint"


class LandedFile(NamedTuple):
    """Control totals for one landed feed; `record_bytes` excludes headers and line endings."""

    landed_path: str
    snapshot_date: dt.date
    file_name: str
    records: int
    record_bytes: int


def resolve_date(date: dt.date | None = None) -> dt.date:
    """Return `date`, or today in UTC. Call once per run so the run can safely cross midnight."""
    return date or dt.datetime.now(dt.UTC).date()


def landed_path(feed: Feed, date: dt.date | None = None) -> str:
    """Return the path of `feed` for `date`, relative to the landing root."""
    return f"{resolve_date(date).isoformat()}/{feed.file_name}"


def list_landed_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """List the dates that have a folder under `root`, in ascending order."""
    return [
        dt.date.fromisoformat(n)
        for n in fnmatch.filter(list_names(spark, root), DATE_FOLDER_PATTERN)
    ]


def has_landed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file or a fully committed folder of part files."""
    if is_file(spark, path):
        return True
    names = list_names(spark, path)
    has_part_files = not all(name.startswith(("_", ".")) for name in names)
    return (
        has_part_files and _SUCCESS_MARKER in names and _TEMPORARY_FOLDER not in names
    )


def write_landing_receipt(spark: SparkSession, root: str, path: str) -> None:
    """Write a receipt notifying streams that `path`, relative to `root`, is fully committed."""
    # The receipt must not be empty: a file stream skips empty files and never revisits them.
    create_file_atomically(
        spark, f"{root}/{RECEIPTS_FOLDER}/{path}", uuid.uuid4().hex, path
    )


def read_landed(spark: SparkSession, root: str, date: dt.date) -> Deliveries:
    """Read the headers and records of all fully landed files for `date`, regardless of name."""
    folder = f"{root}/{date}"
    visible_names = [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]
    manifest = []
    record_dfs = [create_small_df(spark, [], _RECORDS_SCHEMA)]
    for file_id, name in enumerate(visible_names):
        if has_landed(spark, path := f"{folder}/{name}"):
            header = read_header_line(spark, path).removesuffix("\r")
            manifest.append(DeliveredFile(file_id, date, name, header))
            record_dfs.append(
                read_records(spark, path, header).withColumn("file_id", lit(file_id))
            )
    files_df = create_small_df(spark, manifest, _FILES_SCHEMA)
    return Deliveries(files_df, materialize(reduce(DataFrame.union, record_dfs)))


def land_snapshot(
    df: DataFrame, root: str, feed: Feed, date: dt.date | None = None
) -> str:
    """Write `df` as the CSV of `feed` for `date` in overwrite mode, and return the path."""
    path = f"{root}/{landed_path(feed, date)}"
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        quoteAll=True,
        lineSep="\n",
        compression=feed.compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    write_landing_receipt(df.sparkSession, root, landed_path(feed, date))
    return path


def _land_file(
    deliveries: Deliveries, file: DeliveredFile, root: str, line_end: str
) -> LandedFile:
    df = deliveries.records_of([file]).select("record_text")
    # Add a placeholder partition so that the header is written even when there are no records.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string")
    )
    observation = Observation()
    observed_df = (
        placeholder_df.toDF("record_text")
        .union(df)
        .observe(
            observation,
            count("record_text").alias("records"),
            coalesce(F.sum(octet_length("record_text")), lit(0)).alias("record_bytes"),
        )
    )
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    header = when(is_first_in_partition, file.header_text)
    writer = observed_df.select(concat_ws(line_end, header, "record_text")).write.mode(
        "overwrite"
    )
    path = f"{file.snapshot_date}/{file.file_name}"
    writer.option("maxRecordsPerFile", 0).text(
        f"{root}/{path}",
        compression=infer_compression(file.file_name),
        lineSep=line_end,
    )
    write_landing_receipt(df.sparkSession, root, path)
    return LandedFile(path, file.snapshot_date, file.file_name, **observation.get)


def land_files(
    deliveries: Deliveries,
    files: Sequence[DeliveredFile],
    root: str,
    line_end: str = "\n",
) -> list[LandedFile]:
    """Copy the delivered `files` into their date folders, regardless of file name."""
    copy_jobs = [
        partial(_land_file, deliveries, file, root, line_end) for file in files
    ]
    return run_concurrently(deliveries.files.sparkSession, copy_jobs)


def land_deliveries(
    deliveries: Deliveries,
    root: str,
    dates: Sequence[dt.date] | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[LandedFile]:
    """Copy the delivered `feeds` for `dates` (all by default) into their folders, byte for byte.

    Rerunning a date overwrites only that date's files. Any write failure is raised.
    """
    files = [file for feed in feeds for file in deliveries.files_of(feed, dates)]
    return land_files(deliveries, files, root)
