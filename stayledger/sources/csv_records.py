"""Read the raw record text of landed CSV files, regardless of line endings.

Spark's CSV reader cannot return the text of skipped records, and it rewrites quoted line breaks
when records end in CRLF. This module reassembles records from lines by tracking open quotes.
"""

import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Disable input splits: quoted line breaks can only be detected by reading a file from the start.
_UNSPLITTABLE_TEXT_INPUT = {
    "inputFormatClass": "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
    "keyClass": "org.apache.hadoop.io.LongWritable",
    "valueClass": "org.apache.hadoop.io.Text",
    "conf": {
        "mapreduce.input.fileinputformat.split.minsize": str(2**62),
        "textinputformat.record.delimiter": "\n",
    },
}
_RECORD_IDS_PER_FILE = 2**33

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_header_line(spark: SparkSession, path: str) -> str:
    """Read the header line of a file or folder of part files, keeping any carriage return."""
    first_row = spark.read.text(path, lineSep="\n").first()
    return first_row.value if first_row else ""


def _merge_multiline_records(lines: Iterable[str]) -> Iterator[str]:
    buffer, in_quotes = [], False
    for line in lines:
        buffer.append(line)
        in_quotes ^= line.count('"') % 2 == 1
        if not in_quotes:
            yield "\n".join(buffer).removesuffix("\r")
            buffer = []
    if buffer:
        raise ValueError(
            f"A quote is never closed in the record that starts with {buffer[0][:80]!r}"
        )


def read_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read non-empty records as `record_id` (increasing in file order) and `record_text`.

    Each part file is read by one task. The read fails if a file's header does not match `header`.
    """

    def parse_partition(
        index: int, lines: Iterable[tuple[int, str]]
    ) -> Iterator[tuple[int, str]]:
        records = _merge_multiline_records(line for _, line in lines)
        if next(records, header) != header:
            raise ValueError(f"The pieces of {path} do not all have the same header")
        return enumerate(filter(None, records), index * _RECORD_IDS_PER_FILE + 1)

    rdd = spark.sparkContext.newAPIHadoopFile(path, **_UNSPLITTABLE_TEXT_INPUT)
    ddl = "record_id bigint, record_text string"
    return spark.createDataFrame(
        rdd.mapPartitionsWithIndex(parse_partition), ddl, verifySchema=False
    )
