"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayledger.session import create_small_df

# Names the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """result _result key id label rank row overlap block place bucket fraction word
    follower hash Score n_words keep_id group_size fingerprint shard slot ids secrets a.b""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe zu an el"
) -> str:
    """Generate synthetic words deterministically from `seed`."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "?! 123 ..."),
    (5, generate_text(5, 80_000)),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(70, 40)),
    (None, generate_text(8, 40)),
    (None, generate_text(6, 40)),
    (None, None),
    (-9, "İSTANBUL Straße \u212a 😀 e\u0301 \x00 日本語\u00a0x\u2003 y\x1f z\x85"),
    (2**63 - 1, "One"),
]


def words_of(text: str | None) -> list[str]:
    """Split `text` into words, lowercasing only ASCII letters."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def create_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with the corpus schema from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_small_df(spark, padded_rows, schema).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows of `df` as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Return a mapping from `doc_id` to the value of `column`."""
    return {row["doc_id"]: row[column] for row in records(df.select("doc_id", column))}


def assert_columns_preserved(filtered_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that a filter preserved the schema of `docs_df` and its conflicting column values."""
    assert filtered_df.dtypes == docs_df.dtypes
    assert all(
        row[name] == name
        for row in records(filtered_df)
        for name in CONFLICTING_COLUMN_NAMES
    )
