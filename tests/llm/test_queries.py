"""Test queries on the sample corpus against reference SQL, plain Python or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest

from stayledger.llm import corpus, queries, statements
from tests.llm.corpora import collect_by_doc_id, create_documents_df, records
from tests.llm.test_bpe import expected_tokens
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_simhash import expected_groups
from tests.support import assert_rows


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.license_scan, statements.COMMON_LICENSE_NAMES),
    ],
    ids=["copies", "benchmark", "licenses"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        assert_rows(
            query(spark, sample_dir).select(*expected.columns), expected.fetchall()
        )


def test_language_accuracy_on_holdout_set(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "documents", "lang")
    predictions = records(queries.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 3) == 1) for row in predictions
    )
    holdout_rows = [row for row in predictions if row["held_out"]]
    assert (
        fmean(row["lang_pred"] == labels[row["doc_id"]] for row in holdout_rows) >= 0.99
    )


def test_toxicity_error_rates_on_holdout_set(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "toxic")
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, sample_dir).filter("held_out"), "predicted"
    )
    holdout_labels = {
        doc_id: toxic for doc_id, toxic in labels.items() if assign_fold(doc_id, 5) == 0
    }
    confusion_matrix = Counter(
        (toxic, predictions[doc_id]) for doc_id, toxic in holdout_labels.items()
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_plaintext_secrets_match_regex_reference(spark, sample_dir, texts):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([\w+/.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            doc_id,
            *(serialized_spans.count(kind) for kind in patterns),
            sha256(serialized_spans),
        )

    secrets_df = queries.secret_spans(spark, sample_dir)
    assert_rows(
        secrets_df.drop("spans"), [build_expected_row(*doc) for doc in texts.items()]
    )


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    # These are fake credentials used only for testing.
    docs = [
        (1, "😀 API_KEY' : 'abc.def-1' password=short"),
        (2, f"secret={'1' * 32} token=AKIAMADEUP000000"),
        (3, "é?password%3Dmade%2Bup%2B1&next"),
        (4, None),
    ]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    nested_spans = "assign:0:39,hex:7:39,assign:40:62,access:46:62"
    expected = [
        (1, 1, 0, 0, sha256("assign:2:23"), "assign:2:23"),
        (2, 2, 1, 1, sha256(nested_spans), nested_spans),
        (3, 0, 0, 0, sha256(""), "assign:2:26"),
        (4, 0, 0, 0, sha256(""), ""),
    ]
    assert_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert_rows(
        queries.near_duplicates(spark, sample_dir), expected_groups(list(texts.items()))
    )


def test_token_digests_match_reference(spark, sample_dir, texts):
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(decoded))
        for doc_id, token_ids, decoded in expected_tokens(
            texts.items(), corpus.load_word_tokenizer()
        )
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, sample_dir, texts):
    assignments = records(queries.training_shards(spark, sample_dir))
    assert_shards_balanced_and_contiguous(assignments, queries.SHARDS)
    sizes_and_checksums = {
        row["doc_id"]: (row["size"] - 8, row["text_crc32"]) for row in assignments
    }
    assert sizes_and_checksums == {
        doc_id: (len(text.encode()), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
