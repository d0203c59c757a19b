"""Check that sketches and samples stay within their error bounds relative to exact results."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from stayledger.queries import market, reviews
from stayledger.reports import estimates
from tests.support import rows, run_sql


def test_approx_price_percentiles_are_within_rank_error(spark, data_dir):
    prices = defaultdict(list)
    for row in run_sql(data_dir, "licensed_listings").to_pylist():
        prices[row["room_type"], row["license_status"]].append(row["price_per_night"])
    actual = rows(market.approx_price_percentiles(spark, data_dir))
    assert len(actual) == len(prices) * len(estimates.PERCENTILES)
    for room_type, status, percentile, size, estimate in actual:
        sorted_prices = sorted(prices[room_type, status])
        ranks = [
            rank
            for rank, price in enumerate(sorted_prices, start=1)
            if price == estimate
        ]
        assert size == len(sorted_prices)
        assert any(
            abs(rank - size * percentile / 100) <= size / 200 + 1 for rank in ranks
        )


@pytest.mark.parametrize(
    "number", ["IF(id % 3 = 0, id % 997 DIV (1 + id % 30), id)", "id"]
)
def test_phrase_count_error_is_bounded_beyond_sketch_capacity(spark, number):
    text_sql = f"'a ' || translate(string({number}), '0123456789', 'abcdefghij') AS processed_comments"
    scored = spark.range(150_000, numPartitions=3).selectExpr(
        text_sql, "'Neutral' AS sentiment_label"
    )
    exact = Counter(phrase for (phrase,) in rows(scored, "processed_comments"))
    approx = dict(rows(estimates.frequent_phrases(scored), "phrase", "count_estimate"))
    assert len(exact) > 100_000 and len(approx) == 25
    assert all(
        abs(estimate - exact[phrase]) <= 150 for phrase, estimate in approx.items()
    )
    assert (
        max(map(exact.get, exact.keys() - approx)) <= min(map(exact.get, approx)) + 300
    )


def test_audit_sample_is_deterministic_per_seed_and_uniform(spark):
    scored = spark.range(10_000).selectExpr(
        "id AS review_id",
        "'fine' AS processed_comments",
        "'en' AS detected_lang",
        "'Neutral' AS sentiment_label",
    )

    def sample_ids(df, seed):
        return {
            row.review_id
            for row in estimates.sentiment_audit_sample(df, 500, seed).collect()
        }

    sample = sample_ids(scored, 1)
    assert sample == sample_ids(scored.repartition(3), 1) != sample_ids(scored, 2)
    assert all(
        70 <= count <= 130 for count in Counter(n // 2000 for n in sample).values()
    )
