"""Test column expressions on hand-picked values."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stayledger.functions import geo, labels, licenses, measures, parsing, records, text
from stayledger.schemas import BIGINT, DATE, DOUBLE
from stayledger.session import create_small_df
from tests.support import parse_iso_date


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        inputs = create_small_df(
            spark, [[value] for value in cases], f"value {input_type}"
        )
        assert dict(inputs.select("value", function(col("value"))).collect()) == cases

    return assert_cases


def make_field_parser(data_type):
    return lambda _: expr(parsing.parse_field_sql("value", data_type))


def test_bigint_parsing_preserves_precision_and_rounds_half_away_from_zero(check):
    valid = {
        "1.0": 1,
        "1.5": 2,
        "2.5": 3,
        "-2.5": -3,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = dict.fromkeys(
        [str(2**63), "9" * 50, "1e3", " 7", "7\n", "1.", ".5", "٣", "", None]
    )
    check(make_field_parser(BIGINT), valid | invalid)


def test_numeric_parsing_matches_exact_arithmetic_at_any_length(check):
    rng = random.Random(5)

    def random_digits() -> str:
        prefix = rng.choice(
            ["", "0" * 45, "4" + "9" * 45, "99999999", str(2**63 - 1), str(2**63)]
        )
        return prefix + "".join(
            rng.choices("0459", k=rng.randrange(0 if prefix else 1, 4))
        )

    def round_or_none(number: Fraction, min_value: int, max_value: int) -> int | None:
        rounded = math.floor(abs(number) + Fraction(1, 2)) * (-1 if number < 0 else 1)
        return rounded if min_value <= rounded <= max_value else None

    texts = [
        f"{rng.choice(['', '+', '-'])}{random_digits()}.{random_digits()}"
        for _ in range(2000)
    ]
    check(
        make_field_parser(BIGINT),
        {t: round_or_none(Fraction(t), -(2**63), 2**63 - 1) for t in texts},
    )
    check(make_field_parser(DOUBLE), {t: float(t) for t in texts})
    cents = {t: round_or_none(Fraction(t) * 100, 1 - 10**10, 10**10 - 1) for t in texts}
    check(lambda price: parsing.parse_money(price) * 100, cents)


def test_double_and_date_parsing_rejects_nonstandard_formats(check):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1d", "2025", "2025-2-3", "2025-02-30", "0000-01-01"]
    )
    check(make_field_parser(DOUBLE), invalid | {"-4.25": -4.25, "2025": 2025.0})
    check(
        make_field_parser(DATE), invalid | {"2024-02-29": parse_iso_date("2024-02-29")}
    )


def test_parse_date_accepts_unpadded_dates(check):
    invalid = dict.fromkeys(
        ["2025", "2025-01-01T00", "31.12.24", "2025-13-1", "", None]
    )
    check(parsing.parse_date, invalid | {"2025-8-9": parse_iso_date("2025-08-09")})


def test_parse_money_strips_symbols_and_rounds_to_cents(check):
    prices = {
        "$1,234.50": "1234.50",
        "$12.345": "12.35",
        " 99 ": "99.00",
        "-$0.005": "-0.01",
    }
    invalid = dict.fromkeys(["€99", "$", "on request", "99999999.995", "", None])
    check(
        parsing.parse_money,
        invalid | {raw: Decimal(price) for raw, price in prices.items()},
    )


@pytest.mark.parametrize("parse", [parsing.parse_date, parsing.parse_money])
def test_strict_parsing_raises_on_invalid_input_but_allows_null(check, parse):
    check(partial(parse, strict=True), {None: None})
    with pytest.raises(PySparkException, match="Unreadable .*: soon"):
        check(partial(parse, strict=True), {"soon": None})


def test_parse_percent(check):
    check(
        parsing.parse_percent,
        {"93%": 93, "0%": 0, "1000%": None, "N/A": None, "9": None},
    )


def test_classify_license_uses_untrimmed_text(check):
    categories = {
        "Registered STR": ["str-1", "STR-approved"],
        "Exempt": ["EXEMPT"],
        "Gov Approved": ["not approved", "By\nGovernment"],
        "Unlicensed/Missing": [None, "", "  "],
        "Other/Non-Standard": [" STR-1 ", "exempt ", "exempt\n", "\t"],
    }
    check(
        licenses.classify_license,
        {raw: label for label in categories for raw in categories[label]},
    )


def test_normalize_key_uppercases_and_trims_only_spaces(check):
    cases = {" str-1 ": "STR-1", "\tstraße": "\tSTRASSE", " ": "", None: None}
    check(licenses.normalize_key, cases)


def test_clean_text(check):
    cases = {
        "a < b and c > d": "a d",
        "one<br\n/>two <> three": "one two <> three",
        "café 😀  it’s": "caf its",
        " a\r<br/>b\t\tc ": "a\r b\t\tc",
        "Tom &amp; Ann: sci": "Tom &amp; Ann: sci",
        None: None,
    }
    check(text.clean_text, cases)


def test_filter_reason_applies_to_cleaned_text(check):
    cases = {
        None: "null_text",
        "NO<br/>review": "placeholder",
        "I had no reviews yet": "placeholder",
        "很好！": "no_alphanumeric",
        "很好 5": "kept",
    }
    check(lambda comment: text.text_filter_reason(text.clean_text(comment)), cases)


def test_short_texts_are_not_scorable(check):
    check(
        text.is_scorable, {None: False, "ok": False, "\tok\x0b\r\n": False, "o k": True}
    )


def test_tokenization_drops_apostrophes_and_splits_on_non_letters(check):
    check(
        text.words,
        {"Didn't 2sleep-in!": ["didnt", "sleep", "in"], "42": [], None: None},
    )


def test_records_split_at_unquoted_commas(spark):
    long_field = 'say ""hi"", ' * 20_000
    cases = {
        'a,"b,\r\n""c""",': ["a", 'b,\r\n"c"', None],
        '"",NULL,"NULL",null, ': [None, None, None, "null", " "],
        '"ends in \\",5" nail': ["ends in \\", '5" nail'],
        f'"{long_field}"': [long_field.replace('""', '"')],
    }
    split_df = create_small_df(
        spark, [[record] for record in cases], "record string"
    ).withColumn("fields", records.split_record(col("record")))
    values = split_df.selectExpr(
        "record", f"transform(fields, f -> {records.field_value_sql('f')})"
    )
    assert dict(values.collect()) == cases


def test_snapshot_key_defaults_to_utc_date_in_any_session_timezone(check, settings):
    now = dt.datetime.now(dt.UTC)
    settings({"spark.sql.session.timeZone": "+14:00" if now.hour >= 12 else "-12:00"})
    check(records.snapshot_key, {"a.csv": f"{now.date()}/a.csv"})


def test_sentiment_thresholds_are_inclusive(check):
    cases = {0.05: "Positive", 0.0499: "Neutral", -0.0499: "Neutral", -0.05: "Negative"}
    check(partial(labels.label_sentiment, lit("en")), cases, "double")
    check(
        partial(labels.label_sentiment, lit("unknown")), {0.9: "Non-English"}, "double"
    )


def test_revenue_is_exact_and_not_clamped(check):
    price = lit(Decimal("100.25"))
    cases = {0: Decimal("36591.25"), 365: 0, 366: Decimal("-100.25"), None: None}
    cases[-(2**63)] = (365 + 2**63) * Decimal("100.25")
    check(
        lambda nights: measures.estimate_annual_revenue(nights, price), cases, "bigint"
    )


def test_haversine_distance_wraps_at_antimeridian(check):
    def metres_from_179_east(longitude):
        return F.round(
            geo.haversine_distance(lit(0.0), lit(179.0), lit(0.0), longitude)
        )

    check(metres_from_179_east, {179.0: 0, -180.0: 111_195, -1.0: 20_015_087}, "double")
