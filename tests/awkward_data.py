"""Small edge-case input tables with many nulls, ties, duplicates and boundary values.

All names, licences and review texts are synthetic; many are intentionally malformed.
"""

import random
from pathlib import Path

from stayledger.schemas import FEEDS, Feed
from tests.support import parse_iso_date, write_parquet

LEXICON = [
    {"token": token, "kind": kind, "weight": weight}
    for kind, weights in {
        "valence": {
            "great": 2.8,
            "clean": 2,
            "meh": 0,
            "ok": 0.194,
            "dirty": -1.7,
            "bad": -2.3,
        },
        "degree": {"very": 0.293, "slightly": -0.293},
        "negation": {"not": 0.0, "didnt": 0.0},
    }.items()
    for token, weight in weights.items()
]

LANGUAGE_WORDS = [
    {"word": word, "lang": lang}
    for lang, words in {
        "en": "the was it in a but not",
        "de": "die war in und",
        "es": "la de a y",
        "fr": "la de et trs",
    }.items()
    for word in words.split()
]

DELIVERY_DATES = [
    parse_iso_date("2025-02-12"),
    parse_iso_date("2025-05-13"),
    parse_iso_date("2025-11-12"),
]

_MAX_ID = 2**63 - 1
_LISTING_IDS = [None, -3, _MAX_ID, _MAX_ID - 1, *range(60)]
_VALID_DATES = [
    "2025-8-9",
    "2025-08-09",
    "2025-11-10",
    "2025-02-11",
    "2024-02-29",
    "2024-11-13",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "0000-01-01",
    "2025-01-01\n",
    " 2025-01-01",
]
_DATES = (
    _VALID_DATES * 5
    + _EDGE_CASE_DATES
    + ["0001-01-01", "1582-10-10", "9999-12-31", "2024-11-12"]
)
_VALID_PRICES = [
    "$100.00",
    "$100.00",
    "$101",
    "$95.5",
    " $1,039.505 ",
    "0",
    "-$5",
    "+7",
]
_EDGE_CASE_PRICES = [
    None,
    "",
    " ",
    "$",
    "1e3",
    ".5",
    "5.",
    "\t9",
    "٣",
    "99999999.995",
    "99999999.994",
]
_LICENSES = [
    *(
        None,
        "",
        "  ",
        "Exempt",
        "exempt ",
        "exempt\n",
        "not APPROVED",
        "STR-approved",
        "\tSTR-1",
    ),
    *(
        "STR-24-AAAAAA",
        " str-24-aaaaaa ",
        "STR24AAAAAA",
        "STR-24-AAAAA",
        "STR-24-AAABAA",
    ),
    *(
        "STR-24-BCDEFG",
        "STR-24-BCDEGF",
        "STR-24-BCDEFGH",
        "STR-25-ÉCOLE12",
        "STR-25-XYZ123",
    ),
]
_COORDINATES = [
    *(
        (36.2, -44.3),
        (36.2, -44.3),
        (36.2000001, -44.3),
        (36.204, -44.304),
        (36.2089, -44.3),
    ),
    *((0.0, 179.9999), (-0.0, -180.0), (90.0, 10.0), (89.9999, -170.0)),
    *((None, 1.0), (float("nan"), 1.0), (91.0, 0.0)),
]
_WORDS = """the was it in a but BUT not didn't die war und la de y et très great GREAT Great clean
    dirty DIRTY bad bad meh MEH ok O'K very slightly noisy refund x9y ! !!! . , ' <br/> < > &amp;
    😀 "quoted" back\\slash""".split()
_EDGE_CASE_COMMENTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "ok",
        "\ta\n",
        "it",
        "...",
        "很好 5",
        "No<br/>Review",
        "piano reviews",
    ),
    *(
        "IT WAS GREAT",
        "a <b\nc> d",
        "<>",
        "it was\r\ngreat",
        "it was not very bad " * 2000,
    ),
]


def _generate_comment(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_COMMENTS)
    separators = [" "] * 8 + ["  ", "\t", "\n", " ", ""]
    return "".join(
        word + rng.choice(separators)
        for word in rng.choices(_WORDS, k=rng.randint(1, 14))
    )


def _generate_listing(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(_COORDINATES)
    ratings = [None, 3.5, 4.25, 5.0, float("nan"), float("inf")]
    return {
        "id": rng.choice(_LISTING_IDS),
        "last_scraped": rng.choice(_DATES),
        "name": rng.choice([None, "Loft", "Loft", 'The "Nest",\nupstairs']),
        "host_id": rng.choice([None, 1, 1, *range(12)]),
        "host_since": rng.choice([None, parse_iso_date("2020-02-29")]),
        "host_response_time": rng.choice([None, "N/A", "within an hour"]),
        "host_acceptance_rate": rng.choice(
            [None, "N/A", "93%", "100%", "1000%", "5%\n"]
        ),
        "host_is_superhost": rng.choice([None, "t", "f"]),
        "neighbourhood_cleansed": rng.choice(
            [None, None, None, "Côte", "Côte", "côte", ""]
        ),
        "latitude": latitude,
        "longitude": longitude,
        "room_type": rng.choice([None, "Room", "Room", "Room"]),
        "accommodates": rng.choice([None, 1, 2, 2, 6]),
        "price": rng.choice(_VALID_PRICES * 4 + _EDGE_CASE_PRICES),
        "availability_365": rng.choice([None, 0, 0, 120, 365, 366]),
        "number_of_reviews": rng.choice([None, -1, 0, 3, 40]),
        "estimated_revenue_l365d": rng.choice([None, 0, 0, 9000]),
        "review_scores_rating": rng.choice(ratings),
        "review_scores_cleanliness": 4.5,
        "review_scores_location": rng.choice(ratings),
        "license": rng.choice(_LICENSES),
        "snapshot_date": rng.choice(DELIVERY_DATES),
    }


def _generate_review(rng: random.Random) -> dict:
    return {
        "listing_id": rng.choice(
            [1, 1, 999, None, rng.randrange(8), rng.choice(_LISTING_IDS)]
        ),
        "id": rng.choice([None, _MAX_ID, *[rng.randrange(400)] * 30]),
        "date": rng.choice(_DATES),
        "reviewer_id": rng.choice([None, *range(25)]),
        "reviewer_name": rng.choice([None, "", " Ann ", 'Bo "B", Jr.']),
        "comments": _generate_comment(rng),
        "snapshot_date": rng.choice(DELIVERY_DATES),
    }


def _generate_registration(rng: random.Random) -> dict:
    numbers = [
        None,
        " ",
        "str-24-aaaaaa ",
        "STR-24-AAAAAA",
        "STR-24-BCDEFG",
        "STR 24 BCDEFG",
    ]
    return {
        "_id": rng.choice([None, *range(8)]),
        "operator_registration_number": rng.choice(
            [*numbers, f"STR-25-XYZ12{rng.randrange(9)}"]
        ),
        "address": rng.choice([None, "1 Elm St", "2, Oak St"]),
        "unit": rng.choice([None, "007"]),
        "ward_number": rng.choice([None, 1, 2]),
        "ward_name": rng.choice([None, "North", "north"]),
    }


def _format_csv_field(value, rng: random.Random) -> str:
    malformed_values = [
        "1.5",
        "-2.5",
        "31.0",
        "1e3",
        " 7",
        "oops",
        "9223372036854775808",
        "2025-2-3",
        "NULL",
    ]
    text = (
        rng.choice(malformed_values)
        if rng.random() < 0.02
        else "" if value is None else str(value)
    )
    if any(char in text for char in ',"\r\n') or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_file(
    feed: Feed, records: list[dict], rng: random.Random
) -> tuple[str, list[str]]:
    columns = [name for name in feed.schema.names if name not in ("beds", "unit")] + [
        "extra.col"
    ]
    rng.shuffle(columns)
    csv_rows = ["", '""', "  "]
    for record in records:
        fields = [_format_csv_field(record.get(name), rng) for name in columns]
        csv_rows.append(
            ",".join(rng.choice([fields] * 15 + [fields[:-2], [*fields, ""]]))
        )
    header = ",".join(rng.choice([name, name.upper()]) for name in columns)
    return header, [*csv_rows, header, csv_rows[-1]]


def _generate_feed_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    deliveries = [
        (parse_iso_date("2025-06-01"), FEEDS[0].file_name, "id,price", []),
        (
            DELIVERY_DATES[-1],
            "calendar.csv.gz",
            "listing_id,date,note",
            ["7,2025-01-01,"] * 12,
        ),
    ]
    for feed, generate_row, num_rows in zip(
        FEEDS,
        (_generate_listing, _generate_review, _generate_registration),
        (90, 150, 12),
    ):
        base_rows = [generate_row(rng) for _ in range(num_rows)]
        for date in DELIVERY_DATES:
            snapshot_rows = [
                row if rng.random() < 0.7 else generate_row(rng) for row in base_rows
            ]
            deliveries.append(
                (date, feed.file_name, *_generate_csv_file(feed, snapshot_rows, rng))
            )
    files, records = [], []
    for file_id, (date, name, header, csv_rows) in enumerate(deliveries):
        files.append(
            dict(
                file_id=file_id, snapshot_date=date, file_name=name, header_text=header
            )
        )
        for text in csv_rows:
            records.append(
                dict(record_id=len(records), file_id=file_id, record_text=text)
            )
    return files, records


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all input tables into `folder`."""
    rng = random.Random(seed)

    def generate_with_duplicates(generate_row, num_rows: int) -> list[dict]:
        base_rows = [generate_row(rng) for _ in range(num_rows)]
        redelivered_rows = [
            row | {"snapshot_date": DELIVERY_DATES[-1]} for row in base_rows[::7]
        ]
        return base_rows + base_rows[::10] + redelivered_rows

    files, records = _generate_feed_tables(rng)
    langs = [None, "en", "fr"]
    sentiments = [None, "Positive", "Negative", "Neutral", "positive"]
    tables = {
        "listings_raw": generate_with_duplicates(_generate_listing, 300),
        "reviews_raw": generate_with_duplicates(_generate_review, 900),
        "str_reg_raw": generate_with_duplicates(_generate_registration, 40),
        "feed_files": files,
        "feed_records": records,
        "review_labels": [
            {
                "review_id": n,
                "lang": rng.choice(langs),
                "sentiment": rng.choice(sentiments),
            }
            for n in range(0, 500, 2)
        ],
        "sentiment_lexicon": LEXICON,
        "language_words": LANGUAGE_WORDS,
        "documents": [
            {"doc_id": n, "text": _generate_comment(rng), "lang": rng.choice(langs)}
            for n in range(80)
        ],
    }
    for name, table in tables.items():
        write_parquet(folder / f"{name}.parquet", name, table)
