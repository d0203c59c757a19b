"""Access to a folder of input tables and the unmaterialised silver and gold views over them."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.operators.analysis import Analyzer, build_word_list_analyzer
from stayledger.operators.incremental import get_delivery_dates
from stayledger.operators.language import detect_language, build_language_profiles
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.operators.sentiment import sentiment_lexicon
from stayledger.operators.word_lists import WordList
from stayledger.plans import gold, silver
from stayledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    LISTINGS_SCHEMA,
    REGISTRY_SCHEMA,
    REVIEWS_SCHEMA,
    STRING,
    Feed,
    with_snapshot_date_field,
    schema_of,
)
from stayledger.sources.csv_feeds import MissingFeedError
from stayledger.sources.deliveries import Deliveries
from stayledger.sources.landing import land_deliveries, resolve_date
from stayledger.sources.scratch import create_scratch_folder
from stayledger.streaming.io import read_parquet_stream

INPUT_TABLES = {
    "listings_raw": with_snapshot_date_field(LISTINGS_SCHEMA),
    "reviews_raw": with_snapshot_date_field(REVIEWS_SCHEMA),
    "str_reg_raw": REGISTRY_SCHEMA,
    "feed_files": schema_of(
        file_id=BIGINT, snapshot_date=DATE, file_name=STRING, header_text=STRING
    ),
    "feed_records": schema_of(record_id=BIGINT, file_id=BIGINT, record_text=STRING),
    "review_labels": schema_of(review_id=BIGINT, lang=STRING, sentiment=STRING),
    "sentiment_lexicon": schema_of(token=STRING, kind=STRING, weight=DOUBLE),
    "language_words": schema_of(word=STRING, lang=STRING),
    "documents": schema_of(doc_id=BIGINT, text=STRING, lang=STRING),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for `INPUT_TABLES`, each stored in `folder` as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return read_parquet_stream(self.spark, self.path(name), INPUT_TABLES[name])

    def run_dates(self, name: str) -> list[dt.date]:
        """Return an input table's snapshot dates, or just today's date if it is empty."""
        return get_delivery_dates(self.table(name)) or [resolve_date()]

    def delivery(self, name: str, date: dt.date) -> DataFrame:
        """Return the rows of an input table whose `snapshot_date` equals `date`."""
        return self.table(name).filter(col("snapshot_date") == date)

    def delivered_by(self, name: str, date: dt.date) -> DataFrame:
        """Return the rows of an input table whose `snapshot_date` is on or before `date`."""
        return self.table(name).filter(col("snapshot_date") <= date)

    @cached_property
    def deliveries(self) -> Deliveries:
        """The delivered CSV files."""
        return Deliveries(self.table("feed_files"), self.table("feed_records"))

    @property
    def run_date(self) -> dt.date:
        """The date of the latest delivered file."""
        if not self.deliveries.manifest:
            raise MissingFeedError(f"{self.path('feed_files')} lists no files")
        return self.deliveries.dates()[-1]

    def land(self, *feeds: Feed) -> str:
        """Land `feeds` for the run date in a scratch landing zone, and return its root."""
        root = create_scratch_folder(self.spark)
        land_deliveries(self.deliveries, root, [self.run_date], feeds)
        return root

    @cached_property
    def profiles(self) -> WordList:
        """The language profiles, which list each language's common words."""
        return build_language_profiles(self.table("language_words"))

    @cached_property
    def lexicon(self) -> WordList:
        """The sentiment lexicon."""
        return sentiment_lexicon(self.table("sentiment_lexicon"))

    @cached_property
    def analyzer(self) -> Analyzer:
        """The language and sentiment analyzer built from the input word lists."""
        return build_word_list_analyzer(
            self.table("language_words"), self.table("sentiment_lexicon")
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The silver listings."""
        return silver.silver_listings(self.table("listings_raw"))

    @cached_property
    def comments(self) -> DataFrame:
        """The bronze reviews, repartitioned if needed so that text processing uses all cores."""
        return repartition_if_needed(self.table("reviews_raw"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The silver reviews."""
        return silver.silver_reviews(self.comments)

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        """The manually labelled silver reviews, filtered first to avoid cleaning the rest."""
        labelled_ids = self.table("review_labels").select(col("review_id").alias("id"))
        return silver.silver_reviews(
            self.table("reviews_raw").join(labelled_ids, "id", "left_semi")
        )

    @cached_property
    def registry(self) -> DataFrame:
        """The silver registrations."""
        return silver.silver_registrations(self.table("str_reg_raw"))

    @cached_property
    def detected(self) -> DataFrame:
        """The silver reviews with their detected language, but no sentiment score."""
        return detect_language(self.reviews, silver.REVIEW_TEXT, self.profiles)

    @cached_property
    def scored(self) -> DataFrame:
        """The scored reviews."""
        return gold.gold_review_sentiment(self.reviews, self.analyzer)

    @cached_property
    def earning(self) -> DataFrame:
        """The silver listings with their estimated revenue."""
        return gold.with_revenue(self.listings)

    @cached_property
    def licensed(self) -> DataFrame:
        """The gold listings without review counts, for reports that do not need review scoring."""
        return gold.with_license_status(self.earning, self.registry)

    @cached_property
    def reviewed(self) -> DataFrame:
        """The silver listings with review counts, for reports that do not need the registry."""
        return gold.join_review_counts(
            self.listings, gold.sentiment_counts(self.scored)
        )

    @cached_property
    def report(self) -> DataFrame:
        """The gold listings."""
        return gold.gold_listings(self.listings, self.registry, self.scored)
