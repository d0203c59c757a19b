"""Feed definitions and the schemas of the tables built from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_snapshot_date_field(schema: StructType) -> StructType:
    """Return `schema` with a `snapshot_date` field appended for each row's delivery date."""
    return StructType([*schema, StructField("snapshot_date", DATE)])


# The fields loaded from each feed, using the publisher's column names.
LISTINGS_SCHEMA = schema_of(
    id=BIGINT,
    listing_url=STRING,
    last_scraped=STRING,
    name=STRING,
    host_id=BIGINT,
    host_name=STRING,
    host_since=DATE,
    host_response_time=STRING,
    host_response_rate=STRING,
    host_acceptance_rate=STRING,
    host_is_superhost=STRING,
    host_total_listings_count=BIGINT,
    neighbourhood_cleansed=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    property_type=STRING,
    room_type=STRING,
    accommodates=BIGINT,
    bathrooms=BIGINT,
    bedrooms=BIGINT,
    beds=BIGINT,
    price=STRING,
    minimum_nights=BIGINT,
    maximum_nights=BIGINT,
    availability_30=BIGINT,
    availability_60=BIGINT,
    availability_90=BIGINT,
    availability_365=BIGINT,
    number_of_reviews=BIGINT,
    availability_eoy=BIGINT,
    estimated_occupancy_l365d=BIGINT,
    estimated_revenue_l365d=BIGINT,
    review_scores_rating=DOUBLE,
    review_scores_cleanliness=DOUBLE,
    review_scores_communication=DOUBLE,
    review_scores_location=DOUBLE,
    license=STRING,
)

REVIEWS_SCHEMA = schema_of(
    listing_id=BIGINT,
    id=BIGINT,
    date=STRING,
    reviewer_id=BIGINT,
    reviewer_name=STRING,
    comments=STRING,
)

REGISTRY_SCHEMA = schema_of(
    _id=BIGINT,
    operator_registration_number=STRING,
    address=STRING,
    unit=STRING,
    postal_code=STRING,
    property_type=STRING,
    ward_number=BIGINT,
    ward_name=STRING,
)

CALENDAR_SCHEMA = schema_of(
    listing_id=BIGINT, date=STRING, available=STRING, price=STRING
)


def infer_compression(file_name: str) -> str:
    """Infer the compression codec from the file extension."""
    return "gzip" if file_name.endswith(".gz") else "none"


@dataclass(frozen=True)
class Feed:
    """A source CSV file included in deliveries.

    With `exact_width`, a record whose field count differs from the header's is skipped;
    otherwise it is padded or truncated.
    """

    file_name: str
    schema: StructType
    exact_width: bool = False

    @property
    def compression(self) -> str:
        return infer_compression(self.file_name)


LISTINGS_FEED = Feed("listings.csv.gz", LISTINGS_SCHEMA)
REVIEWS_FEED = Feed("reviews.csv.gz", REVIEWS_SCHEMA)
REGISTRY_FEED = Feed(
    "short-term-rental-registrations-data.csv", REGISTRY_SCHEMA, exact_width=True
)
CALENDAR_FEED = Feed("calendar.csv.gz", CALENDAR_SCHEMA)

# The feeds required for a complete delivery.
FEEDS = (LISTINGS_FEED, REVIEWS_FEED, REGISTRY_FEED)
