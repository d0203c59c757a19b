"""Market queries covering supply, prices, hosts and maps."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.plans import nights, silver
from stayledger.queries.dataset import Dataset
from stayledger.reports import estimates, hosts, maps, market
from stayledger.schemas import CALENDAR_FEED, LISTINGS_FEED
from stayledger.sources.store import Store


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard metrics cube over neighbourhood, room type and licence status."""
    return market.dashboard_cube(Dataset(spark, data_dir).report)


def neighbourhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by estimated revenue."""
    return market.neighbourhood_ranking(Dataset(spark, data_dir).licensed)


def calendar_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest calendar's occupancy, revenue and asking price by neighbourhood and night."""
    deliveries = Dataset(spark, data_dir).deliveries
    latest_dates = deliveries.dates(having=[CALENDAR_FEED])[-1:]
    calendar = nights.build_calendar(
        deliveries.rows(CALENDAR_FEED, latest_dates), Store.scratch(spark)
    )
    listings = silver.silver_listings(deliveries.rows(LISTINGS_FEED, latest_dates))
    return nights.nightly_occupancy(calendar, listings)


def top_earning_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by estimated revenue in each neighbourhood."""
    return market.top_earning_listings(Dataset(spark, data_dir).licensed)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among similar listings, since they distort the revenue estimate."""
    return market.price_outliers(Dataset(spark, data_dir).listings)


def revenue_estimate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the availability-based revenue estimate with the publisher's estimate."""
    return market.revenue_estimate_gap(Dataset(spark, data_dir).earning)


def nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with its five nearest neighbours of the same room type."""
    return market.nearby_price_comparison(Dataset(spark, data_dir).listings)


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles by room type and licence status."""
    return estimates.approx_price_percentiles(Dataset(spark, data_dir).licensed)


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's listings, licences, estimated revenue and reviews."""
    return hosts.host_portfolios(Dataset(spark, data_dir).report)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration among hosts in each neighbourhood."""
    return hosts.host_concentration(Dataset(spark, data_dir).listings)


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listings by their hosts' superhost flag and response time."""
    return hosts.superhost_comparison(Dataset(spark, data_dir).reviewed)


def listing_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings, missing licences and revenue per map cell at four zoom levels."""
    return maps.listing_heat_map(Dataset(spark, data_dir).licensed)


def smoothed_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed density of all listings and of those without an active licence."""
    return maps.smoothed_heat_map(Dataset(spark, data_dir).licensed)
