"""Run the rental analytics jobs from a scheduler or a shell."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.models.stock import stock_language_words, stock_lexicon
from stayledger.operators.analysis import Analyzer, build_word_list_analyzer
from stayledger.operators.scorers import load_analyzer
from stayledger.plans import intake, publishing, refresh, tables
from stayledger.queries.catalog import all_queries
from stayledger.queries.dataset import Dataset
from stayledger.session import get_session
from stayledger.sources.landing import land_deliveries, list_landed_dates, resolve_date
from stayledger.sources.store import Store, register_views
from stayledger.streaming.ingest import refresh_on_landing

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_CLI_OPTIONS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--landing": {"required": True, "help": "root of the dated folders"},
    "--store": {"required": True, "help": "root of the stored tables"},
    "--date": {
        "type": dt.date.fromisoformat,
        "help": "run date (default: today in UTC)",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable price or date"},
    "--catalog": {
        "action": "store_true",
        "help": "keep the public names current in a metastore",
    },
    "--language-words": {
        "help": "Parquet table of word and lang (default: stock lists)"
    },
    "--lexicon": {
        "help": "Parquet table of token, kind and weight (default: starter lexicon)"
    },
    "--scorer": {
        "help": "your scorer factory as package.module:function, instead of word lists"
    },
    "--interval": {"help": "keep running, and look this often, as in '1 minute'"},
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
}


def _create_store(args: Arguments) -> Store:
    spark = get_session()
    if (
        args.catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        log.warning(
            "The catalog is in memory, so its views end with this command. Readers can still find "
            "the tables by name through the sql command or stayledger.plans.publishing.connect."
        )
    return Store(spark, args.store, tables.PUBLIC_NAMES if args.catalog else {})


def _build_analyzer(args: Arguments) -> Analyzer:
    if args.scorer:
        return load_analyzer(args.scorer)
    spark = get_session()

    def read_or_default(
        path: str | None, load_default: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        return spark.read.parquet(path) if path else load_default(spark)

    return build_word_list_analyzer(
        read_or_default(args.language_words, stock_language_words),
        read_or_default(args.lexicon, stock_lexicon),
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _land(args: Arguments) -> None:
    """Copy the delivered feeds for all dates into their dated landing folders."""
    for landed in land_deliveries(
        Dataset(get_session(), args.data).deliveries, args.landing
    ):
        print(f"{landed.landed_path}: {landed.records} records")


def _intake(args: Arguments) -> None:
    """Preview, cast, validate and load every file in one dated folder, retaining skipped data."""
    store = Store(get_session(), args.store)
    _write_or_show(
        intake.ingest_snapshots(store, args.landing, [resolve_date(args.date)]),
        args.output,
    )


def _load(args: Arguments) -> None:
    """Overwrite the bronze and silver tables from one dated folder."""
    store = _create_store(args)
    refresh.refresh_bronze_silver(store, args.landing, args.date, args.strict)
    refresh.control_totals(store).show(truncate=False)


def _score(args: Arguments) -> None:
    """Score new reviews and overwrite the reporting table."""
    refresh.refresh_gold(_create_store(args), _build_analyzer(args))


def _refresh(args: Arguments) -> None:
    """Refresh all eight tables from one dated folder."""
    refresh.refresh_all(
        _create_store(args),
        args.landing,
        _build_analyzer(args),
        args.date,
        strict=args.strict,
    )


def _backfill(args: Arguments) -> None:
    """Backfill the tables from every dated folder in order."""
    dates = list_landed_dates(get_session(), args.landing)
    runs = refresh.backfill(
        _create_store(args), args.landing, _build_analyzer(args), dates
    )
    runs.show(len(dates), truncate=False)


def _watch(args: Arguments) -> None:
    """Refresh the tables from each delivery that has fully landed since the last trigger."""
    query = refresh_on_landing(
        _create_store(args), args.landing, _build_analyzer(args), args.interval
    )
    query.awaitTermination()


def _sql(args: Arguments) -> None:
    """Run Spark SQL on the stored tables, named like gold.listings_gold or gold_listings."""
    spark = get_session()
    publishing.register_published_tables(spark, args.store)
    register_views(Store(spark, args.store), tables.REFRESHED_TABLES)
    _write_or_show(spark.sql(args.statement), args.output)


def _query(args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(all_queries()[args.name](get_session(), args.data), args.output)


def _list(_args: Arguments) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
        return subparser

    store_options = ("--store", "--catalog")
    scoring_options = ("--language-words", "--lexicon", "--scorer")
    add_command("land", _land, "--data", "--landing")
    add_command("intake", _intake, "--landing", "--store", "--date", "--output")
    add_command("load", _load, "--landing", *store_options, "--date", "--strict")
    add_command("score", _score, *store_options, *scoring_options)
    add_command(
        "refresh",
        _refresh,
        "--landing",
        *store_options,
        "--date",
        "--strict",
        *scoring_options,
    )
    add_command("backfill", _backfill, "--landing", *store_options, *scoring_options)
    add_command(
        "watch", _watch, "--landing", *store_options, "--interval", *scoring_options
    )
    add_command("sql", _sql, "--store", "--output").add_argument("statement")
    query_parser = add_command("query", _query, "--data", "--output")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, resulting in a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stayledger").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
