"""Command-line interface: ``python -m marketbars <job> ...``. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars import schemas
from marketbars.operators.summaries import indicator_panels
from marketbars.plans.analysis import run_analysis
from marketbars.plans.daily import run_daily, run_scheduled_days
from marketbars.plans.extension import extend_store
from marketbars.plans.imports import (
    run_bar_import,
    run_download_matrices,
    run_quote_files,
    run_wide_downloads,
)
from marketbars.plans.maintenance import run_adjusted_history
from marketbars.plans.running import RunReport
from marketbars.session import build_session
from marketbars.settings import (
    DAILY_RUN_TIME,
    DEFAULT_LOOKBACK,
    DEFAULTS,
    IndicatorSettings,
    Period,
)
from marketbars.sources import inputs
from marketbars.sources.outputs import Outputs
from marketbars.sources.quote_files import read_landing_folder
from marketbars.sources.store import BarStore
from marketbars.streaming import alerts, indicators, monitoring, quotes, refresh

log = logging.getLogger(__name__)


class Commands:
    """CLI subcommands, one method per job. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.settings: IndicatorSettings = options.settings
        self.outputs = Outputs(spark, options.out, options.store_buckets)

    def daily(self) -> list[RunReport]:
        """Collect, clean and enrich the watched tickers; replace the store and its summary."""
        return [
            run_daily(
                self._feed(),
                self._watchlists(),
                self._period(),
                self.outputs,
                self.settings,
            )
        ]

    def scheduled(self) -> list[RunReport]:
        """Run or backfill scheduled days, each on the quotes that had arrived by its cutoff."""
        end_date = self._run_date()
        start_date = self.options.first_date or end_date
        run_dates = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        run_args = self.settings, self.options.lookback, self.options.track_changes
        return run_scheduled_days(
            self._feed(), self._watchlists(), run_dates, self.outputs, *run_args
        )

    def csv_folder(self) -> list[RunReport]:
        """Run the whole job on a landing folder of CSV files."""
        return [
            run_quote_files(
                read_landing_folder(self.spark, self.options.folder),
                self.outputs,
                self.settings,
            )
        ]

    def wide_downloads(self) -> list[RunReport]:
        """Run the whole job on each download that has one column group per ticker."""
        return [
            run_wide_downloads(
                inputs.read_wide_quotes(self.spark, self.options.wide),
                self.outputs,
                self.settings,
            )
        ]

    def matrices(self) -> None:
        """Write each wide download's returns by date and their correlations, with a column for each ticker."""
        run_download_matrices(
            inputs.read_wide_quotes(self.spark, self.options.wide), self.outputs
        )

    def adjusted_history(self) -> list[RunReport]:
        """Merge archive and feed, adjust for splits and dividends, enrich, and replace the store and its summary."""
        archive = inputs.read_daily_bars(self.spark, self.options.bars)
        actions = inputs.read_parquet_with_schema(
            self.spark, self.options.actions, schemas.CORPORATE_ACTIONS
        )
        return [
            run_adjusted_history(
                archive, self._feed(), actions, self.outputs, self.settings
            )
        ]

    def import_store(self) -> list[RunReport]:
        """Take over a folder of Parquet partitioned by ticker that another tool wrote."""
        bars = inputs.read_ticker_folders(self.spark, self.options.source)
        return [run_bar_import(bars, self.outputs, self.settings)]

    def extend(self) -> None:
        """Append new trading days to the store, continuing every indicator."""
        added_count = extend_store(
            inputs.read_daily_bars(self.spark, self.options.bars),
            self.outputs,
            self.settings,
        )
        log.info("Added %d bars to %s", added_count, self.outputs.store.path)

    def analyse(self) -> None:
        """Write snapshot, signals, rebased prices, chart data and correlations from whichever columns a store has."""
        run_analysis(
            BarStore(self.spark, self.options.store), self._watchlists(), self.outputs
        ).show()

    def panel(self) -> None:
        """Write the chart data of one ticker, reading only that ticker from a store."""
        history = BarStore(self.spark, self.options.store).load_ticker(
            self.options.ticker
        )
        self.outputs.table("indicator_panel").replace(indicator_panels(history))

    def query(self) -> None:
        """Run a ready-made query and write its result to a table of the same name."""
        query = self.options.name
        self.outputs.table(query.__name__).replace(query(self.spark, self.options.data))

    def consolidate(self) -> None:
        """Rewrite the store as one plain dataset after saves or appends, and print its folder."""
        print(self.outputs.store.replace(self.outputs.store.load()))

    def superseded(self) -> None:
        """List the folders of old versions, which can be expired once their readers are done."""
        for path in self.outputs.superseded():
            print(path)

    def refresh(self) -> StreamingQuery:
        """Keep the store and its summary current from a landing folder of feed files."""
        feed = self._feed_stream()
        interval = self.options.every
        return refresh.start_refresh(
            feed,
            self._watchlists(),
            self._period(),
            self.outputs,
            self.settings,
            interval,
        )

    def ingest_files(self) -> StreamingQuery:
        """Upsert the bars of CSV files as they land."""
        options = self.options
        return quotes.start_folder_ingest(
            options.folder, options.files_per_batch, self.outputs, options.every
        )

    def quote_board(self) -> StreamingQuery:
        """Keep a board of each ticker's newest quote."""
        return quotes.start_quote_board(
            self._feed_stream(), self.outputs, self.options.every
        )

    def live_indicators(self) -> StreamingQuery:
        """Keep each ticker's current indicators as bars land."""
        return indicators.start_indicators(
            self._bar_stream(), self.outputs, self.settings, self.options.every
        )

    def cross_alerts(self) -> StreamingQuery:
        """Raise and withdraw alerts for the crosses of watched tickers."""
        bars = self._bar_stream()
        interval = self.options.every
        return alerts.start_cross_alerts(
            bars, self._watchlists(), self.outputs, self.settings, interval
        )

    def feed_health(self) -> StreamingQuery:
        """Count unusable and back-dated feed rows in ten-minute windows."""
        return monitoring.start_feed_health(
            self._feed_stream(), self.outputs, self.options.every
        )

    def overdue_requests(self) -> StreamingQuery:
        """Keep a table of the requested tickers that were not answered in time."""
        requests = self._stream(self.options.deliveries, schemas.DELIVERIES)
        return monitoring.start_overdue_requests(
            requests, self._feed_stream(), self.outputs, every=self.options.every
        )

    def _feed(self) -> DataFrame:
        return inputs.read_quote_feed(self.spark, self.options.feed)

    def _stream(self, folder: str, schema: str) -> DataFrame:
        return inputs.read_parquet_stream(
            self.spark, folder, schema, self.options.files_per_batch
        )

    def _feed_stream(self) -> DataFrame:
        return self._stream(self.options.feed, schemas.QUOTE_FEED)

    def _bar_stream(self) -> DataFrame:
        return self._stream(self.options.bars, schemas.DAILY_BARS)

    def _watchlists(self) -> DataFrame:
        if self.options.tickers:
            return inputs.create_watchlist(self.spark, self.options.tickers)
        return inputs.read_parquet_with_schema(
            self.spark, self.options.watchlists, schemas.WATCHLISTS
        )

    def _run_date(self) -> date:
        return self.options.run_date or datetime.now(DAILY_RUN_TIME.tzinfo).date()

    def _period(self) -> Period:
        return Period.ending(self._run_date(), self.options.lookback)


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name("marketbars.queries." + name.replace(".", ":"))
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no query is named {name}") from error


_OPTIONS = {
    "out": dict(required=True, help="folder for the results"),
    "settings": dict(
        type=IndicatorSettings.from_toml,
        default=DEFAULTS,
        help="TOML file with an [indicators] table",
    ),
    "store-buckets": dict(
        type=int,
        help="partition a new store by this many hashes of the ticker, not by ticker",
    ),
    "feed": dict(required=True, help="Parquet of raw quotes"),
    "bars": dict(required=True, help="Parquet of clean bars"),
    "wide": dict(required=True, help="Parquet of wide downloads"),
    "actions": dict(required=True, help="Parquet of splits and dividends"),
    "deliveries": dict(required=True, help="Parquet of requests to the provider"),
    "folder": dict(required=True, help="landing folder of CSV files"),
    "source": dict(required=True, help="folder with a ticker=… folder for each ticker"),
    "store": dict(
        required=True, help="a written bar store, such as OUT/store of a daily run"
    ),
    "ticker": dict(required=True),
    "name": dict(
        required=True,
        type=_ready_made_query,
        help="module and query, such as reports.top_movers",
    ),
    "data": dict(
        required=True, help="folder that holds the input tables as <name>.parquet"
    ),
    "run-date": dict(
        type=date.fromisoformat,
        help="last day of the period; today at the exchange by default",
    ),
    "first-date": dict(
        type=date.fromisoformat, help="first day to backfill; the run date by default"
    ),
    "lookback": dict(
        default=DEFAULT_LOOKBACK,
        help="length of the period, such as 5d, 3mo, 2y, ytd or max",
    ),
    "track-changes": dict(
        action="store_true",
        help="append what each day changed in the store to table changes",
    ),
    "every": dict(
        help='keep running and poll at an interval such as "1 minute"; by default stop when caught up'
    ),
    "files-per-batch": dict(type=int, default=1_000),
}
_COMMON_OPTIONS = ("out", "settings", "store-buckets")
_PERIOD_OPTIONS = ("run-date", "lookback")
_STREAM_OPTIONS = ("every", "files-per-batch")
_JOB_OPTIONS = {
    Commands.daily: ("feed", "universe", *_PERIOD_OPTIONS),
    Commands.scheduled: (
        "feed",
        "universe",
        *_PERIOD_OPTIONS,
        "first-date",
        "track-changes",
    ),
    Commands.csv_folder: ("folder",),
    Commands.wide_downloads: ("wide",),
    Commands.matrices: ("wide",),
    Commands.adjusted_history: ("bars", "feed", "actions"),
    Commands.import_store: ("source",),
    Commands.extend: ("bars",),
    Commands.analyse: ("store", "universe"),
    Commands.panel: ("store", "ticker"),
    Commands.query: ("name", "data"),
    Commands.consolidate: (),
    Commands.superseded: (),
    Commands.refresh: ("feed", "universe", *_PERIOD_OPTIONS, *_STREAM_OPTIONS),
    Commands.ingest_files: ("folder", *_STREAM_OPTIONS),
    Commands.quote_board: ("feed", *_STREAM_OPTIONS),
    Commands.live_indicators: ("bars", *_STREAM_OPTIONS),
    Commands.cross_alerts: ("bars", "universe", *_STREAM_OPTIONS),
    Commands.feed_health: ("feed", *_STREAM_OPTIONS),
    Commands.overdue_requests: ("deliveries", "feed", *_STREAM_OPTIONS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, print each run report as a JSON line, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    try:
        result = options.job(Commands(spark or build_session(), options))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
            return 0
    except Exception as error:
        log.exception("The job failed")
        result = [RunReport.of_error(error)]
    for report in result or []:
        print(json.dumps(asdict(report), default=str))
    return 0 if all(report.succeeded for report in result or []) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketbars", description="Jobs on daily market bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for method, option_names in _JOB_OPTIONS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        subparser.set_defaults(job=method)
        for name in (*option_names, *_COMMON_OPTIONS):
            if name == "universe":
                universe_group = subparser.add_mutually_exclusive_group(required=True)
                universe_group.add_argument(
                    "--watchlists", help="Parquet of list_id and ticker"
                )
                universe_group.add_argument("--tickers", nargs="+", metavar="TICKER")
            else:
                subparser.add_argument(f"--{name}", **_OPTIONS[name])
    return parser
