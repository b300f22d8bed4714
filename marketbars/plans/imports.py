"""End-to-end jobs for the other quote input formats: CSV files, wide-format downloads and plain tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.parsing import truncate_volume
from marketbars.functions.series import SeriesKey
from marketbars.operators.cleaning import (
    clean_deduped_bars,
    dedupe_bars,
    get_unadjusted_bars,
)
from marketbars.operators.collection import (
    downloaded_tickers,
    missing_from_downloads,
    unpivot_quotes,
)
from marketbars.operators.indicators import daily_return, enrich
from marketbars.operators.matrices import compute_correlation_matrix, pivot_returns
from marketbars.operators.summaries import build_ticker_summary
from marketbars.plans.running import RunReport, publish_bars, recorded, require_data
from marketbars.plans.stages import NO_BAR_IN_FILES
from marketbars.schemas import BAR_COLUMNS
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.outputs import Outputs
from marketbars.sources.quote_files import (
    file_quotes,
    validate_files,
    get_rejected_files,
)
from marketbars.sources.workspace import cached, run_concurrently

DOWNLOAD_TICKER_SERIES = SeriesKey(("download_id", "ticker"))
NO_BAR_IN_DOWNLOADS = "No download gives a bar"


def run_quote_files(
    files: DataFrame,
    outputs: Outputs,
    settings: IndicatorSettings = DEFAULTS,
    updated_at: datetime | None = None,
) -> RunReport:
    """Validate, combine, clean and enrich CSV files, and overwrite the store and the summary.

    Duplicate bars are resolved by keeping the one from the newest file. Rejected files go to ``quarantine``.
    If no file yields a bar, ``NoDataError`` is raised and the existing store is left unchanged.
    """

    def job() -> RunReport:
        validated_files = validate_files(files)
        with cached(
            dedupe_bars(file_quotes(validated_files)).select(*BAR_COLUMNS, "copies")
        ) as deduped:
            report, _ = run_concurrently(
                outputs.spark,
                lambda: publish_bars(
                    deduped, outputs, settings, updated_at, NO_BAR_IN_FILES
                ),
                lambda: outputs.table("quarantine").replace(
                    get_rejected_files(validated_files)
                ),
            )
        return report

    return recorded(outputs, job)


def run_bar_import(
    bars: DataFrame, outputs: Outputs, settings: IndicatorSettings = DEFAULTS
) -> RunReport:
    """Clean and enrich any table that has the seven bar columns, and overwrite the store and the summary."""
    with cached(get_unadjusted_bars(bars).select(*BAR_COLUMNS, "copies")) as deduped:
        return recorded(
            outputs,
            lambda: publish_bars(
                deduped, outputs, settings, None, "The table has no bar"
            ),
        )


def run_wide_downloads(
    wide: DataFrame, outputs: Outputs, settings: IndicatorSettings = DEFAULTS
) -> RunReport:
    """Clean and enrich each download independently in a single job, by adding ``download_id`` to the series key.

    Writes ``download_bars`` sorted by download, ticker and date, plus ``download_summary`` and ``skipped_tickers``.
    If no download yields a bar, ``NoDataError`` is raised and the existing output is left unchanged.
    """
    bars_table = outputs.table("download_bars")
    summary_table = outputs.table("download_summary")

    def write_bars() -> str:
        require_data(unpivot_quotes(wide), NO_BAR_IN_DOWNLOADS)
        enriched = enrich(_clean_downloads(wide), settings, DOWNLOAD_TICKER_SERIES)
        return bars_table.replace(
            enriched.sortWithinPartitions(*DOWNLOAD_TICKER_SERIES.keys, "date")
        )

    def job() -> RunReport:
        store_path, _ = run_concurrently(
            outputs.spark,
            write_bars,
            lambda: outputs.table("skipped_tickers").replace(
                missing_from_downloads(wide)
            ),
        )
        stored_bars = bars_table.read()
        summary_path = summary_table.replace(
            build_ticker_summary(stored_bars, settings, DOWNLOAD_TICKER_SERIES)
        )
        num_rows, num_tickers = (
            summary_table.read().agg(F.sum("bars"), F.count_distinct("ticker")).first()
        )
        return RunReport(
            "success",
            num_rows or 0,
            num_tickers,
            len(stored_bars.columns),
            store_path=store_path,
            summary_path=summary_path,
        )

    return recorded(outputs, job)


def run_download_matrices(wide: DataFrame, outputs: Outputs) -> None:
    """Write the source tables for each download's heat map, both with one labelled column per ticker.

    ``return_matrix`` has one row per download and date, and ``correlation_matrix`` one per download and label.
    """
    return_expr = daily_return(DOWNLOAD_TICKER_SERIES.previous("close"))
    returns = _clean_downloads(wide).withColumn("daily_return", return_expr)
    outputs.table("return_matrix").replace(
        pivot_returns(returns, downloaded_tickers(wide), ["download_id"])
    )
    correlations = compute_correlation_matrix(
        outputs.table("return_matrix").read(), ["download_id"]
    )
    outputs.table("correlation_matrix").replace(correlations)


def _clean_downloads(wide: DataFrame) -> DataFrame:
    quotes = unpivot_quotes(wide).withColumn("volume", truncate_volume(F.col("volume")))
    return clean_deduped_bars(
        dedupe_bars(quotes, DOWNLOAD_TICKER_SERIES), DOWNLOAD_TICKER_SERIES
    )
