"""Check that each built-in query returns the same result as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketbars.queries import (
    cleaning,
    cleaning_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    runs_sql,
    shared_sql,
    signals,
    signals_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_table, run_sql

SQL_BY_QUERY = {
    ingest.collect_quotes: ingest_sql.COLLECTED_QUOTES,
    ingest.missing_tickers: ingest_sql.MISSING_TICKERS,
    ingest.validate_quote_files: ingest_sql.FILE_VALIDATION_RESULTS,
    ingest.read_quote_files: ingest_sql.FILE_QUOTES,
    ingest.unpivot_quotes: ingest_sql.UNPIVOTED_QUOTES,
    ingest.missing_from_downloads: ingest_sql.MISSING_FROM_DOWNLOADS,
    ingest.union_feeds: ingest_sql.COMBINED_SOURCES,
    ingest.ticker_counts: ingest_sql.TICKER_COUNTS,
    ingest.delivery_audit: ingest_sql.DELIVERY_AUDIT,
    cleaning.clean_bars: shared_sql.CLEAN_BARS,
    cleaning.coerce_types: cleaning_sql.TYPED_QUOTES,
    cleaning.dedupe_bars: cleaning_sql.DEDUPED_BARS,
    cleaning.fill_prices: cleaning_sql.FILLED_PRICES,
    cleaning.unpriced_tickers: cleaning_sql.UNPRICED_TICKERS,
    cleaning.cleaning_report: cleaning_sql.CLEANING_REPORT,
    storage.store_round_trip: storage_sql.STORED_BARS,
    storage.load_ticker: storage_sql.CHARTED_TICKER_BARS,
    storage.indicator_panel: storage_sql.CHARTED_TICKER_PANEL,
    storage.ticker_summary: storage_sql.TICKER_SUMMARY,
    storage.upsert_bars: storage_sql.UPSERTED_BARS,
    storage.extend_store: shared_sql.ENRICHED_BARS,
    storage.compact_store: storage_sql.COMPACTION_COUNTS,
    storage.bar_revisions: storage_sql.BAR_REVISIONS,
    storage.bars_known_at: storage_sql.BARS_AS_OF,
    storage.back_adjust_history: storage_sql.BACK_ADJUSTED_BARS,
    quality.flag_jumps: quality_sql.FLAGGED_JUMPS,
    quality.explain_jumps: quality_sql.EXPLAINED_JUMPS,
    quality.bar_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.missing_sessions: quality_sql.MISSING_SESSIONS,
    quality.stale_price_runs: quality_sql.STALE_PRICE_RUNS,
    quality.reconcile_feed: quality_sql.FEED_MISMATCHES,
    indicators.enrich_bars: shared_sql.ENRICHED_BARS,
    indicators.moving_averages: indicators_sql.MOVING_AVERAGES,
    indicators.rsi_zones: indicators_sql.RSI_ZONES,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.bar_returns: indicators_sql.BAR_RETURNS,
    indicators.volume_ratios: indicators_sql.VOLUME_RATIOS,
    indicators.custom_window_summary: indicators_sql.SHORT_TERM_SUMMARY,
    indicators.exponential_indicators: indicators_sql.EXPONENTIAL_INDICATORS,
    signals.cross_signals: signals_sql.CROSS_SIGNALS,
    signals.crossover_trades: signals_sql.CROSSOVER_TRADES,
    signals.crossover_window_sweep: signals_sql.WINDOW_SWEEP,
    signals.band_breakouts: signals_sql.BAND_BREAKOUTS,
    signals.rsi_zone_episodes: signals_sql.RSI_ZONE_EPISODES,
    signals.signal_forward_returns: signals_sql.SIGNAL_FORWARD_RETURNS,
    reports.latest_snapshot: reports_sql.LATEST_SNAPSHOT,
    reports.rebase_prices: reports_sql.REBASED_PRICES,
    reports.indicator_panels: reports_sql.INDICATOR_PANELS,
    reports.resample_bars: reports_sql.RESAMPLED_BARS,
    reports.risk_summary: reports_sql.RISK_SUMMARY,
    reports.active_signals: reports_sql.ACTIVE_SIGNALS,
    reports.returns_pivot: reports_sql.RETURN_MATRICES,
    reports.watchlist_index: reports_sql.WATCHLIST_INDEX,
    reports.market_breadth: reports_sql.MARKET_BREADTH,
    reports.top_movers: reports_sql.TOP_MOVERS,
    streams.refresh_store: runs_sql.DAILY_STORE,
    streams.stream_quote_files: streams_sql.CURRENT_FILE_BARS,
    streams.stream_latest_quotes: streams_sql.QUOTE_BOARD,
    streams.stream_indicators: streams_sql.CURRENT_INDICATORS,
    streams.stream_cross_alerts: streams_sql.ACTIVE_ALERTS,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
    streams.stream_overdue_requests: streams_sql.OVERDUE_REQUESTS,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future for each selected query.

    The queries run concurrently because a single query on such small tables leaves most cores idle.
    """
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        query: executor.submit(
            lambda query_fn: query_fn(spark, awkward_dir).toArrow(), query
        )
        for query in selected
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, awkward_dir, query):
    expected = run_sql(awkward_dir, SQL_BY_QUERY[query])
    assert expected.num_rows
    assert_same_table(results[query].result(), expected)
