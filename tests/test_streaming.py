"""Tests for the streaming jobs with late data, corrections, restarts and replayed batches.

All quotes and files, including the malformed ones, are synthetic.
"""

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketbars import schemas
from marketbars.operators.indicators import enrich
from marketbars.settings import IndicatorSettings, Period
from marketbars.sources.inputs import read_parquet_stream, create_watchlist
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import session_setting
from marketbars.streaming import alerts, indicators, monitoring, quotes, refresh
from tests.building import (
    NOON,
    make_arrow_table,
    bar_rows,
    bars,
    day,
    generate_market_rows,
    add_sequence_numbers,
    make_quote_row,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


class LandingFolder:
    """A streaming source folder that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._rows = 0
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def drop(self, *rows):
        rows = (
            add_sequence_numbers(rows, self._rows)
            if self._schema == schemas.QUOTE_FEED
            else rows
        )
        self._rows += len(rows)
        pq.write_table(
            make_arrow_table(rows, self._schema),
            self._folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def feed_landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "feed", schemas.QUOTE_FEED)


@pytest.fixture
def bar_landing(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "bars", schemas.DAILY_BARS)


@pytest.fixture
def with_replay(monkeypatch):
    """Return a helper that forces a stream to replay a micro-batch.

    The stream fails after processing the batch but before Spark commits it, and is then restarted.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_replay(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_replay


def test_refresh_applies_corrections_and_period_changes(
    spark, outputs, feed_landing, with_replay
):
    def start_query(first_day=0, tickers=("A", "B", "C", "D")):
        period = Period(day(first_day - 1), day(9))
        return refresh.start_refresh(
            feed_landing.stream, create_watchlist(spark, tickers), period, outputs
        )

    feed_landing.drop(
        *(
            make_quote_row("A", 0, 10, 5),
            make_quote_row("A", 1, None, 5),
            make_quote_row("B", 0, 1),
            make_quote_row("C", 0, 2),
        ),
        *(make_quote_row("D", 0, 3, low=None), make_quote_row("LATER", 1, 4)),
    )
    start_query().awaitTermination()
    unchanged_files = outputs.store.load_ticker("C").inputFiles()

    correction = make_quote_row("A", 0, 20, minutes=9)
    stale_quote = make_quote_row("A", 1, 99, minutes=1)
    feed_landing.drop(
        correction,
        stale_quote,
        make_quote_row("B", 0, 1, 9, open=None),
        make_quote_row("D", 1, 3),
        make_quote_row(None, 0, 1),
    )
    with_replay(start_query)
    assert collect_sorted_tuples(outputs.store.load(), "ticker", "close") == [
        ("A", 20),
        ("A", 20),
        ("C", 2),
        ("D", 3),
        ("D", 3),
    ]
    assert collect_sorted_tuples(outputs.summary.read(), "ticker", "close") == [
        ("A", 20),
        ("C", 2),
        ("D", 3),
    ]
    assert outputs.store.load_ticker("C").inputFiles() == unchanged_files
    assert outputs.table("quarantine").read().count() == 1

    start_query(first_day=1, tickers=("A", "D", "LATER")).awaitTermination()
    assert collect_sorted_tuples(outputs.store.load(), "ticker", "close") == [
        ("D", 3),
        ("LATER", 4),
    ]


def test_refresh_reads_each_input_row_once(spark, outputs, feed_landing):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_read(seq):
        read_count.add(1)
        return seq

    feed_landing.drop(
        make_quote_row("A", 0, 1), make_quote_row("A", 1, 2), make_quote_row(None, 0, 3)
    )
    stream_df = feed_landing.stream.withColumn("seq", count_read("seq"))
    refresh.start_refresh(
        stream_df, create_watchlist(spark, ["A"]), Period(day(-1), day(9)), outputs
    ).awaitTermination()
    assert read_count.value == 3
    assert (
        outputs.store.load().count() == 2
        and outputs.table("quarantine").read().count() == 1
    )


def test_refresh_handles_duplicate_invalid_and_empty_input(
    spark, outputs, feed_landing
):
    def run_refresh(*rows):
        feed_landing.drop(*rows)
        watchlist_df = create_watchlist(spark, ["A", "A", "EMPTY", " ", None])
        refresh.start_refresh(
            feed_landing.stream, watchlist_df, Period(day(-1), day(9)), outputs
        ).awaitTermination()
        return collect_sorted_tuples(
            outputs.store.load(), "ticker", "close"
        ), collect_sorted_tuples(outputs.summary.read(), "ticker", "close")

    invalid_rows = (
        make_quote_row(" ", 0, 1),
        make_quote_row("A", 0, 9, date=None),
        make_quote_row("A", 0, 9, date="soon"),
    )
    duplicate_rows = [
        make_quote_row("A", 0, 5, seq=70),
        make_quote_row(None, 0, "junk", seq=71),
    ] * 2
    assert run_refresh(
        *invalid_rows, *duplicate_rows, make_quote_row("EMPTY", 0, None, volume=None)
    ) == ([("A", 5)], [("A", 5)])
    assert run_refresh() == ([("A", 5)], [("A", 5)])
    assert collect_sorted_tuples(
        outputs.table("quarantine").read(), "reason", "ticker", "date", "close"
    ) == [
        ("bad_date", "A", "soon", "9"),
        ("no_date", "A", None, "9"),
        ("no_ticker", " ", "2024-01-01", "1"),
        *[("no_ticker", None, "2024-01-01", "junk")] * 2,
    ]


def test_quote_board_handles_late_and_corrected_quotes(
    outputs, feed_landing, with_replay
):
    feed_landing.drop(
        make_quote_row("A", 0, 1),
        make_quote_row("A", 5, 30, minutes=5),
        make_quote_row("B", 0, 7),
    )
    quotes.start_quote_board(feed_landing.stream, outputs).awaitTermination()
    feed_landing.drop(make_quote_row("A", 3, 20), make_quote_row("A", 5, 99, minutes=4))
    with_replay(lambda: quotes.start_quote_board(feed_landing.stream, outputs))
    assert collect_sorted_tuples(
        quotes.quote_board(outputs), "ticker", "close", "prev_date", "change_pct"
    ) == [
        ("A", 30, day(3), 50),
        ("B", 7, None, None),
    ]


def test_csv_files_are_upserted_on_arrival(spark, outputs, tmp_path, with_replay):
    header = "date,open,high,low,close,volume,ticker\n"
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "good.csv").write_text(
        f"{header}2024-01-01,1,1,1,1,1,A\n2024-01-01,2,2,2,2,2,A\n"
    )
    (folder / "bad.csv").write_text(f"{header}yesterday,3,3,3,3,3,A\n")
    (folder / "cut + lost 5%.csv").touch()
    (folder / "a + b 5%.csv").write_text(f"{header}2024-01-01,4,4,4,4,4,B\n")
    with session_setting(
        spark, "spark.sql.streaming.fileSource.log.compactInterval", 2
    ):
        with_replay(lambda: quotes.start_folder_ingest(str(folder), 5, outputs))
        (folder / "later.csv").touch()
        quotes.start_folder_ingest(str(folder), 5, outputs).awaitTermination()
    assert collect_sorted_tuples(
        quotes.read_current_file_bars(outputs), "close", "line_no"
    ) == [(1, 2), (4, 2)]
    rejected_files = collect_sorted_tuples(
        outputs.table("quarantine").read(),
        F.substring_index("file_name", "/", -1),
        "status",
    )
    assert rejected_files == [
        ("bad.csv", "bad_date"),
        ("cut + lost 5%.csv", "empty"),
        ("later.csv", "empty"),
    ]


def test_stream_skips_no_batches_after_checkpoint_loss(
    outputs, feed_landing, monkeypatch
):
    feed_landing.drop(make_quote_row("A", 0, 1))
    quotes.start_quote_board(
        feed_landing.stream.filter("ticker = 'B'"), outputs
    ).awaitTermination()
    monkeypatch.setattr(
        Outputs,
        "path",
        lambda self, name: f"{self.root}/{name.replace('checkpoint', 'another')}",
    )
    quotes.start_quote_board(feed_landing.stream, outputs).awaitTermination()
    assert collect_sorted_tuples(quotes.quote_board(outputs), "ticker") == [("A",)]


def test_streaming_indicators_apply_corrections_and_use_rocksdb_state_store(
    outputs, bar_landing
):
    bar_landing.drop(*bar_rows("A", [10, 30]))
    indicators.start_indicators(bar_landing.stream, outputs).awaitTermination()
    bar_landing.drop(*bar_rows("A", [None, 20]))
    query = indicators.start_indicators(bar_landing.stream, outputs)
    query.awaitTermination()
    assert collect_sorted_tuples(
        indicators.current_indicators(outputs), "bars", "close", "sma_20"
    ) == [(2, 20, 15)]
    assert "rocksdb" in query.lastProgress.json


def test_streaming_indicators_handle_out_of_order_and_duplicate_bars(
    spark, outputs, bar_landing, with_replay
):
    rows = generate_market_rows(2, 150, seed=7)
    bar_landing.drop(*rows[1::2])
    indicators.start_indicators(bar_landing.stream, outputs).awaitTermination()
    bar_landing.drop(*rows[::2], *rows[:9])
    with_replay(lambda: indicators.start_indicators(bar_landing.stream, outputs))

    actual_df = indicators.current_indicators(outputs)
    bars_df = bars(spark, rows)
    latest_df = bars_df.groupBy("ticker").agg(
        F.max("date").alias("date"), F.count("*").alias("bars")
    )
    assert_same_rows(
        actual_df,
        enrich(bars_df).join(latest_df, ["ticker", "date"]).select(*actual_df.columns),
    )


def test_late_bar_withdraws_invalidated_alert(spark, outputs, bar_landing, with_replay):
    def start_query():
        settings = IndicatorSettings(short_window=1, long_window=2)
        return alerts.start_cross_alerts(
            bar_landing.stream, create_watchlist(spark, ["A", "B"]), outputs, settings
        )

    bar_landing.drop(
        *bar_rows("A", [10, None, 12]),
        *bar_rows("B", [5, 4]),
        *bar_rows("UNWATCHED", [1, 2]),
    )
    start_query().awaitTermination()
    bar_landing.drop(*bar_rows("A", [None, 15]), *bar_rows("B", [5, 4]))
    with_replay(start_query)
    assert collect_sorted_tuples(
        outputs.table("outbox").read(), "batch_id", "action", "close", "signal"
    ) == [
        (0, "raise", 12, "golden_cross"),
        (0, "raise", 4, "death_cross"),
        (1, "raise", 12, "death_cross"),
        (1, "raise", 15, "golden_cross"),
        (1, "withdraw", 12, "golden_cross"),
    ]
    assert alerts.read_active_alerts(outputs).count() == 3


def test_feed_health_counts_are_idempotent_on_replay_and_include_very_late_rows(
    outputs, feed_landing, with_replay
):
    feed_landing.drop(
        make_quote_row("A", 0, 1, minutes=0), make_quote_row("A", 0, 1, minutes=10_000)
    )
    monitoring.start_feed_health(feed_landing.stream, outputs).awaitTermination()
    feed_landing.drop(make_quote_row("A", 0, "n/a", minutes=9))
    with_replay(lambda: monitoring.start_feed_health(feed_landing.stream, outputs))
    feed_landing.drop(make_quote_row("", 0, 1, minutes=3))
    monitoring.start_feed_health(feed_landing.stream, outputs).awaitTermination()
    counts = collect_sorted_tuples(
        monitoring.feed_health(outputs), "row_count", "unusable_rows", "missing_closes"
    )
    assert counts == [(1, 0, 0), (3, 1, 1)]


def test_on_time_response_in_later_batch_clears_overdue_request(
    spark, outputs, tmp_path, feed_landing, with_replay
):
    request_landing = LandingFolder(spark, tmp_path / "requests", schemas.DELIVERIES)

    def start_query():
        return monitoring.start_overdue_requests(
            request_landing.stream, feed_landing.stream, outputs
        )

    feed_landing.drop(
        make_quote_row("EARLY", 0, 1, minutes=15),
        make_quote_row("SLOW", 0, 1, minutes=30),
    )
    start_query().awaitTermination()
    request_landing.drop(
        (1, NOON, "2d", ["EARLY", "SLOW", "SILENT"], None),
        (2, NOON - timedelta(days=1), "2d", [], None),
    )
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        monitoring.overdue_requests(outputs), "ticker", "outcome"
    ) == [("SILENT", "never"), ("SLOW", "late")]
    feed_landing.drop(
        make_quote_row("SLOW", 1, 1, minutes=1),
        make_quote_row("SILENT", 0, 1, minutes=16),
    )
    with_replay(start_query)
    assert collect_sorted_tuples(
        monitoring.overdue_requests(outputs), "ticker", "outcome"
    ) == [("SILENT", "late")]
