"""Test the outputs, reports and failure handling of the batch jobs and the CLI.

All quotes and files here, including the malformed ones, are synthetic test data.
"""

import json
import os
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from marketbars import cli, schemas
from marketbars.errors import MissingColumnsError, NoDataError
from marketbars.operators.cleaning import (
    coerce_types,
    get_unadjusted_bars,
    preaggregate_quotes,
)
from marketbars.operators.indicators import enrich
from marketbars.plans import analysis, imports
from marketbars.settings import IndicatorSettings, Period, run_cutoff
from marketbars.sources.inputs import read_quote_feed, create_watchlist
from marketbars.sources.table import VersionedTable
from tests.building import (
    bar_rows,
    bars,
    column,
    with_read_counter,
    day,
    feed,
    make_df,
    generate_market_rows,
    make_quote_row,
    collect_sorted_tuples,
)

PERIOD = Period(day(-1), day(200))


def run_command(spark, capsys, *args):
    exit_code = cli.main([str(arg) for arg in args], spark)
    return exit_code, [
        json.loads(line)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("{")
    ]


def test_feed_requires_all_columns_except_adj_close(spark, tmp_path):
    raw_df = feed(spark, make_quote_row("A", 0, 1))
    raw_df.drop("adj_close").write.parquet(str(tmp_path / "unadjusted"))
    raw_df.drop("high", "date").write.parquet(str(tmp_path / "broken"))
    assert (
        read_quote_feed(spark, str(tmp_path / "unadjusted")).first().adj_close is None
    )
    with pytest.raises(MissingColumnsError, match="date, high"):
        read_quote_feed(spark, str(tmp_path / "broken"))


def test_wide_downloads_report_skipped_tickers(spark, outputs):
    bar_type = (
        "struct<open: double, high: double, low: double, close: double, volume: double>"
    )
    bar = dict.fromkeys(("open", "high", "low", "close", "volume"), 1.0)
    rows = [(1, 1, day(0), bar, None), (2, 2, day(0), {"close": float("nan")}, bar)]
    wide_df = make_df(
        spark,
        rows,
        f"seq long, download_id long, date date, a {bar_type}, b {bar_type}",
    )
    report = imports.run_wide_downloads(wide_df, outputs)
    assert (report.rows, report.tickers) == (2, 2)
    assert collect_sorted_tuples(outputs.table("skipped_tickers").read(), "*") == [
        (1, "B", "absent"),
        (2, "A", "empty"),
    ]
    with pytest.raises(NoDataError):
        imports.run_wide_downloads(wide_df.where("seq = 1").drop("a"), outputs)
    assert (
        outputs.table("download_bars").read().count()
        == outputs.table("download_summary").read().count()
        == 2
    )


def test_cli_reports_success_and_failure(spark, outputs, tmp_path, capsys):
    feed(spark, make_quote_row("A", 0, 1), make_quote_row("A", 1, 2)).write.parquet(
        str(tmp_path / "feed")
    )
    (tmp_path / "settings.toml").write_text("[indicators]\nshort_window = 5\n")
    command = (
        "daily",
        "--feed",
        tmp_path / "feed",
        "--out",
        outputs.root,
        "--run-date",
        day(1),
    )

    exit_code, (report,) = run_command(
        spark,
        capsys,
        *command,
        "--settings",
        tmp_path / "settings.toml",
        "--tickers",
        "A",
    )
    assert (exit_code, report["status"], report["rows"]) == (0, "success", 2)
    assert "sma_5" in outputs.summary.read().columns

    exit_code, (report,) = run_command(spark, capsys, *command, "--tickers", "B")
    assert (exit_code, report["status"]) == (1, "error") and "NoDataError" in report[
        "error"
    ]


@pytest.fixture(scope="module")
def input_folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    bars_df = bars(spark, bar_rows("A", range(1, 22)))
    tables = {
        "feed": feed(spark, make_quote_row("A", 0, 1, received_at=run_cutoff(day(0)))),
        "bars": bars_df,
        "wide": bars_df.selectExpr(
            "bigint(close) AS seq",
            "1L AS download_id",
            "date",
            "struct(open, high, low, close, volume) AS a",
        ),
        "deliveries": make_df(
            spark, [(1, run_cutoff(day(0)), "2d", ["B"], None)], schemas.DELIVERIES
        ),
        "actions": make_df(
            spark, [("A", day(3), "split", 2.0)], schemas.CORPORATE_ACTIONS
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / name))
    bars_df.write.csv(str(root / "csv"), header=True)
    return root


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "scheduled --feed {0}/feed --tickers A --first-date 2024-01-01 --run-date 2024-01-01",
            "tickers",
        ),
        ("wide-downloads --wide {0}/wide", "download_summary"),
        ("matrices --wide {0}/wide", "correlation_matrix"),
        (
            "adjusted-history --bars {0}/bars --feed {0}/feed --actions {0}/actions",
            "tickers",
        ),
        ("extend --bars {0}/bars", "store_tail"),
        ("refresh --feed {0}/feed --tickers A --lookback max", "tickers"),
        ("ingest-files --folder {0}/csv", "file_bars"),
        ("quote-board --feed {0}/feed", "quote_board"),
        ("live-indicators --bars {0}/bars", "current_indicators"),
        ("cross-alerts --bars {0}/bars --tickers A", "outbox"),
        ("feed-health --feed {0}/feed", "feed_health"),
        (
            "overdue-requests --deliveries {0}/deliveries --feed {0}/feed",
            "overdue_requests",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output_table(
    spark, outputs, input_folders, capsys, command, table
):
    args = [token.format(input_folders) for token in command.split()]
    assert run_command(spark, capsys, *args, "--out", outputs.root)[0] == 0
    assert not outputs.table(table).read().isEmpty()


def test_landing_folder_files_are_parsed_independently(
    spark, outputs, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "later").mkdir(parents=True)
    files = {
        "first.csv": "\ufeffDate,Open,High,Low,Close,Volume,ticker\r\n"
        "2024-01-01,1,1,1,1,9,A\r\n2024-01-02,2,2,2,2,9,A\r\n",
        "later/second.CSV": "ticker, CLOSE,volume,low,high,open,date\nA,3,9,3,3,3,2024-01-02\n",
        "wrong.csv": "date,open,high,low,close,volume,ticker\n02/01/2024,4,4,4,4,9,A\n",
        "blank.csv": "",
        "notes.txt": "not a quote file",
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        (landing_dir / name).write_bytes(content.encode())
        os.utime(landing_dir / name, (1_700_000_000 + mtime_offset,) * 2)

    for _ in range(2):
        assert (
            run_command(
                spark,
                capsys,
                "csv-folder",
                "--folder",
                landing_dir,
                "--out",
                outputs.root,
            )[0]
            == 0
        )
    assert column(outputs.store.load(), "close") == [1, 3]
    quarantined_rows = outputs.table("quarantine").read().collect()
    status_by_file = {Path(row.file_name).name: row.status for row in quarantined_rows}
    assert status_by_file == {"wrong.csv": "bad_date", "blank.csv": "empty"}


def test_import_store_deduplicates_repeated_pandas_appends(
    spark, outputs, tmp_path, capsys
):
    prices = dict.fromkeys(("Open", "High", "Low", "Close"), [1.0, 2.0])
    bars_pdf = pd.DataFrame(
        {
            "ticker": "007",
            "Date": pd.to_datetime([day(0), day(1)]),
            **prices,
            "Volume": 5,
        }
    )
    command = "import-store", "--source", tmp_path / "old", "--out", outputs.root
    for _ in range(2):
        bars_pdf.to_parquet(tmp_path / "old", partition_cols=["ticker"])
        (tmp_path / "old" / "summary.csv").write_text("ticker\n007\n")
        assert run_command(spark, capsys, *command)[0] == 0
    assert collect_sorted_tuples(outputs.store.load(), "ticker", "date", "sma_20") == [
        ("007", day(0), 1),
        ("007", day(1), 1.5),
    ]

    cli.main(["superseded", "--out", outputs.root], spark)
    old_versions = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [(path.parent.name, path.name[:16]) for path in old_versions] == [
        (name, "version=00000001") for name in ("cleaning_account", "store", "tickers")
    ]


def test_query_command_writes_named_query_to_table(spark, outputs, awkward_dir, capsys):
    command = "query", "--data", awkward_dir, "--out", outputs.root, "--name"
    assert run_command(spark, capsys, *command, "quality.missing_sessions")[0] == 0
    assert outputs.table("missing_sessions").read().columns == [
        "ticker",
        "gap_start",
        "gap_end",
        "sessions",
    ]
    with pytest.raises(SystemExit):
        run_command(spark, capsys, *command, "quality.unheard_of")


def test_consolidate_compacts_bars_into_single_version(spark, outputs, capsys):
    for ticker in "AB":
        outputs.store.save(bars(spark, bar_rows(ticker, [1, 2])))
    assert run_command(spark, capsys, "consolidate", "--out", outputs.root)[0] == 0
    assert column(outputs.store.load(), "ticker") == ["A", "A", "B", "B"]
    assert len(outputs.superseded()) == 2


def test_analysis_writes_all_tables_from_store(spark, outputs, capsys):
    outputs.store.save(enrich(bars(spark, generate_market_rows(3, 60, seed=6))))
    path_args = "--store", outputs.store.path, "--out", outputs.root
    assert (
        run_command(
            spark, capsys, "analyse", *path_args, "--tickers", "T000", "T001", "NONE"
        )[0]
        == 0
    )
    assert run_command(spark, capsys, "panel", *path_args, "--ticker", "T002")[0] == 0
    assert run_command(spark, capsys, "panel", *path_args, "--ticker", "T00")[0] == 1
    stored_count = outputs.store.load().count()
    expected_counts = dict(
        overview=2,
        correlations=4,
        latest_snapshot=3,
        rebased_prices=stored_count,
        indicator_panels=stored_count,
    )
    assert {
        name: outputs.table(name).read().count() for name in expected_counts
    } == expected_counts
    assert outputs.table("active_signals").exists()
    assert set(column(outputs.table("indicator_panel").read(), "ticker")) == {"T002"}


@pytest.mark.parametrize(
    "indicators",
    [["rsi_7", "rsi_oversold", "sma_3", "daily_return"], []],
    ids=["some", "none"],
)
def test_analysis_adapts_to_store_schema(spark, outputs, capsys, caplog, indicators):
    downtrend_df = enrich(
        bars(spark, bar_rows("A", range(20, 10, -1))),
        IndicatorSettings(short_window=3, rsi_window=7),
    )
    outputs.store.replace(downtrend_df.select(*schemas.BAR_COLUMNS, *indicators))
    command = (
        "analyse",
        "--store",
        outputs.store.path,
        "--out",
        outputs.root,
        "--tickers",
        "A",
    )
    assert run_command(spark, capsys, *command)[0] == 0
    snapshot_columns = outputs.table("latest_snapshot").read().columns[3:]
    signals_df = outputs.table("active_signals").read()
    if indicators:
        assert snapshot_columns == ["close", "daily_return", "rsi_7", "rsi_date"]
        assert collect_sorted_tuples(signals_df, "signal") == [("rsi_oversold",)]
        assert outputs.table("indicator_panels").read().columns[3:] == [
            "close",
            "sma_3",
            "rsi_7",
            "rsi_oversold",
        ]
    else:
        assert (snapshot_columns, signals_df.count()) == (["close"], 0)
        assert (
            not outputs.table("indicator_panels").exists()
            and "panels are skipped" in caplog.text
        )


def test_analysis_scans_watchlist_once_and_does_not_reread_written_bars(
    spark, outputs, monkeypatch
):
    outputs.store.replace(enrich(bars(spark, bar_rows("A", [8, 10, 6]))))
    (watchlist_df, read_counter), tables_read = (
        with_read_counter(create_watchlist(spark, ["A", "GONE"])),
        set(),
    )

    def spy_read(table, original_read=VersionedTable.read):
        tables_read.add(Path(table.path).name)
        return original_read(table)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    assert collect_sorted_tuples(
        analysis.run_analysis(outputs.store, watchlist_df, outputs),
        "rebased",
        "panel_bars",
    ) == [(75, 3)]
    assert read_counter.value == 2 and not tables_read & {
        "rebased_prices",
        "indicator_panels",
    }


@pytest.mark.parametrize("with_panels", [True, False])
def test_overview_handles_nulls_duplicates_and_zero_prices(spark, outputs, with_panels):
    long_history_rows = [
        *bar_rows("LONG", [8, 9, 10]),
        *bar_rows("LONG", [6], first_day=181) * 2,
    ]
    null_cases = [
        ("UNDATED", None, 1.0),
        ("PART", None, 2.0),
        ("OPEN", day(1), None),
        (None, day(0), 1.0),
    ]
    null_rows = [dict(zip(("ticker", "date", "close"), row)) for row in null_cases]
    bars_df = bars(
        spark,
        long_history_rows,
        null_rows,
        bar_rows("ZERO", [0, 1]),
        bar_rows("PART", [4, 3]),
        bar_rows("OPEN", [1]),
    )
    outputs.store.replace(enrich(bars_df) if with_panels else bars_df)
    watchlist_df = create_watchlist(
        spark, ["LONG", "LONG", "OPEN", "PART", "UNDATED", "ZERO", None]
    )
    actual = collect_sorted_tuples(
        analysis.run_analysis(outputs.store, watchlist_df, outputs),
        "ticker",
        "rebased",
        "panel_bars",
    )
    if with_panels:
        assert actual == [
            ("LONG", 75, 3),
            ("OPEN", None, 2),
            ("PART", 150, 2),
            ("ZERO", None, 2),
        ]
    else:
        assert actual == [
            ("LONG", 75, 0),
            ("OPEN", None, 0),
            ("PART", 150, 0),
            ("UNDATED", None, 0),
            ("ZERO", None, 0),
        ]


def test_empty_store_produces_empty_overview(spark, outputs):
    outputs.store.replace(enrich(bars(spark)))
    assert (
        analysis.run_analysis(
            outputs.store, create_watchlist(spark, ["A"]), outputs
        ).count()
        == 0
    )
