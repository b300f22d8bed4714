"""Tests for the bar store, plain tables, the summary CSV and the jobs that maintain them."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.errors import TickerNotFoundError
from marketbars.operators.indicators import enrich
from marketbars.plans import extension
from marketbars.schemas import BAR_COLUMNS
from marketbars.sources import ticker_folders, versions
from marketbars.sources.files import HadoopFolder
from marketbars.sources.store import BarStore
from marketbars.sources.ticker_folders import write_partitions_lazily
from marketbars.sources.workspace import session_setting
from tests.awkward_tables import EDGE_CASE_TICKERS
from tests.building import (
    bar_rows,
    bars,
    column,
    day,
    feed,
    make_df,
    generate_market_rows,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


@pytest.fixture(params=[None, 8], ids=["ticker_folders", "hash_buckets"])
def store(spark, tmp_path, request):
    return BarStore(spark, str(tmp_path / "store [1]"), request.param)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a helper that interrupts a write after its data files are written but before it commits."""

    def run_interrupted(write_fn):
        def fail_commit(*args):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFolder, "create_text", fail_commit)
            write_fn()

    return run_interrupted


def test_edge_case_tickers_round_trip_and_load_individually(spark, store):
    bars_df = bars(
        spark,
        *[
            bar_rows(ticker, [i, 2])
            for i, ticker in enumerate([*EDGE_CASE_TICKERS, "^I=F"])
        ],
    )
    store.save(bars_df)
    assert_same_rows(store.load(), bars_df)
    for ticker in ("007", "a/b%20c", "[G]{L}*?", "^I=F"):
        assert column(store.load_ticker(ticker), "ticker") == [ticker] * 2
        assert len(store.load_ticker(ticker).inputFiles()) == 1


@pytest.mark.parametrize(
    "ticker",
    ["error: " * 100, ":" * 83, "A\0B", "__HIVE_DEFAULT_PARTITION__", "__OVERFLOW__"],
    ids=["long", "long_escaped", "nul", "hive", "stand_in"],
)
def test_only_tickers_with_invalid_partition_names_use_overflow_partition(
    spark, outputs, ticker
):
    bars_df = bars(
        spark, bar_rows(ticker, [1]), bar_rows("A", [2]), bar_rows("B" * 248, [3])
    )
    partitions = {
        path.name for path in Path(outputs.store.replace(bars_df)).glob("[a-z]*")
    }
    assert partitions == {"ticker=A", f"ticker={'B' * 248}", "ticker=__OVERFLOW__"}
    assert collect_sorted_tuples(
        outputs.store.load_ticker(ticker), "ticker", "close"
    ) == [(ticker, 1)]
    outputs.store.save(bars_df.where(F.col("ticker") == ticker))
    assert_same_rows(outputs.store.load(), bars_df)


def test_replace_returns_plain_parquet_path_with_only_current_bars(spark, outputs):
    outputs.store.replace(bars(spark, bar_rows("A", [1, 2]), bar_rows("GONE", [3])))
    current_df = bars(spark, bar_rows("A", [4]), bar_rows("^007", [5, 6]))
    path = outputs.store.replace(current_df)
    assert_same_rows(spark.read.parquet(path).select(*BAR_COLUMNS), current_df)
    pandas_df = pd.read_parquet(path)
    assert sorted(zip(pandas_df.ticker, pandas_df.close)) == collect_sorted_tuples(
        current_df, "ticker", "close"
    )


def test_load_plan_does_not_grow_with_number_of_saves(spark, outputs, capsys):
    def count_plan_lines():
        outputs.store.load().explain()
        return len(capsys.readouterr().out.splitlines())

    expected, plan_sizes = {"KEPT": 0}, []
    outputs.store.replace(bars(spark, bar_rows("KEPT", [0]), bar_rows("DROPPED", [0])))
    outputs.store.save(bars(spark), make_df(spark, [("DROPPED",)], "ticker string"))
    for i in range(1, 31):
        expected[f"T{i % 11}"] = i
        outputs.store.save(bars(spark, bar_rows(f"T{i % 11}", [i])))
        plan_sizes += [count_plan_lines()] if i in (2, 30) else []
    assert plan_sizes[0] == plan_sizes[1]
    assert sorted(
        collect_sorted_tuples(outputs.store.load(), "ticker", "close")
    ) == sorted(expected.items())
    assert column(outputs.store.load_ticker("T9"), "close") == [20]


def test_save_overwrites_only_given_tickers(spark, store):
    store.save(
        bars(spark, bar_rows("A", [1, 2]), bar_rows("B", [3]), bar_rows("C", [4]))
    )
    for _ in range(2):
        store.save(
            bars(spark, bar_rows("A", [5])),
            make_df(spark, [("A",), ("C",)], "ticker string"),
        )
    assert collect_sorted_tuples(store.load(), "ticker", "close") == [
        ("A", 5),
        ("B", 3),
    ]
    with pytest.raises(TickerNotFoundError, match="'C'"):
        store.load_ticker("C")


def test_appended_bars_are_kept_until_overwritten(spark, store):
    store.replace(bars(spark, bar_rows("A", [1]), bar_rows("B", [2])))
    store.append(bars(spark, bar_rows("A", [3], first_day=1)))
    assert column(store.load_ticker("A"), "close") == [1, 3]
    store.save(bars(spark, bar_rows("A", [4])))
    store.append(bars(spark, bar_rows("B", [5], first_day=1)))
    assert column(store.load(), "close") == [4, 2, 5]
    store.replace(bars(spark))
    assert store.load().collect() == []
    assert len(store.superseded()) == 4


def test_store_writes_date_sorted_snappy_files_and_ignores_unrelated_files(
    spark, outputs
):
    outputs.store.save(bars(spark, bar_rows("A", range(30))[::-1]).repartition(3))
    (file,) = Path(outputs.store.path).glob("*/ticker=A/*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "SNAPPY"
    assert pq.ParquetFile(file).read()["date"].to_pylist() == [
        day(i) for i in range(30)
    ]
    for folder in list(file.parents)[:3]:
        (folder / "summary.csv").write_text("ticker,close\nA,1\n")
    assert outputs.store.load().count() == 30


def test_save_rejects_schema_mismatch(spark, outputs):
    bars_df = bars(spark, bar_rows("A", [1]))
    with pytest.raises(FileNotFoundError):
        outputs.store.load()
    outputs.store.save(bars_df)
    with pytest.raises(ValueError, match="sma_20"):
        outputs.store.save(enrich(bars_df))


def test_summary_round_trips_losslessly_through_single_csv(spark, outputs):
    rows = [
        (ticker, 0.1 + 0.2, None)
        for ticker in [*EDGE_CASE_TICKERS, "A\\B", "#1", "null"]
    ]
    summary_df = make_df(spark, rows, "ticker string, close double, rsi double")
    file = Path(outputs.summary.replace(summary_df.limit(1)))
    age = F.lit(datetime.now(timezone.utc)) - F.col("updated_at")
    assert (
        timedelta(0)
        <= outputs.summary.read().select(age).first()[0]
        < timedelta(minutes=5)
    )

    assert outputs.summary.replace(
        summary_df.repartition(4), datetime(2024, 1, 2, 21, 30)
    ) == str(file)
    assert list(Path(outputs.root).rglob("*.csv")) == [file]
    assert file.read_text().splitlines()[:2] == [
        "ticker,close,rsi,updated_at",
        " PAD.SA ,0.30000000000000004,,2024-01-02T21:30:00.000000",
    ]
    assert_same_rows(outputs.summary.read().drop("updated_at"), summary_df)


def test_extend_store_matches_full_recompute_after_failures_and_retries(
    spark, outputs, stopped_before_commit
):
    paused_rows = bar_rows("PAUSED", [*range(60, 0, -1), *[None] * 70, 0, 5, 6])
    bars_df = bars(
        spark,
        generate_market_rows(3, 140, seed=5),
        paused_rows,
        bar_rows("NEW", [1, 2, 1], first_day=100),
    )
    initial_df = bars_df.where(F.col("date") <= day(100))
    increment_df = bars_df.where(F.col("date").between(day(95), day(131)))

    outputs.store.replace(enrich(initial_df))
    stored_files = set(outputs.store.load().inputFiles())
    stopped_before_commit(lambda: extension.extend_store(increment_df, outputs))
    assert (
        extension.extend_store(increment_df, outputs)
        == increment_df.where(F.col("date") > day(100)).count()
    )
    assert extension.extend_store(increment_df, outputs) == 0
    extension.extend_store(bars_df.where(F.col("date") > day(131)), outputs)

    assert_same_rows(outputs.store.load(), enrich(bars_df.select(*BAR_COLUMNS)))
    assert stored_files <= set(outputs.store.load().inputFiles())
    assert not outputs.table("late_bars").exists()


def test_extend_store_quarantines_late_bars_once(spark, outputs, caplog):
    extension.extend_store(bars(spark, bar_rows("A", [1, None, 3])), outputs)
    appended_counts = [
        extension.extend_store(bars(spark, bar_rows("A", [1, 2, 9, 4])), outputs)
        for _ in range(2)
    ]
    assert (appended_counts, column(outputs.store.load(), "close")) == (
        [1, 0],
        [1, 3, 4],
    )
    assert column(outputs.table("late_bars").read(), "close") == [2, 9]
    assert "2 bars came too late" in caplog.text


def test_table_append_compacts_parts(spark, outputs, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_MERGE", 3)
    table = outputs.table("log")
    for i in range(13):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(range(13))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == len(
        [9, 3, 1]
    )


def test_partition_write_yields_one_file_per_ticker_across_arrow_batches_and_retries(
    spark, tmp_path
):
    bars_df = bars(
        spark, bar_rows("A", range(8)), bar_rows("B", range(9)), bar_rows("C", [1])
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        for _ in range(2):
            assert_same_rows(write_partitions_lazily(bars_df, str(tmp_path)), bars_df)
    assert sorted(file.parent.name for file in tmp_path.glob("*/*")) == [
        "ticker=A",
        "ticker=B",
        "ticker=C",
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)).select(*BAR_COLUMNS), bars_df)


def test_hadoop_only_store_has_same_partitions_and_bars_as_mounted_store(
    spark, outputs, monkeypatch
):
    bars_df = bars(
        spark,
        *[
            bar_rows(ticker, [1, 2])
            for ticker in [*EDGE_CASE_TICKERS, "^I=F", "", None, ":" * 83, "7"]
        ],
    )

    def write_and_list_partitions():
        path = Path(outputs.store.replace(bars_df))
        assert_same_rows(outputs.store.load(), bars_df)
        return {folder.name for folder in path.glob("ticker=*")}

    mounted_partitions = write_and_list_partitions()
    monkeypatch.setattr(HadoopFolder, "mounted_path", lambda folder: None)
    assert write_and_list_partitions() == mounted_partitions


def test_last_written_returns_only_bars_from_latest_save(spark, store):
    store.save(bars(spark, bar_rows("A", [1]), bar_rows("B", [2])))
    store.save(bars(spark, bar_rows("B", [3, 4])))
    assert collect_sorted_tuples(store.last_written(), "ticker", "close") == [
        ("B", 3),
        ("B", 4),
    ]
    store.save(bars(spark), make_df(spark, [("B",)], "ticker string"))
    assert store.last_written().collect() == []


def test_bucketed_write_reuses_ticker_partitioning_and_sorts_by_ticker_and_date(
    spark, tmp_path
):
    bars_df = bars(spark, generate_market_rows(40, 8, seed=1)[::-1]).repartition(
        5, "ticker"
    )
    files = list(
        Path(BarStore(spark, str(tmp_path), buckets=1).replace(bars_df)).glob(
            "*/*.parquet"
        )
    )
    assert len(files) == 5
    for file in files:
        table = pq.ParquetFile(file).read()
        assert table == table.sort_by([("ticker", "ascending"), ("date", "ascending")])


def test_task_side_read_of_many_partitions_matches_native_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ticker_folders, "FOLDERS_PER_TASK", 6)
    store = BarStore(spark, str(tmp_path / "store [1]"))
    tickers = [*EDGE_CASE_TICKERS, "^I=F", "", None, ":" * 83, "A"]
    store.save(enrich(bars(spark, *[bar_rows(ticker, [1, 2]) for ticker in tickers])))
    store.save(
        enrich(bars(spark, bar_rows("A", range(10_001)), bar_rows(":" * 83, [4])))
    )
    store.append(enrich(bars(spark, bar_rows("007", [5], first_day=2))))
    native_scan_df = store.load(selective=True)
    partition_dir = next(Path(store.path).glob("*/ticker=7"))
    for unrelated_file in (
        "summary.csv",
        "../summary.csv",
        "../ticker=notes.csv",
        ".draft.parquet",
        "_draft.parquet",
    ):
        (partition_dir / unrelated_file).write_text("ticker,close\nA,1\n")
    task_read_df = store.load()
    assert [
        any("/ticker=" in file for file in df.inputFiles())
        for df in (task_read_df, native_scan_df)
    ] == [False, True]
    assert (
        task_read_df.schema == native_scan_df.schema
        and task_read_df.count() == 2 * (len(tickers) - 2) + 10_001 + 1 + 1
    )
    assert_same_rows(task_read_df, native_scan_df)


def test_task_side_read_is_not_broadcast_in_joins(spark, outputs, monkeypatch, capsys):
    monkeypatch.setattr(ticker_folders, "FOLDERS_PER_TASK", 1)
    outputs.store.save(bars(spark, bar_rows("A", [1]), bar_rows("B", [2])))
    outputs.store.load().join(outputs.store.load(), ["ticker", "date"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_store_with_many_partitions_preserves_timestamp_and_array_columns(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(ticker_folders, "FOLDERS_PER_TASK", 1)
    extra_columns = {
        "seen_at": F.timestamp_seconds("volume"),
        "range": F.array("low", "high"),
    }
    bars_df = bars(spark, bar_rows("A", [1]), bar_rows("B", [2])).withColumns(
        extra_columns
    )
    outputs.store.save(bars_df)
    assert_same_rows(outputs.store.load(), bars_df)
