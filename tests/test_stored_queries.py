"""Tests for the file layout and per-task workload of queries on stored bars. All bars and quotes are synthetic."""

import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marketbars.queries import reports, storage
from marketbars.sources import inputs
from tests.building import bar_rows, bars, column, day, feed, collect_sorted_tuples


@pytest.fixture
def data_dir(spark, tmp_path):
    bars(spark, bar_rows("A", [1, 2, 3]), bar_rows("B", [5, 4])).write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    return str(tmp_path)


def count_files_by_folder(df):
    """Count the files, including hidden ones, in each ticker partition folder that ``df`` reads from."""
    folders = [Path(unquote(urlparse(file).path)).parent for file in df.inputFiles()]
    return {
        folder.name: len(list(folder.iterdir()))
        for folder in folders
        if folder.name.startswith("ticker=")
    }


def test_store_round_trip_writes_one_file_per_ticker(spark, data_dir):
    loaded_df = storage.store_round_trip(spark, data_dir, "B")
    assert column(loaded_df, "close") == [1, 2, 3, 5, 4]
    assert count_files_by_folder(loaded_df) == {"ticker=A": 1, "ticker=B": 1}


def test_indicator_panel_reads_single_ticker_file(spark, data_dir):
    panel_df = storage.indicator_panel(spark, data_dir, "A")
    assert (column(panel_df, "sma_20"), count_files_by_folder(panel_df)) == (
        [1, 1.5, 2],
        {"ticker=A": 1},
    )


def test_load_ticker_reads_single_ticker_file(spark, data_dir):
    bars_df = storage.load_ticker(spark, data_dir, "B")
    assert (column(bars_df, "daily_return"), count_files_by_folder(bars_df)) == (
        [None, -20],
        {"ticker=B": 1},
    )


def test_top_movers_is_independent_of_partition_count(
    spark, data_dir, monkeypatch, capsys
):
    expected = collect_sorted_tuples(reports.top_movers(spark, data_dir), "*")
    monkeypatch.setattr(inputs, "BARS_PER_TASK", 1)
    movers_df = reports.top_movers(spark, data_dir)
    movers_df.explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(ticker#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert (
        int(num_partitions) >= 5
        and len(expected) == 3
        and collect_sorted_tuples(movers_df, "*") == expected
    )


def test_indicator_panel_write_tasks_return_only_row_counts(
    spark, data_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(original_map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    assert column(storage.indicator_panel(spark, data_dir, "A"), "sma_20") == [
        1,
        1.5,
        2,
    ]
    (counts_df,) = captured_dfs
    assert (
        counts_df.columns == ["bars"]
        and sum(row.bars for row in counts_df.collect()) == 5
    )


def test_ticker_file_has_parquet_statistics_only_for_date(spark, data_dir):
    bars_df = storage.load_ticker(spark, data_dir, "A")
    (file,) = bars_df.inputFiles()
    column_chunks = (
        pq.read_metadata(unquote(urlparse(file).path)).row_group(0).to_dict()["columns"]
    )
    stats_by_column = {
        chunk["path_in_schema"]: chunk["statistics"]
        for chunk in column_chunks
        if chunk["is_stats_set"]
    }
    assert {
        name: (stats["min"], stats["max"]) for name, stats in stats_by_column.items()
    } == {"date": (day(0), day(2))}
    assert column(bars_df.filter(F.col("close") > 1), "close") == [2, 3]
