"""Test the code paths for large or skewed inputs, triggered here by lowering their thresholds."""

import statistics
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.operators import graphs, keyed
from marketbars.operators.medians import compute_exact_medians
from marketbars.sources import quote_files, versions
from marketbars.sources.workspace import session_setting
from marketbars.streaming.batches import BatchId, UpsertTable
from tests.building import feed, make_df
from tests.comparing import assert_same_rows, brute_force_connected_components


@pytest.fixture(scope="module")
def skewed(spark):
    tickers = (
        ["HOT"] * 200 + ["LONELY"] * 50 + [None] * 30 + [f"T{i}" for i in range(100)]
    )
    return make_df(spark, list(enumerate(tickers)), "number int, ticker string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    right_df = make_df(
        spark,
        [("HOT", 1), ("HOT", 2), ("T1", 3), (None, 4), ("UNUSED", 5)],
        "ticker string, value int",
    )
    salted_df = keyed.salted_join(
        skewed, right_df, "ticker", ["number"], how, rows_per_shard=10
    )
    assert_same_rows(salted_df, skewed.join(right_df, "ticker", how))


@pytest.mark.parametrize("limit", [None, "MAX_LISTED_TICKERS", "MAX_BROADCAST_BYTES"])
def test_ticker_filter_strategies_return_same_rows(spark, skewed, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(keyed, limit, 0)
    tickers_df = make_df(
        spark, [("HOT",), ("HOT",), ("T7",), (None,), ("UNKNOWN",)], "ticker string"
    )
    assert_same_rows(
        skewed.transform(keyed.filter_by_tickers(tickers_df)),
        skewed.filter(F.col("ticker").isin("HOT", "T7")),
    )


@pytest.mark.parametrize("bins", [6, 65_536])
def test_medians_are_exact(spark, bins):
    rng = np.random.default_rng(0)
    groups = {
        "one": [3.0],
        "far_apart": [-1e12, 1e12 + 2],
        "tied": [0.0] * 40 + [-0.0, 1e-9, -1e-9],
        "crowded_odd": list(rng.normal(5, 1e-4, 501)),
        "crowded_even": list(rng.normal(0, 1e-3, 400)),
        "heavy_tails": list(rng.standard_cauchy(300)),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no_values", None)]
    medians_df = compute_exact_medians(
        make_df(spark, rows, "name string, x double"), ["name"], "x", bins
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }
    assert medians_df.count() == len(groups)


@pytest.mark.parametrize("view", [quote_files.file_verdicts, quote_files.file_quotes])
def test_chunking_large_files_preserves_results(spark, awkward_dir, monkeypatch, view):
    files_df = spark.read.parquet(f"{awkward_dir}/quote_files.parquet")
    expected_df = view(quote_files.validate_files(files_df))
    monkeypatch.setattr(quote_files, "LARGE_FILE_BYTES", 20)
    monkeypatch.setattr(quote_files, "LINES_PER_PIECE", 3)
    assert_same_rows(view(quote_files.validate_files(files_df)), expected_df)


@pytest.fixture(scope="module")
def edges():
    """Return the edges of a shuffled path, a star centred on its highest node ID and a clique, by ascending cost."""
    rng = np.random.default_rng(2)
    path_nodes = rng.permutation(25).tolist()
    pairs = [
        *zip(path_nodes, path_nodes[1:]),
        *[(leaf, 140) for leaf in range(100, 115)],
    ]
    pairs += [
        (source, target) for source in range(200, 208) for target in range(200, source)
    ]
    return [
        (*pairs[index], {"rank": rank})
        for rank, index in enumerate(rng.permutation(len(pairs)))
    ]


@pytest.mark.parametrize("tasks", [1, 9])
def test_components_are_labelled_by_minimum_node_id(spark, edges, tasks):
    edges_df = make_df(
        spark, edges, "source int, target int, cost struct<rank: int>"
    ).repartition(tasks)
    expected = {
        node: min(members)
        for node, members in brute_force_connected_components(edges)[0].items()
    }
    assert sorted(
        map(tuple, graphs.connected_components(edges_df).collect())
    ) == sorted(expected.items())


@pytest.mark.parametrize("tasks", [1, 9])
def test_spanning_forest_has_minimum_cost(spark, edges, tasks):
    edges_df = make_df(
        spark, edges, "source int, target int, cost struct<rank: int>"
    ).repartition(tasks)
    forest_df = graphs.minimum_spanning_forest(edges_df)
    assert sorted(row.cost.rank for row in forest_df.collect()) == [
        cost["rank"] for *_, cost in brute_force_connected_components(edges)[1]
    ]


def test_upsert_table_compacts_parts(spark, outputs, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_MERGE", 2)
    table = UpsertTable(outputs.table("latest"), ["ticker"])
    for batch_number in range(4):
        table.upsert(
            make_df(
                spark,
                [("A", batch_number), (f"T{batch_number}", 0)],
                "ticker string, value int",
            ),
            BatchId("s", batch_number),
        )
    assert outputs.table("latest").read().count() == 5
    assert dict(table.read().collect()) == {"A": 3, "T0": 0, "T1": 0, "T2": 0, "T3": 0}


def test_small_batch_read_prunes_partitions(spark, skewed, outputs):
    table = UpsertTable(outputs.table("latest"), ["ticker"])
    table.upsert(skewed, BatchId("s", 0))
    files = list(Path(outputs.table("latest").path).glob("*/partition=*/*.parquet"))
    unrelated_files = [
        file
        for file in files
        if "T7" not in pq.ParquetFile(file).read()["ticker"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_text("made unreadable by the test")
    assert len(unrelated_files) > 20
    assert table.read_tickers(make_df(spark, [("T7",)], "ticker string")).collect() == [
        (287, "T7")
    ]


def test_summary_is_written_as_single_file_regardless_of_partitioning(
    spark, skewed, outputs
):
    summary_df = skewed.filter(F.col("ticker").startswith("T"))
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", 10):
        outputs.summary.replace(summary_df.repartition(7))
    assert len(outputs.summary.read().inputFiles()) == 1
    assert_same_rows(outputs.summary.read().drop("updated_at"), summary_df)
