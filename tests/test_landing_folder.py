"""Test that chunked reads of files too large for one row give the same bars and statuses as whole-file reads."""

from contextlib import contextmanager

import pytest

from marketbars.sources import quote_files
from marketbars.sources.quote_files import (
    file_quotes,
    file_verdicts,
    validate_files,
    read_landing_folder,
)
from marketbars.sources.workspace import session_setting
from marketbars.streaming.quotes import read_current_file_bars, start_folder_ingest

HEADER = "Date,Open,High,Low,Close,Volume,ticker"
BODY_BYTES = 30


def bars(ticker):
    return [f"2025-01-{day:02},1,2,1,{day}.5,100,{ticker}" for day in range(1, 29)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a landing folder of synthetic CSV files, some of them deliberately malformed."""
    file_contents = {
        "a + b [1] 50%.csv": "\ufeff" + "\r\n".join([HEADER, "", *bars("AÇÃO"), ""]),
        "no-final-line-end.csv": "\n".join([HEADER, *bars("B")]),
        "bad-last-date.csv": "\n".join([HEADER, *bars("C"), "2025-02-30,1,1,1,1,1,C"]),
        "bare-header.csv": HEADER,
        "small.csv": "Date\n2025-01-02",
        "zero-bytes.csv": "",
    }
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, content in file_contents.items():
        (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


@contextmanager
def tiny_rows(spark, lines_per_piece):
    """Lower the size limits so whole-file reads above BODY_BYTES fail and chunked reads span many partitions."""
    with (
        pytest.MonkeyPatch.context() as patch,
        session_setting(spark, "spark.sql.sources.binaryFile.maxLength", BODY_BYTES),
        session_setting(spark, "spark.sql.files.maxPartitionBytes", 300),
    ):
        patch.setattr(quote_files, "MAX_BODY_BYTES", BODY_BYTES)
        patch.setattr(quote_files, "LINES_PER_PIECE", lines_per_piece)
        yield


def collect_verdicts_and_quotes(spark, folder):
    validated_df = validate_files(read_landing_folder(spark, folder))
    return sorted(file_verdicts(validated_df).drop("body").collect()), sorted(
        file_quotes(validated_df).collect()
    )


def test_chunked_read_preserves_statuses_bars_and_line_numbers(spark, folder):
    expected = collect_verdicts_and_quotes(spark, folder)
    assert list(map(len, expected)) == [6, 56]
    for lines_per_piece in (1, 5):
        with tiny_rows(spark, lines_per_piece):
            assert collect_verdicts_and_quotes(spark, folder) == expected


def test_streaming_ingest_reads_large_files_in_chunks(spark, folder, outputs):
    with tiny_rows(spark, 5):
        start_folder_ingest(folder, 10, outputs).awaitTermination()
    assert dict(
        read_current_file_bars(outputs).groupBy("ticker").max("line_no").collect()
    ) == {"AÇÃO": 30, "B": 29}
    quarantined_rows = outputs.table("quarantine").read().collect()
    assert {
        row.file_name.rpartition("/")[2]: (row.status, row.body)
        for row in quarantined_rows
    } == {
        "bad-last-date.csv": ("bad_date", None),
        "bare-header.csv": ("empty", None),
        "small.csv": ("missing_columns", "Date\n2025-01-02"),
        "zero-bytes.csv": ("empty", None),
    }
