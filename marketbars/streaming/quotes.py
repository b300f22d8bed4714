"""Streaming quote tables: current bars ingested from CSV files, and a board of each ticker's latest quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.numeric import percent_change
from marketbars.operators.cleaning import (
    arrival_precedence,
    dedupe_bars,
    parse_usable_quotes,
)
from marketbars.operators.keyed import top_n_per_key
from marketbars.schemas import BAR_COLUMNS, BAR_KEY
from marketbars.sources.inputs import list_batch_files
from marketbars.sources.outputs import Outputs
from marketbars.sources.quote_files import (
    file_quotes,
    validate_files,
    get_rejected_files,
    stream_landing_folder,
    with_empty_files,
)
from marketbars.sources.workspace import cached, run_concurrently
from marketbars.streaming.batches import (
    BatchId,
    UpsertTable,
    append_idempotent,
    start_foreach_batch,
)


def start_file_ingest(
    files: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Upsert the bars from incoming CSV files, and append rejected files to ``quarantine``.

    For duplicate bars, the most recently received file takes precedence, regardless of read order.
    """
    return start_foreach_batch(
        files,
        lambda batch_df, batch_id: _ingest_batch(batch_df, batch_id, outputs),
        outputs,
        every,
    )


def start_folder_ingest(
    folder: str, files_per_batch: int, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Ingest a landing folder like ``start_file_ingest``, also quarantining zero-byte files."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_files = list_batch_files(
            outputs.spark, outputs.path("checkpoint"), batch_id.number
        )
        _ingest_batch(with_empty_files(batch_df, batch_files), batch_id, outputs)

    return start_foreach_batch(
        stream_landing_folder(outputs.spark, folder, files_per_batch),
        process_batch,
        outputs,
        every,
    )


def read_current_file_bars(outputs: Outputs) -> DataFrame:
    """Return the bars ingested so far by ``start_file_ingest``, each with its source file and line number."""
    return _file_bars_table(outputs).read().select(*BAR_COLUMNS, "file_id", "line_no")


def start_quote_board(
    feed: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest quote and its change from the previous close.

    The feed never deletes a date, so the only state a ticker needs is the deduplicated quotes for its
    two latest dates. These are stored in its row of the board table.
    """
    board_table = _quote_board_table(outputs)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quotes = parse_usable_quotes(batch_df).select(
            "ticker", "date", "close", "volume", "received_at", "seq"
        )
        with cached(_get_latest_two_quotes(quotes)) as latest_df:
            if board_table.exists():
                existing_df = board_table.read_tickers(latest_df).select(
                    "ticker", F.inline("quotes")
                )
                board_table.upsert(
                    _build_board_rows(
                        _get_latest_two_quotes(
                            latest_df.unionByName(existing_df).repartition("ticker")
                        )
                    ),
                    batch_id,
                )
            else:
                board_table.upsert(_build_board_rows(latest_df), batch_id)

    return start_foreach_batch(feed, process_batch, outputs, every)


def quote_board(outputs: Outputs) -> DataFrame:
    """Return the current quote board written by ``start_quote_board``."""
    return _quote_board_table(outputs).read().drop("quotes")


def _ingest_batch(files: DataFrame, batch_id: BatchId, outputs: Outputs) -> None:
    validated_files = validate_files(files)
    run_concurrently(
        outputs.spark,
        lambda: _file_bars_table(outputs).upsert(
            dedupe_bars(file_quotes(validated_files)).drop("copies"), batch_id
        ),
        lambda: append_idempotent(
            outputs.table("quarantine"), get_rejected_files(validated_files), batch_id
        ),
    )


def _file_bars_table(outputs: Outputs) -> UpsertTable:
    return UpsertTable(outputs.table("file_bars"), BAR_KEY, arrival_precedence)


def _quote_board_table(outputs: Outputs) -> UpsertTable:
    return UpsertTable(outputs.table("quote_board"), ["ticker"])


def _get_latest_two_quotes(quotes: DataFrame) -> DataFrame:
    return top_n_per_key(dedupe_bars(quotes), ["ticker"], [F.desc("date")], 2).drop(
        "copies", "place"
    )


def _build_board_rows(latest_two_quotes: DataFrame) -> DataFrame:
    quote = F.struct("date", "close", "volume", "received_at", "seq")
    latest = F.get("quotes", 0)
    previous = F.get("quotes", 1)
    return (
        latest_two_quotes.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(quote), asc=False).alias("quotes"))
        .withColumns(
            {
                **{name: latest[name] for name in ("date", "close", "volume")},
                **{f"prev_{name}": previous[name] for name in ("date", "close")},
                "change_pct": percent_change(latest["close"], previous["close"]),
            }
        )
    )
