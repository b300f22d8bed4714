"""Monitor the data provider's feed health and overdue requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.times import seconds_between, utc_day
from marketbars.operators.audit import explode_requested_tickers
from marketbars.operators.cleaning import coerce_types, parse_usable_quotes
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import stage
from marketbars.streaming.batches import BatchId, UpsertTable, start_foreach_batch

HEALTH_WINDOW = "10 minutes"
BACKDATED_AFTER_DAYS = 7
RESPONSE_TIMEOUT = timedelta(minutes=15)

_REQUEST_KEY = ["delivery_id", "ticker"]


def start_feed_health(
    feed: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Count rows, unusable rows, missing closes and backdated bars per tumbling window of arrival time.

    The state is a few counters per window, and each micro-batch upserts the windows it changed.
    """
    is_usable = F.col("status") == "ok"
    age_days = F.when(is_usable, F.datediff(utc_day("received_at"), "date"))
    metrics_df = (
        coerce_types(feed)
        .groupBy(F.window("received_at", HEALTH_WINDOW)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_usable).alias("unusable_rows"),
            F.count_if(is_usable & F.isnull("close")).alias("missing_closes"),
            F.count_if(age_days > BACKDATED_AFTER_DAYS).alias("backdated_rows"),
            F.max(age_days).alias("max_age_days"),
        )
    )
    return start_foreach_batch(
        metrics_df, _feed_health_table(outputs).upsert, outputs, every, "update"
    )


def feed_health(outputs: Outputs) -> DataFrame:
    return _feed_health_table(outputs).read()


def start_overdue_requests(
    deliveries: DataFrame,
    feed: DataFrame,
    outputs: Outputs,
    deadline: timedelta = RESPONSE_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of ticker requests with a late response (``late``) or no response yet (``never``).

    A stream-stream outer join needs a watermark and would buffer every quote. A union followed by the
    minimum timestamp of each side avoids both, and allows a response to arrive before its request.
    """
    responses = parse_usable_quotes(feed).select(*_REQUEST_KEY, "received_at")
    is_late = seconds_between("requested_at", "answered_at") > deadline.total_seconds()
    outcome = F.when(F.isnull("answered_at"), "never").when(is_late, "late")
    requests = (
        explode_requested_tickers(deliveries)
        .unionByName(responses, allowMissingColumns=True)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.min("requested_at").alias("requested_at"),
            F.min("received_at").alias("answered_at"),
        )
        .filter(F.isnotnull("requested_at"))
        .withColumn("outcome", outcome)
    )

    def process_batch(updates_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert overdue requests, and clear previously flagged ones that turn out to have been answered on time."""
        should_upsert = F.isnotnull("outcome")
        if _overdue_requests_table(outputs).exists():
            updates_df = stage(updates_df, "changed-requests")
            existing_df = (
                _overdue_requests_table(outputs)
                .read_near(updates_df)
                .filter(should_upsert)
            )
            flagged_keys = existing_df.select(
                *_REQUEST_KEY, F.lit(True).alias("listed")
            )
            updates_df = updates_df.join(flagged_keys, _REQUEST_KEY, "left")
            should_upsert = should_upsert | F.col("listed")
        _overdue_requests_table(outputs).upsert(
            updates_df.filter(should_upsert).drop("listed"), batch_id
        )

    return start_foreach_batch(requests, process_batch, outputs, every, "update")


def overdue_requests(outputs: Outputs) -> DataFrame:
    return _overdue_requests_table(outputs).read().filter(F.isnotnull("outcome"))


def _feed_health_table(outputs: Outputs) -> UpsertTable:
    return UpsertTable(outputs.table("feed_health"), ["window_start"])


def _overdue_requests_table(outputs: Outputs) -> UpsertTable:
    return UpsertTable(outputs.table("overdue_requests"), _REQUEST_KEY)
