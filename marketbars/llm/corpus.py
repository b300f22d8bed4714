"""Read the corpus tables, and filter documents by ID while avoiding shuffles of their text."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.keyed import MAX_BROADCAST_BYTES
from marketbars.sources.inputs import read_parquet_with_schema
from marketbars.sources.workspace import session_setting, stage

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
BENCHMARK = "item_id bigint, text string"

_HASH_TABLE_BYTES_PER_ROW = 32
_ARROW_BATCH_BYTES = 4 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_with_schema(spark, f"{data_dir}/documents.parquet", DOCUMENTS)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_with_schema(spark, f"{data_dir}/pages.parquet", PAGES)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_with_schema(spark, f"{data_dir}/benchmark.parquet", BENCHMARK)


def select_id_and_text(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, and ``text`` and any extra columns as strings."""
    return documents.select(
        F.col("doc_id").cast("long"),
        *[F.col(name).cast("string") for name in ("text", *extra_cols)],
    )


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, which keeps the query plan small regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a DataFrame inside the JVM from configuration data, such as rules or templates."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    return (
        unique_column_name(rows, f"_{name}")
        if name in map(str.lower, rows.columns)
        else name
    )


def stage_python_pass(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage the output of a Python pass over the text, limiting Arrow batch size because batches are off-heap."""
    with session_setting(
        rows.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _ARROW_BATCH_BYTES,
    ):
        return stage(rows, purpose)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it to ``repartition`` explicitly stops a small but expensive dataset from being coalesced into one task.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits the broadcast limit. This scans the input, so it should be cheap to read."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_TABLE_BYTES_PER_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits. If the join key may be skewed, use ``lookups.lookup_join`` instead."""
    return F.broadcast(rows) if can_broadcast(rows) else rows


def filter_by_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, preserving all columns. The comparison is null-safe."""
    return _join_on_doc_id(documents, ids, "left_semi")


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``ids``, preserving all columns. The comparison is null-safe."""
    return _join_on_doc_id(documents, ids, "left_anti")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ``doc_id``. Only rows with duplicate IDs are shuffled."""
    id_counts = (
        documents.select("doc_id")
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    duplicate_ids = stage(id_counts.filter(F.col("count") > 1), "repeated-ids")
    if duplicate_ids.isEmpty():
        return documents
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    deduplicated = (
        filter_by_doc_ids(documents, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return exclude_doc_ids(documents, duplicate_ids).union(deduplicated)


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    staged_ids = broadcast_if_small(stage(ids.select("doc_id"), "ids"))
    return documents.join(
        staged_ids, documents["doc_id"].eqNullSafe(staged_ids["doc_id"]), how
    )
