"""Predefined queries that apply each corpus operator to a full table with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.corpus import read_benchmark, read_documents, read_pages
from marketbars.llm.decontamination import find_leaks
from marketbars.llm.language import predict_languages, train_language_model
from marketbars.llm.licenses import scan_licenses
from marketbars.llm.mixing import (
    CorpusStats,
    MixPlan,
    assign_cyclic_weights,
    build_mix_report,
    plan_mix,
)
from marketbars.llm.quality import evaluate_quality
from marketbars.llm.sharding import (
    SlotMapStore,
    assign_shards,
    document_bytes,
    plan_slots,
)
from marketbars.llm.similarity.join import jaccard_join
from marketbars.llm.urls import UrlRule, label_pages_by_content, classify_urls
from marketbars.llm.warc import read_archives, resolve_revisits, write_archives
from marketbars.sources.workspace import stage, new_work_folder

WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
NUM_SHARDS = 16
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def plan_default_mix(stats: CorpusStats) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, with round-robin weights 5, 2, 1 and at most two passes."""
    return plan_mix(
        stats,
        assign_cyclic_weights(stats.sources, WEIGHT_CYCLE),
        [MIX_BUDGET],
        MAX_PASSES,
    )


def assign_default_shards(documents: DataFrame) -> DataFrame:
    """Plan 16 shards, publish the slot map to the shared folder, and assign rows using the published version."""
    store = SlotMapStore(
        documents.sparkSession, new_work_folder(documents.sparkSession, "slot-map")
    )
    version = store.publish(plan_slots(documents, NUM_SHARDS))
    return assign_shards(documents, store.load(version))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches and the labels of the notices it contains."""
    return scan_licenses(read_documents(spark, data_dir)).documents


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled by the default mix."""
    stats = CorpusStats.of(read_documents(spark, data_dir))
    return build_mix_report(stats, plan_default_mix(stats), MIX_BUDGET)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result, and Mahalanobis distance for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
        "model",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, near-duplicate connected component and edge count."""
    return jaccard_join(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each one's payload size, digest and revisit target."""
    records = read_archives(
        write_archives(read_pages(spark, data_dir), new_work_folder(spark, "archives"))
    )
    sized_df = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    index_df = stage(
        sized_df.drop("payload", "path", "offset", "length", "url", "date"), "records"
    )
    resolved_df = resolve_revisits(index_df, "payload_bytes", "payload_digest")
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (one of 16, roughly balanced by bytes), slot and text checksum.

    ``law`` names the balancing metric. ``grown_shard`` is null because shards are added by rebalancing.
    """
    metadata_cols = {
        "size": document_bytes(),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
        "law": F.lit("bytes"),
        "grown_shard": F.lit(None).cast("int"),
    }
    sharded_df = assign_default_shards(
        read_documents(spark, data_dir).withColumns(metadata_cols)
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, training with a third of the corpus held out."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions_df = predict_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per document and benchmark item it contains, with the match position and similarity."""
    return find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the default URL rules and falling back to host reputation."""
    pages = read_pages(spark, data_dir)
    return classify_urls(pages, label_pages_by_content(pages), URL_RULES)
