"""Read and validate CSV quote files whose headers differ from file to file.

Spark's CSV reader applies one header to a whole folder, so these files are parsed with column
expressions instead. Files are comma-separated without quoting. Header matching ignores case and
surrounding spaces; if a name is duplicated, its first occurrence is used.

Small files are validated and parsed without a shuffle. Large files are split into chunks of lines
that are distributed across the cluster, and the per-chunk counts are summed to validate the file. Landing
files too large for a single row are never loaded whole: multiple tasks each read one split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import null_to_false
from marketbars.functions.parsing import parse_date, parse_number, parse_volume
from marketbars.functions.reshape import (
    prevent_inlining,
    true_condition_names,
    explode_rows,
)
from marketbars.functions.text import is_blank
from marketbars.schemas import BAR_COLUMNS, PRICES, VALUES
from marketbars.sources.files import list_input_files, literal_path
from marketbars.sources.workspace import stage

LARGE_FILE_BYTES = 4 * 1024 * 1024
MAX_BODY_BYTES = 128 * 1024 * 1024
LINES_PER_PIECE = 10_000

_FIRST_DATA_LINE = 2
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder as ``file_id, file_name, received_at, body``, including zero-byte files.

    Files larger than ``MAX_BODY_BYTES`` are flagged ``by_reference`` and have no body; ``validate_files`` reads them.
    """
    files = _configure_file_reader(spark.read).load(folder)
    return with_empty_files(_to_file_table(files), list_input_files(files))


def with_empty_files(files: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Add a row with a null body for each listed ``uri`` that is missing from ``files``.

    Spark lists zero-byte files but does not read them, and a delivery that failed to copy should be reported.
    """
    empty_files = listed_files.select(_uri_to_path("uri")).join(
        files.select("file_name"), "file_name", "left_anti"
    )
    return files.unionByName(
        empty_files.withColumn("file_id", F.xxhash64("file_name")),
        allowMissingColumns=True,
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream incoming files with the schema of ``read_landing_folder``. Zero-byte files are skipped."""
    return _to_file_table(
        _configure_file_reader(spark.readStream)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


def read_quote_files(files: DataFrame) -> DataFrame:
    """Validate the files and parse the accepted ones into typed bars."""
    return file_quotes(validate_files(files))


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``lines`` in one or more chunks, along with the file-level validation result.

    ``status`` is the first match among empty, missing_columns, bad_date and accepted.
    """
    by_reference = (
        null_to_false(F.col("by_reference"))
        if "by_reference" in files.columns
        else F.lit(False)
    )
    referenced_files, inline_files = (
        files.filter(condition).drop("by_reference")
        for condition in (by_reference, ~by_reference)
    )
    is_large = null_to_false(F.octet_length("body") > LARGE_FILE_BYTES)
    chunks = _with_chunk_counts(_split_lines(inline_files.filter(~is_large)))
    if not inline_files.filter(is_large).isEmpty():
        large_file_chunks = _split_into_chunks(
            _split_lines(inline_files.filter(is_large))
        ).repartition("file_id", "first_line")
        chunks = chunks.unionByName(_with_file_totals(large_file_chunks))
    if not referenced_files.isEmpty():
        chunks = chunks.unionByName(
            _with_file_totals(_read_large_files(referenced_files))
        )
    missing_columns = true_condition_names(
        {name: F.col("place")[name] == 0 for name in BAR_COLUMNS}
    )
    status = (
        F.when(F.col("data_lines") == 0, "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("bad_dates") > 0, "bad_date")
        .otherwise("accepted")
    )
    return chunks.withColumn("missing_columns", missing_columns).withColumn(
        "status", status
    )


def file_verdicts(inspected: DataFrame) -> DataFrame:
    """Return one row per file from ``validate_files``: status, missing columns, and data line and bad date counts."""
    return inspected.filter(F.col("first_line") == _FIRST_DATA_LINE).drop(
        "lines", "place", "first_line"
    )


def get_rejected_files(inspected: DataFrame) -> DataFrame:
    """Return the files to quarantine with their validation result. Oversized files have a ``file_name`` but no body."""
    return file_verdicts(inspected).filter(F.col("status") != "accepted")


def file_quotes(inspected: DataFrame) -> DataFrame:
    """Parse accepted files into typed bars, skipping lines that have no ticker, no date or no values."""
    accepted = inspected.filter(F.col("status") == "accepted")
    lines = accepted.select("*", F.posexplode("lines").alias("position", "line"))
    tokenized = lines.withColumn("fields", prevent_inlining(F.split("line", ",")))
    raw_fields = {name: _get_field(F.col("fields"), name) for name in BAR_COLUMNS}
    has_value = F.coalesce(*[raw_fields[name] for name in VALUES]).isNotNull()
    return tokenized.filter(
        ~is_blank(raw_fields["ticker"]) & raw_fields["date"].isNotNull() & has_value
    ).select(
        "file_id",
        "received_at",
        (F.col("first_line") + F.col("position")).alias("line_no"),
        raw_fields["ticker"].alias("ticker"),
        raw_fields["date"].try_cast("date").alias("date"),
        *[parse_number(raw_fields[name]).alias(name) for name in PRICES],
        parse_volume(raw_fields["volume"]).alias("volume"),
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Add ``lines`` (excluding the header) and ``place``, the 1-based index of each required column or 0 if missing."""
    lines = F.split(
        F.replace(F.coalesce("body", F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    header = F.regexp_replace(F.col("lines")[0], "\\A\ufeff", "")
    column_names = F.transform(F.split(header, ","), lambda name: F.lower(F.trim(name)))
    column_positions = F.struct(
        *[
            F.array_position("names", name).cast("int").alias(name)
            for name in BAR_COLUMNS
        ]
    )
    data_lines = F.slice("lines", _FIRST_DATA_LINE, F.size("lines"))
    return (
        files.withColumn("lines", prevent_inlining(lines))
        .withColumn("names", column_names)
        .withColumn("place", prevent_inlining(column_positions))
        .withColumns({"first_line": F.lit(_FIRST_DATA_LINE), "lines": data_lines})
        .drop("names")
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``LINES_PER_PIECE`` lines. Only the first chunk keeps the ``body``."""
    offset = F.explode(F.sequence(F.lit(0), F.size("lines"), F.lit(LINES_PER_PIECE)))
    chunk_columns = {
        "first_line": F.col("first_line") + F.col("offset"),
        "lines": F.slice("lines", F.col("offset") + 1, LINES_PER_PIECE),
        "body": F.when(F.col("offset") == 0, F.col("body")),
    }
    return files.withColumn("offset", offset).withColumns(chunk_columns).drop("offset")


def _read_large_files(files: DataFrame) -> DataFrame:
    """Read by-reference files from the landing folder in chunks, deriving line numbers from cumulative line counts."""
    chunks = _read_line_chunks(
        files.sparkSession,
        [row.file_name for row in files.select("file_name").collect()],
    )
    file_window = Window.partitionBy("file_name").orderBy("piece")
    chunk_metadata = chunks.select(
        "file_name",
        "piece",
        F.size("lines").alias("count"),
        F.col("lines")[0].alias("top"),
    )
    chunk_offsets = chunk_metadata.select(
        "file_name",
        "piece",
        (F.sum("count").over(file_window) - F.col("count")).alias("before"),
        F.isnull(F.lead("count").over(file_window)).alias("is_last"),
        F.first("top").over(file_window).alias("body"),
    )
    with_header = _split_lines(
        files.drop("body").join(chunk_offsets, "file_name")
    ).drop("lines")
    chunk_columns = {
        "first_line": F.greatest(F.col("before") + 1, F.lit(_FIRST_DATA_LINE)).cast(
            "int"
        ),
        "lines": F.slice(
            "lines",
            F.when(F.col("before") == 0, _FIRST_DATA_LINE).otherwise(1),
            F.size("lines"),
        ),
        "body": F.lit(None).cast("string"),
    }
    data_chunks = with_header.join(chunks, ["file_name", "piece"]).withColumns(
        chunk_columns
    )
    return data_chunks.filter((F.size("lines") > 0) | F.col("is_last")).drop(
        "piece", "before", "is_last"
    )


def _read_line_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as ``file_name, piece, lines`` chunks of up to ``LINES_PER_PIECE`` consecutive lines.

    ``piece`` is the sort key for the chunks of a file.
    """
    lines = spark.read.text(
        [literal_path(path) for path in paths], lineSep="\n"
    ).select(
        _uri_to_path("_metadata.file_path"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"),
        F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"),
    )
    chunk_key = F.struct(
        "file_block_start", F.expr(f"number div {LINES_PER_PIECE}").alias("run")
    ).alias("piece")
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    return stage(
        lines.groupBy("file_name", chunk_key).agg(sorted_lines.alias("lines")),
        "file-lines",
    )


def _with_chunk_counts(chunks: DataFrame) -> DataFrame:
    def has_bad_date(line: Column) -> Column:
        raw_date = F.split_part(line, F.lit(","), F.col("place.date"))
        return parse_date(raw_date).isNull() & (raw_date != "")

    bad_dates = F.when(
        F.col("place.date") > 0, F.size(F.filter("lines", has_bad_date))
    ).otherwise(0)
    counts = {
        "data_lines": F.size(F.array_remove("lines", "")).cast("bigint"),
        "bad_dates": bad_dates.cast("bigint"),
    }
    return chunks.select("*", explode_rows(counts))


def _with_file_totals(chunks: DataFrame) -> DataFrame:
    with_counts = stage(_with_chunk_counts(chunks), "file-pieces")
    count_columns = ("data_lines", "bad_dates")
    totals = [
        F.sum(name).over(Window.partitionBy("file_id")).alias(name)
        for name in count_columns
    ]
    return with_counts.drop(*count_columns).join(
        with_counts.select("file_id", "first_line", *totals), ["file_id", "first_line"]
    )


def _get_field(fields: Column, name: str) -> Column:
    """Return the raw value of a required column, or null if the field is empty or the line has too few fields."""
    raw_value = F.get(fields, F.col("place")[name] - 1)
    return F.when(raw_value != "", raw_value)


def _configure_file_reader(reader):
    options = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
    return reader.format("binaryFile").schema(_BINARY_FILES).options(**options)


def _uri_to_path(uri_column: str) -> Column:
    """Decode a column of percent-encoded URIs into file paths."""
    decoded = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^(\w+):///", "$1:/").alias("file_name")


def _to_file_table(files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the file table schema without loading oversized files.

    Spark opens a file only if it passes the length filter and its content is selected.
    """
    within_size_limit = F.col("length") <= MAX_BODY_BYTES
    oversized_files = files.filter(~within_size_limit).withColumn(
        "content", F.lit(None).cast("binary")
    )
    return (
        files.filter(within_size_limit)
        .union(oversized_files)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            F.col("modificationTime").alias("received_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
            (~within_size_limit).alias("by_reference"),
        )
    )
