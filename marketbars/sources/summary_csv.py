"""Read and write the summary CSV used by dashboards."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.sources.files import HadoopFolder, literal_path

_SUMMARY_FILE = "summary.csv"
_SCHEMA_FILE = "_summary_schema.json"

# Whitespace around a ticker is significant, and timestamps are written in UTC regardless of the session time zone.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class SummaryCsv:
    """A single ``summary.csv`` file with a header row, overwritten on each run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        self.path = f"{self._folder.path}/{_SUMMARY_FILE}"

    def exists(self) -> bool:
        return self._folder.contains(_SUMMARY_FILE)

    def replace(self, summary: DataFrame, updated_at: datetime | None = None) -> str:
        """Write the rows sorted by ticker with a shared ``updated_at`` (default: now) and return the file path.

        A naive datetime is treated as UTC. The file is written to a temporary path and then renamed,
        so a dashboard sees either the old summary or the new one.
        """
        timestamp = updated_at or datetime.now(timezone.utc)
        timestamp = (
            timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
        )
        sorted_df = (
            summary.withColumn("updated_at", F.lit(timestamp))
            .repartition(1)
            .sortWithinPartitions("ticker")
        )
        with self._folder.scratch() as temp_folder:
            sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).mode(
                "append"
            ).csv(temp_folder.path)
            temp_folder.create_text(_SCHEMA_FILE, sorted_df.schema.json())
            temp_folder.publish(_SCHEMA_FILE, f"{self._folder.path}/{_SCHEMA_FILE}")
            temp_folder.publish(
                next(temp_folder.names_descending("part-*.csv")), self.path
            )
        return self.path

    def read(self) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))
        reader = self._spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(literal_path(self.path))
