"""Access the tables and files in a job's output folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketbars.sources.files import HadoopFolder
from marketbars.sources.store import BarStore
from marketbars.sources.summary_csv import SummaryCsv
from marketbars.sources.table import VersionedTable
from marketbars.sources.workspace import new_work_folder


@dataclass(frozen=True)
class Outputs:
    """A job's output layout: ``store``, ``summary.csv`` and one folder per additional table, such as ``quarantine``."""

    spark: SparkSession
    root: str
    store_buckets: int | None = None

    @classmethod
    def fresh(
        cls, spark: SparkSession, purpose: str, store_buckets: int | None = None
    ) -> Outputs:
        """Create outputs for a standalone run in a new subfolder of the shared work folder."""
        return cls(spark, new_work_folder(spark, purpose), store_buckets)

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    @property
    def store(self) -> BarStore:
        return BarStore(self.spark, self.path("store"), self.store_buckets)

    @property
    def summary(self) -> SummaryCsv:
        return SummaryCsv(self.spark, self.root)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def superseded(self) -> list[str]:
        """Return the paths of all superseded versions, which a retention job may delete once their readers finish."""
        names = HadoopFolder(self.spark, self.root).names_descending("*")
        return sorted(path for name in names for path in self.table(name).superseded())
