"""A plain Parquet table with atomic overwrites and appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketbars.sources.versions import VersionPart, Version, VersionLog


class VersionedTable:
    """A table containing the rows of the latest ``replace`` and of every subsequent ``append``.

    Tags are committed atomically with the rows, so a restarted job can see what it last wrote. The ``layout``
    tag lists the partition column followed by the sort columns, and must be the same for all appends.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionLog(spark, path)
        self.path = self._versions.path

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def writes(self) -> int:
        """Return the number of committed writes."""
        latest = self._versions.latest()
        return latest.number if latest else 0

    def tag(self, name: str) -> Any:
        """Return the value of a tag on the latest commit, or None if it is not set."""
        latest = self._versions.latest()
        return latest.tags.get(name) if latest else None

    def read(self) -> DataFrame:
        latest = self._versions.require_latest()
        return self._read(latest, latest.parts)

    def replace(self, df: DataFrame, **tags: Any) -> str:
        """Overwrite the table and return the path of the folder containing exactly its new rows."""
        return self._write(df, (), None, tags)

    def append(
        self,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        **tags: Any,
    ) -> None:
        """Append rows. When earlier appends are compacted with them, ``compact_fn`` may drop obsolete rows."""
        latest = self._versions.latest()
        retained_parts, compacted_parts = (
            latest.split_for_addition() if latest else ((), ())
        )
        self._write(
            (
                compact_fn(self._read(latest, compacted_parts).unionByName(df))
                if compacted_parts
                else df
            ),
            retained_parts,
            compacted_parts,
            tags,
        )

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer use, for a retention job to expire."""
        return self._versions.superseded()

    def _read(self, latest: Version, parts: Sequence[VersionPart]) -> DataFrame:
        if "layout" not in latest.tags:
            return self._versions.scan(
                [part.name for part in parts], latest.schema, partitioned=False
            )
        return self._versions.scan(
            [part.partitions for part in parts], latest.schema, partitioned=True
        ).drop("version")

    def _write(
        self,
        df: DataFrame,
        retained_parts: Sequence[VersionPart],
        compacted_parts: Sequence[VersionPart] | None,
        tags: dict,
    ) -> str:
        layout = tags.get("layout", ())
        output_df = (
            df.hint("rebalance", layout[0]).sortWithinPartitions(*layout)
            if layout
            else df
        )
        with self._versions.publish(
            df.schema, retained_parts, compacted_parts, **tags
        ) as version:
            output_df.write.parquet(
                version.path, partitionBy=list(layout[:1]), compression="snappy"
            )
        return version.path
