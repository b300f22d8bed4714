"""Publish results atomically, without deleting or overwriting anything.

Every write goes to a new numbered folder and becomes visible only once its commit marker exists::

    <table>/version=00000007-1f3a9c2e/...            the data
    <table>/version=00000007-1f3a9c2e/_COMMITTED     written last

A failed job leaves an uncommitted folder that readers ignore, and a running reader keeps the
version it opened. No rename is involved, so the same guarantees hold on object stores. A table
supports one writer at a time.

A version is either a full snapshot or an incremental write that references earlier versions. Incremental
writes use size-tiered compaction: eight parts of one tier are merged into one part of the next. After n
incremental writes, a table has O(log n) parts and each row has been rewritten O(log n) times.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars.sources.files import HadoopFolder, literal_path
from marketbars.sources.workspace import session_setting

PARTS_PER_MERGE = 8

_DETAILS = "_version.json"
_MARKER = "_COMMITTED"
_NAME_PATTERN = "version=" + "[0-9]" * 8 + "-*"


class VersionPart(NamedTuple):
    """A version's folder name and the number of incremental writes it contains (0 for a full snapshot)."""

    name: str
    additions: int

    @property
    def partitions(self) -> str:
        """Glob for the partition folders, excluding unrelated files. The commit marker lets an empty part match too."""
        return f"{self.name}/{{*=*,{_MARKER}}}"


@dataclass(frozen=True)
class Version:
    """A table version. ``parts`` lists the folders that make up the table, oldest first and ending with its own."""

    path: str
    schema: StructType
    tags: dict[str, Any]
    parts: tuple[VersionPart, ...]

    @property
    def name(self) -> str:
        return self.parts[-1].name

    @property
    def number(self) -> int:
        return int(self.name.partition("=")[2].partition("-")[0])

    def split_for_addition(self) -> tuple[Sequence[VersionPart], Sequence[VersionPart]]:
        """Split the parts into those the next incremental write retains and those it compacts."""
        split_index, tier_size, parts_per_tier = len(self.parts), 1, PARTS_PER_MERGE - 1
        while [
            part.additions for part in self.parts[:split_index][-parts_per_tier:]
        ] == [tier_size] * parts_per_tier:
            split_index, tier_size = (
                split_index - parts_per_tier,
                tier_size * PARTS_PER_MERGE,
            )
        return self.parts[:split_index], self.parts[split_index:]


class VersionLog:
    """The committed versions under one folder. Anything else in the folder is ignored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path

    def newest_first(self) -> Iterator[Version]:
        for name in self._folder.names_descending(_NAME_PATTERN):
            if self._folder.contains(f"{name}/{_MARKER}"):
                yield self.named(name)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def require_latest(self) -> Version:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return version

    def named(self, name: str) -> Version:
        metadata = json.loads(self._folder.read_text(f"{name}/{_DETAILS}"))
        parts = tuple(VersionPart(*part) for part in metadata["parts"])
        return Version(
            f"{self.path}/{name}",
            StructType.fromJson(metadata["schema"]),
            metadata["tags"],
            parts,
        )

    def scan(
        self, patterns: Iterable[str], schema: StructType | str, partitioned: bool
    ) -> DataFrame:
        """Read the Parquet files in the matching folders in one scan. Partitioned reads add a ``version`` column."""
        reader = self._spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
        reader = reader.option("basePath", self.path) if partitioned else reader
        # By default Spark launches one task per listed folder, which costs more than the listing itself.
        listing_parallelism = 2 * self._spark.sparkContext.defaultParallelism
        with session_setting(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ):
            return reader.parquet(
                *[f"{literal_path(self.path)}/{pattern}" for pattern in patterns]
            )

    def superseded(self) -> list[str]:
        """Return the older folders that the latest version does not reference, including uncommitted ones."""
        latest = self.latest()
        active_names = {part.name for part in latest.parts} if latest else set()
        folders = self._folder.names_descending(_NAME_PATTERN)
        return sorted(
            f"{self.path}/{name}"
            for name in folders
            if name < max(active_names, default="") and name not in active_names
        )

    @contextmanager
    def publish(
        self,
        schema: StructType,
        retained_parts: Sequence[VersionPart] = (),
        compacted_parts: Sequence[VersionPart] | None = None,
        **tags: Any,
    ) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block exits without an error.

        The version is a full snapshot by default. Pass both results of ``split_for_addition`` for an incremental write.
        """
        latest = self.latest()
        name = (
            f"version={latest.number + 1 if latest else 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        parts = (
            *retained_parts,
            VersionPart(
                name,
                (
                    0
                    if compacted_parts is None
                    else 1 + sum(part.additions for part in compacted_parts)
                ),
            ),
        )
        yield Version(f"{self.path}/{name}", schema, tags, parts)
        metadata = {"schema": schema.jsonValue(), "tags": tags, "parts": parts}
        self._folder.create_text(f"{name}/{_DETAILS}", json.dumps(metadata))
        self._folder.create_text(f"{name}/{_MARKER}", "")
