"""File operations used by the sinks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the file list from the JVM to Python."""
    spark = df.sparkSession
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toVector()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


class HadoopFolder:
    """A folder on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def mounted_path(self) -> str | None:
        """Return the folder's absolute local path, or None if it is not on the local file system."""
        uri = self._files.makeQualified(self._to_path(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield entry names matching a glob pattern in descending order, fetching each lazily from the JVM."""
        statuses = (
            self._files.globStatus(
                self._to_path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()

    def create_for_this_run(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        path = self._to_path(self.path)
        if self._files.exists(path):
            raise FileExistsError(self.path)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    @contextmanager
    def scratch(self) -> Iterator[HadoopFolder]:
        """Yield a hidden temporary subfolder that is deleted when the context exits."""
        name = f"_scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield HadoopFolder(self._spark, f"{self.path}/{name}")
        finally:
            self._files.delete(self._child(name), True)

    def publish(self, name: str, target: str) -> None:
        """Rename a completed file to ``target``, overwriting it atomically where the file system supports that."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._child(name), self._to_path(target), options)

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
