"""Path-based tables and the standard layout of a shop's data directory."""

from dataclasses import dataclass, replace
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shopsignal.errors import JobError, MissingSourceError
from shopsignal.schemas import (
    EVENT_SCHEMA,
    FEATURE_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SCORE_SCHEMA,
)
from shopsignal.sources import files
from shopsignal.sources.batch_tables import BatchTable

_Reader = TypeVar("_Reader", DataFrameReader, DataStreamReader)


@dataclass(frozen=True)
class Table:
    """A table at a local or object-store path.

    `format` is any Spark data source, such as `parquet`, or `delta` if its package is installed.
    `schema` allows a directory of files to be streamed, or read while it is still empty.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_plain_folder(self) -> bool:
        """Return whether the table lacks a transaction log to store its schema or support concurrent writers."""
        return self.format != "delta"

    def read(self) -> DataFrame:
        """Read the current rows, whichever job wrote them. Raise if Spark would silently ignore all the data."""
        if batch_table := BatchTable.found_at(self.spark, self.path, self.schema):
            return batch_table.read()
        df = self._prepared(self.spark.read).load(self.path)
        if (
            self.is_plain_folder()
            and not files.has_input_files(df)
            and files.has_data(self.spark, self.path)
        ):
            raise JobError(
                f"{self.path} holds files, but none that belong to a table there"
            )
        return df

    def require_columns(self) -> None:
        """Raise if the stored files lack a column in `schema`, which `read` would fill with nulls."""
        if self.schema and files.has_data(self.spark, self.path):
            if missing := set(StructType.fromDDL(self.schema).names) - set(
                self._stored_columns() or ()
            ):
                raise JobError(
                    f"{self.path} cannot be read as a table with {', '.join(sorted(missing))}"
                )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing rows, followed by any appended later."""
        reader = self._prepared(self.spark.readStream)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if self.is_plain_folder():
            # Disable partition discovery, which fails on a single file or when partitions appear later.
            reader = reader.option("recursiveFileLookup", True)
        return reader.load(self.path)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. Existing columns must match, to guard against a mistyped path."""
        self._require_no_stream()
        if (
            files.has_data(self.spark, self.path)
            and self._stored_columns() != df.columns
        ):
            raise JobError(
                f"{self.path} holds something other than an earlier version of this table"
            )
        df.write.save(self.path, self.format, mode="overwrite")
        return (
            replace(self, schema=df.schema.toDDL())
            ._prepared(self.spark.read)
            .load(self.path)
        )

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        self._require_no_stream()
        df.write.save(self.path, self.format, mode="append", partitionBy=partition_by)

    def require_apart_from(self, source: "Table") -> None:
        """Raise if this table's path overlaps that of `source`, which the same job reads."""
        target_path, source_path = (
            f"{files.qualify_path(self.spark, table.path)}/" for table in (self, source)
        )
        if target_path.startswith(source_path) or source_path.startswith(target_path):
            raise JobError(f"the locations {self.path} and {source.path} overlap")

    def _stored_columns(self) -> list[str] | None:
        try:
            return self.spark.read.load(self.path, self.format).columns
        except (PySparkException, Py4JJavaError):
            return None

    def _require_no_stream(self) -> None:
        # Readers of a streaming sink see only the files committed by that stream.
        if files.exists(
            self.spark, f"{self.path}/_spark_metadata"
        ) or BatchTable.found_at(self.spark, self.path):
            raise JobError(
                f"only the stream that fills {self.path} can write to it; work on a copy"
            )

    def _prepared(self, reader: _Reader) -> _Reader:
        if not self.exists():
            raise MissingSourceError(f"there is no table at {self.path}")
        if self.schema and self.is_plain_folder():
            reader = reader.schema(self.schema)
        return reader.format(self.format)


class DataFolder:
    """A directory containing the standard tables, each a Parquet file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = Table(spark, f"{path}/events_raw.parquet", EVENT_SCHEMA)
        self.messages = Table(spark, f"{path}/topic_messages.parquet", MESSAGE_SCHEMA)
        self.requests = Table(spark, f"{path}/scoring_requests.parquet", REQUEST_SCHEMA)
        self.export_lines = Table(spark, f"{path}/export_lines.parquet", LINE_SCHEMA)
        self.labeled_sessions = Table(
            spark, f"{path}/labeled_sessions.parquet", FEATURE_SCHEMA
        )
        self.scored_sessions = Table(
            spark, f"{path}/scored_sessions.parquet", SCORE_SCHEMA
        )
