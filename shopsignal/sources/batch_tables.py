"""Parquet tables with idempotent, batch-by-batch writes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.errors import JobError, MissingSourceError
from shopsignal.sources import files

BATCH_NO = "batch_no"

_SUCCESS_MARKER = "_SUCCESS"
_KEY_MARKER = "_keyed_by"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by `batch_no`. Each row is written once.

    Retrying a batch overwrites it, and incomplete batches are invisible to readers, which gives
    `foreachBatch` exactly-once semantics. With a `key`, a row supersedes earlier rows with the same key, so
    an upsert writes only the changed rows. The key is recorded in the table directory for `Table.read`.
    `schema` is required only if batches are further partitioned, since an empty batch then writes no data file.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: str | None = None

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, schema: str | None = None
    ) -> "BatchTable | None":
        """Return the table at `path`, or None if the path has no batch partitions."""
        if not files.matching(spark, f"{path}/{BATCH_NO}=*"):
            return None
        key_markers = files.matching(spark, f"{path}/{_KEY_MARKER}/*")
        return cls(
            spark,
            path,
            key_markers[0].rpartition("/")[2].split(",") if key_markers else (),
            schema,
        )

    def write(
        self, df: DataFrame, batch_no: int, partition_by: str | None = None
    ) -> None:
        """Write the next batch or overwrite the latest one. Keys must be unique and non-null within a batch."""
        # Avoid listing all batches except in the rare case of a non-sequential write.
        if not self._holds(batch_no - 1) or self._holds(batch_no + 1):
            self.require_no_later_batch(batch_no)
            if files.has_data(self.spark, self.path) and not self.found_at(
                self.spark, self.path
            ):
                raise JobError(
                    f"{self.path} holds something other than batches of this table"
                )
            if self.key:
                files.make_folder(
                    self.spark, f"{self.path}/{_KEY_MARKER}/{','.join(self.key)}"
                )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_no), "overwrite", partition_by
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        batch_numbers = self.batch_numbers()
        if not batch_numbers:
            raise MissingSourceError(f"no batch has been written to {self.path}")
        if not self.key or len(batch_numbers) == 1:
            return self.batches(batch_numbers).drop(BATCH_NO)
        # The first batch contains most rows and is not shuffled as long as the updates are small.
        base = self.batches(batch_numbers[:1])
        updates = self.batches(batch_numbers[1:])
        return (
            self.newest(updates)
            .unionByName(base.join(updates, list(self.key), "left_anti"))
            .drop(BATCH_NO)
        )

    def batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_no` column."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, batch_numbers)
        )

    def history(self, before: int | None = None) -> DataFrame | None:
        """Return all row versions, optionally only those before batch `before`, or None if no batch matches."""
        batch_numbers = [
            batch_no
            for batch_no in self.batch_numbers()
            if before is None or batch_no < before
        ]
        return self.batches(batch_numbers) if batch_numbers else None

    def newest(self, history: DataFrame) -> DataFrame:
        """Return the latest row for each key in `history`."""
        value_columns = [name for name in history.columns if name not in self.key]
        latest = history.groupBy(*self.key).agg(
            *(F.max_by(name, BATCH_NO).alias(name) for name in value_columns)
        )
        return latest.select(*history.columns)

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = files.matching(self.spark, f"{self._folder('*')}/{_SUCCESS_MARKER}")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def require_no_later_batch(self, batch_no: int) -> None:
        if (last_batch := max(self.batch_numbers(), default=batch_no)) > batch_no:
            raise JobError(
                f"batch {batch_no} comes too late: {self.path} already holds batch {last_batch}"
            )

    def compact_into(self, path: str) -> "BatchTable":
        """Copy a keyed table to `path`, dropping superseded rows. Stop the writer first; it can resume on the copy.

        The last batch is copied unchanged, since the writer may retry it.
        """
        if not self.key or files.exists(self.spark, path):
            raise JobError(
                "only a table with a key can be compacted, and only into a new folder"
            )
        *earlier_batches, last_batch = self.batch_numbers()
        compacted = replace(self, path=path)
        if earlier_batches:
            compacted.write(
                self.newest(self.batches(earlier_batches)).drop(BATCH_NO),
                earlier_batches[-1],
            )
        compacted.write(self.batches([last_batch]).drop(BATCH_NO), last_batch)
        return compacted

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/{BATCH_NO}={batch_no}"

    def _holds(self, batch_no: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_no)}/{_SUCCESS_MARKER}")
