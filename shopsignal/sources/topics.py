"""Event topic sources: Kafka, a directory of message files, or an archive table.

Each streams `msg_partition`, `msg_offset`, `broker_time` and `payload` from its earliest record.
`max_per_batch` limits the micro-batch size: in records for Kafka, in files for the other two.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.sources.tables import Table


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` are passed to it unchanged."""

    spark: SparkSession
    servers: str
    name: str
    max_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        if self.max_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return self.spark.readStream.load(format="kafka", **options).select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").alias("payload"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the `message` column. Records have no key, so a high-volume session spreads across partitions."""
        values = messages.select(F.col("message").alias("value"))
        values.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class MessageFolder:
    """A directory of text files with one JSON message per line, for running without a broker.

    Messages have no partition or offset, and use the file modification time as their broker time.
    """

    spark: SparkSession
    path: str
    max_per_batch: int | None = None

    def stream(self) -> DataFrame:
        return (
            self._lines()
            .stream(self.max_per_batch)
            .select(
                F.lit(None).cast("bigint").alias("msg_partition"),
                F.lit(None).cast("bigint").alias("msg_offset"),
                F.col("_metadata.file_modification_time").alias("broker_time"),
                F.col("value").cast("binary").alias("payload"),
            )
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the `message` column as new files."""
        self._lines().append(messages.select("message"))

    def _lines(self) -> Table:
        return Table(self.spark, self.path, format="text")


@dataclass(frozen=True)
class ArchivedTopic:
    """A table of archived topic records with their partitions and offsets."""

    table: Table
    max_per_batch: int | None = None

    def stream(self) -> DataFrame:
        return self.table.stream(self.max_per_batch)


WritableTopic = KafkaTopic | MessageFolder
Topic = WritableTopic | ArchivedTopic
