"""Line-based readers for CSV exports, backed by raw files or a table of numbered lines.

Both expose `lines` and `headers` with `file_name` and `line_text` columns. `store` materializes rows derived
one-to-one from `lines` and returns them with their `line_no`, which starts at 1 in each file.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.errors import MissingSourceError
from shopsignal.operators.blocks import (
    BLOCK,
    POSITION,
    number_rows_by_position,
    with_position,
)
from shopsignal.sources import files
from shopsignal.sources.workspace import materialize


@dataclass(frozen=True)
class LineTable:
    lines: DataFrame

    def headers(self) -> DataFrame:
        return self.lines.filter(F.col("line_no") == 1)

    def store(self, df: DataFrame) -> DataFrame:
        return materialize(df)


class ExportFiles:
    """An export read from a file, directory or glob pattern.

    Large files are split across parallel tasks. Line numbers are computed from the sizes of those tasks'
    blocks after materialization, so the raw text is never copied.
    """

    def __init__(self, spark: SparkSession, path: str):
        matches = files.matching(spark, path)
        if not matches:
            raise MissingSourceError(f"there is no export at {path}")
        self._blocks = spark.read.text(matches).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias(BLOCK),
            F.col("value").alias("line_text"),
        )
        if self._blocks.isEmpty():
            raise MissingSourceError(f"the export at {path} has no lines")
        self.lines = with_position(self._blocks)

    def headers(self) -> DataFrame:
        first_blocks = with_position(self._blocks.filter(F.col(BLOCK) == 0))
        return first_blocks.groupBy("file_name").agg(
            F.min_by("line_text", POSITION).alias("line_text")
        )

    def store(self, df: DataFrame) -> DataFrame:
        return number_rows_by_position(df, ["file_name"]).withColumnRenamed(
            "row_no", "line_no"
        )


Export = LineTable | ExportFiles
