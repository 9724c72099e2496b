"""Work folders under `spark.checkpoint.dir`, which every executor can reach.

Intermediate results are written there as tables, so they outlive a lost executor. A `Scratch` removes
the tables that it wrote itself. Those that a returned DataFrame still reads stay until the folder's own
retention policy clears the folders of finished applications.
"""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopsignal.errors import JobError
from shopsignal.session import is_local_mode, overridden
from shopsignal.sources import files
from shopsignal.sources.tables import Table

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shopsignal-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/shopsignal/{app_id}/{purpose}-{uuid.uuid4().hex}"


def new_table(spark: SparkSession, purpose: str, schema: str | None = None) -> Table:
    return Table(spark, new_folder(spark, purpose), schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` and read them back, which truncates their lineage and freezes their values."""
    return new_table(rows.sparkSession, "intermediate").overwrite(rows)


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the union of one or more DataFrames. Each is written before the next is fetched, and not retained."""
    table = None
    for df in dfs:
        table = table or new_table(df.sparkSession, "intermediate", df.schema.toDDL())
        table.append(df)
    return table.read()


class Scratch:
    """A context manager for a computation's intermediate tables, which are deleted on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step computation needs
    only enough disk space for its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, for a table that is needed only inside the `with` block."""
        table = new_table(self._spark, "scratch")
        with overridden(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            materialized = table.overwrite(rows)
        self._folders[materialized] = table.path
        return materialized

    def replace(self, previous_state: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete the state it was computed from."""
        next_state = self.store(rows)
        self.release(previous_state)
        return next_state

    def keep(self, materialized: DataFrame) -> DataFrame:
        """Exclude a table from cleanup, because the computation's result depends on it."""
        del self._folders[materialized]
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete materialized tables that are no longer needed."""
        for materialized in tables:
            files.remove_folder(self._spark, self._folders.pop(materialized))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small single-partition DataFrame, such as a job summary, that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(struct_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(struct_type)))
    )
