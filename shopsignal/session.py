"""SparkSession setup for the CLI, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def session_settings(
    table_format: str = "parquet", s3_endpoint: str | None = None
) -> dict[str, str]:
    """Return the Spark settings required for the table format and an optional S3-compatible endpoint.

    Credentials are resolved by Hadoop's provider chain. Results do not depend on session settings, so time
    zone, ANSI mode and partition counts keep the cluster defaults.
    """
    settings = dict(DELTA_SETTINGS) if table_format == "delta" else {}
    if s3_endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return settings


def build_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a SparkSession with the given settings."""
    return (
        SparkSession.builder.appName(app_name).config(map=dict(settings)).getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
