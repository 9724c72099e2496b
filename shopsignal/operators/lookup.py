"""Join a large, potentially skewed DataFrame to a lookup table with one row per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from shopsignal.functions.columns import coalesce_zero

BROADCAST_LIMIT_SETTING = "spark.shopsignal.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_WORD_BYTES = 8

# A key is hot once its row count reaches this fraction of the average rows per task.
_HOT_KEY_LOAD_FACTOR = 0.5
_MAX_HOT_KEYS = 500
_MIN_HOT_KEY_ROWS = 256
_SALTS_PER_TASK = 64
_SALT = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `table` to `rows` (`inner`, `left` or `left_semi`), avoiding skew from hot keys.

    The table is broadcast if its estimated size is within the limit. Otherwise the hot keys of `rows` are
    salted, and Spark's adaptive skew join splits any remaining large partitions. Estimating the size takes an
    extra scan of the table, so pass one that is materialized or cheap to compute.
    """
    broadcast_limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    table_bytes = table.agg(
        coalesce_zero(F.sum(sum(_field_bytes(field) for field in table.schema)))
    ).first()[0]
    if table_bytes <= broadcast_limit:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, key_source)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join` but never broadcast, for lookup tables that grow with the data.

    Each hot key is salted across tasks in proportion to its share of `rows`. Detecting hot keys scans the join
    keys. If `rows` is expensive to compute, pass a cheaper `key_source` with the same key frequencies.
    """
    key_hash = F.xxhash64(*keys)
    hashes = (rows if key_source is None else key_source).select(key_hash.alias("key"))
    num_salts = F.coalesce(F.try_element_at(_salts_by_hash(hashes), key_hash), F.lit(1))

    # Including the input partition ID spreads even identical rows. The salt is deterministic, so a row gets
    # the same value when its task is retried.
    salt = F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    ).otherwise(0)
    replicated_df = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn(_SALT, salt)
        .join(replicated_df.hint("merge"), [*keys, _SALT], how)
        .drop(_SALT)
    )


def filter_partitions(rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Filter `rows` to the partitions in `partitions_df`, whose only column is the integer partition column.

    The values are inlined in a filter to enable partition pruning. There are few of them: one per directory.
    """
    partition_values = ", ".join(
        str(value) for (value,) in partitions_df.distinct().collect()
    )
    return rows.filter(f"{partitions_df.columns[0]} IN ({partition_values or 'NULL'})")


def _salts_by_hash(hashes: DataFrame) -> Column:
    """Return a map from each hot key's hash to its salt count, estimated with a fixed-size sketch."""
    top_keys = F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {8 * _MAX_HOT_KEYS})")
    total_rows, key_counts = hashes.agg(F.count("*"), top_keys).collect()[0]
    num_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    loads = {
        key: count * num_partitions / total_rows
        for key, count in key_counts
        if count >= _MIN_HOT_KEY_ROWS
    }
    salt_counts = {
        key: math.ceil(load * _SALTS_PER_TASK)
        for key, load in loads.items()
        if load >= _HOT_KEY_LOAD_FACTOR
    }
    entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    return F.expr(f"map({entries})").cast("map<bigint, int>")


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce_zero(F.octet_length(field.name)) + 2 * _WORD_BYTES
    if isinstance(field.dataType, ArrayType):
        return (coalesce_zero(F.array_size(field.name)) + 3) * _WORD_BYTES
    return F.lit(_WORD_BYTES)
