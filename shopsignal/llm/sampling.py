"""Size-limited, hash-based sampling for training a classifier or auditing a search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**52


def hash_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return the `size` rows with the smallest key hashes, or all rows if there are at most `size`.

    Rows are first filtered down to a small multiple of `size`, because a limit alone would collect `size` rows
    from every partition onto one node. Rows with equal keys pass or fail the filter together, so heavily
    duplicated keys can produce a smaller sample.
    """
    normalized_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE)) / _HASH_RANGE
    return (
        df.filter(normalized_hash * df.count() < 2 * size + 100)
        .orderBy(normalized_hash)
        .limit(size)
    )
