"""Dividing sessions into training and test rows.

Every split is a function of an id. Unlike `randomSplit`, it therefore needs no sort, does not
depend on how rows lie in files, and comes out the same when a lost task is run again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.features.sessions import select_labelled_features
from shopsignal.functions.totals import event_totals
from shopsignal.operators.events import session_events
from shopsignal.operators.lookup import lookup_join
from shopsignal.reports.shoppers import find_user_group_roots, session_users
from shopsignal.sources.workspace import materialize

SEED = 42
TRAIN, TEST = "train", "test"

_HASH_RANGE = 2**32


def md5_bucket(text: Column | str, buckets: int) -> Column:
    """The first eight hex digits of a text's MD5, modulo `buckets`. Any tool can recompute it."""
    return (
        F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets
    ).cast("int")


def random_split(
    sessions: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split_name` by a pseudo-random draw for each session; another seed gives another split."""
    draw = (
        F.pmod(F.xxhash64(F.lit(seed), "user_session"), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )
    return sessions.withColumn("split_name", _split_name(draw < test_share))


def hash_split(sessions: DataFrame, key: Column | str = "user_session") -> DataFrame:
    """Add `split_bucket` (0 to 9) by `key`, and `split_name`; buckets 8 and 9 are the test rows."""
    bucketed = sessions.withColumn("split_bucket", md5_bucket(key, 10))
    return bucketed.withColumn("split_name", _split_name(F.col("split_bucket") >= 8))


def split_by_shopper(events: DataFrame) -> DataFrame:
    """The feature table with each session's `group_id`, split so that no shopper is on both sides.

    A model that is tested on other sessions of the shoppers it learnt from looks better than it is.
    Users linked by shared sessions go to one side together; a session without a user goes by its own id.
    """
    totals = (
        session_events(events)
        .groupBy("user_session")
        .agg(*event_totals(), F.min("user_id").alias("user_id"))
    )
    roots = find_user_group_roots(*session_users(events))
    grouped = lookup_join(
        materialize(select_labelled_features(totals, "user_id")),
        roots,
        ["user_id"],
        "left",
    )
    sessions = grouped.withColumn("group_id", F.coalesce("root", "user_id")).drop(
        "root", "user_id"
    )
    return hash_split(
        sessions, F.coalesce(F.col("group_id").cast("string"), "user_session")
    )


def get_train_and_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training rows and the test rows."""
    return split.filter(F.col("split_name") == TRAIN), split.filter(
        F.col("split_name") == TEST
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
