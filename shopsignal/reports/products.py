"""Product reports: best sellers, price history, abandoned carts and co-viewed products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import (
    CART,
    FUNNEL_TYPES,
    PURCHASE,
    SECOND,
    VIEW,
    finite_price,
    has_session,
    is_type,
    revenue,
    event_second_if_type,
    type_counts,
)
from shopsignal.functions.times import DAY, period_index
from shopsignal.operators.events import timed_events, timed_session_events
from shopsignal.operators.lookup import lookup_join, salted_join
from shopsignal.operators.scan import Scan, Span, scan_groups
from shopsignal.operators.sizing import rows_per_task, scale_shuffle_partitions
from shopsignal.quality.audits import find_anomalous_sessions
from shopsignal.sources.workspace import materialize


def best_sellers(events: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` most purchased products per category, breaking ties by most views, then lowest ID.

    Spark applies the rank limit in every task before the shuffle, so no task has to process an entire category.
    """
    product_stats = (
        events.filter(F.isnotnull("product_id") & (F.col("category_id") != ""))
        .groupBy("category_id", "product_id")
        .agg(*type_counts(), revenue().alias("revenue"))
        .filter(F.col("purchase_count") > 0)
    )
    window = Window.partitionBy("category_id").orderBy(
        F.desc("purchase_count"), F.desc("view_count"), "product_id"
    )
    return (
        product_stats.withColumn("product_rank", F.row_number().over(window))
        .filter(F.col("product_rank") <= top)
        .select(
            "category_id",
            "product_rank",
            "product_id",
            "view_count",
            "cart_count",
            "purchase_count",
            "revenue",
        )
    )


def find_abandoned_carts(events: DataFrame) -> DataFrame:
    """Find each session's carted products with no purchase at or after their last add-to-cart event."""
    item_events = timed_session_events(
        events.filter(F.isnotnull("product_id") & (is_type(CART) | is_type(PURCHASE)))
    )
    cart_event = F.when(is_type(CART), F.struct(SECOND, finite_price().alias("price")))
    items = materialize(
        item_events.groupBy("user_session", "product_id").agg(
            F.max(cart_event).alias("last_cart"),
            F.count_if(is_type(CART)).alias("cart_count"),
            F.max(event_second_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    is_purchased = F.isnotnull("last_purchase")
    purchased_counts = (
        items.filter(is_purchased)
        .groupBy("user_session")
        .agg(F.count("*").alias("products_bought"))
    )

    carted_at = F.col("last_cart")[SECOND]
    abandoned = items.filter(
        carted_at.isNotNull() & (~is_purchased | (F.col("last_purchase") < carted_at))
    )
    return lookup_join(
        abandoned, materialize(purchased_counts), ["user_session"], "left"
    ).select(
        "user_session",
        "product_id",
        F.timestamp_seconds(carted_at).alias("last_cart_time"),
        "cart_count",
        "last_cart.price",
        (coalesce_zero("products_bought") > is_purchased.cast("int")).alias(
            "bought_other"
        ),
    )


def price_periods(events: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2), with view, cart and purchase counts per period.

    Only events with a valid timestamp and a finite, positive price are included. If a product has
    multiple prices within the same second, the highest is used.
    """
    day_bucket = period_index(F.col(SECOND), DAY)
    priced = timed_events(
        events.filter(F.isnotnull("product_id") & (finite_price() > 0))
    )
    per_second = materialize(
        priced.groupBy("product_id", SECOND).agg(
            F.max("price").alias("price"), *type_counts()
        )
    )

    # Counts are reverse cumulative sums per product, so a period's count is its sum minus the next period's.
    count_cols = [f"{name}_count" for name in FUNNEL_TYPES]
    scans = {name: Scan(F.sum, name, Span.ONWARD) for name in count_cols}
    scans["previous"] = Scan(F.max, F.struct(SECOND, "price"), Span.BEFORE)
    cumulative = scan_groups(per_second, ["product_id"], SECOND, day_bucket, **scans)
    price_changes = materialize(
        cumulative.filter(~F.col("previous.price").eqNullSafe(F.col("price")))
    )

    next_change = Scan(F.min, F.struct(SECOND, *count_cols), Span.AFTER)
    return scan_groups(
        price_changes, ["product_id"], SECOND, day_bucket, following=next_change
    ).select(
        "product_id",
        F.timestamp_seconds(SECOND).alias("valid_from"),
        F.timestamp_seconds(f"following.{SECOND}").alias("valid_to"),
        "price",
        F.col("previous.price").alias("previous_price"),
        *(
            (F.col(name) - coalesce_zero(f"following.{name}")).alias(name)
            for name in count_cols
        ),
    )


def find_co_viewed_products(events: DataFrame, top: int = 10) -> DataFrame:
    """Return each product's `top` co-viewed products by shared sessions; ties favor the less viewed product.

    Anomalous sessions (bots, shared IDs) are excluded first because they would link unrelated products and
    dominate the pair counts. `similarity` is the cosine similarity of the two products' session sets.

    The number of pairs is computed before they are generated and used to set the shuffle partition count.
    """
    spark = events.sparkSession
    with scale_shuffle_partitions(spark, events.count()):
        view_events = events.filter(
            is_type(VIEW) & has_session() & F.isnotnull("product_id")
        )
        views = view_events.select("user_session", "product_id").distinct()
        views = views.join(find_anomalous_sessions(events), "user_session", "left_anti")
        # The join has already partitioned the views by session, so this window count needs no extra shuffle.
        views = materialize(
            views.withColumn(
                "session_products",
                F.count("*").over(Window.partitionBy("user_session")),
            )
        )
        pair_count = F.sum(F.col("session_products") - 1).alias("partners")
        product_stats = materialize(
            views.groupBy("product_id").agg(
                F.count("*").alias("product_sessions"), pair_count
            )
        )

    window = Window.partitionBy("product_id").orderBy(
        F.desc("shared_sessions"), "other_sessions", "other_product_id"
    )
    similarity = F.col("shared_sessions") / F.sqrt(
        F.col("product_sessions").cast("double") * F.col("other_sessions")
    )
    count_cols = "shared_sessions", "product_sessions", "other_sessions"
    # Halve the total because each pair is counted twice, once per product.
    with scale_shuffle_partitions(
        spark, product_stats.agg(coalesce_zero(F.sum("partners"))).first()[0] // 2
    ):
        return materialize(
            _count_product_pairs(views, product_stats.drop("partners"))
            .withColumn("other_rank", F.row_number().over(window))
            .filter(F.col("other_rank") <= top)
            .select(
                "product_id",
                "other_rank",
                "other_product_id",
                *count_cols,
                similarity.alias("similarity"),
            )
        )


def _count_product_pairs(views: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Count `shared_sessions` once per co-viewed product pair and return each pair in both directions.

    Sessions with too many pairs for one task are salted. Each salt bucket joins a subset of the session's
    products against all of them.
    """
    num_products = F.col("session_products")
    num_salts = F.ceil(
        num_products * (num_products - 1) / 2 / rows_per_task(views.sparkSession)
    )
    salt = F.pmod(F.xxhash64("product_id"), num_salts).alias("part")
    # Spark would infer the null filter on only one side of the self-join, preventing reuse of the lookup's shuffle.
    views = views.filter((num_products > 1) & F.isnotnull("user_session"))
    join_keys = views.select("user_session", salt)
    views = lookup_join(views, product_stats, ["product_id"])

    left_cols = ("product_id", "product_sessions")
    right_cols = ("other_product_id", "other_sessions")
    left = views.select("user_session", salt, *left_cols)
    right = views.select(
        "user_session", F.explode(F.sequence(F.lit(0), num_salts - 1)), *left_cols
    )
    pairs = (
        salted_join(
            left,
            right.toDF(*join_keys.columns, *right_cols),
            join_keys.columns,
            "inner",
            join_keys,
        )
        .filter(F.col("product_id") < F.col("other_product_id"))
        .groupBy(*left_cols, *right_cols)
        .agg(F.count("*").alias("shared_sessions"))
    )
    swapped = (
        F.col(source).alias(name)
        for source, name in zip(right_cols + left_cols, left_cols + right_cols)
    )
    return pairs.select(
        F.inline(F.array(F.struct(*left_cols, *right_cols), F.struct(*swapped))),
        "shared_sessions",
    )
