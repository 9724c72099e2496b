"""Entry points that run the e-commerce reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.reports.conversion import (
    category_rollup,
    compute_daily_funnel,
    compute_purchase_probabilities,
)
from shopsignal.reports.products import (
    best_sellers,
    find_abandoned_carts,
    price_periods,
    find_co_viewed_products,
)
from shopsignal.reports.shoppers import (
    cohort_retention,
    shopper_summary,
    find_user_groups,
)
from shopsignal.reports.traffic import find_heavy_hitters, estimate_rolling_reach
from shopsignal.sources.tables import DataFolder


def daily_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel stage: view, cart and purchase."""
    return compute_daily_funnel(DataFolder(spark, data_dir).events.read())


def category_conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, revenue and conversion by category and day, with subtotals."""
    return category_rollup(DataFolder(spark, data_dir).events.read())


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a view or cart event in each category leads to a purchase."""
    return compute_purchase_probabilities(DataFolder(spark, data_dir).events.read())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products in each category."""
    return best_sellers(DataFolder(spark, data_dir).events.read())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity periods, with event counts per period."""
    return price_periods(DataFolder(spark, data_dir).events.read())


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products most often co-viewed in the same session."""
    return find_co_viewed_products(DataFolder(spark, data_dir).events.read())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's abandoned cart items."""
    return find_abandoned_carts(DataFolder(spark, data_dir).events.read())


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's sessions and spend."""
    return shopper_summary(DataFolder(spark, data_dir).events.read())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return cohort_retention(DataFolder(spark, data_dir).events.read())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked by shared sessions."""
    return find_user_groups(DataFolder(spark, data_dir).events.read())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing weekly reach."""
    return estimate_rolling_reach(DataFolder(spark, data_dir).events.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions, users and products with at least 1% of all events."""
    return find_heavy_hitters(DataFolder(spark, data_dir).events.read())
