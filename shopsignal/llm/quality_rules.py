"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

The rules tighten together over `LEVELS` levels. Within each stratum (e.g. language), levels are tested from
most lenient to strictest with an exact binomial test on the documents labelled good. Fixed-sequence testing
needs no correction across levels, and a Bonferroni correction covers the strata. The bound holds for all
passing levels simultaneously, so the one with the fewest errors on the labelled data is used.
See Angelopoulos et al., "Learn then test" (2021).

The guarantee covers documents that pass the two base rules, assuming the labelled sample is representative.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import bin_index
from shopsignal.llm.quality_signals import SIGNALS, with_signals
from shopsignal.llm.texts import id_column
from shopsignal.operators.lookup import lookup_join
from shopsignal.sources.workspace import materialize

LEVELS = 32
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Name of the stratum that pools all strata with too few labels.
POOLED_STRATUM = "*"

_CUTOFF_SCHEMA = "stratum string, level int, n_good bigint, n_good_rejected bigint, n_bad_kept bigint, p_value double"


class Rule(NamedTuple):
    """Rejects text whose `part` / `whole` signal ratio exceeds a cutoff ranging from `lenient` to `strict`."""

    part: str
    whole: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the cutoffs for levels 1 to `LEVELS`. Level 0 has no cutoff."""
        return np.linspace(self.lenient, self.strict, LEVELS).tolist()


RULES = {
    "symbols_per_word": Rule("n_symbols", "n_words", 0.6, 0.05),
    "mean_word_length": Rule("word_chars", "n_words", 30.0, 10.0),
    "capital_word_share": Rule("n_capital_words", "n_words", 0.9, 0.25),
    "letterless_word_share": Rule("n_letterless_words", "n_words", 0.8, 0.25),
    "echo_word_share": Rule("n_echo_words", "n_words", 0.6, 0.1),
    "duplicate_line_share": Rule("n_dup_lines", "n_lines", 0.9, 0.35),
}


@dataclass(frozen=True)
class Guarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `risk`.

    Strata with fewer than `min_good` good labels are pooled, and the bound holds for the pool as a whole.
    """

    risk: float = 0.05
    confidence: float = 0.95
    min_good: int = 100

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie between 0 and 1")


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return one row per document with `doc_id`, its signals, `base_failed`, the applied `level` and `kept`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values are ignored, and conflicting
    labels resolve to good. The base rules reject text that is null, has fewer than 20 words, or has over 30%
    of its words in repeated n-grams. If the labels support no level, only the base rules apply. Null is
    treated as its own stratum.
    """
    return _apply_quality_rules(documents, labels, stratum, guarantee).select(
        "doc_id", *SIGNALS, "base_failed", "level", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    rejected = (
        _apply_quality_rules(documents, labels, stratum, guarantee)
        .where(~F.col("kept"))
        .select("identity")
        .distinct()
    )
    keyed = documents.select(_row_key(stratum), F.struct("*").alias("row"))
    return keyed.join(rejected, "identity", "left_anti").select("row.*")


def calibrate_quality_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return one row per tested stratum with its level, test statistics and rule cutoffs (null at level 0)."""
    cutoffs = {
        name: F.get(F.lit(rule.cutoffs()), F.col("level") - 1)
        for name, rule in RULES.items()
    }
    return _calibrate_levels(
        _measure_documents(documents, stratum), labels, guarantee
    ).withColumns(cutoffs)


def binomial_tail(failures: int, trials: int, rate: float) -> float:
    """Return the binomial CDF at `failures`, skipping terms far below the mean that would underflow a double."""
    if failures >= trials:
        return 1.0
    start = max(0, int(min(failures, trials * rate) - 40 * math.sqrt(trials * rate)))
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(start + 1)
        - math.lgamma(trials - start + 1)
    )
    counts = np.arange(start, failures)
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_pmf = np.cumsum(
        [
            log_coefficient
            + start * math.log(rate)
            + (trials - start) * math.log1p(-rate),
            *log_ratios,
        ]
    )
    return min(1.0, float(np.exp(log_pmf).sum()))


def choose_level(
    good_rejected: np.ndarray,
    bad_rejected: np.ndarray,
    risk: float,
    significance: float,
) -> int:
    """Return the level with the fewest errors among those that satisfy the risk bound.

    Each array holds the rejection count per level, starting at level 0, and ends with the total count.
    Ties resolve to the middle level, which leaves the widest margin on both sides.
    """
    max_safe_level = 0
    while (
        max_safe_level < LEVELS
        and binomial_tail(good_rejected[max_safe_level + 1], good_rejected[-1], risk)
        <= significance
    ):
        max_safe_level += 1
    errors = (good_rejected + bad_rejected[-1] - bad_rejected)[: max_safe_level + 1]
    best_levels = np.flatnonzero(errors == errors.min())
    return int(best_levels[(len(best_levels) - 1) // 2])


def _row_key(stratum: str) -> Column:
    """Build a join key that matches results to input rows, even when ids are null or duplicated."""
    return F.struct(id_column(), F.xxhash64("text", stratum).alias("content")).alias(
        "identity"
    )


def _measure_documents(documents: DataFrame, stratum: str) -> DataFrame:
    """Compute the signals, `base_failed` and `first_failed` (the lowest rejecting level, or `LEVELS + 1` if none)."""
    stratum_key = F.to_json(F.array(F.col(stratum).cast("string"))).alias("stratum")
    signals = with_signals(
        documents.select(id_column(), _row_key(stratum), stratum_key, "text")
    )
    ratios = {
        name: F.coalesce(F.try_divide(rule.part, rule.whole), F.lit(0.0))
        for name, rule in RULES.items()
    }
    rejecting_levels = F.greatest(
        *(bin_index(name, rule.cutoffs()[::-1]) for name, rule in RULES.items())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = signals.withColumns(ratios).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "first_failed": LEVELS + 1 - rejecting_levels,
        }
    )
    return materialize(metrics.drop(*RULES))


def _calibrate_levels(
    metrics: DataFrame, labels: DataFrame, guarantee: Guarantee
) -> DataFrame:
    """Choose each stratum's level from a histogram with one row per level, so task size is independent of stratum size."""
    quality = F.col("quality").cast("int")
    valid_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy(id_column())
        .agg(F.max(quality).alias("good"))
    )
    holdout = (
        metrics.where(~F.col("base_failed"))
        .join(valid_labels, "doc_id")
        .dropDuplicates(["doc_id", "identity"])
    )
    label_counts = F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    histogram = materialize(
        holdout.groupBy("stratum", "first_failed").agg(*label_counts)
    )

    strata = histogram.groupBy("stratum").agg(
        (F.sum("good") >= guarantee.min_good).alias("stands_alone")
    )
    effective_stratum = (
        F.when(F.col("stands_alone"), F.col("stratum"))
        .otherwise(POOLED_STRATUM)
        .alias("stratum")
    )
    pooled = (
        histogram.join(strata, "stratum")
        .groupBy(effective_stratum, "first_failed")
        .sum("good", "bad")
    )
    significance = (1 - guarantee.confidence) / max(
        1, strata.select(effective_stratum).distinct().count()
    )
    calibrate = partial(_test_stratum, guarantee.risk, significance)
    return materialize(
        pooled.groupBy("stratum").applyInPandas(
            lambda pdf: calibrate(pdf), _CUTOFF_SCHEMA
        )
    )


def _test_stratum(
    risk: float, significance: float, histogram: pd.DataFrame
) -> pd.DataFrame:
    counts_by_level = np.zeros((LEVELS + 2, 2), np.int64)
    counts_by_level[histogram["first_failed"]] = histogram[["sum(good)", "sum(bad)"]]
    good_rejected, bad_rejected = counts_by_level.cumsum(axis=0).T
    level = choose_level(good_rejected, bad_rejected, risk, significance)
    p_value = (
        binomial_tail(good_rejected[level], good_rejected[-1], risk) if level else 0.0
    )
    return pd.DataFrame(
        [
            (
                histogram["stratum"].iloc[0],
                level,
                good_rejected[-1],
                good_rejected[level],
                bad_rejected[-1] - bad_rejected[level],
                p_value,
            )
        ]
    )


def _apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum: str, guarantee: Guarantee
) -> DataFrame:
    metrics = _measure_documents(documents, stratum)
    levels = _calibrate_levels(metrics, labels, guarantee).select("stratum", "level")
    pooled_row = levels.where(F.col("stratum") == POOLED_STRATUM).first()
    with_levels = lookup_join(metrics, levels, ["stratum"], "left").fillna(
        {"level": pooled_row.level if pooled_row else 0}
    )
    return with_levels.withColumn(
        "kept", ~F.col("base_failed") & (F.col("level") < F.col("first_failed"))
    )
