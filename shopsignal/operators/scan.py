"""Window aggregates over groups too large for one task.

A standard window sends an entire group to one task, and a single bot session can be a third of the table.
These operators run the window within each block of a group, then join in the carry (the contribution of the
other blocks) from a table with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopsignal.functions.columns import as_column
from shopsignal.functions.events import SECOND
from shopsignal.functions.times import DAY, period_index

_BLOCK = "_scan_block"
_PROBED_AT = "_probed_at"

# Functions that merge two partial aggregates; null represents an empty input.
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


class Span(Enum):
    """The window frame of an aggregate within its group. `HERE`, the current second, applies only to timelines."""

    BEFORE = auto()
    THROUGH = auto()
    HERE = auto()
    ONWARD = auto()
    AFTER = auto()
    WHOLE = auto()


_CROSS_BLOCK_SPANS = {Span.THROUGH: Span.BEFORE, Span.ONWARD: Span.AFTER}


@dataclass(frozen=True, eq=False)
class Scan:
    """A window `aggregate` (`F.sum`, `F.min` or `F.max`) of `value` over `span`; null if the frame is empty."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: Span = Span.THROUGH


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    source: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add or replace one column per scan.

    Keys must be non-null, `order` must be unique within a group, and `block` must be non-decreasing in
    `order` (unless all scans cover the whole group). If `rows` is an aggregate, pass its input as `source`:
    each block's rows are still co-located there, so block totals are computed before any shuffle.
    """
    block_keys = [*keys, _BLOCK]
    within_block = {
        f"_within_{name}": scan.aggregate(scan.value).over(
            _window(block_keys, order, scan.span)
        )
        for name, scan in scans.items()
    }
    carry_df = _compute_block_carry(
        (rows if source is None else source).withColumn(_BLOCK, block), keys, scans
    )
    partials_df = (
        rows.withColumn(_BLOCK, block)
        .withColumns(within_block)
        .join(carry_df, block_keys, "left")
    )
    passthrough_cols = [name for name in rows.columns if name not in scans]
    return partials_df.select(
        *passthrough_cols,
        *(_combine_with_carry(name, scan).alias(name) for name, scan in scans.items()),
    )


def scan_timeline(
    events: DataFrame, key: str, one_pass: bool = False, **scans: Scan
) -> DataFrame:
    """Return one row of scan results per key and second of `events`. Each block is one day (at most 86,400 rows).

    Daily totals need a second pass over `events`, which is cheap if the rows for each key and day are co-located.
    Otherwise, `one_pass` computes them from the shuffled per-second rows. Spark reuses that shuffle only if the
    daily totals need all of its rows and columns, so null keys are dropped and no span should be `HERE`.
    """
    day = period_index(F.col(SECOND), DAY)
    input_df = events.select(
        key, SECOND, day.alias(_BLOCK), *_scan_input_columns(scans)
    )
    aggregates = [scan.aggregate(name).alias(name) for name, scan in scans.items()]
    if one_pass:
        per_second = (
            input_df.filter(F.isnotnull(key)).groupBy(key, SECOND).agg(*aggregates)
        )
        per_second = source = per_second.repartition(key, day).withColumn(_BLOCK, day)
    else:
        # With this gap, each session window covers one distinct second. Session windows still get map-side
        # aggregation but are shuffled only by the other keys, so the scan avoids a second shuffle.
        second_window = F.session_window(F.timestamp_seconds(SECOND), "1 microsecond")
        per_second = input_df.groupBy(key, _BLOCK, second_window).agg(
            F.min(SECOND).alias(SECOND), *aggregates
        )
        source = input_df
    window_scans = {
        name: scan
        for name, scan in _rebind_scans(scans).items()
        if scan.span is not Span.HERE
    }
    return scan_groups(
        per_second, [key], SECOND, F.col(_BLOCK), source, **window_scans
    ).select(key, SECOND, *scans)


def scan_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    one_pass: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Perform an as-of join: return one row per distinct key and second of `probes`, with scans over `events`.

    Probes are unioned with the events into one timeline, so they are never joined to individual events.
    """
    probe_markers = probes.select(key, SECOND, F.col(SECOND).alias(_PROBED_AT))
    timeline = events.select(key, SECOND, *_scan_input_columns(scans)).unionByName(
        probe_markers, allowMissingColumns=True
    )
    # `one_pass` rules out `HERE`, but a running maximum of the probe time identifies probe rows just as well.
    all_scans = {
        **_rebind_scans(scans),
        _PROBED_AT: Scan(F.max, _PROBED_AT, Span.THROUGH if one_pass else Span.HERE),
    }
    return (
        scan_timeline(timeline, key, one_pass, **all_scans)
        .filter(F.col(_PROBED_AT) == F.col(SECOND))
        .drop(_PROBED_AT)
    )


def _scan_input_columns(scans: dict[str, Scan]) -> list[Column]:
    """Return each scan's input column, aliased to the scan's name."""
    return [as_column(scan.value).alias(name) for name, scan in scans.items()]


def _rebind_scans(scans: dict[str, Scan]) -> dict[str, Scan]:
    """Return copies of the scans that read the columns produced by `_scan_input_columns`."""
    return {name: replace(scan, value=name) for name, scan in scans.items()}


def _compute_block_carry(
    blocked_df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute each block's carry from the rest of its group. Single-block groups need none and are omitted."""
    block_totals = (
        blocked_df.groupBy(*keys, _BLOCK)
        .agg(*(scan.aggregate(scan.value).alias(name) for name, scan in scans.items()))
        .withColumn("_blocks", F.count("*").over(Window.partitionBy(*keys)))
        .filter(F.col("_blocks") > 1)
    )
    carry_cols = [
        scan.aggregate(name)
        .over(_window(keys, _BLOCK, _CROSS_BLOCK_SPANS.get(scan.span, scan.span)))
        .alias(f"_carried_{name}")
        for name, scan in scans.items()
    ]
    return block_totals.select(*keys, _BLOCK, *carry_cols)


def _window(partition_cols: Sequence[str], order: str, span: Span) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if span is Span.WHOLE:
        return window
    # Growing frames take linear time in Spark but shrinking frames are quadratic, so reverse the sort to look ahead.
    direction = F.desc if span in (Span.ONWARD, Span.AFTER) else F.asc
    frame_end = Window.currentRow if span in _CROSS_BLOCK_SPANS else -1
    return window.orderBy(direction(order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _combine_with_carry(name: str, scan: Scan) -> Column:
    combine = F.coalesce if scan.span is Span.WHOLE else _COMBINERS[scan.aggregate]
    return combine(F.col(f"_carried_{name}"), F.col(f"_within_{name}"))
