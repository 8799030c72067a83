"""Lifetime-value windows and maturity masks.

`window_sums` serves every LTV variant: revenue of the lines that fall within
N days or years of an anchor date, for several N at once. Lines are first
summed per (key, day), so a key with millions of lines (a fleet account)
arrives at the join as at most one row per day; the conditional sums then
run over that small summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def horizon_end(anchor: Column, n: int, unit: str) -> Column:
    """The date N days or N calendar years after `anchor`."""
    if unit == "days":
        return F.date_add(anchor, n)
    if unit == "years":
        return F.add_months(anchor, 12 * n)
    raise ValueError(unit)


def window_sums(
    anchors: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    anchor: str,
    day: str,
    amount: str,
    horizons: Mapping[str, int | tuple[int, str]],
    unit: str = "days",
    inclusive: bool = False,
    extra: Mapping[str, Column] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Currency sums of `amount` (in cents) within each horizon of each anchor.

    A horizon is N in `unit`, or an explicit (N, "days" | "years") pair.
    Returns one row per (keys, anchor) that has at least one line, with a
    column per horizon (`anchor <= day < end`, or `<= end` when `inclusive`),
    an optional `total` (`day >= anchor`) and the `extra` per-line minimums,
    which are not bounded by the anchor. Anchors with no line are absent, so
    callers left-join and fill 0.
    """
    extra = dict(extra or {})
    daily = lines.groupBy(*keys, day).agg(
        F.sum(amount).alias("_cents"),
        *[F.min(expr).alias(name) for name, expr in extra.items()],
    )
    joined = anchors.select(*keys, anchor).join(daily, list(keys))
    a, d = F.col(anchor), F.col(day)
    cents = F.col("_cents")
    aggs = []
    for name, h in horizons.items():
        n, u = h if isinstance(h, tuple) else (h, unit)
        end = horizon_end(a, n, u)
        inside = (d >= a) & ((d <= end) if inclusive else (d < end))
        aggs.append((F.sum(F.when(inside, cents).otherwise(F.lit(0))) / 100).alias(name))
    if total:
        aggs.append((F.sum(F.when(d >= a, cents).otherwise(F.lit(0))) / 100).alias(total))
    aggs += [F.min(name).alias(name) for name in extra]
    return joined.groupBy(*keys, anchor).agg(*aggs)


def mask_before(value: Column, anchor: Column, threshold: Column) -> Column:
    """NULL while `anchor >= threshold` (the window has not elapsed); a NULL anchor never masks."""
    return F.when(F.coalesce(anchor < threshold, F.lit(True)), value)
