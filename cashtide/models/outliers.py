"""Flag outlier amounts per product and currency with iterative sigma clipping.

Clipping can take dozens of iterations, and scanning the ledger for each would be slow. However, the inliers always
form a contiguous range, and an iteration needs only that range's count, sum and sum of squares. Spark therefore
aggregates each group into a bounded number of bins: individual amounts in the tails and log-scale bands in the
middle. A task clips those bins until it converges or a bound falls inside a band, in which case the group is
re-binned within its new bounds. Arithmetic uses integer cents, so an amount exactly on a bound is never flagged.
"""

from collections import deque
from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce
from math import isqrt
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit

from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged

GROUP = ["product_id", "currency"]
BANDS_PER_DOUBLING = 8
# Fraction of a group's distinct amounts, farthest from its mean, that form the tails; clamped to the limits below.
TAIL_SHARE = 0.2
MIN_TAIL_CELLS = 1000
MAX_TAIL_CELLS = 100_000
# A squared amount has up to 30 digits. Sum the upper and lower 15 separately to avoid decimal overflow.
SQUARE_SPLIT = 10**15

_STEPS = """product_id bigint, currency string, step bigint, state string,
            outer_low bigint, low bigint, high bigint, outer_high bigint"""

_join_by_group = partial(join_lookup, keys=GROUP, match_nulls=True)


def unusual_amounts(movements: DataFrame, deviations: float = 4.5) -> DataFrame:
    """Return the movements more than ``deviations`` standard deviations from their group's mean.

    Flagged amounts are removed and the test repeats until it flags nothing, so an extreme outlier cannot mask
    a smaller one. ``flagged_round`` is the 1-based iteration in which a movement was flagged.
    """
    if deviations < 1:
        raise ValueError(
            "with less than one deviation, every amount of a group could be flagged"
        )
    movement_cents = movements.selectExpr(
        "movement_id", *GROUP, "amount", "CAST(amount * 100 AS BIGINT) AS cents"
    )
    amounts = staged(movement_cents.groupBy(*GROUP, "cents").count())
    clip_group = _make_sigma_clipper(Fraction(str(deviations)))

    pass_results = []
    remaining = amounts.withColumn("step", lit(0))
    while True:
        pass_results.append(
            staged(_cells(remaining).groupBy(*GROUP).applyInArrow(clip_group, _STEPS))
        )
        unfinished = (
            pass_results[-1]
            .filter("state = 'unfinished'")
            .select(*GROUP, "step", "low", "high")
        )
        if unfinished.isEmpty():
            break
        remaining = (
            _join_by_group(amounts, unfinished)
            .filter("cents BETWEEN low AND high")
            .drop("low", "high")
        )

    steps = reduce(DataFrame.union, pass_results)
    final_bounds = steps.filter("state = 'settled'").select(*GROUP, "low", "high")
    outliers = (
        _join_by_group(movement_cents, final_bounds)
        .filter("cents NOT BETWEEN low AND high")
        .drop("low", "high")
    )
    return (
        _join_by_group(outliers, steps)
        .filter(
            "cents BETWEEN outer_low AND outer_high AND cents NOT BETWEEN low AND high"
        )
        .selectExpr("movement_id", *GROUP, "amount", "int(step) AS flagged_round")
    )


def _cells(amounts: DataFrame) -> DataFrame:
    """Bin each group into disjoint ``low`` to ``high`` ranges, with their count, sum and sum of squares."""
    square_expr = "(CAST(cents AS DECIMAL(15, 0)) * CAST(cents AS DECIMAL(15, 0)))"
    amount_bins = amounts.selectExpr(
        *GROUP,
        "step",
        f"int(signum(cents) * ceil(log2(1 + abs(cents)) * {BANDS_PER_DOUBLING})) AS band",
        "cents AS low",
        "cents AS high",
        "count AS n",
        "CAST(cents AS DECIMAL(15, 0)) * count AS total",
        f"CAST({square_expr} DIV {SQUARE_SPLIT} AS DECIMAL(15, 0)) * count AS upper",
        f"CAST({square_expr} % {SQUARE_SPLIT} AS DECIMAL(15, 0)) * count AS lower",
    )
    bands = amount_bins.groupBy(*GROUP, "step", "band").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *[F.sum(name).alias(name) for name in ("n", "total", "upper", "lower")],
        count("*").alias("entries"),
    )
    window = Window.partitionBy(*GROUP)
    n_distinct = F.sum("entries")
    mean = F.sum("total").over(window) / F.sum("n").over(window)
    tail_size = least(
        greatest(TAIL_SHARE * n_distinct.over(window), lit(MIN_TAIL_CELLS)),
        lit(MAX_TAIL_CELLS),
    )
    bands = bands.withColumn("distance", F.abs(col("low") - mean))
    bands = staged(
        bands.withColumn(
            "in_tail", n_distinct.over(window.orderBy(desc("distance"))) <= tail_size
        )
    )
    join_keys = [*GROUP, "band"]
    tail_bins = join_lookup(
        amount_bins,
        bands.filter("in_tail").select(*join_keys),
        join_keys,
        "left_semi",
        match_nulls=True,
    )
    return tail_bins.union(bands.filter("NOT in_tail").select(*amount_bins.columns))


def _make_sigma_clipper(deviations: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Build a function that sigma-clips one group's bins and returns a row per iteration.

    Each iteration narrows ``outer_low..outer_high`` to ``low..high``.
    """

    def clip_group(group: pa.Table) -> pa.Table:
        bins = deque(SimpleNamespace(**row) for row in group.sort_by("low").to_pylist())
        for bin_ in bins:
            bin_.total, bin_.squares = int(bin_.total), int(
                bin_.upper
            ) * SQUARE_SPLIT + int(bin_.lower)
        n, total, sum_squares = (
            sum(getattr(bin_, name) for bin_ in bins)
            for name in ("n", "total", "squares")
        )
        steps, step, state = [], bins[0].step, "clipped"
        while state == "clipped":
            step += 1
            outer_low, outer_high = bins[0].low, bins[-1].high
            # x is an inlier if (n * x - total)^2 <= deviations^2 * (n * sum_squares - total^2).
            margin = isqrt(int(deviations**2 * (n * sum_squares - total**2)))
            low = max(-((margin - total) // n), outer_low)
            high = min((total + margin) // n, outer_high)
            while bins[0].high < low or bins[-1].low > high:
                bin_ = bins.popleft() if bins[0].high < low else bins.pop()
                n = n - bin_.n
                total = total - bin_.total
                sum_squares = sum_squares - bin_.squares
            if (low, high) == (outer_low, outer_high):
                state = "settled"
            elif bins[0].low < low or bins[-1].high > high:
                state = "unfinished"
            steps.append(
                dict(
                    step=step,
                    state=state,
                    outer_low=outer_low,
                    low=low,
                    high=high,
                    outer_high=outer_high,
                )
            )
        result = pa.Table.from_pylist(steps)
        for key in GROUP:
            result = result.append_column(key, pa.repeat(group[key][0], len(steps)))
        return result

    return clip_group
