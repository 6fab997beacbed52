"""Detect change points in each currency's mean daily flow with binary segmentation."""

from bisect import insort
from fractions import Fraction
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame

from cashtide.operators.liquidity import daily_totals_by_currency

PERIOD_SCHEMA = "currency string, start_date date, end_date date, n_days bigint, net_flow decimal(38,2)"


def detect_liquidity_regimes(
    flows: DataFrame, max_cuts: int = 5, min_days: int = 20
) -> DataFrame:
    """Split each currency's active dates into periods of different mean net flow.

    Each split maximizes the reduction in within-period squared error while leaving at least ``min_days`` on both
    sides; ties go to the earliest date. A task processes one currency's daily totals, so at most one row per calendar
    day. Gains are compared as exact fractions, so rounding cannot affect ties or zero gains.
    """

    def split_into_periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("value_date", ignore_index=True)
        prefix_sums = [Fraction(0), *accumulate(map(Fraction, days.net_flow))]

        def compute_gain(start: int, split: int, end: int) -> Fraction:
            n_left, n_right = split - start, end - split
            scaled_diff = (prefix_sums[split] - prefix_sums[start]) * n_right - (
                prefix_sums[end] - prefix_sums[split]
            ) * n_left
            return scaled_diff * scaled_diff / (n_left * n_right * (n_left + n_right))

        boundaries = [0, len(days)]
        for _ in range(max_cuts):
            candidates = (
                (-compute_gain(start, split, end), split)
                for start, end in pairwise(boundaries)
                for split in range(start + min_days, end - min_days + 1)
            )
            cost_delta, split = min(candidates, default=(0, None))
            if cost_delta == 0:
                break
            insort(boundaries, split)
        periods = [days.iloc[start:end] for start, end in pairwise(boundaries)]
        return pd.DataFrame(
            (
                days.currency[0],
                period.value_date.min(),
                period.value_date.max(),
                len(period),
                period.net_flow.sum(),
            )
            for period in periods
        )

    return (
        daily_totals_by_currency(flows)
        .groupBy("currency")
        .applyInPandas(split_into_periods, PERIOD_SCHEMA)
    )
