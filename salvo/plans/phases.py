"""Phases of steady intensity in each region's history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from salvo.plans.ranges import DateLike, as_date, in_range

PHASES = "reporting_region string, phase_start date, phase_end date, days long, launched_total double, mean_daily_launched double"
TIE = 1e-9


def steady_phases(values: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into phases ``[start, end)`` of least total cost; of equal costs, the fewest phases.

    A phase costs the squared distances of its values to their mean plus twice the
    variance of the series times the logarithm of its length. The best division up to
    each day extends the best one up to some earlier day.
    """
    n = len(values)
    centred = values - values.mean()
    total, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    penalty = 2 * (squares[-1] / n) * np.log(n)
    tie = TIE * squares[-1]
    cost, phases, before = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - starts)
        options = cost[:end] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(options <= options.min() + tie)
        best = near[np.argmin(phases[near])]
        cost[end], phases[end], before[end] = options[best], phases[best] + 1, best
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(before[cuts[-1]]))
    return list(zip(cuts[:0:-1], cuts[-2::-1], strict=True))


def region_phases(region_daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Phases of each region's allocated launches per day over a date range; days without reports count as 0.

    A region's series has one value for each day, whatever the number of reports, and
    regions are divided independently of each other.
    """
    days = pd.date_range(as_date(start), as_date(end))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        series = pd.Series(rows["launched"].to_numpy(float), pd.to_datetime(rows["event_date"])).groupby(level=0).sum()
        values = series.reindex(days, fill_value=0.0).to_numpy()
        found = [(days[a].date(), days[b - 1].date(), b - a, float(values[a:b].sum())) for a, b in steady_phases(values)]
        return pd.DataFrame([(rows["reporting_region"].iloc[0], *f, f[3] / f[2]) for f in found], columns=[c.split()[0] for c in PHASES.split(", ")])

    series = in_range(region_daily, start, end).selectExpr("reporting_region", "event_date", "launched_total_allocated as launched")
    return series.groupBy("reporting_region").applyInPandas(divide, PHASES)
