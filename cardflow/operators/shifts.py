"""Lasting shifts in a daily series: the division into level runs that costs least."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 7


def level_runs(series: np.ndarray, min_days: int = MIN_DAYS) -> list[tuple[int, int]]:
    """(start, end) of the runs that divide the series at least cost.

    A run costs its squared differences from its mean plus 3 * ln(days) * v, where
    v, half the mean squared step from day to day, is the variance of plain noise.
    Of equal costs the fewest runs are taken, then the earliest cuts.
    """
    days = len(series)
    if days < 2 * min_days:
        return [(0, days)]
    # Around the mean, so that large counts lose no precision.
    series = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (series, series ** 2))
    penalty = 3 * np.log(days) * np.mean(np.diff(series) ** 2) / 2
    equal = 1e-9 * (squares[-1] + penalty)
    # From the end backwards: least cost, number of runs and end of the first run from each day on.
    cost, runs, ends = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days] = 0
    for start in range(days - min_days, -1, -1):
        end = np.arange(start + min_days, days + 1)
        total = cost[end] + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        best = end[total <= total.min() + equal]
        best = best[runs[best] == runs[best].min()][0]
        cost[start], runs[start], ends[start] = total[best - start - min_days], runs[best] + 1, best
    found, start = [], 0
    while start < days:
        found.append((start, int(ends[start])))
        start = found[-1][1]
    return found


def shifts(rows: DataFrame, group: str) -> DataFrame:
    """(group, first_day, last_day, mean_sales): each group's runs of days with a steady level.

    ``rows`` has one row per sale with the group and a timestamp.  The days are all
    UTC dates with a sale of any group; only these dates reach the driver.  A task
    gets a group's daily counts, not its sales.
    """
    counts = rows.where(F.col(group).isNotNull()).groupBy(group, F.to_date("timestamp").alias("day")).count()
    days: list[datetime.date] = [r["day"] for r in counts.select("day").distinct().orderBy("day").collect()]

    def divide(key: tuple, daily: pd.DataFrame) -> pd.DataFrame:
        series = daily.set_index("day")["count"].reindex(days, fill_value=0).to_numpy(float)
        return pd.DataFrame([(key[0], days[a], days[b - 1], series[a:b].mean()) for a, b in level_runs(series)],
                            columns=["group", "first_day", "last_day", "mean_sales"])

    return counts.groupBy(group).applyInPandas(
        divide, "group string, first_day date, last_day date, mean_sales double").withColumnRenamed("group", group)
