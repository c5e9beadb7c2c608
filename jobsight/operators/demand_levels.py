"""Weeks in which demand for a skill moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator
from math import isclose, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import iso_monday, utc_date
from jobsight.operators.market import skill_demand_trend
from jobsight.session import ship_package

# What another level costs, in units of the weekly noise and the logarithm of the number of weeks.
LEVEL_COST = 3.0


def _same(a: float, b: float) -> bool:
    return isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def levels(counts: np.ndarray, level_cost: float = LEVEL_COST) -> list[int]:
    """First weeks of the levels that cut ``counts`` at the least total cost.

    A level costs its squared distances from its mean, and each after the
    first a multiple of the noise between successive weeks.  Of equal totals
    the fewest levels win, then the earliest cuts.
    """
    n = len(counts)
    if n < 2:
        return [0]
    each = level_cost * log(n) * 0.5 * float(np.mean(np.diff(counts) ** 2))
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (counts, counts**2))
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(end - start, 1)
    spread = np.where(end > start, np.maximum(spread, 0.0), np.inf)  # of the weeks from start up to end
    # rest[k][i]: least spread of the weeks from i on in k + 1 levels.
    rest = [spread[:, -1]]
    best, total = 0, float(rest[0][0])
    while len(rest) < n and len(rest) * each < total:
        after = np.append(rest[-1][1:], np.inf)
        rest.append((spread + after).min(axis=1))
        cost = float(rest[-1][0]) + (len(rest) - 1) * each
        if cost < total and not _same(cost, total):
            best, total = len(rest) - 1, cost
    cuts = [0]
    for k in range(best, 0, -1):
        options = spread[cuts[-1]] + np.append(rest[k - 1][1:], np.inf)
        least = float(options.min())
        cuts.append(next(j for j, option in enumerate(options) if _same(float(option), least)) + 1)
    return cuts


def demand_change_points(loads: DataFrame, level_cost: float = LEVEL_COST) -> DataFrame:
    """(skill_name, from_week, to_week, postings): the levels of every skill's weekly demand.

    The first and last week of the table may be incomplete and are left out;
    weeks without postings count 0.  Only one number for each skill and week
    reaches Python, where each skill's weeks are cut by dynamic programming.
    """
    span = loads.agg(F.min(iso_monday(utc_date("loaded_at"))), F.max(iso_monday(utc_date("loaded_at")))).first()
    schema = "skill_name string, from_week date, to_week date, postings double"
    spark = loads.sparkSession
    weeks = (span[1] - span[0]).days // 7 - 1 if span[0] else 0
    if weeks < 1:
        return spark.createDataFrame([], schema)
    first = pd.Timestamp(span[0]) + pd.Timedelta(weeks=1)
    ship_package(spark)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for skill, seen in zip(batch["skill_name"], batch["weeks"], strict=True):
                counts = np.zeros(weeks)
                for week in seen:
                    counts[week["week"]] = week["postings"]
                starts = levels(counts, level_cost)
                for a, b in zip(starts, [*starts[1:], weeks], strict=True):
                    rows.append((skill, (first + pd.Timedelta(weeks=a)).date(),
                                 (first + pd.Timedelta(weeks=b - 1)).date(), float(counts[a:b].mean())))
            yield pd.DataFrame(rows, columns=["skill_name", "from_week", "to_week", "postings"])

    number = (F.datediff("week", F.lit(first.date())) / 7).cast("int").alias("week")
    series = (skill_demand_trend(loads).where((F.col("week") > span[0]) & (F.col("week") < span[1]))
              .groupBy("skill_name").agg(F.collect_list(F.struct(number, "postings")).alias("weeks")))
    return series.mapInPandas(cut, schema)
