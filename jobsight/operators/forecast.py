"""Weekly skill demand ahead of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import iso_monday, utc_date

HORIZON_WEEKS = 4
# Weights of the latest week; 1 repeats it.
SMOOTHING = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)


def _weeks_before(week: Column, end: Column) -> Column:
    return F.floor(F.datediff(end, week) / 7)


def skill_demand_forecast(loads: DataFrame, trend: DataFrame) -> DataFrame:
    """Each skill's demand in the last four complete weeks, forecast from the weeks before.

    ``trend`` has weekly counts (week, skill_name, postings).  The forecast is an
    exponentially weighted mean.  Its weight is the one that would have done best
    on the four weeks before those held out, over all skills.  Weeks without a
    posting count as 0, which a weighted sum does by itself.
    """
    end = F.date_sub(iso_monday(F.max(utc_date("loaded_at"))), 7 * HORIZON_WEEKS)
    start = loads.agg(end.alias("start")).first().start  # first held-out week
    if start is None:
        return trend.select("skill_name", "week", F.col("postings").alias("actual"),
                            F.lit(0.0).alias("predicted"))
    past = trend.where(F.col("week") < F.lit(start))
    weight = _choose(past, F.date_sub(F.lit(start), 7 * HORIZON_WEEKS))
    predicted = past.groupBy("skill_name").agg(_level(weight, F.lit(start)).alias("predicted"))
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1)),
                                  lambda n: F.date_add(F.lit(start), n * 7)))
    return (predicted.withColumn("week", weeks).join(trend, ["skill_name", "week"], "left")
            .select("skill_name", "week", F.coalesce("postings", F.lit(0)).cast("long").alias("actual"),
                    "predicted"))


def _level(weight: float, end: Column) -> Column:
    """Weighted mean of a skill's weekly counts before ``end``; 0 if it has none."""
    age = _weeks_before(F.col("week"), end) - 1
    share = F.lit(weight) * F.pow(F.lit(1.0 - weight), age)
    return F.coalesce(F.sum(F.when(age >= 0, F.col("postings") * share)), F.lit(0.0))


def _choose(past: DataFrame, end: Column) -> float:
    """The weight with the least squared error over the weeks from ``end`` on."""
    later = F.when(F.col("week") >= end, F.col("postings"))
    levels = past.groupBy("skill_name").agg(
        F.coalesce(F.sum(later), F.lit(0)).alias("total"), F.coalesce(F.sum(later * later), F.lit(0)).alias("squares"),
        *[_level(w, end).alias(f"level_{i}") for i, w in enumerate(SMOOTHING)])
    errors = levels.agg(*[F.sum(HORIZON_WEEKS * F.pow(f"level_{i}", F.lit(2)) - 2 * F.col(f"level_{i}") * F.col("total")
                                + F.col("squares")) for i in range(len(SMOOTHING))]).first()
    if errors[0] is None:
        return 1.0
    return min(zip(errors, SMOOTHING, strict=True))[1]
