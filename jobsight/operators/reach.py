"""How many different companies were hiring over any range of days, from stored daily sketches."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.text import split_location, strip_ws, utc_date
from jobsight.sources.store import complete_versions, new_version, path_exists, read_text, write_whole

# Sketches of 2**14 counters are off by about 0.8 %, and exact for small numbers.
SKETCH_SIZE = 14


def daily_companies(scraped: DataFrame) -> DataFrame:
    """(day, country, companies): a sketch of each day's distinct companies by country."""
    company = strip_ws(F.col("company"))
    return (scraped.select(utc_date("scraped_at").alias("day"), company.alias("company"),
                           split_location(F.col("location"))["country"].alias("country"))
            .where("company != ''").groupBy("day", "country")
            .agg(F.hll_sketch_agg("company", SKETCH_SIZE).alias("companies")))


class DailyReach:
    """Sketches stored under ``root``.  Only batches that were not yet summarised are ever read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _parts(self) -> list[str]:
        paths = [f"{self.root}/{version}" for version in complete_versions(self.spark, self.root)]
        return [path for path in paths if path_exists(self.spark, f"{path}/_batches.json")]

    def add(self, scraped: DataFrame) -> None:
        """Summarise the batches that are new.  Late rows add to their day, as sketches can be joined."""
        done = {batch for path in self._parts() for batch in json.loads(read_text(self.spark, f"{path}/_batches.json"))}
        batches = {row[0] for row in scraped.select("batch_id").distinct().collect()}  # one number a crawl
        new = sorted(batches - done)
        if new:
            path = f"{self.root}/{new_version()}"
            daily_companies(scraped.where(F.col("batch_id").isin(new))).write.parquet(path)
            write_whole(self.spark, f"{path}/_batches.json", json.dumps(new))

    def over(self, periods: DataFrame) -> DataFrame:
        """(from_day, to_day, country, companies) for ``periods`` of (from_day, to_day), both included."""
        parts = self._parts()
        schema = "day date, country string, companies binary"
        daily = self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)
        days = periods.distinct().withColumn("day", F.explode(F.sequence("from_day", "to_day")))
        return (days.join(daily, "day").groupBy("from_day", "to_day", "country")
                .agg(F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies")))


def month_spans(scraped: DataFrame) -> DataFrame:
    """(from_day, to_day) from the first of every month to the end of it and of every later month."""
    day = utc_date("scraped_at")
    months = (scraped.agg(F.min(day).alias("a"), F.max(day).alias("b")).where("a IS NOT NULL")
              .select(F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month")))
                      .alias("month")))
    return (months.select(F.col("month").alias("from_day"))
            .join(months.select(F.last_day("month").alias("to_day")), F.col("from_day") <= F.col("to_day")))
