"""Values as they were known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.operators import salaries, titles

# Versions are looked up within slices of this many days, which also spreads the rows of a common key.
SLICE_DAYS = 7
_DAY = 86_400_000_000


def as_of(rows: DataFrame, time: str, versions: DataFrame, since: str, key: str) -> DataFrame:
    """``rows`` with the columns of the newest version of their ``key`` at their ``time``, which it may equal.

    ``versions`` has one row for each key and ``since``; its other columns are
    NULL for rows that come before the first.  Every version is listed in the
    slices of time in which it holds, so a row meets only the one or two of its
    own slice, and no key's rows need to be sorted.
    """
    following = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    until = rows.agg(F.max(time).alias("_end"))  # one row
    held = (versions.withColumn("_until", following).crossJoin(F.broadcast(until)).where(F.col(since) <= F.col("_end"))
            .withColumn("_slice", F.explode(F.sequence(
                _slice(since), F.greatest(_slice(since), _slice(F.least(F.coalesce("_until", "_end"), F.col("_end"))))))))
    names = [c for c in versions.columns if c != key]
    held = held.select(F.col(key).alias("_key"), "_slice", "_until", *names)
    found = rows.withColumn("_at", _slice(time))
    same = (found[key] == held["_key"]) & (found["_at"] == held["_slice"]) & (held[since] <= found[time]) & \
        (held["_until"].isNull() | (held["_until"] > found[time]))
    return found.join(held, same, "left").drop("_key", "_slice", "_until", "_at")


def _slice(time: Column | str) -> Column:
    return F.floor(F.unix_micros(time) / (SLICE_DAYS * _DAY))


def salary_versions(payloads: DataFrame) -> DataFrame:
    """(title, salary_fetched_at, statistics) of every payload; NULL statistics for an unusable one."""
    version = F.concat_ws("\n", F.unix_micros("fetched_at").cast("string"), "title")
    each = payloads.select(version.alias("title"), "fetched_at", "body")
    stats = salaries.histogram_stats(salaries.salary_histograms(each)).withColumnRenamed("title", "version")
    known = payloads.select("title", F.col("fetched_at").alias("salary_fetched_at"), version.alias("version")).distinct()
    return known.join(stats, "version", "left").drop("version")


def ppp_versions(payloads: DataFrame) -> DataFrame:
    """(ppp_since, ppp_factor) of every usable payload."""
    newest = (salaries.ppp_series(payloads).where("value IS NOT NULL").groupBy("fetched_at")
              .agg(F.max(F.struct("year", "value")).alias("v")))
    return newest.select(F.lit(0).alias("all"), F.col("fetched_at").alias("ppp_since"),
                         (F.col("v.value") * salaries.PPP_ADJUSTMENT).alias("ppp_factor"))


def salary_as_of(sightings: DataFrame, occupations: DataFrame, salary_payloads: DataFrame,
                 ppp_payloads: DataFrame) -> DataFrame:
    """Every sighting priced with the newest salary payload and purchasing power fetched by then.

    An unusable newest payload of the title means no price; purchasing power
    comes from the newest usable one.  Without a price all other columns are NULL.
    """
    seen = sightings.select("job_link", "scraped_at", "job_title").dropDuplicates(["job_link", "scraped_at"])
    matches = titles.match_titles(seen, salaries.occupation_taxonomy(occupations)).select("job_title", F.col("mapped_title").alias("title"))
    named = seen.join(matches, "job_title", "left").withColumn("all", F.lit(0))
    priced = as_of(as_of(named, "scraped_at", ppp_versions(ppp_payloads), "ppp_since", "all"),
                   "scraped_at", salary_versions(salary_payloads), "salary_fetched_at", "title")
    known = F.col("datapoints").isNotNull() & F.col("ppp_factor").isNotNull()

    def local(name: str) -> Column:
        return F.when(known, salaries.round2(F.col(name) / 12.0 * F.col("ppp_factor"))).alias(f"{name}_egp")

    return priced.select(
        "job_link", "scraped_at", F.when(known, F.col("title")).alias("mapped_onet_title"),
        *map(local, ("mean_salary", "median_salary", "p10_salary", "p90_salary")),
        F.when(known, F.col("datapoints")).alias("salary_datapoints"),
        F.when(known, F.col("salary_fetched_at")).alias("salary_fetched_at"))
