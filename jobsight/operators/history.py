"""How postings change over time, from the log of every sighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import utc_date

VERSIONED = ["company", "job_title", "location", "employment_type", "job_flexibility", "posted_on"]


def repost_intervals(sightings: DataFrame) -> DataFrame:
    """Days from one scrape day of a link to the next: small for a long-lived posting, large for a repost."""
    days = sightings.select("job_link", utc_date("scraped_at").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("job_link").orderBy("day"))
    return (days.withColumn("previous_day", before).where("previous_day IS NOT NULL")
            .select("job_link", "day", "previous_day",
                    F.datediff("day", "previous_day").cast("long").alias("days")))


REPOST_INTERVALS_SQL = """
with days as (select distinct job_link, (scraped_at at time zone 'UTC')::date as day from posting_sightings),
steps as (select *, lag(day) over (partition by job_link order by day) as previous_day from days)
select job_link, day, previous_day, day - previous_day as days from steps where previous_day is not null
"""


def posting_history(sightings: DataFrame) -> DataFrame:
    """Every version of each posting with the time it was valid.

    A version lasts until a sighting differs from it in any of the versioned
    columns; returning to an earlier state starts a new version.  Only changes
    need the links' rows in order, so one window over each link finds them.
    """
    seen = sightings.select("job_link", "scraped_at", *VERSIONED).dropDuplicates(["job_link", "scraped_at"])
    in_time = Window.partitionBy("job_link").orderBy("scraped_at")
    state = F.struct(*VERSIONED)
    changed = F.when(F.lag(state).over(in_time).eqNullSafe(state), 0).otherwise(1)
    versions = (seen.withColumn("_changed", changed)
                .withColumn("version", F.sum("_changed").over(in_time))
                .groupBy("job_link", "version")
                .agg(*[F.first(c).alias(c) for c in VERSIONED],
                     F.min("scraped_at").alias("valid_from"), F.count("*").alias("sightings")))
    until = F.lead("valid_from").over(Window.partitionBy("job_link").orderBy("version"))
    return versions.withColumn("valid_to", until).select(
        "job_link", "version", *VERSIONED, "valid_from", "valid_to", "sightings")


POSTING_HISTORY_SQL = """
with seen as (select distinct job_link, scraped_at, company, job_title, location, employment_type,
                     job_flexibility, posted_on from posting_sightings),
numbered as (select *, row_number() over w as nth,
       lag(row(company, job_title, location, employment_type, job_flexibility, posted_on)) over w as earlier
       from seen window w as (partition by job_link order by scraped_at)),
marked as (select *, (nth = 1 or earlier is distinct from
       row(company, job_title, location, employment_type, job_flexibility, posted_on))::int as changed from numbered),
versioned as (select *, sum(changed) over (partition by job_link order by scraped_at)::bigint as version from marked),
versions as (select job_link, version, company, job_title, location, employment_type, job_flexibility, posted_on,
       min(scraped_at) as valid_from, count(*) as sightings from versioned group by all)
select * exclude (valid_from, sightings), valid_from,
       lead(valid_from) over (partition by job_link order by version) as valid_to, sightings from versions
"""
