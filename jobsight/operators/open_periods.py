"""When postings were open, from the log of every sighting: who competed with whom, and how long postings stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import split_location, strip_ws, utc_date

# A posting not seen for more days than this was closed in between.
GAP_DAYS = 7
# Open periods are compared within slices of this many days.
SLICE_DAYS = 14


def open_periods(sightings: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """(job_link, from_day, to_day, last): runs of scrape days at most ``gap`` days apart.

    ``last`` is the run's latest sighting.  Copies of a sighting count once.
    """
    seen = (sightings.groupBy("job_link", utc_date("scraped_at").alias("day"))
            .agg(F.max(F.struct("scraped_at", "job_title", "company", "location")).alias("last")))
    in_time = Window.partitionBy("job_link").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_time)) > gap, F.lit(True)).cast("int")
    return (seen.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
            .groupBy("job_link", "run")
            .agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.max("last").alias("last"))
            .drop("run"))


def _plain(text: str) -> Column:
    """Lower-case and trimmed; NULL for an empty text."""
    return F.nullif(strip_ws(F.lower(text)), F.lit(""))


def competing_postings(sightings: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Pairs of links of different companies that sought one title in one country on the same days.

    Periods are cut into slices of time, and only those of the same title,
    country and slice meet.  Two periods that share several slices are paired in
    the one in which the later of them begins.
    """
    latest = F.max("last").over(Window.partitionBy("job_link"))
    periods = (open_periods(sightings, gap).withColumn("latest", latest)
               .select("job_link", F.unix_date("from_day").alias("start"), F.unix_date("to_day").alias("end"),
                       _plain("latest.job_title").alias("title"), _plain("latest.company").alias("company"),
                       F.nullif(split_location(F.col("latest.location"))["country"], F.lit("")).alias("country"))
               .dropna())

    def slice_of(day: Column | str) -> Column:
        return F.floor(F.col(day) / SLICE_DAYS if isinstance(day, str) else day / SLICE_DAYS)

    sliced = periods.withColumn("slice", F.explode(F.sequence(slice_of("start"), slice_of("end"))))
    a, b = (sliced.select("title", "country", "slice", *[F.col(c).alias(f"{c}_{side}")
                                                         for c in ("job_link", "company", "start", "end")])
            for side in "ab")
    first, last = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (a.join(b, ["title", "country", "slice"])
            .where((F.col("job_link_a") < F.col("job_link_b")) & (F.col("company_a") != F.col("company_b"))
                   & (first <= last) & (F.col("slice") == slice_of(first)))
            .groupBy(F.col("job_link_a").alias("link_a"), F.col("job_link_b").alias("link_b"), "title", "country")
            .agg(F.date_from_unix_date(F.min(first)).alias("first_day"),
                 F.sum(last - first + 1).cast("long").alias("days")))


def posting_survival(sightings: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Per title, the share of postings still open after each length at which some were closed.

    This is the product-limit estimate: a period that may still be open counts
    among those at risk for as long as it has been watched, and never as closed.
    Only counts by length are ordered, so a very common title needs no large task.
    """
    latest = sightings.agg(F.max(utc_date("scraped_at")).alias("today"))
    periods = open_periods(sightings, gap).select(
        _plain("last.job_title").alias("title"), "to_day",
        (F.datediff("to_day", "from_day") + 1).cast("long").alias("length")).where("title IS NOT NULL")
    closed = F.count_if(F.datediff("today", "to_day") > gap)
    counts = periods.crossJoin(F.broadcast(latest)).groupBy("title", "length").agg(
        F.count(F.lit(1)).alias("periods"), closed.alias("closed"))
    title = Window.partitionBy("title")
    at_risk = counts.withColumn("at_risk", F.sum("periods").over(title.orderBy(F.desc("length")))).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(title.orderBy("length"))
    return at_risk.select("title", "length", "at_risk", "closed", share.alias("open_share"))


POSTING_SURVIVAL_SQL = """
with days as (
  select job_link, (scraped_at at time zone 'UTC')::date as day, max(scraped_at) as seen from posting_sightings group by all
), marked as (
  select *, coalesce(day - lag(day) over w > 7, true)::int as begins from days window w as (partition by job_link order by day)
), runs as (
  select job_link, day, seen, sum(begins) over (partition by job_link order by day) as run from marked
), spans as (
  select job_link, min(day) as a, max(day) as b, max(seen) as seen from runs group by job_link, run
), titled as (
  select distinct s.job_link, a, b, nullif(regexp_replace(lower(job_title), '^\\s+|\\s+$', '', 'g'), '') as title
  from spans s join posting_sightings p on p.job_link = s.job_link and p.scraped_at = s.seen
), periods as (
  select title, b - a + 1 as length, (select max((scraped_at at time zone 'UTC')::date) from posting_sightings) - b > 7 as closed
  from titled where title is not null
), lengths as (select title, length, count(*) as closed from periods where closed group by all),
steps as (
  select l.title, l.length, l.closed, count(*) as at_risk from lengths l join periods p on p.title = l.title and p.length >= l.length
  group by all
)
select s.title, s.length, s.at_risk, s.closed, (select product(1 - e.closed / e.at_risk) from steps e
       where e.title = s.title and e.length <= s.length) as open_share from steps s
"""
