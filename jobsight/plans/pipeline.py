"""Crawl days from their pages to priced postings, the raw table and the star schema.

The raw table lives on from day to day.  Each step leaves a note of what it has
done for which pages, so a run that stopped is completed by the next one, pages
that arrive later are taken in, and nothing is done twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.operators import language, pages, salaries, skills, star, titles
from jobsight.session import save_table
from jobsight.sources import store
from jobsight.sources.buckets import BucketedTable
from jobsight.sources.tables import read_table, table_path

PAGE_TABLES = ["listing_pages", "detail_pages", "occupation_titles", "salary_payloads", "ppp_payloads",
               "skill_phrases", "word_lexicon", "language_profiles"]


def crawl_day(crawl_id: str = "crawl_id") -> F.Column:
    """The day of a crawl, whose id reads yyyymmdd and two digits for the run; NULL for other ids."""
    digits = F.col(crawl_id).cast("string")
    return F.when(digits.rlike("^[0-9]{10}$"), F.try_to_timestamp(F.left(digits, F.lit(8)), F.lit("yyyyMMdd"))).cast("date")


def listed_links(listing: DataFrame, day: dt.date | None = None) -> DataFrame:
    """(day, job_link) of every link that any crawl of a day lists."""
    days = crawl_day()
    crawled = listing.where(days == F.lit(day) if day else days.isNotNull())
    return (pages.listing_links(crawled).where("job_link IS NOT NULL")
            .select(days.alias("day"), "job_link").distinct())


def scrape_day(listing: DataFrame, detail: DataFrame, day: dt.date) -> DataFrame:
    """One record per link that any crawl of ``day`` lists and that was fetched."""
    return pages.posting_fields(pages.scanned_details_of(detail, listed_links(listing, day).select("job_link")))


def _days_postings(spark: SparkSession, tables_dir: str, out_root: str, run_date: dt.date,
                   day: dt.date | None) -> tuple[DataFrame, DataFrame, BucketedTable]:
    """Run one day, or all: (links by day, priced postings by link, the raw table), all stored and published."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    # The step's name says which pages and lookups it was done for.
    inputs = store.fingerprint(" ".join(store.content_version(spark, table_path(tables_dir, n)) for n in PAGE_TABLES))
    name = f"{day or 'all'}_{inputs}"
    links = store.read_published(spark, out_root, f"links_{name}")
    if links is None:
        links = store.publish(listed_links(t("listing_pages"), day), out_root, f"links_{name}")
    priced = store.read_published(spark, out_root, f"priced_{name}")
    if priced is None:
        scraped = store.publish(pages.posting_fields(pages.scanned_details_of(
            t("detail_pages"), links.select("job_link").distinct())), out_root, f"scraped_{name}")
        matches = titles.match_titles(scraped, salaries.occupation_taxonomy(t("occupation_titles")))
        stats = salaries.histogram_stats(salaries.salary_histograms(t("salary_payloads")))
        local = salaries.localize_salaries(stats, salaries.latest_ppp(salaries.ppp_series(t("ppp_payloads"))))
        priced = store.publish(salaries.attach_salaries(scraped, matches, local), out_root, f"priced_{name}")
    raw = BucketedTable(spark, f"{out_root}/raw_postings")
    if raw.progress().get(str(day or "all")) != inputs:
        enriched = skills.enrich(priced, t("skill_phrases"), t("word_lexicon"),
                                 language.load_profiles(t("language_profiles")))
        batch = F.date_format("day", "yyyyMMdd").cast("long").alias("batch_id")
        raw.fold(save_table(enriched.join(links.select("job_link", batch), "job_link")), {str(day or "all"): inputs},
                 whole=True, first=t("raw_postings"))
    publish_star_of(raw, f"{out_root}/star", run_date)
    return links, priced, raw


def run_day(spark: SparkSession, tables_dir: str, out_root: str, run_date: dt.date,
            day: dt.date | None = None) -> DataFrame:
    """Run one crawl day (default: the latest) end to end; returns its priced postings.

    English postings go to the raw table with their skill lists, replacing
    rows of the same link unless a later day brought them, and the star schema
    is published from it, stamped with ``run_date``.  Running a day again
    changes nothing, unless more of its pages have arrived.
    """
    day = day or read_table(spark, tables_dir, "listing_pages").agg(F.max(crawl_day())).first()[0] or dt.date.min
    return _days_postings(spark, tables_dir, out_root, run_date, day)[1]


def run_all_days(spark: SparkSession, tables_dir: str, out_root: str, run_date: dt.date) -> DataFrame:
    """Run every crawl day, oldest first, into one raw table: what each day brought, and its links after it.

    All days are scraped, priced and enriched together, each page once; the
    raw table keeps a snapshot for every day.
    """
    links, priced, raw = _days_postings(spark, tables_dir, out_root, run_date, None)
    first, *_ = raw.snapshots()
    before = raw.read(first).where("job_link IS NOT NULL").select("job_link").distinct()
    found = links.join(priced.select("job_link"), "job_link")
    new = found.groupBy("job_link").agg(F.min("day").alias("day")).join(before, "job_link", "left_anti")
    stored = new.join(raw.read().select("job_link").distinct(), "job_link", "left_semi")

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("day").agg(F.count(F.lit(1)).alias(name))

    # A row a day, however many postings.
    days = read_table(spark, tables_dir, "listing_pages").select(crawl_day().alias("day")).dropna().distinct()
    each = days.join(count(found, "postings"), "day", "left").join(count(new, "new_links"), "day", "left") \
        .join(count(stored, "stored"), "day", "left").na.fill(0)
    return each.crossJoin(before.agg(F.count(F.lit(1)).alias("began"))).select(
        "day", "postings", "new_links", (F.col("began") + F.sum("stored").over(Window.orderBy("day"))).alias("raw_links"))


def publish_star_of(raw: BucketedTable, root: str, run_date: dt.date) -> None:
    """Publish the star schema from the raw table, unless that was done for its present state."""
    done = f"{root}/_published/{raw.version()}_{run_date}"
    if not store.path_exists(raw.spark, done):
        star.publish_star(star.stage_postings(raw.read(), run_date), root)
        store.write_text(raw.spark, done, "")


def published_star(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The star tables that the latest run published."""
    return {name: store.read_published(spark, f"{out_root}/star", name) for name in star.STAR_TABLES}


def facts_in_words(spark: SparkSession, star_root: str) -> DataFrame:
    """Every published fact by its title, company and place, with its description and number of skills."""
    place = [F.coalesce(part, F.lit("")).alias(part) for part in ("city", "governorate", "country")]
    staged = store.read_published(spark, star_root, "stg_job_postings").select(
        "job_title", "company_name", *place, "job_description")
    facts = staged.groupBy("job_title", "company_name", "city", "governorate", "country").agg(
        F.max("job_description").alias("job_description"))
    skills_of = store.read_published(spark, star_root, "fact_job_posting_skill").groupBy("posting_id").agg(
        F.count_distinct("skill_id").alias("skills"))
    key = star.posting_id(*map(F.col, ("job_title", "company_name", "city", "governorate", "country")))
    return facts.withColumn("posting_id", key).join(skills_of, "posting_id", "left").na.fill(0, ["skills"]).drop("posting_id")
