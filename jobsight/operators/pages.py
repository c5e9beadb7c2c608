"""Fetched listing and posting pages to links and posting fields.

Each page is scanned once (``scan_detail_pages`` / ``scan_listing_pages``)
in Arrow batches; the field extractors are column expressions over the scan
columns, so one scan feeds titles, companies, locations, descriptions and
the classifiers together.  Only the latest successful fetch of each URL is
scanned for extraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobsight.functions.html import (
    DETAIL_SCAN_FIELDS, DETAIL_SCAN_SCHEMA, LISTING_SCAN_SCHEMA, html_text_lines, scan_detail_page,
    scan_listing_page,
)
from jobsight.session import prepare_workers, save_table, spread_narrow
from jobsight.functions.text import (
    HTML_TEXT_REPAIRS, absolute_url, is_blank, normalize_text, normalized,
)

# Prefix given to site-relative links.
SITE_URL = "https://jobs.example.com"

# Words that mark a top-card flavor text as a place.
PLACE_WORDS = ["remote", "egypt", "cairo", "dubai", "saudi", "uk", "usa", "canada",
               "germany", "france", "australia"]
PAGES_AT_ONCE = 200


def fetch_ok(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A fetch succeeds when its status is below 400 and it returned HTML."""
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(html) if isinstance(html, str) else html
    return (s < 400) & h.isNotNull()


def read_detail_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of every URL (ties: greatest page_id).

    One aggregation keyed by URL; late rows stored after newer fetches lose.
    """
    latest = (pages.where(fetch_ok())
              .groupBy("url")
              .agg(F.max_by(F.struct("page_id", "fetched_at", "html"),
                            F.struct("fetched_at", "page_id")).alias("_p")))
    return latest.select("_p.page_id", "url", "_p.fetched_at", "_p.html")


READ_DETAIL_PAGES_SQL = """
select page_id, url, fetched_at, html from (
  select *, row_number() over (partition by url order by fetched_at desc, page_id desc) as rn
  from detail_pages where status < 400 and html is not null
) where rn = 1
"""


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Few pages at a time, so that a worker holds the fields of no more, however large its batches are."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.iloc[start:start + PAGES_AT_ONCE]


def _detail_scanner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _parts(batches):
        scans = [scan_detail_page(h) for h in batch["html"]]
        out = pd.DataFrame.from_records(scans, columns=[n for n, _ in DETAIL_SCAN_FIELDS])
        out.insert(0, "page_id", batch["page_id"].values)
        yield out


def _scan(pages: DataFrame) -> DataFrame:
    prepare_workers(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(
        _detail_scanner, "page_id long, " + DETAIL_SCAN_SCHEMA)


def scan_detail_pages(pages: DataFrame) -> DataFrame:
    """(page_id, scan columns) for each page, scanned where it is read."""
    return _scan(spread_narrow(pages.select("page_id", "html"), "page_id"))


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at) of the latest successful fetch of every URL."""
    latest = (pages.where(fetch_ok())
              .groupBy("url")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_p")))
    return latest.select("_p.page_id", "url", "_p.fetched_at")


def scanned_details(pages: DataFrame) -> DataFrame:
    """Latest successful fetch of each URL with its scan columns.

    Successful fetches are scanned where they are read; the latest fetch per
    URL is chosen on small columns and joined to the scan results, so page
    HTML is never shuffled for a large input (late repeats are scanned too,
    a small share of fetches).
    """
    ok = pages.where(fetch_ok()).select("page_id", "html")
    scans = _scan(spread_narrow(ok, "page_id"))
    return latest_fetch_ids(pages).join(scans, "page_id")


def scanned_details_of(pages: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`scanned_details` for the URLs in ``links`` (job_link) alone; other pages are not parsed."""
    wanted = save_table(latest_fetch_ids(pages).join(links, F.col("url") == F.col("job_link"), "left_semi"))
    html = pages.select("page_id", "html").join(wanted.select("page_id"), "page_id", "left_semi")
    return wanted.join(_scan(html), "page_id")


def _listing_scanner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _parts(batches):
        scans = [scan_listing_page(h) for h in batch["html"]]
        yield batch.drop(columns="html").assign(
            li_count=[s["li_count"] for s in scans], links=[s["links"] for s in scans])


def scan_listing_pages(pages: DataFrame) -> DataFrame:
    """(page_id, crawl_id, page_no, li_count, links) for each listing page, scanned where it is read."""
    prepare_workers(pages.sparkSession)
    return spread_narrow(pages.select("page_id", "crawl_id", "page_no", "html"), "page_id").mapInPandas(
        _listing_scanner, "page_id long, crawl_id long, page_no int, " + LISTING_SCAN_SCHEMA)


def extract_titles(scanned: DataFrame) -> DataFrame:
    """Title of the first top-card h1, else of the first h1, cleaned."""
    raw = F.coalesce(F.col("title_topcard"), F.col("title_h1"))
    return scanned.select("url", normalize_text(raw).alias("title"))


def extract_companies(scanned: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Company name and absolute URL from the first ``/company/`` link."""
    return scanned.select("url", normalize_text(F.col("company_text")).alias("company"),
                          absolute_url(F.col("company_href"), site_url).alias("company_url"))


def place_pattern(words=PLACE_WORDS) -> str:
    return "(?U)\\b(" + "|".join(words) + ")\\b"


def extract_locations(scanned: DataFrame, words=PLACE_WORDS) -> DataFrame:
    """First top-card flavor text naming a known place (whole word), uncleaned."""
    pattern = place_pattern(words)
    first = F.get(F.filter("flavors", lambda t: F.lower(t).rlike(pattern)), 0)
    return scanned.select("url", first.alias("location"))


def jsonld_descriptions(scanned: DataFrame) -> DataFrame:
    """Whether a JSON-LD JobPosting with a description exists, and its value."""
    return scanned.select("url", F.coalesce("has_jsonld", F.lit(False)).alias("has_jsonld"),
                          F.col("jsonld_description").alias("description"))


def tier(scanned: DataFrame | None = None) -> Column:
    """Which description source exists first: 1 JSON-LD, 2 markup div, 3 details
    block, 4 main or article; NULL when none."""
    return (F.when(F.col("has_jsonld"), F.lit(1))
            .when(F.col("tier2_text").isNotNull(), F.lit(2))
            .when(F.col("tier3_text").isNotNull(), F.lit(3))
            .when(F.col("tier4_text").isNotNull(), F.lit(4))
            .cast("int"))


def description_cascade(scanned: DataFrame) -> DataFrame:
    return scanned.select("url", tier().alias("tier"))


def _plain_text(fragment: str | None) -> str:
    lines = html_text_lines(normalized(fragment or ""))
    return normalized(lines, HTML_TEXT_REPAIRS)


@F.pandas_udf(StringType())
def plain_text(fragments: pd.Series) -> pd.Series:
    """Clean text of each HTML fragment, text nodes one per line ('' for NULL or empty)."""
    return fragments.map(_plain_text, na_action=None)


def description_text(scanned: DataFrame) -> Column:
    """The chosen description as clean plain text ('' when there is none).

    The tier's text is repaired and normalised, then read as HTML once more
    (text nodes one per line) and given the short repair list, NFKC and
    whitespace rules again.  All of it is one Python function, as every
    further one in a row takes a worker of its own in each task.
    """
    return plain_text(F.when(F.col("has_jsonld"), F.col("jsonld_description"))
                      .when(F.col("tier2_text").isNotNull(), F.col("tier2_text"))
                      .when(F.col("tier3_text").isNotNull(), F.col("tier3_text"))
                      .otherwise(F.col("tier4_text")))


def html_to_text(scanned: DataFrame) -> DataFrame:
    return scanned.select("url", description_text(scanned).alias("text"))


def employment_types(scanned: DataFrame) -> DataFrame:
    return scanned.select("url", "employment_type")


def job_flexibility(scanned: DataFrame) -> DataFrame:
    return scanned.select("url", "flexibility")


def quarantine_bad_pages(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Every fetched page that cannot yield a posting, with its first reason.

    Status and emptiness are judged by expressions; only pages passing them
    are scanned for cards (listing) or a title (detail).
    """
    def judge(pages: DataFrame, source: str, scan, parse_reason: Column) -> DataFrame:
        early = (F.when(F.col("status") >= 400, F.lit("failed_status"))
                 .when(is_blank("html"), F.lit("empty_html")))
        flagged = pages.select("page_id", early.alias("reason"))
        first = (flagged.where(F.col("reason").isNotNull())
                 .select(F.lit(source).alias("source"), "page_id", "reason"))
        usable = pages.where(F.col("status") < 400).where(~is_blank("html"))
        late = (scan(usable).where(parse_reason.isNotNull())
                .select(F.lit(source).alias("source"), "page_id", parse_reason.alias("reason")))
        return first.unionByName(late)

    return (judge(listing, "listing", scan_listing_pages,
                  F.when(F.col("li_count") == 0, F.lit("no_cards")))
            .unionByName(judge(detail, "detail", scan_detail_pages,
                               F.when(~F.col("has_h1"), F.lit("no_title")))))


def listing_links(listing: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """One row per card link of every successfully fetched listing page."""
    ok = listing.where(fetch_ok())
    links = (scan_listing_pages(ok)
             .select("page_id", "crawl_id", "page_no", F.explode("links").alias("l")))
    return links.select("page_id", "crawl_id", "page_no", F.col("l.pos").alias("pos"),
                        F.col("l.href").alias("href"),
                        absolute_url(F.col("l.href"), site_url).alias("job_link"))


def dedupe_links(links: DataFrame) -> DataFrame:
    """First sighting (smallest page_no, pos) of each link per crawl, and sightings."""
    return (links.where(F.col("job_link").isNotNull())
            .groupBy("crawl_id", "job_link")
            .agg(F.min(F.struct("page_no", "pos")).alias("_f"),
                 F.count(F.lit(1)).alias("sightings"))
            .select("crawl_id", "job_link", F.col("_f.page_no").alias("page_no"),
                    F.col("_f.pos").alias("pos"), "sightings"))


def crawl_rank(candidates: DataFrame) -> DataFrame:
    """1-based rank of each candidate within its crawl by (page_no, pos).

    Ranks are a per-page offset (a running count over the crawl's pages)
    plus the rank within the page, so no task ever holds a whole crawl.
    """
    per_page = candidates.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("crawl_id").orderBy("page_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_page.select("crawl_id", "page_no",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("crawl_id", "page_no").orderBy("pos", "job_link")
    ranked = candidates.withColumn("_r", F.row_number().over(within))
    return (ranked.join(offsets, ["crawl_id", "page_no"])
            .withColumn("rank", (F.col("_off") + F.col("_r")).cast("int"))
            .drop("_off", "_r"))


def first_n_postings(deduped: DataFrame, latest_details: DataFrame, n: int | None = 200
                     ) -> DataFrame:
    """First ``n`` fetchable postings of each crawl in crawl order (0 or None: all)."""
    urls = latest_details.select(F.col("url").alias("job_link"))
    candidates = deduped.join(urls, "job_link", "left_semi")
    ranked = crawl_rank(candidates)
    if n:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select("crawl_id", "job_link", "rank")


def listing_coverage(listing: DataFrame, deduped: DataFrame, latest_details: DataFrame
                     ) -> DataFrame:
    """Per crawl: first-seen links, how many were fetched, coverage, page counts."""
    urls = latest_details.select(F.col("url").alias("job_link"), F.lit(True).alias("_hit"))
    per_crawl = (deduped.join(urls, "job_link", "left")
                 .groupBy("crawl_id")
                 .agg(F.count(F.lit(1)).alias("links"),
                      F.count("_hit").alias("fetched")))
    pages = listing.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("status") >= 400, F.lit(1))).alias("failed_pages"))
    out = pages.join(per_crawl, "crawl_id", "left")
    links = F.coalesce(F.col("links"), F.lit(0)).cast("long")
    fetched = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    return out.select("crawl_id", links.alias("links"), fetched.alias("fetched"),
                      F.when(links == 0, F.lit(None).cast("double"))
                      .otherwise(fetched / links).alias("coverage"),
                      "pages", "failed_pages")


def scrape_postings(listing: DataFrame, detail: DataFrame, n: int | None = None,
                    site_url: str = SITE_URL) -> DataFrame:
    """A day's pages to scraped posting records, one per first-seen fetched link.

    Links come from the listing pages in crawl order; each is joined to the
    latest successful fetch of its URL, scanned once for every field.
    """
    scanned = scanned_details(detail)
    chosen = first_n_postings(dedupe_links(listing_links(listing, site_url)),
                              read_detail_pages(detail), n)
    return (chosen.join(posting_fields(scanned, site_url), "job_link")
            .select("crawl_id", "rank", "company", "company_url", "location", "job_link",
                    "job_title", "job_description", "employment_type", "job_flexibility"))


def posting_fields(scanned: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """The eight posting columns of each scanned page."""
    return scanned.select(
        F.col("url").alias("job_link"),
        normalize_text(F.col("company_text")).alias("company"),
        absolute_url(F.col("company_href"), site_url).alias("company_url"),
        F.get(F.filter("flavors", lambda t: F.lower(t).rlike(place_pattern())), 0)
        .alias("location"),
        normalize_text(F.coalesce(F.col("title_topcard"), F.col("title_h1"))).alias("job_title"),
        description_text(scanned).alias("job_description"),
        "employment_type",
        F.col("flexibility").alias("job_flexibility"),
    )
