"""Crawl activity over the scraped postings hand-off and the stored tables.

Reports on how postings come and go: reposts across batches, posting
lifetimes, stale stored links, batch-versus-store changes, duplicate and
near-duplicate descriptions, company activity, emerging titles and
description text quality.  All are plain aggregations keyed by link,
company or batch, so each shuffles once or twice on its key and combines
map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import (
    WHITESPACE_CLASS, collapse_ws, iso_monday, is_blank, md5_hex, month_start, normalize_text, split_location,
    strip_ws, utc_date,
)
from jobsight.sources.schemas import CONFORMED_FIELDS, POSTING_COLUMNS, RAW_COLUMNS


def repost_tracking(scraped: DataFrame) -> DataFrame:
    """Per batch: distinct links, links new to the crawl history, repeats, rows.

    A link is new in a batch when no smaller batch id holds it.
    """
    pairs = (scraped.where(F.col("job_link").isNotNull())
             .groupBy("job_link", "batch_id").agg(F.count(F.lit(1)).alias("_n")))
    first = F.min("batch_id").over(Window.partitionBy("job_link"))
    per_batch = (pairs.select("batch_id", (F.col("batch_id") == first).alias("_new"))
                 .groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("links"),
                      F.count(F.when(F.col("_new"), F.lit(1))).alias("new_links")))
    rows = scraped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(per_batch, "batch_id", "left")
    links = F.coalesce(F.col("links"), F.lit(0)).cast("long")
    new = F.coalesce(F.col("new_links"), F.lit(0)).cast("long")
    return out.select("batch_id", links.alias("links"), new.alias("new_links"),
                      (links - new).alias("returning_links"), F.col("rows").cast("long"))


REPOST_TRACKING_SQL = """
with pairs as (
  select distinct batch_id, job_link from scraped_postings where job_link is not null
), firsts as (
  select job_link, min(batch_id) as first_batch from pairs group by job_link
), per_batch as (
  select p.batch_id, count(*) as links,
         count(*) filter (where p.batch_id = f.first_batch) as new_links
  from pairs p join firsts f using (job_link) group by p.batch_id
), rows_ as (select batch_id, count(*) as rows from scraped_postings group by batch_id)
select r.batch_id, coalesce(links, 0) as links, coalesce(new_links, 0) as new_links,
       coalesce(links, 0) - coalesce(new_links, 0) as returning_links, r.rows
from rows_ r left join per_batch b using (batch_id)
"""


def posting_lifetime(scraped: DataFrame) -> DataFrame:
    """First and last scrape time, batch count and row count of every link."""
    return (scraped.where(F.col("job_link").isNotNull())
            .groupBy("job_link")
            .agg(F.min("scraped_at").alias("first_seen"),
                 F.max("scraped_at").alias("last_seen"),
                 F.countDistinct("batch_id").alias("batches"),
                 F.count(F.lit(1)).alias("rows")))


POSTING_LIFETIME_SQL = """
select job_link, min(scraped_at) as first_seen, max(scraped_at) as last_seen,
       count(distinct batch_id) as batches, count(*) as rows
from scraped_postings where job_link is not null group by job_link
"""


def _scalar_column(df: DataFrame, value: Column, name: str) -> DataFrame:
    """A one-row frame holding an aggregate of ``df`` (joined back by broadcast)."""
    return df.agg(value.alias(name))


def stale_postings(raw: DataFrame, scraped: DataFrame, asof=None, days: int = 30) -> DataFrame:
    """Stored links with no scrape in the ``days`` before ``asof`` (inclusive).

    ``asof`` defaults to the latest scrape time.  ``last_seen`` is the latest
    scrape at or before ``asof``, NULL for links never scraped.
    """
    if asof is None:
        bound = _scalar_column(scraped, F.max("scraped_at"), "_asof")
    else:
        bound = scraped.sparkSession.range(1).select(
            F.lit(asof).cast("timestamp").alias("_asof"))
    hist = (scraped.where(F.col("job_link").isNotNull())
            .join(F.broadcast(bound), F.col("scraped_at") <= F.col("_asof"))
            .groupBy("job_link")
            .agg(F.max("scraped_at").alias("last_seen"), F.first("_asof").alias("_asof")))
    recent = hist.where(F.col("last_seen") >= F.col("_asof") - F.make_dt_interval(F.lit(days)))
    links = raw.where(F.col("job_link").isNotNull()).select("job_link").distinct()
    return (links.join(recent.select("job_link"), "job_link", "left_anti")
            .join(hist.select("job_link", "last_seen"), "job_link", "left")
            .select("job_link", "last_seen"))


STALE_POSTINGS_SQL = """
with bound as (select max(scraped_at) as as_of from scraped_postings),
hist as (
  select job_link, max(scraped_at) as last_seen
  from scraped_postings, bound
  where job_link is not null and scraped_at <= as_of group by job_link
)
select l.job_link, h.last_seen
from (select distinct job_link from raw_postings where job_link is not null) l
left join hist h using (job_link), bound
where h.last_seen is null or h.last_seen < as_of - interval 30 day
"""


def latest_batch_id(loads: DataFrame) -> DataFrame:
    """One-row frame with the greatest batch id of the load batches."""
    return loads.agg(F.max("batch_id").alias("_batch"))


def select_batch(loads: DataFrame, batch_id=None) -> DataFrame:
    """Rows of one load batch (the latest when ``batch_id`` is None)."""
    if batch_id is None:
        return (loads.join(F.broadcast(latest_batch_id(loads)),
                           F.col("batch_id") == F.col("_batch"), "left_semi"))
    return loads.where(F.col("batch_id") == F.lit(batch_id))


def posting_changes(raw: DataFrame, loads: DataFrame, batch_id=None) -> DataFrame:
    """Classify every link of a load batch as new, changed or unchanged.

    Unchanged means the link's distinct 17-column rows are the same set in
    the batch and in the store.  Rows are compared by grouping on all 17
    columns, so NULLs match NULLs and no row is collected per link.
    """
    batch = select_batch(loads, batch_id).where(F.col("job_link").isNotNull())
    links = batch.select("job_link").distinct()
    stored = raw.join(links, "job_link", "left_semi")
    tagged = (batch.select(*RAW_COLUMNS, F.lit(1).alias("_src"))
              .unionByName(stored.select(*RAW_COLUMNS, F.lit(2).alias("_src"))))
    by_row = (tagged.groupBy(*RAW_COLUMNS)
              .agg(F.bit_or("_src").alias("_mask"),
                   F.count(F.when(F.col("_src") == 1, F.lit(1))).alias("_b"),
                   F.count(F.when(F.col("_src") == 2, F.lit(1))).alias("_r")))
    per_link = (by_row.groupBy("job_link")
                .agg(F.count(F.when(F.col("_mask") != 3, F.lit(1))).alias("_diff"),
                     F.sum("_b").alias("batch_rows"), F.sum("_r").alias("stored_rows")))
    status = (F.when(F.col("stored_rows") == 0, F.lit("new"))
              .when(F.col("_diff") == 0, F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return per_link.select("job_link", status.alias("status"),
                           F.col("batch_rows").cast("long"), F.col("stored_rows").cast("long"))


_RAW_COLS_SQL = ", ".join(RAW_COLUMNS)
POSTING_CHANGES_SQL = f"""
with b as (
  select {_RAW_COLS_SQL} from posting_loads
  where batch_id = (select max(batch_id) from posting_loads) and job_link is not null
), r as (
  select {_RAW_COLS_SQL} from raw_postings where job_link in (select job_link from b)
), tagged as (
  select *, 1 as src from b union all select *, 2 as src from r
), by_row as (
  select job_link, bit_or(src) as mask, count(*) filter (where src = 1) as nb,
         count(*) filter (where src = 2) as nr
  from tagged group by {_RAW_COLS_SQL}
)
select job_link,
       case when sum(nr) = 0 then 'new'
            when count(*) filter (where mask <> 3) = 0 then 'unchanged'
            else 'changed' end as status,
       sum(nb)::bigint as batch_rows, sum(nr)::bigint as stored_rows
from by_row group by job_link
"""


def duplicate_descriptions(scraped: DataFrame) -> DataFrame:
    """Whitespace-normalised descriptions held by two or more distinct links."""
    norm = collapse_ws(F.col("job_description"))
    docs = (scraped.select(norm.alias("_d"), "job_link", "company")
            .where(F.col("_d").isNotNull() & (F.col("_d") != ""))
            .select(md5_hex(F.col("_d")).alias("doc"), "job_link", "company"))
    # Grouping on the 128-bit digest shuffles short keys, never the texts.
    return (docs.groupBy("doc")
            .agg(F.countDistinct("job_link").alias("links"),
                 F.countDistinct("company").alias("companies"))
            .where(F.col("links") >= 2))


def duplicate_descriptions_sql(ws_class: str) -> str:
    """Reference SQL for :func:`duplicate_descriptions` (``ws_class`` a regex class)."""
    return f"""
with d as (
  select regexp_replace(regexp_replace(regexp_replace(job_description, '{ws_class}+', ' ', 'g'),
                        '^ ', ''), ' $', '') as d, job_link, company
  from scraped_postings
)
select md5(d) as doc, count(distinct job_link) as links, count(distinct company) as companies
from d where d is not null and d <> '' group by d having count(distinct job_link) >= 2
"""


def company_hiring_activity(scraped: DataFrame) -> DataFrame:
    """Distinct links first scraped per company and ISO week, and rows per week."""
    company = strip_ws(F.col("company"))
    base = (scraped.select(company.alias("company"), "job_link", "scraped_at")
            .where(F.col("company").isNotNull() & (F.col("company") != "")))
    rows = (base.groupBy("company", iso_monday(utc_date("scraped_at")).alias("week"))
            .agg(F.count(F.lit(1)).alias("rows")))
    firsts = (base.where(F.col("job_link").isNotNull())
              .groupBy("company", "job_link").agg(F.min("scraped_at").alias("_first"))
              .groupBy("company", iso_monday(utc_date("_first")).alias("week"))
              .agg(F.count(F.lit(1)).alias("postings")))
    return (rows.join(firsts, ["company", "week"], "full")
            .select("company", "week",
                    F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def emerging_roles(scraped: DataFrame, split=None, min_late: int = 5) -> DataFrame:
    """Titles whose distinct-link count grows most from the early to the late span.

    Each (title, link) pair is dated by its first scrape.  ``split`` defaults
    to the midpoint of the first and last scrape times.
    """
    title = F.lower(strip_ws(F.col("job_title")))
    pairs = (scraped.where(F.col("job_link").isNotNull())
             .select(title.alias("title"), "job_link", "scraped_at")
             .where(F.col("title").isNotNull() & (F.col("title") != ""))
             .groupBy("title", "job_link").agg(F.min("scraped_at").alias("_first")))
    if split is None:
        bound = scraped.agg(F.floor((F.unix_micros(F.min("scraped_at"))
                                     + F.unix_micros(F.max("scraped_at"))) / 2).alias("_split"))
    else:
        bound = scraped.sparkSession.range(1).select(
            F.unix_micros(F.lit(split).cast("timestamp")).alias("_split"))
    late = F.unix_micros("_first") >= F.col("_split")
    counts = (pairs.crossJoin(F.broadcast(bound))
              .groupBy("title")
              .agg(F.count(F.when(~late, F.lit(1))).alias("early"),
                   F.count(F.when(late, F.lit(1))).alias("late")))
    return (counts.where(F.col("late") >= min_late)
            .select("title", "early", "late",
                    ((F.col("late") + 1) / (F.col("early") + 1)).alias("growth")))


def distinct_companies_approx(scraped: DataFrame, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Approximate distinct companies per (country, month of scraping).

    A HyperLogLog++ sketch per group is merged map-side, so the company
    values themselves are never shuffled.  Groups whose estimate is under
    ``exact_below`` are then counted exactly, shuffling only their few
    distinct companies, so small groups are exact.
    """
    base = scraped.select(
        split_location(F.col("location"))["country"].alias("country"),
        month_start(utc_date("scraped_at")).alias("month"),
        strip_ws(F.col("company")).alias("company"),
    ).where(F.col("company").isNotNull() & (F.col("company") != ""))
    keys = ["country", "month"]
    estimate = base.groupBy(*keys).agg(F.approx_count_distinct("company", rsd).alias("_est"))
    small = estimate.where(F.col("_est") < exact_below).select(*keys)
    small_keyed = small.select(F.coalesce("country", F.lit("\u0000")).alias("_c"), "month")
    exact = (base.join(small_keyed,
                       (F.coalesce("country", F.lit("\u0000")) == F.col("_c"))
                       & (base["month"] == small_keyed["month"]), "left_semi")
             .groupBy(*keys).agg(F.countDistinct("company").alias("_exact")))
    return (estimate.join(exact, [estimate["country"].eqNullSafe(exact["country"]),
                                  estimate["month"] == exact["month"]], "left")
            .select(estimate["country"], estimate["month"],
                    F.coalesce(exact["_exact"], estimate["_est"]).cast("long")
                    .alias("companies")))


def text_quality_report(scraped: DataFrame) -> DataFrame:
    """Per batch, rows whose description shows mojibake, invisible characters,
    ligatures or blankness (a row may count in several columns)."""
    d = F.col("job_description")

    def flag(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return scraped.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        flag(d.contains("\u00e2\u20ac") | d.contains("\u00c2") | d.contains("\u00c3"))
        .alias("mojibake"),
        flag(d.contains("\u00a0") | d.contains("\u200b") | d.contains("\t"))
        .alias("invisible"),
        flag(d.rlike("[\\x{FB00}-\\x{FB06}]")).alias("ligature"),
        flag(is_blank(d)).alias("blank"),
    )


def search_postings(scraped: DataFrame, keywords: Sequence[str], place: str,
                    end) -> DataFrame:
    """Scraped rows in the 24 hours before ``end`` at ``place`` matching a keyword.

    Keywords match case-insensitively in title or description with no
    letter, digit or underscore directly around them, so ``c#`` and ``.net``
    work.  An empty keyword list keeps nothing.
    """
    if not keywords:
        return scraped.where(F.lit(False))
    pattern = keyword_pattern(keywords)
    end_ts = F.lit(end).cast("timestamp")
    return scraped.where(
        (F.col("scraped_at") >= end_ts - F.expr("INTERVAL 24 HOURS"))
        & (F.col("scraped_at") < end_ts)
        & F.lower(F.col("location")).contains(place.lower())
        & (F.col("job_title").rlike(pattern) | F.col("job_description").rlike(pattern)))


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Case-insensitive alternation of literal keywords bounded by non-word characters."""
    quoted = "|".join(_quote(k) for k in keywords)
    return f"(?iu)(^|[^\\p{{L}}\\p{{Nd}}_])({quoted})([^\\p{{L}}\\p{{Nd}}_]|$)"


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def conform_postings(scraped: DataFrame) -> DataFrame:
    """The eight posting columns then seven typed NULL salary columns."""
    return scraped.select(*[
        (F.col(name) if name in POSTING_COLUMNS else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in CONFORMED_FIELDS])


def normalized_descriptions(scraped: DataFrame) -> DataFrame:
    """Every scraped row's description, cleaned (NULL and '' pass through)."""
    return scraped.select("batch_id", "job_link",
                          normalize_text(F.col("job_description")).alias("job_description"))


_WS = WHITESPACE_CLASS
_UTC_DAY = "(scraped_at AT TIME ZONE 'UTC')::date"

TEXT_QUALITY_REPORT_SQL = f"""
select batch_id, count(*) as rows,
  count(*) filter (where contains(job_description, chr(226) || chr(8364))
                      or contains(job_description, chr(194))
                      or contains(job_description, chr(195))) as mojibake,
  count(*) filter (where contains(job_description, chr(160))
                      or contains(job_description, chr(8203))
                      or contains(job_description, chr(9))) as invisible,
  count(*) filter (where regexp_matches(job_description, '[\\x{{FB00}}-\\x{{FB06}}]')) as ligature,
  count(*) filter (where job_description is null
                      or regexp_full_match(job_description, '{_WS}*')) as blank
from scraped_postings group by batch_id
"""

_STRIPPED_COMPANY = (f"regexp_replace(company, '^{_WS}+|{_WS}+$', '', 'g')")

COMPANY_HIRING_ACTIVITY_SQL = f"""
with base as (
  select {_STRIPPED_COMPANY} as company, job_link, scraped_at from scraped_postings
), ok as (select * from base where company is not null and company <> ''),
rows_ as (
  select company, date_trunc('week', {_UTC_DAY})::date as week, count(*) as rows
  from ok group by all
), firsts as (
  select company, date_trunc('week', (min(scraped_at) AT TIME ZONE 'UTC')::date)::date as week
  from ok where job_link is not null group by company, job_link
), posts as (select company, week, count(*) as postings from firsts group by all)
select coalesce(r.company, p.company) as company, coalesce(r.week, p.week) as week,
       coalesce(p.postings, 0) as postings, coalesce(r.rows, 0) as rows
from rows_ r full join posts p on r.company = p.company and r.week = p.week
"""

EMERGING_ROLES_SQL = f"""
with bound as (
  select (epoch_us(min(scraped_at)) + epoch_us(max(scraped_at))) // 2 as split
  from scraped_postings
), pairs as (
  select lower(regexp_replace(job_title, '^{_WS}+|{_WS}+$', '', 'g')) as title, job_link,
         min(scraped_at) as first_at
  from scraped_postings where job_link is not null group by all
), counts as (
  select title, count(*) filter (where epoch_us(first_at) < split) as early,
         count(*) filter (where epoch_us(first_at) >= split) as late
  from pairs, bound where title is not null and title <> '' group by title
)
select title, early, late, (late + 1) / (early + 1) as growth from counts where late >= 5
"""

CONFORM_POSTINGS_SQL = """
select company, company_url, location, job_link, job_title, job_description, employment_type,
       job_flexibility, null::varchar as mapped_onet_title, null::double as onet_score,
       null::double as mean_salary_egp, null::double as median_salary_egp,
       null::double as p10_salary_egp, null::double as p90_salary_egp,
       null::bigint as salary_datapoints
from scraped_postings
"""
