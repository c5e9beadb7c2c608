"""Salary histograms, purchasing-power factor and monthly local salaries.

Landed API payloads are parsed with Spark's strict JSON parser into
Variant values; histogram entries become (title, salary, n) rows, and the
statistics are count-weighted aggregates over those rows, so a histogram
is never expanded to one element per observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.sources.schemas import CONFORMED_COLUMNS, POSTING_COLUMNS, SALARY_FIELDS

# Purchasing-power adjustment applied to the latest PPP value.
PPP_ADJUSTMENT = 0.7

_INTEGER_KEY = r"^-?[0-9]+$"


def occupation_taxonomy(titles: DataFrame) -> DataFrame:
    """Taxonomy rows with a title, lower-cased; ``title_pos`` breaks ties."""
    return (titles.where(F.col("Title").isNotNull())
            .select("title_pos", F.lower("Title").alias("title")))


OCCUPATION_TAXONOMY_SQL = """
select title_pos, lower(Title) as title from occupation_titles where Title is not null
"""


def _repeated_keys_allowed(payloads: DataFrame) -> DataFrame:
    """JSON objects may repeat a key; the last one counts, as for most parsers."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return payloads


def _histogram_entries(body: Column) -> Column:
    """Entries of the payload's ``histogram`` object as a map, NULL if absent."""
    return F.try_variant_get(F.try_parse_json(body), "$.histogram", "map<string,variant>")


def _valid_entry(key: Column, value: Column) -> Column:
    """Integer key and non-negative JSON integer count."""
    count = F.try_variant_get(value, "$", "bigint")
    return (key.rlike(_INTEGER_KEY) & key.try_cast("bigint").isNotNull()
            & (F.schema_of_variant(value) == F.lit("BIGINT")) & (count >= 0))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per title, the body of its newest payload (ties: greatest non-NULL body)."""
    return (_repeated_keys_allowed(payloads).groupBy("title")
            .agg(F.max(F.struct("fetched_at", "body")).alias("_p"))
            .select("title", F.col("_p.body").alias("body")))


def salary_histograms(payloads: DataFrame) -> DataFrame:
    """(title, salary, n) for every usable entry of each title's latest payload."""
    latest = latest_payloads(payloads)
    entries = latest.select("title", F.explode(_histogram_entries(F.col("body")))
                            .alias("key", "value"))
    return (entries.where(_valid_entry(F.col("key"), F.col("value")))
            .select("title", F.col("key").cast("bigint").alias("salary"),
                    F.try_variant_get("value", "$", "bigint").alias("n")))


SALARY_HISTOGRAMS_SQL = """
with latest as (
  select title, body from (
    select title, body, row_number() over (
      partition by title order by fetched_at desc, body desc nulls last) as rn
    from salary_payloads) where rn = 1
), parsed as (
  select title, body::json -> '$.histogram' as h from latest
  where json_valid(body) and json_type(body::json -> '$.histogram') = 'OBJECT'
), entries as (
  select title, k, h -> ('$."' || k || '"') as c from (select title, h, unnest(json_keys(h)) as k from parsed)
)
select title, k::bigint as salary, c::bigint as n from entries
where regexp_full_match(k, '-?[0-9]+')
  and (json_type(c) = 'UBIGINT' or (json_type(c) = 'BIGINT' and c::bigint >= 0))
"""


HISTOGRAM_STATS_SQL = f"""
with h as ({SALARY_HISTOGRAMS_SQL}),
expanded as (select title, salary from h, range(n) as t(i) where n > 0)
select title, avg(salary) as mean_salary, quantile_cont(salary, 0.5) as median_salary,
       quantile_cont(salary, 0.1) as p10_salary, quantile_cont(salary, 0.9) as p90_salary,
       count(*) as datapoints
from expanded group by title
"""

def histogram_stats(histograms: DataFrame) -> DataFrame:
    """Count-weighted mean, p10, median, p90 and total per title with data."""
    nonzero = histograms.where(F.col("n") > 0)
    stats = nonzero.groupBy("title").agg(
        F.sum("n").alias("datapoints"),
        F.sum(F.col("salary").cast("double") * F.col("n")).alias("_total"),
        F.percentile("salary", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), F.col("n"))
        .alias("_q"))
    return stats.select(
        "title",
        (F.col("_total") / F.col("datapoints")).alias("mean_salary"),
        F.col("_q")[1].alias("median_salary"),
        F.col("_q")[0].alias("p10_salary"),
        F.col("_q")[2].alias("p90_salary"),
        F.col("datapoints").cast("long"))


def ppp_series(payloads: DataFrame) -> DataFrame:
    """Every yearly record of every PPP payload: (fetched_at, year, value)."""
    records = F.try_variant_get(F.try_parse_json(F.col("body")), "$[1]", "array<variant>")
    rows = payloads.select("fetched_at", F.explode(records).alias("_r"))
    date = F.try_variant_get("_r", "$.date", "string")
    is_text = F.schema_of_variant(F.variant_get("_r", "$.date", "variant")) == F.lit("STRING")
    return (rows.where(is_text & date.rlike(_INTEGER_KEY) & date.try_cast("int").isNotNull())
            .select("fetched_at", date.try_cast("int").alias("year"),
                    F.try_variant_get("_r", "$.value", "double").alias("value")))


def latest_ppp(series: DataFrame, adjustment: float = PPP_ADJUSTMENT) -> DataFrame:
    """One row: newest payload's latest-year value and the adjusted factor."""
    best = (series.where(F.col("value").isNotNull())
            .agg(F.max(F.struct("fetched_at", "year", "value")).alias("_b")))
    return (best.where(F.col("_b").isNotNull())
            .select("_b.fetched_at", "_b.year", "_b.value",
                    (F.col("_b.value") * F.lit(adjustment)).alias("ppp_factor")))


LATEST_PPP_SQL = """
with recs as (
  select fetched_at, unnest(from_json(body::json -> '$[1]', '["json"]')) as r
  from ppp_payloads where json_valid(body) and json_type(body::json -> '$[1]') = 'ARRAY'
), series as (
  select fetched_at, (r ->> '$.date')::int as year, (r -> '$.value')::double as value
  from recs where json_type(r -> '$.date') = 'VARCHAR'
    and regexp_full_match(r ->> '$.date', '-?[0-9]+')
), best as (
  select fetched_at, year, value from series where value is not null
  order by fetched_at desc, year desc, value desc limit 1
)
select fetched_at, year, value, value * 0.7 as ppp_factor from best
"""


def round2(x: Column) -> Column:
    """Round half to even on the scaled double: rint(x * 100) / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def localize_salaries(stats: DataFrame, ppp: DataFrame) -> DataFrame:
    """Annual statistics to monthly local currency: round2(x / 12 * factor)."""
    factor = F.broadcast(ppp.select("ppp_factor"))

    def local(c: str) -> Column:
        return round2(F.col(c) / F.lit(12.0) * F.col("ppp_factor"))

    return stats.crossJoin(factor).select(
        "title",
        local("mean_salary").alias("mean_salary_egp"),
        local("median_salary").alias("median_salary_egp"),
        local("p10_salary").alias("p10_salary_egp"),
        local("p90_salary").alias("p90_salary_egp"),
        F.col("datapoints").alias("salary_datapoints"))


def salary_payload_audit(payloads: DataFrame) -> DataFrame:
    """Every payload row with why it yields no statistics, or 'usable'."""
    parsed = _repeated_keys_allowed(payloads).select("title", "fetched_at", "body",
                             F.try_parse_json(F.col("body")).alias("_v"))
    hist = F.try_variant_get(F.col("_v"), "$.histogram", "map<string,variant>")
    with_hist = parsed.select("title", "fetched_at", "body", "_v", hist.alias("_h"))
    good = F.filter(F.map_entries("_h"), lambda e: _valid_entry(e["key"], e["value"]))
    total = F.aggregate(good, F.lit(0).cast("bigint"),
                        lambda acc, e: acc + F.try_variant_get(e["value"], "$", "bigint"))
    status = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(F.col("_v").isNull(), F.lit("malformed"))
              .when(F.col("_h").isNull(), F.lit("no_histogram"))
              .when(F.size(good) == 0, F.lit("empty"))
              .when(total == 0, F.lit("all_zero"))
              .otherwise(F.lit("usable")))
    skipped = F.coalesce(F.size("_h") - F.size(good), F.lit(0)).cast("long")
    return with_hist.select("title", "fetched_at", status.alias("status"),
                            F.when(F.col("_h").isNull(), F.lit(0).cast("long"))
                            .otherwise(skipped).alias("skipped_entries"))


def attach_salaries(postings: DataFrame, matches: DataFrame, local: DataFrame) -> DataFrame:
    """Every posting with its title match and localized statistics (15 columns).

    Matches are per distinct title and statistics per taxonomy title, both
    far smaller than the postings; the joins let adaptive execution
    broadcast them when their measured size allows.  With no statistics
    all seven salary columns stay NULL, the matched title included.
    """
    priced = (matches.join(local.withColumnRenamed("title", "mapped_title"),
                           "mapped_title", "inner")
              .select("job_title", F.col("mapped_title").alias("mapped_onet_title"),
                      "onet_score", "mean_salary_egp", "median_salary_egp",
                      "p10_salary_egp", "p90_salary_egp", "salary_datapoints"))
    joined = postings.join(priced, "job_title", "left")
    return joined.select(*[F.col(c) for c in POSTING_COLUMNS],
                         *[F.col(n).cast(t).alias(n) for n, t in SALARY_FIELDS]
                         ).select(*CONFORMED_COLUMNS)


LOCALIZE_SALARIES_SQL = f"""
with s as ({HISTOGRAM_STATS_SQL}), p as ({LATEST_PPP_SQL})
select title,
       round_even(mean_salary / 12 * ppp_factor, 2) as mean_salary_egp,
       round_even(median_salary / 12 * ppp_factor, 2) as median_salary_egp,
       round_even(p10_salary / 12 * ppp_factor, 2) as p10_salary_egp,
       round_even(p90_salary / 12 * ppp_factor, 2) as p90_salary_egp,
       datapoints as salary_datapoints
from s, p
"""
