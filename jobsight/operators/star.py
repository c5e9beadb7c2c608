"""Staging and star schema built from the raw postings table.

``stage_postings`` cleans the raw table once; the four dimensions, the
posting fact and the posting-skill bridge are all derived from that one
staged frame, so a caller can persist it and build the six outputs from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import (
    SPACE_SEPARATORS, blank_to_null, md5_hex, skill_items, split_location, utrim,
)
from jobsight.sources.schemas import SALARY_COLUMNS, STAGING_COLUMNS


def stage_postings(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Raw rows with a non-blank description, cleaned and dated ``run_date``.

    Company, title and employment type are trimmed ('' survives); URLs and
    the description are trimmed with '' read as NULL; the location is split
    into city, governorate and country; flexibility NULL, blank or
    'undefined' (any case) becomes 'Not Specified'.  Repeated rows stay.
    """
    description = blank_to_null(utrim("job_description"))
    flex = utrim(F.col("job_flexibility"))
    loc = split_location(F.col("location"))
    staged = raw.select(
        utrim("company").alias("company_name"),
        blank_to_null(utrim("company_url")).alias("company_url"),
        loc["city"].alias("city"),
        loc["governorate"].alias("governorate"),
        loc["country"].alias("country"),
        blank_to_null(utrim("job_link")).alias("job_url"),
        utrim("job_title").alias("job_title"),
        description.alias("job_description"),
        utrim("employment_type").alias("employment_type"),
        F.when(flex.isNull() | (flex == "") | (F.lower(flex) == "undefined"),
               F.lit("Not Specified")).otherwise(flex).alias("job_flexibility"),
        *[F.col(c) for c in SALARY_COLUMNS],
        F.lit(run_date).cast("date").alias("posting_date"),
        F.col("hard_skills"),
        F.col("soft_skills"),
    )
    return staged.where(F.col("job_description").isNotNull()).select(*STAGING_COLUMNS)


def location_id(city, governorate, country) -> F.Column:
    """MD5 of the three parts with NULL as '' and no separator."""
    return md5_hex(F.concat(F.coalesce(city, F.lit("")), F.coalesce(governorate, F.lit("")),
                            F.coalesce(country, F.lit(""))))


def posting_id(title, company, city, governorate, country) -> F.Column:
    """MD5 of title, company and location parts; NULL when title or company is."""
    return md5_hex(F.concat(title, company, F.coalesce(city, F.lit("")),
                            F.coalesce(governorate, F.lit("")), F.coalesce(country, F.lit(""))))


def _posting_id_of(df: DataFrame) -> F.Column:
    return posting_id(F.col("job_title"), F.col("company_name"), F.col("city"),
                      F.col("governorate"), F.col("country"))


def dim_company(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL company name; any one of its URLs.

    A plain aggregate, so a company posting a third of all rows is combined
    map-side before the shuffle.
    """
    return (staged.where(F.col("company_name").isNotNull())
            .groupBy("company_name")
            .agg(F.min("company_url").alias("company_url"))
            .select(md5_hex(F.col("company_name")).alias("company_id"),
                    "company_name", "company_url"))


def dim_location(staged: DataFrame) -> DataFrame:
    """One row per distinct location triple, NULL parts shown as ''."""
    triples = staged.select("city", "governorate", "country").distinct()
    return triples.select(
        location_id(F.col("city"), F.col("governorate"), F.col("country")).alias("location_id"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("governorate", F.lit("")).alias("governorate"),
        F.coalesce("country", F.lit("")).alias("country"),
    )


def dim_date(staged: DataFrame) -> DataFrame:
    """Each distinct posting date with its year, month and day."""
    dates = staged.select(F.col("posting_date").alias("date_id")).distinct()
    return dates.select(
        "date_id",
        F.year("date_id").cast("long").alias("year"),
        F.month("date_id").cast("long").alias("month"),
        F.dayofmonth("date_id").cast("long").alias("day"),
    )


def staged_skill_items(staged: DataFrame, *keep: str) -> DataFrame:
    """One row per skill item of both lists, with 'Hard' or 'Soft' as type."""
    tagged = F.concat(
        F.transform(skill_items(F.coalesce(F.col("hard_skills"), F.lit(""))),
                    lambda s: F.struct(s.alias("skill_name"), F.lit("Hard").alias("skill_type"))),
        F.transform(skill_items(F.coalesce(F.col("soft_skills"), F.lit(""))),
                    lambda s: F.struct(s.alias("skill_name"), F.lit("Soft").alias("skill_type"))),
    )
    return staged.select(*keep, F.explode(tagged).alias("item")).select(
        *keep, "item.skill_name", "item.skill_type")


def dim_skills(staged: DataFrame) -> DataFrame:
    """Distinct (name, type) skill rows; a name in both lists gives two rows."""
    items = staged_skill_items(staged).distinct()
    return items.select(md5_hex(F.col("skill_name")).alias("skill_id"),
                        "skill_name", "skill_type")


# Columns that settle ties between rows with equal descriptions, so the kept
# row does not depend on partitioning.
FACT_TIE_BREAK = ["job_url", "employment_type", "job_flexibility", "mapped_onet_title",
                  "onet_score", "median_salary_egp", "mean_salary_egp", "hard_skills",
                  "soft_skills", "company_url"]


def fact_job_postings(staged: DataFrame) -> DataFrame:
    """One row per title, company, location and date; greatest description kept.

    The window keeps one row per group ordered by description (code point
    order), which Spark plans as a per-partition group limit before the
    shuffle, so a heavily repeated group ships at most one row per task.
    """
    keyed = staged.select(
        "*",
        F.coalesce("city", F.lit("")).alias("_city"),
        F.coalesce("governorate", F.lit("")).alias("_gov"),
        F.coalesce("country", F.lit("")).alias("_country"),
    )
    w = Window.partitionBy("job_title", "company_name", "_city", "_gov", "_country",
                           "posting_date").orderBy(
        F.col("job_description").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in FACT_TIE_BREAK])
    kept = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(
        _posting_id_of(kept).alias("posting_id"),
        F.col("posting_date").alias("date_id"),
        md5_hex(F.col("company_name")).alias("company_id"),
        location_id(F.col("city"), F.col("governorate"), F.col("country")).alias("location_id"),
        "job_url", "job_title", "job_description", "employment_type", "job_flexibility",
        *SALARY_COLUMNS,
    )


def fact_job_posting_skill(staged: DataFrame) -> DataFrame:
    """Distinct (posting_id, skill_id) pairs from every staged row."""
    with_id = staged.select(_posting_id_of(staged).alias("posting_id"),
                            "hard_skills", "soft_skills")
    items = staged_skill_items(with_id, "posting_id")
    return (items.select("posting_id", md5_hex(F.col("skill_name")).alias("skill_id"))
            .distinct())


def explode_skills(raw: DataFrame) -> DataFrame:
    """Occurrences of every (type, name) skill item across the raw table."""
    items = staged_skill_items(raw.select("hard_skills", "soft_skills"))
    return (items.groupBy("skill_type", "skill_name")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("skill_type", "skill_name", "occurrences"))


def split_locations(raw: DataFrame) -> DataFrame:
    """Each distinct raw location string with its city, governorate and country."""
    locs = raw.select("location").distinct()
    parts = split_location(F.col("location"))
    return locs.select("location", parts["city"].alias("city"),
                       parts["governorate"].alias("governorate"),
                       parts["country"].alias("country"))


def skill_demand_by_country(fact: DataFrame, locations: DataFrame, bridge: DataFrame,
                            skills: DataFrame) -> DataFrame:
    """Distinct postings per (country, skill name) over the star schema."""
    posting_country = (fact.where(F.col("posting_id").isNotNull())
                       .join(locations.select("location_id", "country"), "location_id")
                       .select("posting_id", "country").distinct())
    skill_names = skills.select("skill_id", "skill_name").distinct()
    posting_skill = (bridge.where(F.col("posting_id").isNotNull())
                     .join(skill_names, "skill_id")
                     .select("posting_id", "skill_name").distinct())
    # Both sides are distinct, so each (posting, country, skill) occurs once
    # and a plain count equals the distinct count without a second shuffle.
    return (posting_skill.join(posting_country, "posting_id")
            .groupBy("country", "skill_name")
            .agg(F.count(F.lit(1)).alias("postings")))


def skill_demand_by_company(fact: DataFrame, companies: DataFrame, bridge: DataFrame,
                            skills: DataFrame) -> DataFrame:
    """Distinct postings per (company name, skill name) over the star schema."""
    posting_company = (fact.where(F.col("posting_id").isNotNull())
                       .join(companies.select("company_id", "company_name"), "company_id")
                       .select("posting_id", "company_name").distinct())
    posting_skill = (bridge.where(F.col("posting_id").isNotNull())
                     .join(skills.select("skill_id", "skill_name").distinct(), "skill_id")
                     .select("posting_id", "skill_name").distinct())
    return (posting_skill.join(posting_company, "posting_id")
            .groupBy("company_name", "skill_name").agg(F.count(F.lit(1)).alias("postings")))


def salary_by_flexibility(staged: DataFrame) -> DataFrame:
    """Median posting salary per (country, workplace flexibility)."""
    return (staged.where(F.col("median_salary_egp").isNotNull()).groupBy("country", "job_flexibility")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.percentile("median_salary_egp", F.lit(0.5)).alias("median_salary")))


CUBE_DIMENSIONS = ["country", "mapped_onet_title", "job_flexibility"]


def market_cube(staged: DataFrame) -> DataFrame:
    """Postings, companies and median salary for every subset of the dimensions.

    Rows equal in dimensions, company and salary are counted first, so the
    eight-fold expansion works on the counts.
    """
    counted = (staged.groupBy(*CUBE_DIMENSIONS, "company_name", "median_salary_egp")
               .agg(F.count(F.lit(1)).alias("rows")))
    inside = [F.when(F.grouping(c) == 0, c) for c in CUBE_DIMENSIONS]
    return (counted.cube(*CUBE_DIMENSIONS)
            .agg(F.concat_ws(",", *inside).alias("grouped_by"), F.sum("rows").alias("postings"),
                 F.count_distinct("company_name").alias("companies"),
                 F.percentile("median_salary_egp", F.lit(0.5), F.col("rows")).alias("median_salary"))
            .select("grouped_by", *CUBE_DIMENSIONS, "postings", "companies", "median_salary"))


def flexibility_mix_by_country(staged: DataFrame) -> DataFrame:
    """Postings and share of each flexibility value within its country."""
    counts = staged.groupBy("country", "job_flexibility").agg(F.count(F.lit(1)).alias("postings"))
    w = Window.partitionBy("country")
    return counts.select("country", "job_flexibility", "postings",
                         (F.col("postings") / F.sum("postings").over(w)).alias("share"))


def employment_type_mix(staged: DataFrame) -> DataFrame:
    """Staged rows per (occupation, employment type), spelling variants apart."""
    return (staged.groupBy("mapped_onet_title", "employment_type")
            .agg(F.count(F.lit(1)).alias("postings")))


STAR_TABLES = ["dim_company", "dim_location", "dim_date", "dim_skills", "fact_job_postings",
               "fact_job_posting_skill"]


def build_star(staged: DataFrame) -> dict[str, DataFrame]:
    """The six star tables over one staged frame."""
    return {
        "dim_company": dim_company(staged),
        "dim_location": dim_location(staged),
        "dim_date": dim_date(staged),
        "dim_skills": dim_skills(staged),
        "fact_job_postings": fact_job_postings(staged),
        "fact_job_posting_skill": fact_job_posting_skill(staged),
    }


def posting_keys(staged: DataFrame) -> DataFrame:
    """The fact table's distinct (posting_id, company_id, location_id), without choosing its rows.

    Every group of staged rows leaves one fact, so these keys are the same.
    """
    return staged.select(
        _posting_id_of(staged).alias("posting_id"), md5_hex(F.col("company_name")).alias("company_id"),
        location_id(F.col("city"), F.col("governorate"), F.col("country")).alias("location_id")).distinct()


def name_star(spark, root: str) -> DataFrame:
    """Let SQL read the published models under their names; returns each one's rows.

    The star tables are tables over their newest version, staging is a view.
    """
    from jobsight.sources.store import complete_versions, name_table

    for name in ["stg_job_postings", *STAR_TABLES]:
        path = f"{root}/{name}/{complete_versions(spark, f'{root}/{name}')[-1]}"
        if name in STAR_TABLES:
            name_table(spark, name, path)
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    counts = [spark.table(name).agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"))
              for name in ["stg_job_postings", *STAR_TABLES]]
    return reduce(DataFrame.unionByName, counts)


def publish_star(staged: DataFrame, root: str) -> DataFrame:
    """Write staging once, then the six star tables from that copy.

    Returns one row per written table with its row count and location.
    """
    from jobsight.sources.store import publish

    spark = staged.sparkSession
    stage = publish(staged, root, "stg_job_postings")
    written = [("stg_job_postings", stage)]
    for name, df in build_star(stage).items():
        written.append((name, publish(df, root, name)))
    counts = [(name, df.count(), df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else "")
              for name, df in written]
    return spark.createDataFrame(counts, "table string, rows long, location string")


def market_sql(run_date: dt.date) -> dict[str, str]:
    """Reference SQL of the reports over the staged rows."""
    staged = f"with staged as ({staging_sql(run_date)})"
    median = "quantile_cont(median_salary_egp, 0.5) as median_salary"
    inside = ", ".join(f"case when grouping({c}) = 0 then '{c}' end" for c in CUBE_DIMENSIONS)
    return {
        "salary_by_flexibility": f"""{staged} select country, job_flexibility, count(*) as postings, {median}
            from staged where median_salary_egp is not null group by all""",
        "market_cube": f"""{staged} select concat_ws(',', {inside}) as grouped_by, {', '.join(CUBE_DIMENSIONS)},
            count(*) as postings, count(distinct company_name) as companies, {median}
            from staged group by cube ({', '.join(CUBE_DIMENSIONS)})""",
    }


def staging_sql(run_date: dt.date) -> str:
    """Reference SQL for :func:`stage_postings` over a ``raw_postings`` view."""
    sp = SPACE_SEPARATORS
    part = "nullif(trim(split_part(loc, ',', {k}), '{sp}'), '')"
    return f"""
with r as (select *, trim(coalesce(location, ''), '{sp}') as loc from raw_postings)
select trim(company, '{sp}') as company_name,
       nullif(trim(company_url, '{sp}'), '') as company_url,
       {part.format(k=-3, sp=sp)} as city,
       {part.format(k=-2, sp=sp)} as governorate,
       {part.format(k=-1, sp=sp)} as country,
       nullif(trim(job_link, '{sp}'), '') as job_url,
       trim(job_title, '{sp}') as job_title,
       nullif(trim(job_description, '{sp}'), '') as job_description,
       trim(employment_type, '{sp}') as employment_type,
       case when job_flexibility is null or trim(job_flexibility, '{sp}') = ''
                 or lower(trim(job_flexibility, '{sp}')) = 'undefined' then 'Not Specified'
            else trim(job_flexibility, '{sp}') end as job_flexibility,
       mapped_onet_title, onet_score, mean_salary_egp, median_salary_egp, p10_salary_egp,
       p90_salary_egp, salary_datapoints, DATE '{run_date.isoformat()}' as posting_date,
       hard_skills, soft_skills
from r where nullif(trim(job_description, '{sp}'), '') is not null
"""


def star_sql(run_date: dt.date) -> dict[str, str]:
    """Reference SQL of the staging, dimension, fact and report models."""
    sp = SPACE_SEPARATORS
    stg = staging_sql(run_date)
    items = f"""
items as (
  select *, trim(x, '{sp}') as skill_name, 'Hard' as skill_type
  from stg, unnest(string_split(hard_skills, ',')) as t(x)
  union all
  select *, trim(x, '{sp}') as skill_name, 'Soft' as skill_type
  from stg, unnest(string_split(soft_skills, ',')) as t(x)
)"""
    pid = ("md5(job_title || company_name || coalesce(city, '') || coalesce(governorate, '') "
           "|| coalesce(country, ''))")
    lid = "md5(coalesce(city, '') || coalesce(governorate, '') || coalesce(country, ''))"
    fact = f"""
with stg as ({stg}), ranked as (
  select *, row_number() over (
    partition by job_title, company_name, coalesce(city, ''), coalesce(governorate, ''),
                 coalesce(country, ''), posting_date
    order by job_description desc nulls last,
             {", ".join(c + " asc nulls last" for c in FACT_TIE_BREAK)}) as rn from stg)
select {pid} as posting_id, posting_date as date_id, md5(company_name) as company_id,
       {lid} as location_id, job_url, job_title, job_description, employment_type,
       job_flexibility, mapped_onet_title, onet_score, mean_salary_egp, median_salary_egp,
       p10_salary_egp, p90_salary_egp, salary_datapoints
from ranked where rn = 1
"""
    return {
        "stg_job_postings": stg,
        "dim_company": f"""
with stg as ({stg})
select md5(company_name) as company_id, company_name, min(company_url) as company_url
from stg where company_name is not null group by company_name
""",
        "dim_location": f"""
with stg as ({stg})
select distinct {lid} as location_id, coalesce(city, '') as city,
       coalesce(governorate, '') as governorate, coalesce(country, '') as country
from stg
""",
        "dim_date": f"""
with stg as ({stg})
select distinct posting_date as date_id, year(posting_date)::bigint as year,
       month(posting_date)::bigint as month, day(posting_date)::bigint as day from stg
""",
        "dim_skills": f"""
with stg as ({stg}), {items.strip()}
select distinct md5(skill_name) as skill_id, skill_name, skill_type from items
where skill_name <> ''
""",
        "fact_job_postings": fact,
        "fact_job_posting_skill": f"""
with stg as ({stg}), {items.strip()}
select distinct {pid} as posting_id, md5(skill_name) as skill_id from items
where skill_name <> ''
""",
        "explode_skills": f"""
with stg as (select * from raw_postings), {items.strip()}
select skill_type, skill_name, count(*) as occurrences from items
where skill_name <> '' group by all
""",
        "split_locations": f"""
with r as (select distinct location, trim(coalesce(location, ''), '{sp}') as loc
           from raw_postings)
select location, nullif(trim(split_part(loc, ',', -3), '{sp}'), '') as city,
       nullif(trim(split_part(loc, ',', -2), '{sp}'), '') as governorate,
       nullif(trim(split_part(loc, ',', -1), '{sp}'), '') as country
from r
""",
        "flexibility_mix_by_country": f"""
with stg as ({stg}), c as (
  select country, job_flexibility, count(*) as postings from stg group by all)
select country, job_flexibility, postings,
       postings / sum(postings) over (partition by country) as share from c
""",
        "employment_type_mix": f"""
with stg as ({stg})
select mapped_onet_title, employment_type, count(*) as postings from stg group by all
""",
        "skill_demand_by_country": f"""
with stg as ({stg}), {items.strip()},
fact as ({fact}),
loc as (select distinct {lid} as location_id, coalesce(country, '') as country from stg),
bridge as (select distinct {pid} as posting_id, skill_name from items where skill_name <> '')
select l.country, b.skill_name, count(distinct f.posting_id) as postings
from fact f join loc l using (location_id) join bridge b using (posting_id)
where f.posting_id is not null group by all
""",
    }
