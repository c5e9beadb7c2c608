"""Row-level rule checks on stored postings and fetch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import SPACE_SEPARATORS, utrim
from jobsight.sources.schemas import SALARY_COLUMNS


def _has_empty_item(skills: str) -> F.Column:
    """A skill string with an empty item after splitting and trimming.

    The empty string means "no skills" and is valid; one of spaces is not.
    """
    c = F.col(skills)
    items = F.transform(F.split(c, ",", -1), lambda s: utrim(s))
    return (c.isNotNull() & (c != F.lit(""))
            & F.exists(items, lambda s: s == F.lit("")))


def validate_raw_postings(raw: DataFrame) -> DataFrame:
    """One (job_link, rule) row per broken rule per stored row, in one scan."""
    salary = [F.col(c) for c in SALARY_COLUMNS]
    nulls = sum(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0)) for c in salary)
    rules = [
        ("null_link", F.col("job_link").isNull()),
        ("salary_partial", (nulls > 0) & (nulls < len(salary))),
        ("score_range", (F.col("onet_score") < 0) | (F.col("onet_score") > 100)),
        ("salary_order", (F.col("p10_salary_egp") > F.col("median_salary_egp"))
         | (F.col("median_salary_egp") > F.col("p90_salary_egp"))),
        ("negative_count", F.col("salary_datapoints") < 0),
        ("bad_skill_list", _has_empty_item("hard_skills") | _has_empty_item("soft_skills")),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return raw.select("job_link", F.explode(broken).alias("rule"))


def _sql_empty_item(col: str) -> str:
    trimmed = f"trim(x, '{SPACE_SEPARATORS}')"
    return (f"({col} is not null and {col} <> '' and "
            f"list_bool_or(list_transform(string_split({col}, ','), lambda x: {trimmed} = '')))")


_SALARY_NULLS = " + ".join(f"({c} is null)::int" for c in SALARY_COLUMNS)
VALIDATE_RAW_POSTINGS_SQL = f"""
with r as (select *, {_SALARY_NULLS} as nulls from raw_postings)
select job_link, 'null_link' as rule from r where job_link is null
union all select job_link, 'salary_partial' from r where nulls > 0 and nulls < 7
union all select job_link, 'score_range' from r where onet_score < 0 or onet_score > 100
union all select job_link, 'salary_order' from r
  where p10_salary_egp > median_salary_egp or median_salary_egp > p90_salary_egp
union all select job_link, 'negative_count' from r where salary_datapoints < 0
union all select job_link, 'bad_skill_list' from r
  where {_sql_empty_item('hard_skills')} or {_sql_empty_item('soft_skills')}
"""


def refetch_queue(pages: DataFrame) -> DataFrame:
    """URLs never fetched successfully that failed at least once with a retryable status."""
    ok = (F.col("status") < 400) & F.col("html").isNotNull()
    retryable = (F.col("status") == 429) | ((F.col("status") >= 500) & (F.col("status") <= 599))
    per_url = (pages.groupBy("url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.max(ok.cast("int")).alias("_ok"),
                    F.max(retryable.cast("int")).alias("_retry"),
                    F.max_by(F.struct("status", "fetched_at"),
                             F.struct("fetched_at", "page_id")).alias("_last")))
    return (per_url.where((F.col("_ok") == 0) & (F.col("_retry") == 1))
            .select("url", "attempts", F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_attempt")))


REFETCH_QUEUE_SQL = """
select url, count(*) as attempts,
       arg_max(status, (fetched_at, page_id)) as last_status, max(fetched_at) as last_attempt
from detail_pages group by url
having max((status < 400 and html is not null)::int) = 0
   and max((status = 429 or status between 500 and 599)::int) = 1
"""
