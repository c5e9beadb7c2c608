"""The star schema's data tests: unique, not-null, accepted values, relationships.

Each check returns the offending rows (no rows means pass).  ``run_data_tests``
turns the 21 tests into one row each with a failure count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column) pairs under a uniqueness test.
UNIQUE_TESTS = [
    ("dim_company", "company_id"),
    ("dim_location", "location_id"),
    ("dim_date", "date_id"),
    ("fact_job_postings", "posting_id"),
]

# (model, column) pairs under a not-null test.
NOT_NULL_TESTS = [
    ("dim_company", "company_id"),
    ("dim_location", "location_id"),
    ("dim_date", "date_id"),
    ("dim_skills", "skill_id"),
    ("dim_skills", "skill_name"),
    ("fact_job_postings", "posting_id"),
    ("fact_job_postings", "date_id"),
    ("fact_job_postings", "company_id"),
    ("fact_job_postings", "location_id"),
    ("fact_job_posting_skill", "posting_id"),
    ("fact_job_posting_skill", "skill_id"),
]

ACCEPTED_SKILL_TYPES = ["Soft", "Hard"]

# (child model, child column, parent model, parent column) relationship tests.
RELATIONSHIP_TESTS = [
    ("fact_job_postings", "date_id", "dim_date", "date_id"),
    ("fact_job_postings", "company_id", "dim_company", "company_id"),
    ("fact_job_postings", "location_id", "dim_location", "location_id"),
    ("fact_job_posting_skill", "posting_id", "fact_job_postings", "posting_id"),
    ("fact_job_posting_skill", "skill_id", "dim_skills", "skill_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(models: dict[str, DataFrame], tests=UNIQUE_TESTS) -> DataFrame:
    """Non-NULL key values occurring more than once, with their occurrences."""
    frames = []
    for model, column in tests:
        value = F.col(column).cast("string")
        frames.append(models[model].where(F.col(column).isNotNull())
                      .groupBy(value.alias("value"))
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") > 1)
                      .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                              "value", "occurrences"))
    return _union(frames)


def check_not_null(models: dict[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """NULL counts per tested column; the columns of one model share one scan."""
    frames = []
    by_model: dict[str, list[str]] = {}
    for model, column in tests:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = models[model].agg(*[
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
            for c in columns]))
        frames.append(counts.select(stack.alias("t")).select(
            F.lit(model).alias("model"), "t.column_name", "t.nulls"))
    order = {t: i for i, t in enumerate(tests)}
    return _union(frames).select("model", "column_name", "nulls") if order else None


def check_accepted_values(skills: DataFrame, accepted=ACCEPTED_SKILL_TYPES) -> DataFrame:
    """Skill types outside the accepted list, with how many rows carry each."""
    return (skills.where(F.col("skill_type").isNotNull()
                         & ~F.col("skill_type").isin(*accepted))
            .groupBy("skill_type").agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(models: dict[str, DataFrame], tests=RELATIONSHIP_TESTS) -> DataFrame:
    """Non-NULL foreign keys absent from their parent, with child row counts.

    An anti-join against the parent's distinct keys (``NOT IN`` would lose
    every row as soon as one parent key is NULL).
    """
    frames = []
    for child, column, parent, parent_column in tests:
        keys = models[parent].select(F.col(parent_column).alias("_k")).distinct()
        orphans = (models[child].where(F.col(column).isNotNull())
                   .join(keys, F.col(column) == F.col("_k"), "left_anti"))
        frames.append(orphans.groupBy(F.col(column).cast("string").alias("value"))
                      .agg(F.count(F.lit(1)).alias("child_rows"))
                      .select(F.lit(child).alias("model"), F.lit(column).alias("column_name"),
                              "value", "child_rows"))
    return _union(frames)


def run_data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """All 21 tests, one row each: model, column, test and failure count.

    unique counts distinct repeated values; not_null counts NULL rows;
    accepted_values counts distinct values outside the list; relationships
    counts child rows whose key has no parent.
    """
    spark = next(iter(models.values())).sparkSession
    unique = (check_unique(models).groupBy("model", "column_name")
              .agg(F.count(F.lit(1)).alias("failures")))
    unique_all = spark.createDataFrame(UNIQUE_TESTS, "model string, column_name string")
    unique_rows = (unique_all.join(unique, ["model", "column_name"], "left")
                   .select("model", "column_name", F.lit("unique").alias("test"),
                           F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    not_null_rows = check_not_null(models).select(
        "model", "column_name", F.lit("not_null").alias("test"),
        F.col("nulls").alias("failures"))
    accepted = check_accepted_values(models["dim_skills"]).agg(
        F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("dim_skills").alias("model"), F.lit("skill_type").alias("column_name"),
        F.lit("accepted_values").alias("test"), "failures")
    rel = (check_relationships(models).groupBy("model", "column_name")
           .agg(F.sum("child_rows").alias("failures")))
    rel_all = spark.createDataFrame([(c, col) for c, col, _, _ in RELATIONSHIP_TESTS],
                                    "model string, column_name string")
    rel_rows = (rel_all.join(rel, ["model", "column_name"], "left")
                .select("model", "column_name", F.lit("relationships").alias("test"),
                        F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    return _union([unique_rows, not_null_rows, accepted, rel_rows])


def data_tests_sql(models_sql: dict[str, str]) -> dict[str, str]:
    """Reference SQL of the four checks and the 21-test report.

    ``models_sql`` maps each star table name to the SQL that builds it.
    """
    names = ["dim_company", "dim_location", "dim_date", "dim_skills", "fact_job_postings",
             "fact_job_posting_skill"]
    ctes = "with " + ",\n".join(f"{n} as ({models_sql[n]})" for n in names)
    unique = " union all ".join(
        f"select '{m}' as model, '{c}' as column_name, cast({c} as varchar) as value, "
        f"count(*) as occurrences from {m} where {c} is not null group by {c} having count(*) > 1"
        for m, c in UNIQUE_TESTS)
    not_null = " union all ".join(
        f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {c} is null) as nulls "
        f"from {m}" for m, c in NOT_NULL_TESTS)
    accepted = ("select skill_type, count(*) as rows from dim_skills where skill_type is not null "
                "and skill_type not in ('Soft', 'Hard') group by skill_type")
    relationships = " union all ".join(
        f"select '{c}' as model, '{col}' as column_name, cast({col} as varchar) as value, "
        f"count(*) as child_rows from {c} where {col} is not null and {col} not in "
        f"(select {pcol} from {p} where {pcol} is not null) group by {col}"
        for c, col, p, pcol in RELATIONSHIP_TESTS)
    report = " union all ".join(
        [f"select '{m}' as model, '{c}' as column_name, 'unique' as test, "
         f"(select count(*) from (select {c} from {m} where {c} is not null group by {c} "
         f"having count(*) > 1)) as failures" for m, c in UNIQUE_TESTS]
        + [f"select '{m}', '{c}', 'not_null', (select count(*) from {m} where {c} is null)"
           for m, c in NOT_NULL_TESTS]
        + ["select 'dim_skills', 'skill_type', 'accepted_values', (select count(distinct "
           "skill_type) from dim_skills where skill_type not in ('Soft', 'Hard'))"]
        + [f"select '{c}', '{col}', 'relationships', (select count(*) from {c} where {col} is "
           f"not null and {col} not in (select {pcol} from {p} where {pcol} is not null))"
           for c, col, p, pcol in RELATIONSHIP_TESTS])
    return {
        "check_unique": f"{ctes}\n{unique}",
        "check_not_null": f"{ctes}\n{not_null}",
        "check_accepted_values": f"{ctes}\n{accepted}",
        "check_relationships": f"{ctes}\n{relationships}",
        "run_data_tests": f"{ctes}\n{report}",
    }
