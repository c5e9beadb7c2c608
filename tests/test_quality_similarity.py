"""Data tests find planted defects; similarity jobs equal brute-force answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from jobsight.operators import activity, quality, similarity
from jobsight.plans import reports
from jobsight.sources.tables import read_table


def failures(models):
    return {(r["model"], r["column_name"], r["test"]): r["failures"]
            for r in quality.run_data_tests(models).collect()}


def test_21_tests_reported(spark, small_dir):
    report = failures(reports.star_models(spark, small_dir))
    assert len(report) == 21
    assert report[("dim_skills", "skill_type", "accepted_values")] == 0
    assert all(v == 0 for k, v in report.items() if k[2] == "relationships")


def test_planted_defects_are_found(spark, small_dir):
    # The duplicate, NULL key, orphan company and bad skill type are planted here.
    models = dict(reports.star_models(spark, small_dir))
    fact = models["fact_job_postings"]
    first = fact.where(F.col("posting_id").isNotNull()).limit(1)
    models["fact_job_postings"] = fact.unionByName(first).unionByName(
        first.withColumn("company_id", F.lit("missing-company"))
        .withColumn("posting_id", F.lit(None).cast("string")))
    skills = models["dim_skills"]
    models["dim_skills"] = skills.unionByName(
        skills.limit(1).withColumn("skill_type", F.lit("hard")))
    report = failures(models)
    assert report[("fact_job_postings", "posting_id", "unique")] >= 1
    assert report[("fact_job_postings", "posting_id", "not_null")] >= 1
    assert report[("fact_job_postings", "company_id", "relationships")] == 1
    assert report[("dim_skills", "skill_type", "accepted_values")] == 1
    orphans = quality.check_relationships(models).where(F.col("value") == "missing-company")
    assert orphans.count() == 1


def exact_pairs(spark, tables_dir):
    texts = similarity.latest_descriptions(read_table(spark, tables_dir, "scraped_postings"))
    sets = {}
    for row in texts.collect():
        words = row["text"].lower().split()
        grams = ({" ".join(words)} if len(words) < 5 else
                 {" ".join(words[i:i + 5]) for i in range(len(words) - 4)})
        sets[row["job_link"]] = grams
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        jac = inter / (len(sets[a]) + len(sets[b]) - inter)
        out[(a, b)] = jac
    return out


def test_near_duplicates_within_allowed_error(spark, odd_dir):
    truth = exact_pairs(spark, odd_dir)
    got = {(r["link_a"], r["link_b"]): r["similarity"]
           for r in reports.near_duplicate_postings(spark, odd_dir).collect()}
    for pair, value in got.items():
        assert pair[0] < pair[1]
        assert truth[pair] >= 0.7 and abs(truth[pair] - value) <= 0.05
    strong = [p for p, v in truth.items() if v >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def components(spark, tables_dir):
    rows = read_table(spark, tables_dir, "scraped_postings").select(
        "company", "company_url").where(F.col("company").isNotNull()).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for r in rows:
        find(r["company"])
        url = (r["company_url"] or "").split("?", 1)[0]
        name = " ".join(r["company"].split()).lower()
        for key in ([("u", url)] if url else []) + [("n", name)]:
            if key in keys:
                union(keys[key], r["company"])
            else:
                keys[key] = r["company"]
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_resolution_equals_union_find(spark, odd_dir):
    want = components(spark, odd_dir)
    got = {r["company"]: (r["entity"], r["size"])
           for r in reports.company_entity_resolution(spark, odd_dir).collect()}
    assert got == want


def test_distinct_companies_within_allowed_error(spark, odd_dir):
    scraped = read_table(spark, odd_dir, "scraped_postings")
    approx = {(r["country"], r["month"]): r["companies"]
              for r in activity.distinct_companies_approx(scraped).collect()}
    exact_df = scraped.select(
        activity.split_location(F.col("location"))["country"].alias("country"),
        F.trunc(activity.utc_date("scraped_at"), "month").alias("month"),
        activity.strip_ws(F.col("company")).alias("company")
    ).where(F.col("company").isNotNull() & (F.col("company") != ""))
    exact = {(r["country"], r["month"]): r["n"] for r in exact_df.groupBy("country", "month")
             .agg(F.countDistinct("company").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_salary_quantiles_are_own_values_near_rank(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_postings").where(
        F.col("mapped_onet_title").isNotNull() & F.col("median_salary_egp").isNotNull())
    values = {}
    for r in raw.select("mapped_onet_title", "median_salary_egp").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in reports.salary_quantiles_approx(spark, odd_dir).collect():
        own = sorted(values[r["mapped_onet_title"]])
        assert r["value"] in own
        n = len(own)
        target = r["q"] / 10 * n
        ranks = [i + 1 for i, v in enumerate(own) if v == r["value"]]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
