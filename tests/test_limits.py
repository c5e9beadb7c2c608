"""Lookups beyond what a task holds at once, odd values in them, and plans that start no job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobsight.operators import activity, pages, salaries, skills, titles, validation
from jobsight.plans import reports


def rows(df):
    return sorted(map(repr, df.collect()))


def test_taxonomy_in_turns_gives_the_same_matches(spark, small_dir, monkeypatch):
    whole = rows(reports.match_titles(spark, small_dir))
    monkeypatch.setattr(titles, "TAXONOMY_ROWS_AT_ONCE", 100)
    assert rows(reports.match_titles(spark, small_dir)) == whole


def test_long_word_lists_give_the_same_sentences(spark, small_dir, monkeypatch):
    both = [rows(getattr(reports, name)(spark, small_dir)) for name in ("trigger_sentences", "task_sentences")]
    monkeypatch.setattr(skills, "MAX_INLINE_WORDS", 1)
    assert [rows(getattr(reports, name)(spark, small_dir)) for name in ("trigger_sentences", "task_sentences")] == both


def test_blocked_titles_stay_near_the_best(spark, small_dir):
    best = {r.job_title: r.onet_score for r in reports.match_titles(spark, small_dir).collect()}
    got = {r.job_title: r.onet_score for r in reports.match_titles_blocked(spark, small_dir).collect()}
    assert got.keys() == best.keys()
    assert all(best[title] - score <= 10 for title, score in got.items())


def test_zero_and_nan_vectors_match_no_seed(spark):
    lexicon = spark.createDataFrame(
        [("manage", [1.0, 0.0], "VERB"), ("zero", [0.0, 0.0], None), ("nan", [float("nan"), 1.0], None)],
        "token string, vector array<float>, pos string")
    assert [r.token for r in skills.trigger_words(lexicon, ["manage"], 0.5).collect()] == ["manage"]


def test_building_a_plan_starts_no_job(spark, small_dir):
    spark.sparkContext.setJobGroup("plan only", "plan only")
    reports.split_sentences(spark, small_dir)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")) == []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_accented_keyword_in_capitals(spark):
    table = spark.createDataFrame([("L'ÉCOLE", "", "Cairo", dt.datetime(2026, 1, 1))],
                                  "job_title string, job_description string, location string, scraped_at timestamp")
    assert activity.search_postings(table, ["école"], "cairo", dt.datetime(2026, 1, 1, 12)).count() == 1


def test_repeated_json_key_is_valid(spark):
    table = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), '{"histogram": {"1000": 2}, "x": 1, "x": 2}')],
                                  "title string, fetched_at timestamp, body string")
    assert salaries.salary_payload_audit(table).first().status == "usable"
    assert salaries.salary_histograms(table).count() == 1


def test_skill_string_of_spaces_is_reported_and_an_empty_one_is_not(spark, small_dir):
    raw = reports._t(spark, small_dir, "raw_postings").limit(1)
    for text, bad in (("", 0), ("  ", 1), ("a,,b", 1)):
        found = validation.validate_raw_postings(raw.withColumn("hard_skills", F.lit(text)).withColumn("soft_skills", F.lit("")))
        assert found.where("rule = 'bad_skill_list'").count() == bad


def test_scraped_record_and_coverage(spark):
    # One crawl of two listing pages and two posting pages, made up for this test.
    link = "https://jobs.example.com/jobs/view/1"
    listing = spark.createDataFrame(
        [(1, 7, 0, 200, None, '<li><a href="/jobs/view/1">x</a></li><li><a href="/jobs/view/2">y</a></li>'),
         (2, 7, 1, 500, None, None)],
        "page_id long, crawl_id long, page_no int, status int, fetched_at timestamp, html string")
    detail = spark.createDataFrame(
        [(1, link, 200, dt.datetime(2026, 1, 1), '<h1>Data  Engineer</h1><a href="/company/a">A Co</a>'
          '<span class="topcard__flavor">Cairo, Egypt</span><main>Build < 5 pipelines, full-time</main>')],
        "page_id long, url string, status int, fetched_at timestamp, html string")
    row = pages.scrape_postings(listing, detail).collect()
    assert [tuple(r) for r in row] == [(7, 1, "A Co", "https://jobs.example.com/company/a", "Cairo, Egypt", link,
                                        "Data Engineer", "Build < 5 pipelines, full-time", "Full-Time", None)]
    cover = pages.listing_coverage(listing, pages.dedupe_links(pages.listing_links(listing)), pages.read_detail_pages(detail))
    assert [tuple(r) for r in cover.collect()] == [(7, 2, 1, 0.5, 2, 1)]
    plan = pages.listing_links(listing.repartition(64))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition") <= 2
