"""Physical plans: no row-at-a-time Python, no unbroadcast cartesian product,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from jobsight.plans import reports

# Jobs that run eagerly (they write and read back files), checked elsewhere.
EAGER = {"validate_raw_postings", "quarantine_bad_pages", "dim_company", "dim_location",
         "dim_date", "dim_skills", "fact_job_postings", "fact_job_posting_skill",
         "publish_star_schema", "upsert_raw_postings", "incremental_ingest",
         "stream_new_postings", "stream_skill_counts", "stream_crawl_health", "daily_refresh",
         "company_entity_resolution"}

LAZY = ["repost_tracking", "posting_lifetime", "stale_postings", "posting_changes",
        "duplicate_descriptions", "near_duplicate_postings", "distinct_companies_approx",
        "text_quality_report", "refetch_queue", "skill_demand_by_country",
        "top_skills_per_occupation", "skill_cooccurrence", "emerging_roles",
        "company_hiring_activity", "flexibility_mix_by_country", "employment_type_mix",
        "skill_demand_trend", "skill_salary_premium", "language_mix_by_day", "extract_titles",
        "html_to_text", "split_sentences", "match_skills_full", "skill_lists",
        "explode_skills", "read_detail_pages", "salary_histograms", "latest_ppp",
        "listing_links", "first_n_postings", "search_postings", "conform_postings",
        "check_unique", "check_relationships", "run_data_tests", "listing_coverage",
        "salary_payload_audit", "match_titles", "match_titles_blocked", "localize_salaries",
        "unmatched_titles", "english_postings", "salary_by_country", "salary_quantiles_approx",
        "scrape_postings", "price_postings", "enrich_postings", "stg_job_postings"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, small_dir, name):
    plan = plan_of(getattr(reports, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = plan_of(reports.salary_ranges_by_occupation(spark, small_dir))
    assert "ReadSchema: struct<mapped_onet_title:string,median_salary_egp:double," in plan
    assert "PushedFilters: [IsNotNull(mapped_onet_title), IsNotNull(median_salary_egp)]" in plan


def test_fact_top_one_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.star.fact_job_postings(reports._staged(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_profile_and_dictionary_joins_are_broadcast(spark, small_dir):
    english = plan_of(reports.english_postings(spark, small_dir))
    assert "BroadcastHashJoin" in english and "Generate explode" in english
    matches = plan_of(reports.match_skills_full(spark, small_dir))
    assert "BroadcastHashJoin" in matches


@pytest.mark.parametrize("name", ["match_skills_partial", "union_skill_matches"])
def test_partial_matches_are_not_grouped_by_sentence(spark, small_dir, name):
    plan = plan_of(getattr(reports, name)(spark, small_dir))
    assert "Aggregate(keys=[doc" in plan
    assert not re.search(r"Aggregate\(keys=\[[^\]]*sent_pos", plan)


def test_page_scans_hold_few_pages(spark):
    from jobsight.operators import pages
    # Pages made up for this test, all in one batch.
    batch = pd.DataFrame({"page_id": range(1000), "html": ["<h1>Title</h1>"] * 1000})
    scanned = list(pages._detail_scanner(iter([batch])))
    assert max(map(len, scanned)) <= pages.PAGES_AT_ONCE
    assert pd.concat(scanned)["page_id"].tolist() == list(range(1000))


def test_texts_are_dealt_to_more_tasks_than_a_shuffle(spark, small_dir, monkeypatch):
    from jobsight.operators import skills
    # As many tasks as a shuffle has: Spark would leave out dealing to no more than these.
    monkeypatch.setattr("jobsight.session.task_slots", lambda _: 8)
    monkeypatch.setattr(skills, "task_slots", lambda _: 8, raising=False)
    assert "REPARTITION_BY_NUM" in plan_of(reports.match_skills_partial(spark, small_dir))


def test_scores_of_a_search_stay_with_their_posting(spark, small_dir):
    plan = plan_of(reports.ranked_search(spark, small_dir))
    assert "REPARTITION_BY_NUM" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scraped_fields_take_one_python_worker_a_task(spark, small_dir):
    # Python functions in a row would each hold a worker for as long as the task runs.
    assert plan_of(reports.scrape_postings(spark, small_dir)).count("ArrowEvalPython") == 1
