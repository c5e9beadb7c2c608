"""Every job with reference SQL matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from jobsight.functions.text import WHITESPACE_CLASS
from jobsight.operators import (
    activity, history, language, open_periods, pages, quality, salaries, star, validation,
)
from jobsight.plans import reports
from oracle import assert_same

STAR_SQL = star.star_sql(reports.RUN_DATE)
STAR_SQL.update(quality.data_tests_sql(STAR_SQL))

CASES = {
    "repost_tracking": activity.REPOST_TRACKING_SQL,
    "posting_lifetime": activity.POSTING_LIFETIME_SQL,
    "stale_postings": activity.STALE_POSTINGS_SQL,
    "posting_changes": activity.POSTING_CHANGES_SQL,
    "duplicate_descriptions": activity.duplicate_descriptions_sql(WHITESPACE_CLASS),
    "validate_raw_postings": validation.VALIDATE_RAW_POSTINGS_SQL,
    "refetch_queue": validation.REFETCH_QUEUE_SQL,
    "read_detail_pages": pages.READ_DETAIL_PAGES_SQL,
    "occupation_taxonomy": salaries.OCCUPATION_TAXONOMY_SQL,
    "salary_histograms": salaries.SALARY_HISTOGRAMS_SQL,
    "latest_ppp": salaries.LATEST_PPP_SQL,
    "english_postings": language.ENGLISH_POSTINGS_SQL,
    "text_quality_report": activity.TEXT_QUALITY_REPORT_SQL,
    "company_hiring_activity": activity.COMPANY_HIRING_ACTIVITY_SQL,
    "emerging_roles": activity.EMERGING_ROLES_SQL,
    "conform_postings": activity.CONFORM_POSTINGS_SQL,
    "histogram_stats": salaries.HISTOGRAM_STATS_SQL,
    "localize_salaries": salaries.LOCALIZE_SALARIES_SQL,
    "repost_intervals": history.REPOST_INTERVALS_SQL,
    "posting_history": history.POSTING_HISTORY_SQL,
    "posting_survival": open_periods.POSTING_SURVIVAL_SQL,
    **star.market_sql(reports.RUN_DATE),
    **STAR_SQL,
}

# Columns a report leaves open (any one row of a tie) are not compared.
COLUMNS = {
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    result = getattr(reports, name)(spark, tables_dir)
    assert_same(result, CASES[name], tables_dir, COLUMNS.get(name))
