"""Occupation moves, company skills and the demand forecast against plain Python."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from jobsight.operators import forecast
from jobsight.plans import reports


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_skill_demand_by_company(spark, folder):
    models = {name: frame.toPandas() for name, frame in
              reports.star.build_star(reports._staged(spark, folder)).items() if name != "dim_date"}
    fact = models["fact_job_postings"].dropna(subset=["posting_id"]).merge(models["dim_company"], on="company_id")
    skills = models["fact_job_posting_skill"].merge(models["dim_skills"], on="skill_id")
    both = fact[["posting_id", "company_name"]].merge(skills[["posting_id", "skill_name"]], on="posting_id")
    want = both.groupby(["company_name", "skill_name"]).posting_id.nunique().to_dict()
    got = {(r.company_name, r.skill_name): r.postings for r in reports.skill_demand_by_company(spark, folder).collect()}
    assert got == want
