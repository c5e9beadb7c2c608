"""Title matching against a brute-force scorer; salary statistics on stated examples."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsight.operators import salaries, titles
from jobsight.plans import reports


def lcs_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcé -", max_size=40), st.text(alphabet="abcé -", max_size=90))
def test_bit_parallel_lcs_equals_table(a, b):
    assert titles.lcs_length(a, b) == lcs_table(a, b)


def test_stated_scores():
    def norm(text):
        return " ".join(sorted(text.lower().split()))

    assert titles.similarity(norm("Engineer Data"), norm("data engineer")) == 100.0
    assert titles.similarity("ab", "ba") == 50.0
    assert titles.similarity("", "") == 0.0


def brute_force(spark, tables_dir):
    tax = reports.occupation_taxonomy(spark, tables_dir).collect()
    tax = sorted(((r["title_pos"], r["title"], " ".join(sorted(r["title"].split())))
                  for r in tax))
    jobs = (reports._t(spark, tables_dir, "scraped_postings")
            .where(F.col("job_title").isNotNull()).select("job_title").distinct().collect())
    best = {}
    for row in jobs:
        text = " ".join(sorted(row["job_title"].lower().split()))
        top = max(tax, key=lambda t: (titles.similarity(text, t[2]), -t[0]))
        best[row["job_title"]] = (top[1], titles.similarity(text, top[2]))
    return best


def test_match_titles_equals_brute_force(spark, small_dir):
    want = brute_force(spark, small_dir)
    got = {r["job_title"]: (r["mapped_title"], r["onet_score"])
           for r in reports.match_titles(spark, small_dir).collect()}
    assert set(got) == set(want)
    for title, (mapped, score) in want.items():
        assert got[title][0] == mapped
        assert got[title][1] == pytest.approx(round(score, 2), abs=0.005)


def test_blocked_matching_stays_within_bounds(spark, small_dir):
    want = brute_force(spark, small_dir)
    got = {r["job_title"]: (r["mapped_title"], r["onet_score"])
           for r in reports.match_titles_blocked(spark, small_dir).collect()}
    assert set(got) == set(want)
    same = sum(got[t][0] == want[t][0] for t in want)
    assert same >= 0.95 * len(want)
    for title, (mapped, score) in got.items():
        assert score >= want[title][1] - 10.0


def test_histogram_stats_example(spark):
    hist = spark.createDataFrame(
        [("t", 20000, 1), ("t", 40000, 2), ("t", 60000, 0), ("t", 80000, 3), ("z", 1000, 0)],
        "title string, salary long, n long")
    rows = salaries.histogram_stats(hist).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["mean_salary"] == pytest.approx(56666.6667, abs=1e-3)
    assert (r["median_salary"], r["p10_salary"], r["p90_salary"], r["datapoints"]) == \
        (60000.0, 30000.0, 80000.0, 6)
    ppp = spark.createDataFrame([(dt.datetime(2026, 1, 1), 2024, 6.0, 6.0 * 0.7)],
                                "fetched_at timestamp, year int, value double, ppp_factor double")
    local = salaries.localize_salaries(salaries.histogram_stats(hist), ppp).first()
    assert (local["mean_salary_egp"], local["median_salary_egp"], local["p10_salary_egp"],
            local["p90_salary_egp"]) == (19833.33, 21000.0, 10500.0, 28000.0)


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.135,)], "x double")
    assert [r[0] for r in df.select(salaries.round2(F.col("x"))).collect()] == [0.12, 0.14]


def test_payload_parsing_and_audit(spark):
    # Payload bodies, broken ones included, are made up for the test.
    at = dt.datetime(2026, 7, 1)
    later = dt.datetime(2026, 8, 1)
    bodies = [
        ("a", at, json.dumps({"histogram": {"100": 2, "x": 1, "200": -1, "300": 1.5}})),
        ("b", at, None),
        ("c", at, '{"histogram": {"1'),
        ("d", at, '{"error": "quota"}'),
        ("e", at, '{"histogram": {}}'),
        ("f", at, '{"histogram": {"5": 0}}'),
        ("g", at, '{"histogram": {"10": 1}}'),
        ("g", later, None),
    ]
    payloads = spark.createDataFrame(bodies, "title string, fetched_at timestamp, body string")
    audit = {(r["title"], r["fetched_at"]): (r["status"], r["skipped_entries"])
             for r in salaries.salary_payload_audit(payloads).collect()}
    assert audit[("a", at)] == ("usable", 3)
    assert audit[("b", at)] == ("null_body", 0)
    assert audit[("c", at)] == ("malformed", 0)
    assert audit[("d", at)] == ("no_histogram", 0)
    assert audit[("e", at)] == ("empty", 0)
    assert audit[("f", at)] == ("all_zero", 0)
    hist = {(r["title"], r["salary"], r["n"]) for r in salaries.salary_histograms(payloads).collect()}
    # The newest payload of "g" has no body, so "g" yields nothing.
    assert hist == {("a", 100, 2), ("f", 5, 0)}


def test_ppp_series_and_latest(spark):
    # Made-up purchasing-power payloads, one truncated on purpose.
    rows = [
        (dt.datetime(2026, 7, 1), json.dumps([{"page": 1}, [{"date": "2024", "value": 6.1},
                                                           {"date": "2023", "value": 5.9}]])),
        (dt.datetime(2026, 9, 1), json.dumps([{"page": 1}, [{"date": "2025", "value": None},
                                                           {"date": "x", "value": 1.0},
                                                           {"date": "2024", "value": 6.3}]])),
        (dt.datetime(2026, 10, 1), json.dumps([{"message": "error"}])),
        (dt.datetime(2026, 11, 1), '[{"page": 1}, [{"date": "20'),
    ]
    payloads = spark.createDataFrame(rows, "fetched_at timestamp, body string")
    series = salaries.ppp_series(payloads)
    assert series.count() == 4
    latest = salaries.latest_ppp(series).first()
    assert (latest["year"], latest["value"]) == (2024, 6.3)
    assert latest["ppp_factor"] == pytest.approx(6.3 * 0.7)
