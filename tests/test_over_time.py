"""Jobs over the time that postings, prices and outages last, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations
from math import isclose, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsight.operators import as_of, demand_levels, open_periods, reach, salaries
from jobsight.plans import reports
from jobsight.sources.tables import read_table
from jobsight.streaming import outages

START = dt.datetime(2026, 7, 1)


def sightings(spark, rows):
    """(link, day, title, company, location) as sightings, each seen twice."""
    return spark.createDataFrame(
        [(link, START + dt.timedelta(days=day, hours=3), title, company, place) for link, day, title, company, place in rows] * 2,
        "job_link string, scraped_at timestamp, job_title string, company string, location string")


def open_days(days, gap=7):
    found, days = set(), sorted(set(days))
    for a, b in zip(days, days[1:]):
        if b - a <= gap:
            found |= set(range(a, b))
    return found | set(days)


def test_competing_postings_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for link in range(60):
        title, company = rng.choice(["Cook", " cook ", "Nurse", None, ""]), rng.choice(["A", "a ", "B", None])
        place = rng.choice(["Cairo, Egypt", "Egypt", "Oslo, Norway", None])
        rows += [(f"l{link}", day, title, company, place) for day in rng.sample(range(90), rng.randrange(1, 12))]
    by_link = defaultdict(list)
    for row in rows:
        by_link[row[0]].append(row)
    want = set()
    for a, b in combinations(sorted(by_link), 2):
        (_, _, *x), (_, _, *y) = by_link[a][0], by_link[b][0]
        x, y = ([(v or "").strip().lower() for v in own[:2]] + [(own[2] or "").split(", ")[-1]] for own in (x, y))
        both = open_days(r[1] for r in by_link[a]) & open_days(r[1] for r in by_link[b])
        if all(x) and all(y) and x[0] == y[0] and x[2] == y[2] and x[1] != y[1] and both:
            want.add((a, b, x[0], x[2], START.date() + dt.timedelta(days=min(both)), len(both)))
    found = [tuple(r) for r in open_periods.competing_postings(sightings(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_survival_of_a_worked_example(spark):
    rows = [("a", 0, "Cook", "A", None), ("a", 1, "cook ", "A", None), ("b", 48, "Cook", "A", None), ("b", 50, "Cook", "A", None),
            ("c", 10, "Cook", "A", None), ("c", 14, "Cook", "A", None), ("d", 50, None, "A", None)]
    found = open_periods.posting_survival(sightings(spark, rows)).orderBy("length").collect()
    assert [(r.title, r.length, r.at_risk, r.closed, round(r.open_share, 4)) for r in found] == \
        [("cook", 2, 3, 1, 0.6667), ("cook", 5, 1, 1, 0.0)]


def test_as_of_equals_a_search_of_all_versions(spark):
    rng = random.Random(4)
    versions = [(key, START + dt.timedelta(hours=hour), f"{key}{hour}") for key in "ab" for hour in rng.sample(range(2000), 25)]
    rows = [(n, rng.choice(["a", "b", "c", None]), START + dt.timedelta(hours=rng.randrange(2500))) for n in range(300)]
    rows += [(300 + n, key, time) for n, (key, time, _) in enumerate(versions)]  # at the very time of a version
    found = as_of.as_of(spark.createDataFrame(rows, "n long, key string, at timestamp"), "at",
                        spark.createDataFrame(versions, "key string, since timestamp, value string"), "since", "key")
    want = {n: max(((since, value) for k, since, value in versions if k == key and since <= at), default=(None, None))[1]
            for n, key, at in rows}
    got = found.collect()
    assert len(got) == len(rows) and {r.n: r.value for r in got} == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_salaries_as_of_a_time_equal_those_of_the_payloads_until_then(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = reports.salary_as_of(spark, data).cache()
    seen = read_table(spark, data, "posting_sightings")
    assert found.count() == seen.select("job_link", "scraped_at").distinct().count()
    times = sorted(r[0] for r in seen.select("scraped_at").distinct().collect())
    priced = [r[0] for r in found.where("salary_datapoints IS NOT NULL").select("scraped_at").distinct().collect()]
    for time in (times[len(times) // 3], times[-1], min(priced), max(priced)):
        payloads, ppp = (read_table(spark, data, name).where(F.col("fetched_at") <= time)
                         for name in ("salary_payloads", "ppp_payloads"))
        local = salaries.localize_salaries(salaries.histogram_stats(salaries.salary_histograms(payloads)),
                                           salaries.latest_ppp(salaries.ppp_series(ppp)))
        want = {r.title: tuple(r)[1:] for r in local.collect()}
        titles = {r.job_title: r.mapped_title for r in reports.match_titles(spark, data).collect()}
        named = found.where(F.col("scraped_at") == time).join(seen.select("job_link", "scraped_at", "job_title").distinct(),
                                                              ["job_link", "scraped_at"]).collect()
        assert named
        for r in named:
            if r.job_title in titles:
                assert tuple(r)[3:8] == want.get(titles[r.job_title], (None,) * 5)
    found.unpersist()


def cost(counts, cuts):
    n, ends = len(counts), [*cuts[1:], len(counts)]
    noise = 0.5 * np.mean(np.diff(counts) ** 2)
    return sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(cuts, ends)) + 3 * log(n) * noise * (len(cuts) - 1)


def test_levels_equal_the_best_of_all_segmentations():
    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = np.repeat(rng.integers(0, 12, 3), rng.integers(1, 4, 3)).astype(float) + rng.integers(0, 2)
        every = [[0, *cuts] for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k)]
        if len(counts) < 2:
            continue
        least = min(cost(counts, cuts) for cuts in every)
        want = next(cuts for cuts in every if isclose(cost(counts, cuts), least, rel_tol=1e-9, abs_tol=1e-9))
        assert demand_levels.levels(counts) == demand_levels.levels(2 * counts) == want


def test_levels_cover_every_week(spark, small_dir):
    rows = reports.demand_change_points(spark, small_dir).collect()
    by_skill = defaultdict(list)
    for r in rows:
        by_skill[r.skill_name].append((r.from_week, r.to_week))
    spans = set()
    for levels in by_skill.values():
        levels.sort()
        assert all(b[0] - a[1] == dt.timedelta(days=7) for a, b in zip(levels, levels[1:]))
        spans.add((levels[0][0], levels[-1][1]))
    assert len(spans) == 1


def test_reach_is_close_and_adds_days_without_reading_old_ones(spark, scratch_dir):
    rows = [(batch, START + dt.timedelta(days=batch), f"company {n}", f"X, {country}")
            for batch in range(40) for country, size in (("Egypt", 400), ("Norway", 2)) for n in range(batch * size // 4, batch * size // 4 + size)]
    scraped = spark.createDataFrame([*rows, (3, START, " ", None)], "batch_id long, scraped_at timestamp, company string, location string")
    stored = reach.DailyReach(spark, os.path.join(scratch_dir, "reach"))
    stored.add(scraped.where("batch_id < 30"))
    assert len(stored._parts()) == 1
    for _ in range(2):
        stored.add(scraped)
        assert len(stored._parts()) == 2
    periods = spark.createDataFrame([(START.date(), START.date() + dt.timedelta(days=n)) for n in (0, 10, 39, 60)], "from_day date, to_day date")
    found = {(r.to_day, r.country): r.companies for r in stored.over(periods).collect()}
    assert len(found) == 8
    for (until, country), count in found.items():
        exact = len({c for _, at, c, place in rows if at.date() <= until and place.endswith(country)})
        assert count == exact if exact < 100 else abs(count - exact) <= 0.05 * exact


def plain_outages(rows, gap):
    """(source, start, end, failures, succeeded) by walking through all fetches in order."""
    found = []
    for source in ("listing", "detail"):
        own = sorted((at, status) for s, at, status in rows if s == source)
        runs = []
        for at in (at for at, status in own if status in outages.RETRIED):
            if runs and at - runs[-1][-1] <= gap:
                runs[-1].append(at)
            else:
                runs.append([at])
        found += [(source, r[0], r[-1], len(r), sum(r[0] <= at <= r[-1] and status < 400 for at, status in own)) for r in runs]
    return sorted(found)


@pytest.mark.parametrize("order", [1, 2])
def test_outages_do_not_depend_on_arrival(spark, scratch_dir, order):
    rng = random.Random(6)
    rows = [(rng.choice(["listing", "detail"]), START + dt.timedelta(minutes=rng.randrange(4000)), rng.choice([200, 429, 503, 404]))
            for _ in range(1200)]
    want = plain_outages(rows, dt.timedelta(minutes=5))
    random.Random(order).shuffle(rows)
    folders = {name: os.path.join(scratch_dir, name) for name in ("listing", "detail")}

    def land(part, number):
        for name, folder in folders.items():
            schema = outages.LISTING_PAGES_SCHEMA if name == "listing" else outages.DETAIL_PAGES_SCHEMA
            own = spark.createDataFrame([(at, status) for s, at, status in part if s == name], "fetched_at timestamp, status int")
            own.select(*[F.col(f.name) if f.name in own.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema]).coalesce(1).write.parquet(os.path.join(folder, str(number)))

    def run():
        return outages.crawl_outages(spark, folders["listing"] + "/*", folders["detail"] + "/*", os.path.join(scratch_dir, "out"),
                                     files_per_trigger=1)

    land(rows[:400], 0)
    land(rows[400:800], 1)
    run()
    land(rows[800:], 2)  # late fetches arrive after a restart
    assert sorted(map(tuple, run().collect())) == want
