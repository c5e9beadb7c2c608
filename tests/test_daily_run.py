"""One crawl day: only its pages, one row a link, stored once and published."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobsight.operators import quality, star
from jobsight.plans import pipeline, reports
from jobsight.sources.buckets import BucketedTable
from jobsight.sources.tables import read_table

RUN_DATE = dt.date(2027, 1, 1)


def test_day_is_stored_once_and_tests_pass(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "day")
    first = pipeline.run_day(spark, small_dir, out, RUN_DATE)
    report = quality.run_data_tests(pipeline.published_star(spark, out)).collect()
    assert len(report) == 21
    assert all(r.failures == 0 for r in report if r.test in ("relationships", "accepted_values"))
    assert first.count() == first.select("job_link").distinct().count() > 0
    table = BucketedTable(spark, os.path.join(out, "raw_postings"))
    snapshots = table.snapshots()
    again = pipeline.run_day(spark, small_dir, out, RUN_DATE)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert table.snapshots() == snapshots and len(snapshots) == 2


def folder_with(spark, source, scratch, name, crawls):
    """A data folder like ``source`` whose listing pages are those of ``crawls``."""
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    for table in os.listdir(source):
        if table != "listing_pages.parquet":
            os.symlink(os.path.join(source, table), os.path.join(folder, table))
    read_table(spark, source, "listing_pages").where(F.col("crawl_id").isin(crawls)).write.parquet(
        os.path.join(folder, "listing_pages.parquet"))
    return folder


def links_of(df):
    return {r.job_link for r in df.where("job_link IS NOT NULL").select("job_link").distinct().collect()}


def test_days_add_up_and_a_stopped_run_is_completed(spark, small_dir, scratch_dir, monkeypatch):
    crawls = sorted(r[0] for r in read_table(spark, small_dir, "listing_pages").select("crawl_id").distinct().collect())
    days = sorted({c // 100 for c in crawls})
    first, both = ([c for c in crawls if c // 100 in own] for own in (days[:1], days[:2]))
    out = os.path.join(scratch_dir, "out")
    one = pipeline.run_day(spark, folder_with(spark, small_dir, scratch_dir, "one", first), out, RUN_DATE)
    table = BucketedTable(spark, os.path.join(out, "raw_postings"))
    after_one = links_of(table.read())
    publish = star.publish_star

    def stop(*args):
        raise RuntimeError("stopped for the test")

    later = folder_with(spark, small_dir, scratch_dir, "two", both)
    monkeypatch.setattr(star, "publish_star", stop)
    with pytest.raises(RuntimeError):
        pipeline.run_day(spark, later, out, RUN_DATE)
    monkeypatch.setattr(star, "publish_star", publish)
    two = pipeline.run_day(spark, later, out, RUN_DATE)
    after_two = links_of(table.read())
    assert after_one <= after_two <= after_one | links_of(two) and links_of(one) and links_of(two)
    assert [s.batch_id for s in table.snapshots()] == [None, *days[:2]]
    staged = star.stage_postings(table.read(), RUN_DATE)
    published = pipeline.published_star(spark, out)
    assert published["dim_company"].count() == star.dim_company(staged).count()


def test_all_days_equal_one_after_the_other(spark, small_dir, scratch_dir):
    report = pipeline.run_all_days(spark, small_dir, os.path.join(scratch_dir, "all"), RUN_DATE).orderBy("day").collect()
    table = BucketedTable(spark, os.path.join(scratch_dir, "all", "raw_postings"))
    # What the table began with is written together with the days, not before them.
    assert len(os.listdir(os.path.join(table.root, "data"))) == 1
    snapshots = {s.batch_id: s for s in table.snapshots()}
    listing, known = read_table(spark, small_dir, "listing_pages"), links_of(read_table(spark, small_dir, "raw_postings"))
    stored, fetched = len(known), links_of(read_table(spark, small_dir, "detail_pages").where("status = 200 AND html IS NOT NULL")
                                           .withColumnRenamed("url", "job_link"))
    assert len(report) == len({r.day for r in report}) > 1
    for row in report:
        listed = links_of(pipeline.listed_links(listing, row.day)) & fetched
        assert row.postings == len(listed) and row.new_links == len(listed - known)
        known |= listed
        number = int(row.day.strftime("%Y%m%d"))
        if number in snapshots:
            stored = len(links_of(table.read(snapshots[number])))
        assert row.raw_links == stored


def test_two_crawls_sharing_a_link(spark):
    # Three listing pages over two days and two posting pages, made up for this test.
    card = '<li><a href="/jobs/view/{}">x</a></li>'
    listing = spark.createDataFrame(
        [(1, 2026010101, 0, 200, None, card.format(1) + card.format(2)), (2, 2026010102, 0, 200, None, card.format(1)),
         (3, 2026010201, 0, 200, None, card.format(2))],
        "page_id long, crawl_id long, page_no int, status int, fetched_at timestamp, html string")
    detail = spark.createDataFrame(
        [(n, f"https://jobs.example.com/jobs/view/{n}", 200, dt.datetime(2026, 1, 1), f"<h1>T{n}</h1>") for n in (1, 2)],
        "page_id long, url string, status int, fetched_at timestamp, html string")
    assert sorted(r.job_title for r in pipeline.scrape_day(listing, detail, dt.date(2026, 1, 1)).collect()) == ["T1", "T2"]
    assert [r.job_title for r in pipeline.scrape_day(listing, detail, dt.date(2026, 1, 2)).collect()] == ["T2"]


def test_star_tables_are_readable_by_name(spark, small_dir):
    staged = reports._staged(spark, small_dir)
    want = {name: df.count() for name, df in star.build_star(staged).items()} | {"stg_job_postings": staged.count()}
    for _ in range(2):
        assert {r.model: r.rows for r in reports.star_tables_by_name(spark, small_dir).collect()} == want
    assert spark.sql("SELECT count(*) AS n FROM fact_job_postings").first().n == want["fact_job_postings"]


def test_keys_of_facts_need_no_facts(spark, odd_dir):
    staged = reports._staged(spark, odd_dir)
    keys = star.fact_job_postings(staged).select("posting_id", "company_id", "location_id").distinct()
    assert keys.exceptAll(star.posting_keys(staged)).count() == star.posting_keys(staged).exceptAll(keys).count() == 0
    plan = reports.skill_demand_by_country(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and staged.where(F.lit(False)).count() == 0
