"""Upserts, incremental ingest and streams: replays are harmless, restarts lose nothing."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsight.operators import star
from jobsight.operators.upsert import upsert, upsert_batch
from jobsight.plans import reports
from jobsight.sources.schemas import RAW_COLUMNS, RAW_FIELDS
from jobsight.sources.buckets import BucketedTable
from jobsight.sources.tables import read_table
from oracle import rows_of


def rows(df, columns=RAW_COLUMNS):
    return rows_of(df.toPandas(), list(columns))


def chunks(ids, parts=4):
    """Split sorted batch ids into ``parts`` runs of consecutive ids."""
    size = max(1, -(-len(ids) // parts))
    return [ids[i:i + size] for i in range(0, len(ids), size)]


def land(df, folder, groups, first=0, key="batch_id"):
    """Write each group of batches as its own Parquet folder (one stream file each)."""
    for i, group in enumerate(groups, start=first):
        (df.where(F.col(key).isin(*group)).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i:04d}")))


def split_by_batch(df, folder, key="batch_id"):
    ids = sorted(r[0] for r in df.select(key).distinct().collect())
    land(df, folder, chunks(ids), key=key)
    return ids


def ordered_upserts_expected(raw, loads):
    """Applying every batch in ascending id order, worked out row by row in pandas.

    Stored rows survive when their link is NULL or in no batch; a batch row
    survives when its link is NULL or its batch is the link's greatest.
    """
    stored, batches = raw.toPandas(), loads.toPandas()
    greatest = batches.dropna(subset=["job_link"]).groupby("job_link")["batch_id"].max()
    keep_stored = stored["job_link"].isna() | ~stored["job_link"].isin(greatest.index)
    top = batches["job_link"].map(greatest)
    keep_batch = batches["job_link"].isna() | (batches["batch_id"] == top)
    return pd.concat([stored[keep_stored][RAW_COLUMNS], batches[keep_batch][RAW_COLUMNS]])


def test_upsert_keeps_null_links_and_replaces_by_link(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_postings")
    loads = read_table(spark, odd_dir, "posting_loads")
    batch_id = loads.agg(F.max("batch_id")).first()[0]
    batch = loads.where(F.col("batch_id") == batch_id)
    result = upsert(raw, batch)
    links = {r[0] for r in batch.select("job_link").collect() if r[0] is not None}
    kept = raw.where(F.col("job_link").isNull() | ~F.col("job_link").isin(*links))
    assert result.count() == kept.count() + batch.count()


def test_upsert_batch_is_idempotent(spark, odd_dir, scratch_dir):
    raw = read_table(spark, odd_dir, "raw_postings")
    loads = read_table(spark, odd_dir, "posting_loads")
    batch_id = loads.agg(F.min("batch_id")).first()[0]
    root = os.path.join(scratch_dir, "raw")
    once = rows(upsert_batch(spark, root, loads, batch_id, raw))
    twice = rows(upsert_batch(spark, root, loads, batch_id, raw))
    assert once == twice
    assert once == rows(upsert(raw, loads.where(F.col("batch_id") == batch_id)))


def test_every_snapshot_equals_the_batches_so_far(spark, odd_dir, scratch_dir):
    raw, loads = read_table(spark, odd_dir, "raw_postings"), read_table(spark, odd_dir, "posting_loads")
    table = BucketedTable(spark, os.path.join(scratch_dir, "table"))
    table.create(raw, buckets=5)
    ids = sorted(r[0] for r in loads.select("batch_id").distinct().collect())
    table.fold(loads, {})
    for place in (1, len(ids) // 2, len(ids)):
        want = ordered_upserts_expected(raw, loads.where(F.col("batch_id") <= ids[place - 1]))
        assert rows(table.read(table.snapshots()[place])) == rows_of(want, RAW_COLUMNS)
    # A batch that always comes whole replaces what it brought before.
    link = loads.where("job_link IS NOT NULL AND batch_id = %d" % ids[-1]).limit(1)
    for _ in range(2):
        table.fold(link, {}, whole=True)
        assert table.read().where(F.col("job_link") == link.first().job_link).count() == 1


def test_many_batches_at_once_store_each_row_once(spark, scratch_dir):
    # Ten links that eight batches bring again and again, made up for this test.
    loads = spark.range(80).select(
        *[(F.concat(F.lit("link"), F.col("id") % 10) if c == "job_link" else F.lit(None)).cast(t).alias(c)
          for c, t in RAW_FIELDS], (F.floor(F.col("id") / 10) + 1).alias("batch_id"))
    table = BucketedTable(spark, os.path.join(scratch_dir, "table"))
    table.create(loads.where("batch_id = 1"), buckets=2)
    table.fold(loads, {})
    assert spark.read.option("recursiveFileLookup", True).parquet(os.path.join(table.root, "data")).count() == 10 + 90
    snapshots = table.snapshots()
    assert [table.read(s).count() for s in snapshots] == [10] * 9 and table.read().count() == 10
    # One that arrives late is in the table for no link that a greater batch has brought.
    table.fold(loads.where("batch_id = 1").withColumn("batch_id", F.lit(0)), {})
    assert table.read().count() == table.read(table.snapshots()[-1]).count() == 10
    assert [table.read(s).count() for s in snapshots] == [10] * 9


def test_live_star_follows_the_batches(spark, odd_dir):
    facts = reports.live_star_schema(spark, odd_dir)
    final = reports.incremental_ingest(spark, odd_dir)
    staged = star.stage_postings(final, reports.RUN_DATE)
    assert facts.count() == star.fact_job_postings(staged).count()
    assert facts.agg(F.sum("skills")).first()[0] > 0
