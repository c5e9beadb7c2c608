"""Fold enriched load batches into the stored raw postings table.

The raw table is kept as complete Parquet snapshots (see
:class:`jobsight.sources.store.SnapshotStore`).  Folding a batch writes a
new snapshot and records the batch id, so re-applying an applied batch
changes nothing and a failed write leaves the previous snapshot in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from jobsight.sources.store import SnapshotStore


def upsert(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows whose link is NULL or absent from the batch, plus every batch row.

    Links compare as exact strings; NULL links never match, and a link
    repeated in the batch keeps all its rows.
    """
    rows = batch.select(*RAW_COLUMNS)
    if stored is None:
        return rows
    links = batch.where(F.col("job_link").isNotNull()).select("job_link").distinct()
    kept = stored.select(*RAW_COLUMNS).join(links, "job_link", "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(rows)


def upsert_batch(spark: SparkSession, store_root: str, loads: DataFrame, batch_id: int,
                 initial: DataFrame | None = None) -> DataFrame:
    """Apply load batch ``batch_id`` to the raw table stored under ``store_root``.

    With no snapshot yet, ``initial`` (or, if None, nothing) is the stored
    table.  A batch already applied is skipped and the latest snapshot is
    returned as it is.
    """
    store = SnapshotStore(spark, store_root, RAW_SCHEMA)
    applied = store.applied_batches()
    if batch_id in applied:
        return store.read()
    current = store.read() if store.exists() else initial
    batch = loads.where(F.col("batch_id") == F.lit(batch_id))
    path = store.write(upsert(current, batch), applied + [batch_id])
    return store.read(path)
