"""The raw postings table, kept in buckets so that a load batch rewrites few of them.

A bucket holds the rows whose job links share a hash.  Folding batches in writes
one new copy of the buckets that they touch, however many batches come together,
and nothing else.  Every row says from which step on it is in the table and at
which step it was replaced, a step being one batch.  A snapshot is a step and the
folder of every bucket, so there is one for each load batch, and all share their
rows.  Snapshots are recorded in numbered log files, one for each fold, which
appear whole or not at all.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from jobsight.sources.schemas import RAW_COLUMNS, RAW_FIELDS, _struct
from jobsight.sources.store import list_children, new_version, read_text, write_whole

# A new table has as many buckets as the cluster has cores, and at least these.
LEAST_BUCKETS = 16
# A row without steps is there at any.
STORED_SCHEMA = _struct(*RAW_FIELDS, ("_batch_id", LongType()), ("_from", LongType()), ("_until", LongType()))


@dataclass
class Snapshot:
    """The table after one load batch (None: as it began): its step, and a folder for every bucket that has rows."""

    batch_id: int | None
    step: int
    folders: dict[str, str]


class BucketedTable:
    """Raw postings under ``root``, with the batch that brought each row."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def exists(self) -> bool:
        return bool(self._logs())

    def create(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Begin the table with ``rows`` that no batch brought; its number of buckets stays."""
        buckets = buckets or self._new_buckets()
        written = self._write(_first_rows(rows).withColumn("bucket", _bucket(buckets)).repartition("bucket"))
        self._log(0, {"buckets": buckets, "before": written, "steps": 0, "batches": [], "progress": {}})

    def version(self) -> str:
        """Names the table's present state."""
        return self._logs()[-1]

    def progress(self) -> dict:
        """What the folds so far noted for a restart; nothing for a table that does not exist yet."""
        return self._read_log(self.version())["progress"] if self.exists() else {}

    def snapshots(self) -> list[Snapshot]:
        """All snapshots, in the order in which they were made."""
        found = []
        for name in self._logs():
            log = self._read_log(name)
            folders = log["before"]
            if not found:
                found.append(Snapshot(None, 0, folders))
            for step, (batch_id, changed) in enumerate(log["batches"], log.get("steps", 0) + 1):
                folders = folders | changed
                found.append(Snapshot(batch_id, step, folders))
        return found

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """The table at ``snapshot``, by default as it is now."""
        if snapshot is None:
            return self._present(self._now()).select(*RAW_COLUMNS)
        there = (F.col("_from") <= snapshot.step) & (F.col("_until").isNull() | (F.col("_until") > snapshot.step))
        return self._folders(snapshot.folders).where(there).select(*RAW_COLUMNS)

    def fold(self, rows: DataFrame, progress: dict, whole: bool = False, first: DataFrame | None = None) -> None:
        """Fold in ``rows`` of any load batches (``batch_id``), and make a snapshot for each batch.

        A link keeps the rows of its greatest batch, whatever order batches
        arrive in, and rows without a link all stay.  More rows of a batch seen
        before are added to it, or take their links' place if batches always come
        ``whole``.  ``progress`` is noted with the snapshots.  A table that does
        not exist yet begins with the rows ``first``, which are written together
        with the batches.  ``rows`` are read several times.
        """
        new = not self.exists()
        if new:
            buckets, now, steps = self._new_buckets(), {}, 0
        else:
            last = self._read_log(self.version())
            buckets, now, steps = self._read_log(self._logs()[0])["buckets"], self._now(), last.get("steps", 0) + len(last["batches"])
        arrived = rows.select(*RAW_COLUMNS, F.col("batch_id").alias("_batch_id"))
        batches = sorted(row[0] for row in arrived.select("_batch_id").distinct().collect())  # their numbers alone
        step_of = self.spark.createDataFrame(
            [(batch_id, step) for step, batch_id in enumerate(batches, steps + 1)], "_batch_id long, _from long")
        if new:
            present = _first_rows(first)
        else:
            touched = [str(row[0]) for row in arrived.select(_bucket(buckets)).distinct().collect()]
            present = self._present({b: now[b] for b in touched if b in now})
        every = present.unionByName(
            arrived.join(F.broadcast(step_of), "_batch_id").withColumn("_until", F.lit(None).cast("long")))
        dealt = every.withColumn("bucket", _bucket(buckets)).repartition("bucket")
        # A row that comes after a greater batch of its link is in no snapshot.
        written = self._write(dealt.withColumn("_until", _replaced(steps, whole)).where("_until IS NULL OR _until > _from"))
        # The new folders hold the rows of all these batches, and those that a new table begins with.
        self._log(len(self._logs()), ({"buckets": buckets} if new else {}) | {
            "before": written if new else now, "steps": steps, "progress": self.progress() | progress,
            "batches": [(batch_id, {} if at or new else written) for at, batch_id in enumerate(batches)]})

    def _new_buckets(self) -> int:
        return max(LEAST_BUCKETS, self.spark.sparkContext.defaultParallelism)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows by ``bucket``; returns the folder of each."""
        folder = f"data/{new_version()}"
        rows.select(*STORED_SCHEMA.names, "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        return {name[7:]: f"{folder}/{name}" for name in list_children(self.spark, f"{self.root}/{folder}")
                if name.startswith("bucket=")}

    def _present(self, folders: dict[str, str]) -> DataFrame:
        """The rows in ``folders`` that no batch has replaced."""
        return self._folders(folders).where("_until IS NULL")

    def _folders(self, folders: dict[str, str]) -> DataFrame:
        paths = [f"{self.root}/{path}" for path in folders.values()]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*paths).withColumn("_from", F.coalesce("_from", F.lit(0)))

    def _now(self) -> dict[str, str]:
        log = self._read_log(self.version())
        folders = dict(log["before"])
        for _, changed in log["batches"]:
            folders |= changed
        return folders

    def _logs(self) -> list[str]:
        return [name for name in list_children(self.spark, f"{self.root}/log") if name.endswith(".json")]

    def _read_log(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/log/{name}"))

    def _log(self, number: int, log: dict) -> None:
        write_whole(self.spark, f"{self.root}/log/{number:010}.json", json.dumps(log))


def _first_rows(rows: DataFrame) -> DataFrame:
    """``rows`` as they are stored when no batch brought them."""
    return rows.select(*RAW_COLUMNS, *[F.lit(v).cast("bigint").alias(c) for c, v in
                                       (("_batch_id", None), ("_from", 0), ("_until", None))])


def _loose() -> Column:
    """Sets rows without a link apart, as they have nothing in common; NULL for others."""
    return F.when(F.col("job_link").isNull(), F.xxhash64(*RAW_COLUMNS, "_batch_id"))


def _bucket(buckets: int) -> Column:
    """Rows without a link are spread, as nothing looks for them."""
    return F.pmod(F.coalesce(_loose(), F.xxhash64("job_link")), F.lit(buckets)).cast("int")


def _replaced(steps: int, whole: bool) -> Column:
    """The first step that brings the row's link in a greater batch; NULL if none does or it has no link."""
    order = F.coalesce("_batch_id", F.lit(-2**62)) * 2
    if whole:
        order += (F.col("_from") > steps).cast("int")
    # Rows are dealt by bucket already, so the window moves none.
    later = (Window.partitionBy("bucket", "job_link", _loose()).orderBy(order)
             .rangeBetween(1, Window.unboundedFollowing))
    return F.when(F.col("job_link").isNotNull(), F.min("_from").over(later))
