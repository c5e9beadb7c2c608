"""Sinks: versioned published tables and the raw postings snapshot store.

Nothing is overwritten in place.  Every write goes to a new version folder
and is marked complete by Spark's ``_SUCCESS`` file; readers take the newest
complete version.  A job that dies half-way therefore leaves the previous
version readable, and a retried job simply writes another version.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through Hadoop's file system (never over an existing one)."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (never over an existing one)."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; an existing one is an error."""
    fs, target, jvm = _fs(spark, path)
    part = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, part, text)
    if fs.exists(target) or not fs.rename(jvm.org.apache.hadoop.fs.Path(part), target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def fingerprint(text: str) -> str:
    """Short stable name for an input location, used to keep outputs apart."""
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:12]


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    return [v for v in list_children(spark, root)
            if v.startswith("v") and path_exists(spark, f"{root}/{v}/_SUCCESS")]


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and read it back."""
    path = f"{root}/{name}/{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, root: str, name: str,
                   schema: StructType | None = None) -> DataFrame | None:
    """Newest complete version of a published table, or None."""
    versions = complete_versions(spark, f"{root}/{name}")
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{name}/{versions[-1]}")


def content_version(spark: SparkSession, path: str) -> str:
    """Short name for the files now stored under ``path``, by name, size and time."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return "none"
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return fingerprint("\n".join(sorted(found)))


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let SQL read the Parquet files in ``path`` as table ``name``; an existing one is pointed there."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


class SnapshotStore:
    """The raw postings table kept as a sequence of complete snapshots.

    Each snapshot folder holds the whole table plus a ``_batches.json`` note
    listing every batch id folded in so far.  Applying a batch whose id is
    already listed is a no-op, so replays after a failure are harmless.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[str]:
        return [v for v in complete_versions(self.spark, self.root)
                if path_exists(self.spark, f"{self.root}/{v}/_batches.json")]

    def exists(self) -> bool:
        return bool(self.versions())

    def latest_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def read(self, path: str | None = None) -> DataFrame | None:
        path = path or self.latest_path()
        if path is None:
            return None
        return self.spark.read.schema(self.schema).parquet(path)

    def applied_batches(self) -> list[int]:
        path = self.latest_path()
        if path is None:
            return []
        return json.loads(read_text(self.spark, f"{path}/_batches.json"))

    def progress(self) -> dict:
        """The note that the writer of the latest snapshot left for its own restart."""
        path = self.latest_path()
        note = f"{path}/_progress.json"
        return json.loads(read_text(self.spark, note)) if path and path_exists(self.spark, note) else {}

    def write(self, df: DataFrame, batches: list[int], progress: dict | None = None) -> str:
        """Write a complete new snapshot that has folded in ``batches``."""
        path = f"{self.root}/{new_version()}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        if progress is not None:
            write_text(self.spark, f"{path}/_progress.json", json.dumps(progress))
        write_text(self.spark, f"{path}/_batches.json", json.dumps(sorted(set(batches))))
        return path
