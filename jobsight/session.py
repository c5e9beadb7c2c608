"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on; each is applied only where the session
# leaves it unset, so a cluster's own configuration always wins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "jobsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    The Spark UI stays off.  ``conf`` overrides the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                "spark.sql.session.timeZone": "UTC"}
    settings.update(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's checkpoint directory.

    The checkpoint directory is read from ``spark.checkpoint.dir`` and keeps
    its scheme, so it names the same place for every process.  Sessions
    without that setting (tests, a single machine) use the warehouse folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), "jobsight", *parts])


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark, "checkpoints", uuid.uuid4().hex))
    return df.checkpoint(eager=True)


def save_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage like a checkpoint, keeps the data columnar, and
    gives later joins the table's true size.
    """
    path = shared_dir(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once).

    The package's modules are zipped in memory, written to the shared folder
    through Hadoop's file system (so any shared storage works), and added
    with ``addPyFile``; Arrow-batched functions defined here then run on
    every executor.
    """
    from jobsight.sources.store import write_bytes

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    arc = os.path.join("jobsight", os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    target = shared_dir(spark, "pyfiles", uuid.uuid4().hex, "jobsight.zip")
    write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


# Texts and pages are long: a thousand at a time fill a batch well, and more only take memory.
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and let Python workers take long texts in small batches."""
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(_BATCH_ROWS[0]):  # the cluster's own setting wins
        spark.conf.set(*_BATCH_ROWS)


def task_slots(spark: SparkSession) -> int:
    """Partitions for a costly stage: the configured shuffle width, and at least one per slot."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over at least the cluster's task slots.

    Used before stages whose cost per input byte is high (trigram and token
    explosions, page scans in Python): a small input that arrives as one
    Parquet row group, or a shuffle that adaptive execution would coalesce
    by bytes, would otherwise run such a stage as a single task.  The count
    comes from the configuration, so no upstream work runs to find it.
    """
    return df.repartition(task_slots(df.sparkSession), *keys)


def spread_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`spread`, but only when ``df`` is read from fewer files than task slots.

    Larger scans already span the slots and are processed where they are
    read, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= slots:
        return df
    return df.repartition(slots, *keys)
