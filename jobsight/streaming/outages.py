"""Stretches of time in which the crawler's fetches kept failing, found while pages stream in.

Arriving fetches are stored by day, reduced to their time and outcome.  Outages
near the arrived times are then worked out again from these few columns, so late
fetches correct, extend or join outages reported earlier, however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from jobsight.functions.text import utc_date
from jobsight.sources.schemas import DETAIL_PAGES_SCHEMA, LISTING_PAGES_SCHEMA, _struct
from jobsight.sources.store import SnapshotStore, new_version
from jobsight.streaming.ingest import file_stream

# Statuses after which the crawler tries again.
RETRIED = (429, 500, 502, 503, 504)
GAP_SECONDS = 300
OUTAGE_SCHEMA = _struct(("source", StringType()), ("started_at", TimestampType()), ("ended_at", TimestampType()),
                        ("failures", LongType()), ("succeeded", LongType()))
_FETCHES = "source string, fetched_at timestamp, failed boolean, succeeded boolean, day date"


def fetches(pages: DataFrame, source: str) -> DataFrame:
    """Each fetch's time and outcome."""
    return pages.select(F.lit(source).alias("source"), "fetched_at", F.col("status").isin(*RETRIED).alias("failed"),
                        (F.col("status") < 400).alias("succeeded"), utc_date("fetched_at").alias("day"))


def outages(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Longest runs of failed fetches at most ``gap_seconds`` apart, with the fetches that succeeded meanwhile.

    Failures are put in order day by day; a second step over one row a day joins
    the runs that go on past midnight, so no task sees more than a day.
    """
    failed = log.where("failed").groupBy("source", "day", "fetched_at").agg(F.count(F.lit(1)).alias("failures"))
    own_day = Window.partitionBy("source", "day").orderBy("fetched_at")
    apart = F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(own_day)) > gap_seconds * 1_000_000
    runs = (failed.withColumn("run", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(own_day))
            .groupBy("source", "day", "run")
            .agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b"), F.sum("failures").alias("failures")))
    # From here on there is a row for each run, not for each fetch.
    in_time = Window.partitionBy("source").orderBy("a")
    apart = F.unix_micros("a") - F.unix_micros(F.lag("b").over(in_time)) > gap_seconds * 1_000_000
    found = (runs.withColumn("outage", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(in_time))
             .groupBy("source", "outage")
             .agg(F.min("a").alias("started_at"), F.max("b").alias("ended_at"), F.sum("failures").alias("failures")))
    days = found.withColumn("day", F.explode(F.sequence(utc_date("started_at"), utc_date("ended_at"))))
    good = log.where("succeeded").select("source", "day", "fetched_at")
    meanwhile = (good.join(days, ["source", "day"]).where("fetched_at BETWEEN started_at AND ended_at")
                 .groupBy("source", "outage").agg(F.count(F.lit(1)).alias("succeeded")))
    return found.join(meanwhile, ["source", "outage"], "left").na.fill(0, ["succeeded"]).select(*OUTAGE_SCHEMA.names)


def _update(log: DataFrame, known: DataFrame, arrived: DataFrame, gap_seconds: int) -> DataFrame:
    """``known`` outages corrected for the fetches that ``arrived``, which ``log`` already holds."""
    gap = F.expr(f"interval {gap_seconds} seconds")
    # One stretch of time for each source, widened to all outages that it touches.
    reach = arrived.groupBy("source").agg((F.min("fetched_at") - gap).alias("a"), (F.max("fetched_at") + gap).alias("b"))
    touching = (known.join(F.broadcast(reach), "source").where("started_at <= b AND ended_at >= a"))
    wide = (reach.unionByName(touching.select("source", F.col("started_at").alias("a"), F.col("ended_at").alias("b")))
            .groupBy("source").agg(F.unix_micros(F.min("a")), F.unix_micros(F.max("b"))))
    rows = wide.collect()  # one row a source
    inside = F.lit(False)
    untouched = F.lit(True)
    for source, *span in rows:
        own, (a, b) = F.col("source") == source, (F.timestamp_micros(F.lit(micros)) for micros in span)
        inside |= own & F.col("day").between(utc_date(a), utc_date(b)) & F.col("fetched_at").between(a, b)
        untouched &= ~(own & (F.col("started_at") <= b) & (F.col("ended_at") >= a))
    return known.where(untouched).unionByName(outages(log.where(inside), gap_seconds))


def crawl_outages(spark: SparkSession, listing_path: str, detail_path: str, root: str,
                  gap_seconds: int = GAP_SECONDS, files_per_trigger: int | None = None) -> DataFrame:
    """Read both page tables as streams and return all outages so far.

    A micro-batch that is replayed after a stop is stored again under a name that
    only its own snapshot lists, so nothing is counted twice.
    """
    store = SnapshotStore(spark, f"{root}/outages", OUTAGE_SCHEMA)

    def apply(arrived: DataFrame, epoch_id: int) -> None:
        progress = store.progress()
        if progress.get("epoch", -1) >= epoch_id:
            return
        part = f"{root}/fetches/{new_version()}"
        arrived.write.partitionBy("day").parquet(part)
        parts = [*progress.get("parts", []), part]
        own = spark.read.schema(_FETCHES).parquet(part)
        log = own
        for path in parts[:-1]:
            log = log.unionByName(spark.read.schema(_FETCHES).parquet(path))
        known = store.read() if store.exists() else spark.createDataFrame([], OUTAGE_SCHEMA)
        store.write(_update(log, known, own, gap_seconds), [], {"epoch": epoch_id, "parts": parts})

    both = fetches(file_stream(spark, listing_path, LISTING_PAGES_SCHEMA, files_per_trigger), "listing").unionByName(
        fetches(file_stream(spark, detail_path, DETAIL_PAGES_SCHEMA, files_per_trigger), "detail"))
    query = (both.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read() if store.exists() else spark.createDataFrame([], OUTAGE_SCHEMA)
