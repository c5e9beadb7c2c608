"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, written as
Parquet and read again, so a run that loses machines repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobsight.llm import jobs
from jobsight.session import shared_dir

STAGES = [
    ("quality", jobs.keep_good_documents),
    ("near duplicates", jobs.keep_one_of_near_duplicates),
    ("benchmark decontamination", jobs.keep_uncontaminated),
    ("secrets", jobs.mask_document_secrets),
    ("packing", jobs.pack_kept_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last one's result."""
    folder = shared_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
