"""Readers for the tables of a data directory, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.session import ship_package
from jobsight.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (one Parquet dataset each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    Columns are matched by name, so a file with extra or reordered columns
    still reads into the declared layout.
    """
    ship_package(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])

