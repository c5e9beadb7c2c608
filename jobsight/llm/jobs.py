"""Corpus jobs over a data folder: one function of (spark, folder) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import (
    alignment,
    decontamination,
    near_duplicates,
    packing,
    quality,
    secrets,
    simhash,
    token_files,
    url_filter,
    web_archive,
)
from jobsight.session import save_table

# Documents that score below this are rejected.
LEAST_QUALITY = 0.3
URL_RULES = [url_filter.Rule(*rule) for rule in (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"))]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the plain kinds."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s.kind.isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id", *map(_count, secrets.BASE_KINDS),
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read back from the token files written."""
    files = token_files.write_token_files(_table(spark, folder, "documents"),
                                          _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), end_id=0)


def _quality_scores(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    return quality.score_quality(docs, _table(spark, folder, "labels"),
                                 training=quality.fold("doc_id") != 0,
                                 calibrating=quality.fold("doc_id") == quality.CALIBRATION_FOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of the labels that is held out."""
    return _quality_scores(spark, folder, _table(spark, folder, "documents")).select(
        "doc_id", (quality.fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: 85 % of three-word shingles in common."""
    groups = near_duplicates.group_near_duplicates(
        _table(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of those that differ in three bits at most."""
    return simhash.group_by_simhash(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens in two tokenizers are linked, and how common their links are."""
    return alignment.align_tokenizers(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                      _tokenizer("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives written."""
    archives = web_archive.write_archives(_table(spark, folder, "pages"))
    return web_archive.read_captures(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, and the rule that says so."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in which a benchmark item occurs, word for word or paraphrased."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


# Stages of the corpus pipeline: functions of (spark, documents, folder).


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score does not reject them; those without a key stay."""
    poor = save_table(_quality_scores(spark, folder, docs).where(F.col("score") < LEAST_QUALITY).select("doc_id"))
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80 % of five-word shingles in common."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return decontamination.drop_contaminated(docs, _table(spark, folder, "benchmark")).select(docs.columns)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by the kind of secret."""
    return secrets.mask_secrets(docs)


def pack_kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)
