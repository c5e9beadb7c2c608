"""Declared schemas of every table the library reads or writes.

Types are declared rather than inferred, so an empty first batch or a batch
whose salary columns are all NULL still yields the right column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eight columns a scraped posting carries, in their fixed order.
POSTING_FIELDS = [
    ("company", StringType()),
    ("company_url", StringType()),
    ("location", StringType()),
    ("job_link", StringType()),
    ("job_title", StringType()),
    ("job_description", StringType()),
    ("employment_type", StringType()),
    ("job_flexibility", StringType()),
]

# The seven salary columns; all NULL together when a posting is not priced.
SALARY_FIELDS = [
    ("mapped_onet_title", StringType()),
    ("onet_score", DoubleType()),
    ("mean_salary_egp", DoubleType()),
    ("median_salary_egp", DoubleType()),
    ("p10_salary_egp", DoubleType()),
    ("p90_salary_egp", DoubleType()),
    ("salary_datapoints", LongType()),
]

SKILL_FIELDS = [
    ("hard_skills", StringType()),
    ("soft_skills", StringType()),
]

POSTING_COLUMNS = [n for n, _ in POSTING_FIELDS]
SALARY_COLUMNS = [n for n, _ in SALARY_FIELDS]
# The 15-column layout of a priced but not yet enriched posting.
CONFORMED_FIELDS = POSTING_FIELDS + SALARY_FIELDS
CONFORMED_COLUMNS = [n for n, _ in CONFORMED_FIELDS]
# The 17-column layout of the stored raw postings table.
RAW_FIELDS = POSTING_FIELDS + SALARY_FIELDS + SKILL_FIELDS
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

CONFORMED_SCHEMA = _struct(*CONFORMED_FIELDS)
RAW_SCHEMA = _struct(*RAW_FIELDS)

SCRAPED_SCHEMA = _struct(("batch_id", LongType()), ("scraped_at", TimestampType()),
                         *POSTING_FIELDS)
LOADS_SCHEMA = _struct(("batch_id", LongType()), ("loaded_at", TimestampType()),
                       *RAW_FIELDS)

LISTING_PAGES_SCHEMA = _struct(
    ("page_id", LongType()), ("crawl_id", LongType()), ("page_no", IntegerType()),
    ("status", IntegerType()), ("fetched_at", TimestampType()), ("html", StringType()))
DETAIL_PAGES_SCHEMA = _struct(
    ("page_id", LongType()), ("url", StringType()), ("status", IntegerType()),
    ("fetched_at", TimestampType()), ("html", StringType()))

OCCUPATION_TITLES_SCHEMA = _struct(("title_pos", LongType()), ("Title", StringType()))
SALARY_PAYLOADS_SCHEMA = _struct(("title", StringType()), ("fetched_at", TimestampType()),
                                 ("body", StringType()))
PPP_PAYLOADS_SCHEMA = _struct(("fetched_at", TimestampType()), ("body", StringType()))
SKILL_PHRASES_SCHEMA = _struct(("skill_id", StringType()), ("skill_name", StringType()),
                               ("skill_type", StringType()), ("phrase", StringType()))
WORD_LEXICON_SCHEMA = _struct(("token", StringType()), ("vector", ArrayType(FloatType())),
                              ("pos", StringType()), ("tag", StringType()))
LANGUAGE_PROFILES_SCHEMA = _struct(("lang", StringType()), ("ngram", StringType()),
                                   ("log_weight", DoubleType()))

SIGHTINGS_SCHEMA = _struct(
    ("batch_id", LongType()), ("scraped_at", TimestampType()), ("job_link", StringType()),
    ("posted_on", DateType()), ("company", StringType()), ("job_title", StringType()),
    ("location", StringType()), ("employment_type", StringType()), ("job_flexibility", StringType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_postings": RAW_SCHEMA,
    "scraped_postings": SCRAPED_SCHEMA,
    "posting_loads": LOADS_SCHEMA,
    "posting_sightings": SIGHTINGS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "detail_pages": DETAIL_PAGES_SCHEMA,
    "occupation_titles": OCCUPATION_TITLES_SCHEMA,
    "salary_payloads": SALARY_PAYLOADS_SCHEMA,
    "ppp_payloads": PPP_PAYLOADS_SCHEMA,
    "skill_phrases": SKILL_PHRASES_SCHEMA,
    "word_lexicon": WORD_LEXICON_SCHEMA,
    "language_profiles": LANGUAGE_PROFILES_SCHEMA,
}

# Output schemas of the star schema.
STAGING_FIELDS = [
    ("company_name", StringType()), ("company_url", StringType()),
    ("city", StringType()), ("governorate", StringType()), ("country", StringType()),
    ("job_url", StringType()), ("job_title", StringType()),
    ("job_description", StringType()), ("employment_type", StringType()),
    ("job_flexibility", StringType()),
    *SALARY_FIELDS,
    ("posting_date", DateType()),
    *SKILL_FIELDS,
]
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]

