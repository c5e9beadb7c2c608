"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds one Parquet dataset per table (see
:mod:`jobsight.sources.tables`).  Jobs that publish or store results write
under the session's shared folder (``spark.checkpoint.dir``, else the
warehouse), in a sub-folder named after the data folder, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import (
    activity, as_of, career_paths as paths, demand_levels, forecast, history, language, market, open_periods,
    pages, quality, reach, salaries, search, similarity, skills, star, titles, upsert, validation,
)
from jobsight.plans import pipeline
from jobsight.session import shared_dir
from jobsight.sources import store
from jobsight.sources.buckets import BucketedTable
from jobsight.sources.tables import read_table, table_path
from jobsight.streaming import ingest, outages

# Date stamped on staged rows by these jobs; callers of the operators pass their own.
RUN_DATE = dt.date(2027, 1, 1)
# Listing cards taken per crawl by the first-postings report (0 or None: all).
POSTINGS_PER_CRAWL = 200
# Keywords, place and window of the saved posting search.
SEARCH_KEYWORDS = ["data", "software", "engineer", "python", "sql", "c#", ".net", "cloud"]
SEARCH_PLACE = "Egypt"


def _out(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return shared_dir(spark, "out", store.fingerprint(tables_dir), *parts)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- posting activity -------------------------------------------------------

def repost_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repost_tracking(_t(spark, tables_dir, "scraped_postings"))


def posting_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.posting_lifetime(_t(spark, tables_dir, "scraped_postings"))


def stale_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links not scraped in the 30 days up to the latest scrape."""
    return activity.stale_postings(_t(spark, tables_dir, "raw_postings"),
                                   _t(spark, tables_dir, "scraped_postings"))


def posting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest load batch compared with the stored table."""
    return activity.posting_changes(_t(spark, tables_dir, "raw_postings"),
                                    _t(spark, tables_dir, "posting_loads"))


def duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.duplicate_descriptions(_t(spark, tables_dir, "scraped_postings"))


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_postings(_t(spark, tables_dir, "scraped_postings"))


def distinct_companies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_companies_approx(_t(spark, tables_dir, "scraped_postings"))


def text_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.text_quality_report(_t(spark, tables_dir, "scraped_postings"))


def company_hiring_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.company_hiring_activity(_t(spark, tables_dir, "scraped_postings"))


def emerging_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.emerging_roles(_t(spark, tables_dir, "scraped_postings"))


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved search over the 24 hours before the latest scrape (inclusive)."""
    scraped = _t(spark, tables_dir, "scraped_postings")
    end = scraped.agg(F.max("scraped_at")).first()[0]
    if end is None:
        return scraped.where(F.lit(False))
    return activity.search_postings(scraped, SEARCH_KEYWORDS, SEARCH_PLACE,
                                    end + dt.timedelta(microseconds=1))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped descriptions with mojibake repaired, NFKC applied and whitespace tidied."""
    return activity.normalized_descriptions(_t(spark, tables_dir, "scraped_postings"))


def conform_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.conform_postings(_t(spark, tables_dir, "scraped_postings"))


def company_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.company_entity_resolution(_t(spark, tables_dir, "scraped_postings"))


def validate_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule breaks of the stored table, written to a quarantine table."""
    broken = validation.validate_raw_postings(_t(spark, tables_dir, "raw_postings"))
    return store.publish(broken, _out(spark, tables_dir, "quarantine"), "raw_postings")


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.refetch_queue(_t(spark, tables_dir, "detail_pages"))


# --- skills and salaries in the stored table -----------------------------------

def top_skills_per_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_skills_per_occupation(_t(spark, tables_dir, "raw_postings"))


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.skill_cooccurrence(_t(spark, tables_dir, "raw_postings"))


def skill_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.skill_demand_trend(_t(spark, tables_dir, "posting_loads"))


def skill_salary_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.skill_salary_premium(_t(spark, tables_dir, "raw_postings"))


def salary_ranges_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_ranges_by_occupation(_t(spark, tables_dir, "raw_postings"))


def salary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_by_country(_t(spark, tables_dir, "raw_postings"))


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.salary_quantiles_approx(_t(spark, tables_dir, "raw_postings"))


def explode_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.explode_skills(_t(spark, tables_dir, "raw_postings"))


def split_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.split_locations(_t(spark, tables_dir, "raw_postings"))


# --- star schema -----------------------------------------------------------

def stg_job_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.stage_postings(_t(spark, tables_dir, "raw_postings"), RUN_DATE)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_job_postings(spark, tables_dir)


def _published(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    return store.publish(df, _out(spark, tables_dir, "star"), name)


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_company", star.dim_company(_staged(spark, tables_dir)))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_location",
                      star.dim_location(_staged(spark, tables_dir)))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_date", star.dim_date(_staged(spark, tables_dir)))


def dim_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_skills", star.dim_skills(_staged(spark, tables_dir)))


def fact_job_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "fact_job_postings",
                      star.fact_job_postings(_staged(spark, tables_dir)))


def fact_job_posting_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "fact_job_posting_skill",
                      star.fact_job_posting_skill(_staged(spark, tables_dir)))


def star_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six star tables, published from one staging pass and read back."""
    root = _out(spark, tables_dir, "star")
    star.publish_star(_staged(spark, tables_dir), root)
    return {name: store.read_published(spark, root, name) for name in star.STAR_TABLES}


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage once (written), build and write the six star tables, report their sizes."""
    root = _out(spark, tables_dir, "star")
    return star.publish_star(_staged(spark, tables_dir), root)


def star_tables_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema and make every model readable by its name in SQL."""
    root = _out(spark, tables_dir, "star")
    star.publish_star(_staged(spark, tables_dir), root)
    return star.name_star(spark, root)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(star_models(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(star_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(star.dim_skills(_staged(spark, tables_dir)))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationships(star_models(spark, tables_dir))


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.run_data_tests(star_models(spark, tables_dir))


def skill_demand_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return star.skill_demand_by_country(star.posting_keys(staged), star.dim_location(staged),
                                        star.fact_job_posting_skill(staged), star.dim_skills(staged))


def skill_demand_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills each employer asks for."""
    staged = _staged(spark, tables_dir)
    return star.skill_demand_by_company(star.posting_keys(staged), star.dim_company(staged),
                                        star.fact_job_posting_skill(staged), star.dim_skills(staged))


def salary_by_flexibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.salary_by_flexibility(_staged(spark, tables_dir))


def market_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market dashboard's figures with all subtotals."""
    return star.market_cube(_staged(spark, tables_dir))


def flexibility_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.flexibility_mix_by_country(_staged(spark, tables_dir))


def employment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.employment_type_mix(_staged(spark, tables_dir))


def career_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.career_moves(_t(spark, tables_dir, "raw_postings"))


def career_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From any occupation to any other by way of close ones, with the fewest skills to learn."""
    return paths.career_paths(career_moves(spark, tables_dir))


def skill_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly skill demand forecast for four weeks that the forecast has not seen."""
    loads = _t(spark, tables_dir, "posting_loads")
    return forecast.skill_demand_forecast(loads, market.skill_demand_trend(loads))


def repost_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.repost_intervals(_t(spark, tables_dir, "posting_sightings"))


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.posting_history(_t(spark, tables_dir, "posting_sightings"))


# --- pages ---------------------------------------------------------------------

def read_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.read_detail_pages(_t(spark, tables_dir, "detail_pages"))


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.scanned_details(_t(spark, tables_dir, "detail_pages"))


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_titles(_scanned(spark, tables_dir))


def extract_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_companies(_scanned(spark, tables_dir))


def extract_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_locations(_scanned(spark, tables_dir))


def jsonld_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.jsonld_descriptions(_scanned(spark, tables_dir))


def description_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.description_cascade(_scanned(spark, tables_dir))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.html_to_text(_scanned(spark, tables_dir))


def employment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.employment_types(_scanned(spark, tables_dir))


def job_flexibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.job_flexibility(_scanned(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable fetched pages with reasons, written to their own table."""
    bad = pages.quarantine_bad_pages(_t(spark, tables_dir, "listing_pages"),
                                     _t(spark, tables_dir, "detail_pages"))
    return store.publish(bad, _out(spark, tables_dir, "quarantine"), "pages")


def listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.listing_links(_t(spark, tables_dir, "listing_pages"))


def dedupe_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.dedupe_links(listing_links(spark, tables_dir))


def first_n_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.first_n_postings(dedupe_links(spark, tables_dir),
                                  read_detail_pages(spark, tables_dir), POSTINGS_PER_CRAWL)


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.listing_coverage(_t(spark, tables_dir, "listing_pages"),
                                  dedupe_links(spark, tables_dir),
                                  read_detail_pages(spark, tables_dir))


def scrape_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.scrape_postings(_t(spark, tables_dir, "listing_pages"),
                                 _t(spark, tables_dir, "detail_pages"))


# --- taxonomy and salaries -------------------------------------------------

def occupation_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.occupation_taxonomy(_t(spark, tables_dir, "occupation_titles"))


def salary_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.salary_histograms(_t(spark, tables_dir, "salary_payloads"))


def histogram_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.histogram_stats(salary_histograms(spark, tables_dir))


def ppp_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.ppp_series(_t(spark, tables_dir, "ppp_payloads"))


def latest_ppp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.latest_ppp(ppp_series(spark, tables_dir))


def localize_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.localize_salaries(histogram_stats(spark, tables_dir),
                                      latest_ppp(spark, tables_dir))


def salary_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salaries.salary_payload_audit(_t(spark, tables_dir, "salary_payloads"))


def match_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.match_titles(_t(spark, tables_dir, "scraped_postings"),
                               occupation_taxonomy(spark, tables_dir))


def match_titles_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.match_titles_blocked(_t(spark, tables_dir, "scraped_postings"),
                                       occupation_taxonomy(spark, tables_dir))


def price_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    scraped = _t(spark, tables_dir, "scraped_postings")
    matches = titles.match_titles(scraped, occupation_taxonomy(spark, tables_dir))
    return salaries.attach_salaries(scraped, matches, localize_salaries(spark, tables_dir))


def unmatched_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    scraped = _t(spark, tables_dir, "scraped_postings")
    matches = titles.match_titles(scraped, occupation_taxonomy(spark, tables_dir))
    local = localize_salaries(spark, tables_dir).select(F.col("title").alias("mapped_title"))
    counts = (scraped.where(F.col("job_title").isNotNull())
              .groupBy("job_title").agg(F.count(F.lit(1)).alias("postings")))
    return (matches.join(local, "mapped_title", "left_anti").join(counts, "job_title")
            .select("job_title", "mapped_title", "onet_score", "postings"))


# --- language and skills ---------------------------------------------------

def _profiles(spark: SparkSession, tables_dir: str) -> dict:
    return language.load_profiles(_t(spark, tables_dir, "language_profiles"))


def english_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.english_postings(_t(spark, tables_dir, "scraped_postings"),
                                     _profiles(spark, tables_dir))


def language_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.language_mix_by_day(_t(spark, tables_dir, "scraped_postings"),
                                        _profiles(spark, tables_dir))


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.documents(_t(spark, tables_dir, "scraped_postings"))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.split_sentences(_docs(spark, tables_dir))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.gate_flags(split_sentences(spark, tables_dir),
                             _t(spark, tables_dir, "word_lexicon"))


def trigger_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.trigger_sentences(_flagged(spark, tables_dir))


def task_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.task_sentences(_flagged(spark, tables_dir))


def match_skills_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.match_skills_full(_flagged(spark, tables_dir),
                                    _t(spark, tables_dir, "skill_phrases"))


def match_skills_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.match_skills_partial(_flagged(spark, tables_dir),
                                       _t(spark, tables_dir, "skill_phrases"))


def union_skill_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills matched fully or in part in each description, noise removed."""
    return skills.union_skill_matches(_flagged(spark, tables_dir), _docs(spark, tables_dir), _t(spark, tables_dir, "skill_phrases"))


def filter_noise_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.filter_noise_skills(match_skills_full(spark, tables_dir),
                                      _docs(spark, tables_dir),
                                      _t(spark, tables_dir, "skill_phrases"))


def skill_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    english = skills.english_documents(_t(spark, tables_dir, "scraped_postings"),
                                       _profiles(spark, tables_dir))
    return skills.extract_skill_lists(english, _t(spark, tables_dir, "skill_phrases"),
                                      _t(spark, tables_dir, "word_lexicon"))


def enrich_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English scraped postings in the raw layout with their skill lists."""
    scraped = _t(spark, tables_dir, "scraped_postings")
    return skills.enrich(scraped, _t(spark, tables_dir, "skill_phrases"),
                         _t(spark, tables_dir, "word_lexicon"), _profiles(spark, tables_dir))


# --- storage and streams ---------------------------------------------------

def upsert_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest load batch to the stored raw table (once)."""
    loads = _t(spark, tables_dir, "posting_loads")
    latest = loads.agg(F.max("batch_id")).first()[0]
    raw = _t(spark, tables_dir, "raw_postings")
    if latest is None:
        return raw
    return upsert.upsert_batch(spark, _out(
        spark, tables_dir, "raw_store", _versions(spark, tables_dir, "raw_postings", "posting_loads")), loads, latest, raw)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after all load batches, which leave a snapshot each."""
    root = _out(spark, tables_dir, "ingest", _versions(spark, tables_dir, "raw_postings", "posting_loads"))
    return ingest.incremental_ingest(
        spark, _t(spark, tables_dir, "raw_postings"), table_path(tables_dir, "posting_loads"),
        f"{root}/raw", f"{root}/checkpoint")


def live_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star schema, published anew whenever load batches have come in; one row a fact."""
    root = _out(spark, tables_dir, "live_star", _versions(spark, tables_dir, "raw_postings", "posting_loads"))

    def publish(raw) -> None:
        pipeline.publish_star_of(raw, f"{root}/star", RUN_DATE)

    ingest.incremental_ingest(
        spark, _t(spark, tables_dir, "raw_postings"), table_path(tables_dir, "posting_loads"),
        f"{root}/raw", f"{root}/checkpoint", after_fold=publish)
    publish(BucketedTable(spark, f"{root}/raw"))
    return pipeline.facts_in_words(spark, f"{root}/star")


def stream_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _out(spark, tables_dir, "new_postings", _versions(spark, tables_dir, "scraped_postings"))
    return ingest.stream_new_postings(spark, table_path(tables_dir, "scraped_postings"),
                                      f"{root}/table", f"{root}/checkpoint")


def stream_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _out(spark, tables_dir, "skill_counts", _versions(spark, tables_dir, "posting_loads"))
    return ingest.stream_skill_counts(spark, table_path(tables_dir, "posting_loads"),
                                      f"{root}/table", f"{root}/checkpoint")


def stream_crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _out(spark, tables_dir, "crawl_health", _versions(spark, tables_dir, "listing_pages", "detail_pages"))
    return ingest.stream_crawl_health(spark, table_path(tables_dir, "listing_pages"),
                                      table_path(tables_dir, "detail_pages"),
                                      f"{root}/table", f"{root}/checkpoint")


def run_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest crawl day from its pages to priced postings, stored and published."""
    return pipeline.run_day(spark, tables_dir, _day_root(spark, tables_dir), RUN_DATE)


def salary_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting priced with what was known at its time."""
    return as_of.salary_as_of(*[_t(spark, tables_dir, name) for name in (
        "posting_sightings", "occupation_titles", "salary_payloads", "ppp_payloads")])


def competing_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_periods.competing_postings(_t(spark, tables_dir, "posting_sightings"))


def posting_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_periods.posting_survival(_t(spark, tables_dir, "posting_sightings"))


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_levels.demand_change_points(_t(spark, tables_dir, "posting_loads"))


def reach_over_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies hiring per country from every month to every later one, from stored daily sketches."""
    scraped = _t(spark, tables_dir, "scraped_postings")
    stored = reach.DailyReach(spark, _out(spark, tables_dir, "reach", _versions(spark, tables_dir, "scraped_postings")))
    stored.add(scraped)
    return stored.over(reach.month_spans(scraped))


def crawl_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of failed fetches in both page tables, read as streams."""
    return outages.crawl_outages(
        spark, table_path(tables_dir, "listing_pages"), table_path(tables_dir, "detail_pages"),
        _out(spark, tables_dir, "outages", _versions(spark, tables_dir, "listing_pages", "detail_pages")))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best postings for every phrase of the skill dictionary."""
    phrases = _t(spark, tables_dir, "skill_phrases").select(F.col("phrase").alias("query"))
    return search.ranked_search(_t(spark, tables_dir, "scraped_postings"), phrases)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest crawl day end to end; returns the data-test report of the published star."""
    run_day(spark, tables_dir)
    return quality.run_data_tests(pipeline.published_star(spark, _day_root(spark, tables_dir)))


def _day_root(spark: SparkSession, tables_dir: str) -> str:
    # One raw table for all days to come; only another table to begin with starts a new one.
    return _out(spark, tables_dir, "daily", _versions(spark, tables_dir, "raw_postings"))


def backfill_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawl day run into one raw table, with what each day brought."""
    root = _out(spark, tables_dir, "backfill", _versions(spark, tables_dir, "raw_postings"))
    return pipeline.run_all_days(spark, tables_dir, root, RUN_DATE)


def _versions(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Changes with the tables' files, so that stored results are never taken for those of new data."""
    return store.fingerprint(" ".join(store.content_version(spark, table_path(tables_dir, n)) for n in names))
