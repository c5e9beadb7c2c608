"""Language detection by character-trigram profiles.

A description's score for a language is the sum, over all its overlapping
lower-cased trigrams (with multiplicity), of the profile's log weight, with
a fixed penalty for trigrams the profile lacks:

    score(lang) = sum over matched trigrams of (w + 15)  -  15 * trigram_count

Trigrams are exploded JVM-side, meet the profile table in a join (a broadcast
one as long as the profiles are small), and are summed
per description with map-side partial aggregation, so only a few numbers
per description are shuffled.  Each distinct description is scored once
and its language joined back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import md5_hex, utc_date
from jobsight.session import spread

# Log weight assumed for a trigram missing from a language's profile.
MISSING_TRIGRAM = -15.0
UNKNOWN = "unknown"


@dataclass
class Profiles:
    """The trigram profile table and its (few) languages."""
    table: DataFrame
    languages: list[str]


def load_profiles(profiles: DataFrame) -> Profiles:
    """Profile rows (one per language and trigram) as gains over a missing trigram."""
    languages = sorted(r["lang"] for r in profiles.select("lang").distinct().collect())
    table = profiles.select(F.col("ngram").alias("gram"), "lang",
                            (F.col("log_weight") - F.lit(MISSING_TRIGRAM)).alias("_gain"))
    return Profiles(table, languages)


def trigrams(text: Column) -> Column:
    """Every run of three consecutive code points of ``text``, overlapping.

    One regular-expression pass with a capturing look-ahead yields all of
    them (Java's '.' takes a whole code point), which is far cheaper than
    slicing the string per position.
    """
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))"), 1)


def doc_languages(docs: DataFrame, profiles: Profiles, key: str = "doc",
                  text: str = "text") -> DataFrame:
    """(key, lang) for every distinct key: the strictly best-scoring language.

    Ties, NULL text and text shorter than three code points give 'unknown'.
    """
    lowered = docs.select(key, F.lower(F.col(text)).alias("_t"))
    sized = (lowered.groupBy(key)
             .agg(F.max(F.greatest(F.length("_t") - 2, F.lit(0))).alias("_n"),
                  F.count(F.lit(1)).alias("_copies")))
    grams = lowered.select(key, F.explode(trigrams(F.col("_t"))).alias("gram"))
    # Callers pass distinct keys; should a key repeat, its k copies are
    # summed k times and the division by k below undoes that.
    gains = (grams.join(profiles.table, "gram")
             .groupBy(key).agg(*[F.sum(F.when(F.col("lang") == lang, F.col("_gain")))
                                 .alias(f"_g_{i}") for i, lang in enumerate(profiles.languages)]))
    scored = sized.join(gains, key, "left")
    scores = [(F.coalesce(F.col(f"_g_{i}"), F.lit(0.0)) / F.col("_copies")
               + F.lit(MISSING_TRIGRAM) * F.col("_n")) for i in range(len(profiles.languages))]
    if not scores:
        return scored.select(key, F.lit(UNKNOWN).alias("lang"))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    winners = F.filter(F.array(*[F.when(s == best, F.lit(lang))
                                 for s, lang in zip(scores, profiles.languages)]),
                       lambda x: x.isNotNull())
    lang = (F.when(F.col("_n") <= 0, F.lit(UNKNOWN))
            .when(F.size(winners) == 1, winners[0]).otherwise(F.lit(UNKNOWN)))
    return scored.select(key, lang.alias("lang"))


def with_language(df: DataFrame, profiles: Profiles, text: str = "job_description") -> DataFrame:
    """``df`` with a ``lang`` column detected from its ``text`` column."""
    keyed = df.withColumn("_doc", md5_hex(F.col(text)))
    # Deduplicate first (combined map-side), then spread only distinct texts.
    docs = spread(keyed.where(F.col("_doc").isNotNull())
                  .select("_doc", F.col(text).alias("text")).dropDuplicates(["_doc"]), "_doc")
    langs = doc_languages(docs, profiles, key="_doc")
    return (keyed.join(langs, "_doc", "left")
            .withColumn("lang", F.coalesce(F.col("lang"), F.lit(UNKNOWN))).drop("_doc"))


def english_postings(postings: DataFrame, profiles: Profiles, lang: str = "en") -> DataFrame:
    """Rows whose description is detected as English; columns unchanged."""
    return (with_language(postings, profiles).where(F.col("lang") == lang)
            .select(*postings.columns))


def language_mix_by_day(scraped: DataFrame, profiles: Profiles) -> DataFrame:
    """Scraped rows per UTC day of scraping and detected language."""
    return (with_language(scraped, profiles)
            .groupBy(utc_date("scraped_at").alias("day"), "lang")
            .agg(F.count(F.lit(1)).alias("rows")))


ENGLISH_POSTINGS_SQL = f"""
with docs as (
  select distinct job_description as d from scraped_postings
  where job_description is not null and length(job_description) >= 3
), grams as (
  select d, substring(lower(d), i, 3) as g
  from docs, range(1, length(d) - 1) as t(i)
), counted as (select d, g, count(*) as c from grams group by all),
totals as (select d, sum(c) as t from counted group by d),
langs as (select distinct lang from language_profiles),
adj as (
  select c.d, p.lang, sum(c.c * (p.log_weight - ({MISSING_TRIGRAM}))) as a
  from counted c join language_profiles p on p.ngram = c.g group by all
), scores as (
  select t.d, l.lang, coalesce(a.a, 0) + t.t * ({MISSING_TRIGRAM}) as s
  from totals t cross join langs l left join adj a on a.d = t.d and a.lang = l.lang
), en as (
  select d from scores group by d
  having max(s) filter (where lang = 'en') > coalesce(max(s) filter (where lang <> 'en'), -1e308)
)
select s.* from scraped_postings s where s.job_description in (select d from en)
"""
