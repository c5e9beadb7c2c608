"""Near-duplicate descriptions and company entity resolution.

Near duplicates use MinHash signatures with locality-sensitive banding to
find candidate pairs, then verify every candidate with its exact Jaccard
similarity, so reported scores are exact.  Identical shingle sets are
collapsed first, so a description copied under many links is compared once.

Company variants are linked through shared company pages and equal
normalised names; entities are the connected components of
the (company, key) link table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import collapse_ws, split_ws, strip_ws
from jobsight.operators.components import connected_components
from jobsight.session import spread

SHINGLE_WORDS = 5
# Bands x rows per band = number of MinHash functions.  With 5 rows and 24
# bands a pair at Jaccard 0.8 becomes a candidate with probability > 0.999,
# and one at 0.5 with probability about 0.53 (then dropped by verification).
LSH_BANDS = 24
LSH_ROWS = 5
MIN_JACCARD = 0.7


def latest_descriptions(scraped: DataFrame) -> DataFrame:
    """Per non-NULL link, the description of its latest row (ties: greatest text)."""
    return (scraped.where(F.col("job_link").isNotNull())
            .groupBy("job_link")
            .agg(F.max(F.struct("scraped_at", "job_description")).alias("_l"))
            .select("job_link", F.col("_l.job_description").alias("text"))
            .where(F.col("text").isNotNull()))


def shingle_hashes(words: Column, k: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct 64-bit hashes of the k-word shingles of a word array.

    ``words`` must be a column reference (not an expression), since the
    shingle lambda reads it once per position.  Fewer than k words make a
    single shingle.
    """
    n = F.size(words)
    shingles = F.when(n < k, F.array(F.array_join(words, " "))).otherwise(
        F.transform(F.sequence(F.lit(1), n - k + 1),
                    lambda i: F.array_join(F.slice(words, i, k), " ")))
    return F.array_sort(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))))


def near_duplicate_postings(scraped: DataFrame, min_jaccard: float = MIN_JACCARD,
                            bands: int = LSH_BANDS, rows: int = LSH_ROWS) -> DataFrame:
    """Pairs of links (link_a < link_b) whose descriptions have Jaccard >= ``min_jaccard``."""
    words = spread(latest_descriptions(scraped), "job_link").select(
        "job_link", split_ws(F.lower(F.col("text"))).alias("words"))
    docs = words.select("job_link", shingle_hashes(F.col("words")).alias("sh"))
    docs = docs.withColumn("set_id", F.xxhash64(F.col("sh")))
    sets = docs.groupBy("set_id").agg(F.first("sh").alias("sh"))
    # One MinHash per seed: the least seeded hash over the set's shingles,
    # as plain (code-generated) aggregates over the exploded hashes.
    seeds = list(range(1, bands * rows + 1))
    exploded = sets.select("set_id", F.explode("sh").alias("h"))
    minima = exploded.groupBy("set_id").agg(
        *[F.min(F.xxhash64("h", F.lit(s))).alias(f"m{s}") for s in seeds])
    banded = minima.select("set_id", F.posexplode(F.array(*[
        F.xxhash64(*[F.col(f"m{s}") for s in seeds[b * rows:(b + 1) * rows]])
        for b in range(bands)])).alias("band", "bucket"))
    left = banded.select("band", "bucket", F.col("set_id").alias("a"))
    right = banded.select("band", "bucket", F.col("set_id").alias("b"))
    candidates = (left.join(right, ["band", "bucket"])
                  .where(F.col("a") < F.col("b")).select("a", "b").distinct())
    sa = sets.select(F.col("set_id").alias("a"), F.col("sh").alias("sa"))
    sb = sets.select(F.col("set_id").alias("b"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    similar = (candidates.join(sa, "a").join(sb, "b")
               .select("a", "b", jac.alias("similarity"))
               .where(F.col("similarity") >= min_jaccard))
    # Links sharing one shingle set are identical copies (similarity 1).
    same = docs.select("set_id", "job_link")
    copies = (same.alias("x").join(same.alias("y"), "set_id")
              .where(F.col("x.job_link") < F.col("y.job_link"))
              .select(F.col("x.job_link").alias("link_a"), F.col("y.job_link").alias("link_b"),
                      F.lit(1.0).alias("similarity")))
    la = same.select(F.col("set_id").alias("a"), F.col("job_link").alias("la"))
    lb = same.select(F.col("set_id").alias("b"), F.col("job_link").alias("lb"))
    pairs = (similar.join(la, "a").join(lb, "b")
             .select(F.least("la", "lb").alias("link_a"), F.greatest("la", "lb").alias("link_b"),
                     "similarity"))
    return pairs.unionByName(copies)


def company_keys(scraped: DataFrame) -> DataFrame:
    """(company, key) links: the company page cut at '?', and the normalised name."""
    companies = scraped.where(F.col("company").isNotNull())
    page = F.split(F.col("company_url"), "\\?", 2)[0]
    by_page = (companies.where(page.isNotNull() & (page != ""))
               .select("company", F.concat(F.lit("u:"), page).alias("key")))
    by_name = companies.select(
        "company", F.concat(F.lit("n:"), F.lower(collapse_ws(strip_ws(F.col("company")))))
        .alias("key"))
    return by_page.unionByName(by_name).distinct()


def company_entity_resolution(scraped: DataFrame) -> DataFrame:
    """Each distinct company with its entity (least name in its component) and size.

    Companies and the keys they share form a link table; every connected
    component of it is one entity, however long the chain of shared keys.
    """
    links = company_keys(scraped).select(F.concat(F.lit("c:"), "company").alias("company"), "key")
    # "c:" sorts before the key prefixes, so a component's least node is a company.
    entities = (connected_components(links).where(F.col("node").startswith("c:"))
                .select(F.expr("substring(node, 3)").alias("company"),
                        F.expr("substring(component, 3)").alias("entity")))
    sizes = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("size"))
    return entities.join(sizes, "entity").select("company", "entity", "size")
