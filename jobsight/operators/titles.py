"""Match job titles to the occupation taxonomy by token-sorted LCS similarity.

Both sides are lower-cased, split on whitespace, sorted and rejoined; the
score of a pair is ``200 * LCS(a, b) / (len(a) + len(b))`` over code
points.  Titles are scored once per distinct string: the distinct titles
are spread over the cluster and each task scores its titles against the
broadcast taxonomy (a fixed-size lookup) in Arrow batches, with a
bit-parallel LCS and a character-count upper bound that skips most pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from jobsight.functions.text import split_ws
from jobsight.session import ship_package, spread

# Length of the word prefixes that block candidate pairs.
BLOCK_PREFIX = 4
# Taxonomy rows that the title-scoring tasks hold at once; a larger one is matched in turns.
TAXONOMY_ROWS_AT_ONCE = 200_000
# A title whose blocked match scores less is matched exactly: no match can beat
# one of at least this score by more than the ten points allowed.
SETTLED_SCORE = 90.0


def token_sort(col: Column) -> Column:
    """Lower-case, split on whitespace, sort tokens by code point, join with one space."""
    return F.array_join(F.array_sort(split_ws(F.lower(col))), " ")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, Hyyrö 2004)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def similarity(a: str, b: str) -> float:
    """200 * LCS / total length; 0 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


class TaxonomyIndex:
    """Token-sorted taxonomy titles with per-character counts for pruning."""

    def __init__(self, positions: list[int], titles: list[str], sorted_titles: list[str]):
        order = np.lexsort((np.asarray(positions),))
        self.positions = [positions[i] for i in order]
        self.titles = [titles[i] for i in order]
        self.sorted = [sorted_titles[i] for i in order]
        self.lengths = np.array([len(t) for t in self.sorted], dtype=np.int64)
        alphabet: dict[str, int] = {}
        for t in self.sorted:
            for ch in t:
                alphabet.setdefault(ch, len(alphabet))
        self.alphabet = alphabet
        counts = np.zeros((len(self.sorted), len(alphabet) + 1), dtype=np.int32)
        for row, t in enumerate(self.sorted):
            for ch, n in Counter(t).items():
                counts[row, alphabet[ch]] = n
        self.counts = counts

    def best(self, text: str, threshold: float = 0.0) -> tuple[int, str, float] | None:
        """(title_pos, title, score) of the best match, ties to the smallest position."""
        if not self.titles:
            return None
        vec = np.zeros(self.counts.shape[1], dtype=np.int32)
        for ch, n in Counter(text).items():
            idx = self.alphabet.get(ch)
            if idx is not None:
                vec[idx] = n
        bound_lcs = np.minimum(self.counts, vec).sum(axis=1)
        totals = self.lengths + len(text)
        bounds = np.where(totals > 0, 200.0 * bound_lcs / np.maximum(totals, 1), 0.0)
        # Visit by decreasing bound, then by position, and stop once no
        # remaining pair can reach the best score found so far.
        order = np.lexsort((np.arange(len(bounds)), -bounds))
        best_i, best_score = -1, -1.0
        for i in order:
            if bounds[i] < best_score:
                break
            score = similarity(text, self.sorted[i])
            if score > best_score or (score == best_score and i < best_i):
                best_i, best_score = i, score
        if best_i < 0 or best_score < threshold:
            return None
        return self.positions[best_i], self.titles[best_i], best_score


def _score_batches(index_rows, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        positions, titles, sorted_titles = index_rows
        index = TaxonomyIndex(list(positions), list(titles), list(sorted_titles))
        for batch in batches:
            out_pos, out_title, out_score = [], [], []
            for text in batch["sorted_title"]:
                hit = index.best(text, threshold)
                if hit is None:
                    out_pos.append(None)
                    out_title.append(None)
                    out_score.append(None)
                else:
                    out_pos.append(hit[0])
                    out_title.append(hit[1])
                    out_score.append(hit[2])
            yield pd.DataFrame({
                "sorted_title": batch["sorted_title"],
                "title_pos": pd.array(out_pos, dtype="Int64"),
                "mapped_title": pd.array(out_title, dtype="string"),
                "score": pd.array(out_score, dtype="Float64"),
            })
    return run


def _taxonomy_parts(taxonomy: DataFrame):
    """The taxonomy's rows in parts that a task can hold."""
    known = taxonomy.where(F.col("title").isNotNull())
    parts = max(1, -(-known.count() // TAXONOMY_ROWS_AT_ONCE))
    for part in range(parts):
        rows = (known.where(F.pmod(F.xxhash64("title_pos", "title"), F.lit(parts)) == part)
                .select("title_pos", "title", token_sort(F.col("title")).alias("sorted")).collect())
        yield ([r["title_pos"] for r in rows], [r["title"] for r in rows],
               [r["sorted"] for r in rows])


def match_titles(postings: DataFrame, taxonomy: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Best taxonomy title and rounded score for every distinct non-NULL job title.

    Scoring runs once per distinct token-sorted title string, then joins
    back to the distinct raw titles.  ``onet_score`` is ``rint(score * 100)
    / 100``.
    """
    spark = postings.sparkSession
    ship_package(spark)
    titles = (postings.where(F.col("job_title").isNotNull()).select("job_title").distinct()
              .select("job_title", token_sort(F.col("job_title")).alias("sorted_title")))
    distinct_sorted = spread(titles.select("sorted_title").distinct(), "sorted_title")

    def score(part) -> DataFrame:
        rows = spark.sparkContext.broadcast(part)
        return distinct_sorted.mapInPandas(
            lambda batches: _score_batches(rows.value, threshold)(batches),
            "sorted_title string, title_pos long, mapped_title string, score double")

    scored, *more = map(score, _taxonomy_parts(taxonomy))
    if more:
        best = F.min(F.struct((-F.col("score")).alias("order"), "title_pos", "mapped_title", "score"))
        scored = (reduce(DataFrame.unionByName, more, scored).where(F.col("mapped_title").isNotNull())
                  .groupBy("sorted_title").agg(best.alias("b")).select("sorted_title", "b.mapped_title", "b.score"))
    return (titles.join(scored, "sorted_title")
            .where(F.col("mapped_title").isNotNull())
            .select("job_title", "mapped_title",
                    (F.rint(F.col("score") * 100.0) / 100.0).alias("onet_score")))


def match_titles_blocked(postings: DataFrame, taxonomy: DataFrame,
                         threshold: float = 0.0) -> DataFrame:
    """Approximate best match, scoring only taxonomy titles that share a word stem.

    Candidate pairs come from an equi-join on shared word prefixes (so
    'coordinator' meets 'coordinators'; common words are kept, so no title
    is starved of candidates), which spreads the work by key instead of
    scoring every title against the whole taxonomy.
    Titles left without a match of at least ``SETTLED_SCORE`` fall back to the
    exact matcher, so none is missing or far from its best.  The reported score is always the true
    score of the reported title.
    """
    ship_package(postings.sparkSession)
    titles = (postings.where(F.col("job_title").isNotNull()).select("job_title").distinct()
              .select("job_title", token_sort(F.col("job_title")).alias("sorted_title")))
    distinct_sorted = titles.select("sorted_title").distinct()
    tax = (taxonomy.where(F.col("title").isNotNull())
           .select("title_pos", F.col("title").alias("mapped_title"),
                   token_sort(F.col("title")).alias("tax_sorted")))
    def keys(col: str) -> Column:
        words = F.split(col, " ")
        return F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, BLOCK_PREFIX)))

    title_tokens = distinct_sorted.select("sorted_title", F.explode(keys("sorted_title"))
                                          .alias("tok"))
    tax_tokens = tax.select("title_pos", "mapped_title", "tax_sorted",
                            F.explode(keys("tax_sorted")).alias("tok"))
    pairs = (title_tokens.join(tax_tokens, "tok")
             .select("sorted_title", "title_pos", "mapped_title", "tax_sorted").distinct())
    scored = pairs.withColumn("score", lcs_similarity("sorted_title", "tax_sorted"))
    best = (scored.groupBy("sorted_title")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("title_pos"),
                                F.col("mapped_title"))).alias("_b"))
            .select("sorted_title", F.col("_b.mapped_title").alias("mapped_title"),
                    (-F.col("_b.neg")).alias("score"))
            .where(F.col("score") >= max(threshold, SETTLED_SCORE)))
    found = titles.join(best, "sorted_title")
    missing = titles.join(best.select("sorted_title"), "sorted_title", "left_anti")
    exact = match_titles(missing, taxonomy, threshold)
    return (found.select("job_title", "mapped_title",
                         (F.rint(F.col("score") * 100.0) / 100.0).alias("onet_score"))
            .unionByName(exact))


@F.pandas_udf(DoubleType())
def lcs_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Pairwise token-sorted similarity of two string columns."""
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")
