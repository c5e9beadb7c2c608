"""Ranked text search over the latest text of every posting link."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.operators.skills import tokenize
from jobsight.session import save_table, task_slots

# BM25: how fast repeats of a word stop counting, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75
# A task scores about this many postings, as each makes a row for every query that shares a word with it.
POSTINGS_AT_ONCE = 5000
# Stands in every text once, so that texts without any word searched for are counted too.
ANY_TEXT = ""


def posting_texts(scraped: DataFrame) -> DataFrame:
    """(job_link, tokens) of title and description as they were last scraped."""
    title, text = (F.coalesce(F.col(name), F.lit("")) for name in ("job_title", "job_description"))
    latest = F.max(F.struct("scraped_at", text.alias("text"), title.alias("title")))
    return (scraped.where(F.col("job_link").isNotNull()).groupBy("job_link").agg(latest.alias("last"))
            .select("job_link", tokenize(F.concat_ws("\n", "last.title", "last.text")).alias("tokens")))


def word_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(job_link, length, found): how often each of ``words`` (token) occurs in a text.

    ``found`` holds (token, times), with :data:`ANY_TEXT` once for every text.
    """
    tokens = F.concat(F.array(F.lit(ANY_TEXT)), F.col("tokens"))
    # Written first, so that Spark knows their size and sends few words to the texts, not the texts to the words.
    wanted = save_table(words.union(words.sparkSession.createDataFrame([(ANY_TEXT,)], "token string")).distinct())
    return (texts.select("job_link", F.size("tokens").alias("length"), F.explode(tokens).alias("token"))
            .join(wanted, "token")
            .groupBy("job_link", "length", "token").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("job_link", "length").agg(F.collect_list(F.struct("token", "times")).alias("found")))


def ranked_search(scraped: DataFrame, queries: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` postings that fit each of ``queries`` (query) best, by BM25.

    Texts are read and split once; what stays is a small row for each posting
    with its counts of the words searched for.  A posting is scored where its
    row lies, and every task passes on only its ``n`` best for a query, so
    frequent words make no large groups.  Case, order and repeats of a query's
    words do not matter; scores equal to nine decimals are ordered by link.
    """
    asked = (queries.select("query").distinct()
             .select("query", F.explode(F.array_distinct(tokenize(F.col("query")))).alias("token")))
    index = save_table(word_counts(posting_texts(scraped), asked.select("token")))
    holding = index.select("length", F.explode("found.token").alias("token"))
    texts, mean_length = holding.where(F.col("token") == ANY_TEXT).agg(F.count(F.lit(1)), F.avg("length")).first()
    rarity = F.log(1 + (F.lit(texts) - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    # Written for the same reason as the words: weights go to the postings, whose scores then never move.
    weights = save_table(asked.join(holding.groupBy("token").agg(F.count(F.lit(1)).alias("texts")), "token")
                         .select("query", "token", rarity.alias("rarity")))
    times = F.col("word.times")
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length))
    scores = (index.repartition(max(task_slots(scraped.sparkSession), ceil(texts / POSTINGS_AT_ONCE)), "job_link")
              .select("job_link", "length", F.explode("found").alias("word"))
              .select("job_link", F.col("word.token").alias("token"),
                      ((SATURATION + 1) * times / (times + held_back)).alias("weight"))
              .join(weights, "token")
              .groupBy("job_link", "query").agg(F.sum(F.col("rarity") * F.col("weight")).alias("score")))
    best = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), "job_link")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("query", "rank", "job_link", "score"))
