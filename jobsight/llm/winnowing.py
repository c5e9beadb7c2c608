"""Document fingerprints by winnowing, in DataFrame functions alone.

The runs of ``GRAM_WORDS`` words of a text are hashed, and in every window of
``WINDOW`` neighbouring runs the least hash is selected, the rightmost of equal
ones.  Any passage of ``GRAM_WORDS + WINDOW - 1`` words that two texts share
therefore leaves a common hash in both, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.session import save_table

GRAM_WORDS, WINDOW = 5, 4
# A mark holds the hash in its upper bits and the position, counted down, in
# the lower: the least mark is the least hash and, among equals, the rightmost.
_POSITIONS = 2**31
BUCKET_DOCS, CUTS = 500, 64


def fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with the array column ``into``: the marks that winnowing selects from ``text``.

    Case and the kind and amount of white space do not matter.  A text shorter
    than a run is hashed whole; one without words, or NULL, has no marks.
    Every step is a column of its own, so that its elements are computed once.
    """
    step = f"_{into}"
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    df = df.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    hashes = F.col(step)
    runs = F.slice(hashes, 1, F.greatest(F.size(hashes) - (GRAM_WORDS - 1), F.lit(1)))
    # hash() and least() pass over the NULLs that get() finds after the end.
    df = df.withColumn(step, F.transform(runs, lambda _, i: (
        F.hash(*[F.get(hashes, i + n) for n in range(GRAM_WORDS)]).cast("long") * _POSITIONS
        + (_POSITIONS - 1 - i))))
    reach = 1
    while reach < WINDOW:
        near, far = F.col(step), min(reach, WINDOW - reach)
        df = df.withColumn(step, F.transform(near, lambda m, i: F.least(m, F.get(near, i + far))))
        reach += far
    whole = F.slice(F.col(step), 1, F.greatest(F.size(step) - (WINDOW - 1), F.lit(1)))
    return df.withColumn(into, F.array_distinct(whole)).drop(step)


def hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 31)))


def positions(marks: Column) -> Column:
    """Where each selected run begins, in words from 0."""
    return F.transform(marks, lambda m: F.lit(_POSITIONS - 1) - F.pmod(m, F.lit(_POSITIONS)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints (see :func:`hashes`) that both have; 1 if both are empty."""
    common = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def deal_neighbours(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, Window]:
    """Rows dealt into buckets of neighbouring keys, and the window to look at the next row.

    Rows follow each other by descending key (NULL last), and the first follows
    the last.  Each bucket also gets the first row of the bucket after it, marked
    ``guest``; drop these once the window has been used.  So every row moves once,
    and no task sorts them all.  Rows that share a key are ordered by their text.
    """
    rows = docs.select(key, text)
    cut_at = [i / CUTS for i in range(1, CUTS)]
    count, low, cuts, high = rows.agg(F.count(key), F.min(key), F.percentile_approx(key, cut_at),
                                      F.max(key)).first()
    bounds = sorted({low, *(cuts or []), high} - {None})
    share = max(1, count // (BUCKET_DOCS * CUTS))  # buckets between two bounds
    bucket = F.lit(-1).cast("long")
    for nth, start in enumerate(bounds):
        width = bounds[nth + 1] - start if nth + 1 < len(bounds) else 1
        within = F.floor((F.col(key) - start) / width * share)
        bucket = F.when(F.col(key) >= start, within + nth * share).otherwise(bucket)
    order = F.struct(key, F.xxhash64(text))
    dealt = rows.withColumn("bucket", bucket)
    # One row a bucket: its first, and the bucket whose last row comes before it.
    tops = dealt.groupBy("bucket").agg(F.max(order).alias("top"))
    before = F.lead("bucket").over(Window.orderBy("bucket"))
    lowest = F.min("bucket").over(Window.orderBy("bucket"))
    tops = save_table(tops.select("top", F.coalesce(before, lowest).alias("bucket")))
    guests = (rows.withColumn("own", order).join(tops, F.col("own").eqNullSafe(F.col("top")))
              .dropDuplicates(["bucket"]).select(key, text, "bucket", F.lit(True).alias("guest")))
    both = dealt.withColumn("guest", F.lit(False)).unionByName(guests)
    return both, Window.partitionBy("bucket").orderBy("guest", F.desc(key), F.desc(F.xxhash64(text)))
