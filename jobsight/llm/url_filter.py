"""Allowing and blocking URLs: stated rules first, learned path templates for the rest.

Per host the paths form a tree of templates.  Segments that vary from page to
page become wildcards, sibling branches that are blocked alike are merged, and
a template is rejected if enough of its pages that rules have labelled are
blocked.  Hosts with few labelled pages lean on what the same template shows
elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm import urls
from jobsight.session import save_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith("." + self.host)
        return own & path.startswith(self.path)


# A segment keeps its text if it has this share of its siblings' pages, and so many.
LEAST_SHARE, LEAST_PAGES = 0.02, 5
# Branches whose blocked shares differ by less than so many standard errors are merged.
MERGE_BELOW = 3.0
# Labelled pages that the wider template counts for, and the share that rejects.
PRIOR_PAGES, REJECT_FROM = 5.0, 0.5


def apply_rules(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest rule that fits.

    Both are NULL where no rule fits; of equally long rules the first wins.
    """
    pages = pages.withColumns({"host": urls.host(F.col(url)), "path": urls.path(F.col(url))})
    found = F.coalesce(*[F.when(rule.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: -len(r.name))])
    return (pages.withColumn("_found", found)
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found"))


def _shape(segment: Column) -> Column:
    """A varying segment's wildcard: digits and letters give way, an extension stays.

    No path has a question mark, so the names of wildcards and merged branches are never segments.
    """
    ending = F.regexp_extract(segment, r"(\.[A-Za-z]{1,5})$", 1)
    return F.when(segment == "", segment).otherwise(F.concat(F.lit("?"), ending))


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` with the ``template`` of each path in its host's tree, and the ``common`` one.

    ``paths`` has the columns host and path, once each, and the counts ``pages``,
    ``known`` (pages that a rule labels) and ``blocked``.  The common template is
    that before branches are merged, so it compares across hosts.  The trees are
    built level by level for all hosts at once, down to the last segment, but a
    branch ends where too few pages are left to split.  What is looked up is
    small, however large a host: frequent segments, and the branches they leave.
    """
    parts = F.filter(F.split("path", "/"), lambda _, nth: nth > 0)
    rows = save_table(paths.withColumns({"parts": parts, "template": F.lit(""), "common": F.lit("")}))
    level = 0
    while True:
        deeper = rows.where(F.size("parts") > level).groupBy("common").agg(F.sum("pages").alias("left"))
        deeper = save_table(deeper.where(F.col("left") >= LEAST_PAGES))
        if deeper.isEmpty():
            break
        rows = (rows.join(deeper, "common", "left")
                .withColumn("part", F.when(F.col("left").isNotNull(), F.get("parts", F.lit(level)))).drop("left"))
        here, anywhere = _frequent(rows, "host", "template"), _frequent(rows, "common")
        named = (rows.join(here.withColumnRenamed("frequent", "here"), ["host", "template", "part"], "left")
                 .join(anywhere, ["common", "part"], "left")
                 .withColumn("name", F.coalesce("here", "frequent", _shape(F.col("part"))))
                 .withColumn("common", F.concat_ws("/", "common", "name"))
                 .drop("part", "here", "frequent"))
        rows = save_table(named)
        branches = rows.where("name IS NOT NULL").groupBy("host", "template", "name").agg(
            F.sum("known").alias("known"), F.sum("blocked").alias("blocked"))
        rows = save_table(rows.join(_merge(branches), ["host", "template", "name"], "left")
                          .withColumn("template", F.concat_ws("/", "template", "branch"))
                          .drop("name", "branch"))
        level += 1
    return rows.drop("parts")


def _frequent(rows: DataFrame, *node: str) -> DataFrame:
    """Segments that many pages below a node share, also as ``frequent``."""
    siblings = rows.groupBy(*node).agg(F.sum("pages").alias("among"))
    return (rows.groupBy(*node, "part").agg(F.sum("pages").alias("own"))
            .where(F.col("own") >= LEAST_PAGES).join(siblings, list(node))
            .where(F.col("own") >= LEAST_SHARE * F.col("among"))
            .select(*node, "part", F.col("part").alias("frequent")))


def _alike(a: Column, b: Column) -> Column:
    """Whether two branches may well be blocked equally often, by the pages known of each."""
    rate = (a.blocked + b.blocked) / (a.known + b.known)
    error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.01)) * (1 / a.known + 1 / b.known))
    return F.abs(a.blocked / a.known - b.blocked / b.known) < MERGE_BELOW * error


def _merge(branches: DataFrame) -> DataFrame:
    """(host, template, name, branch): sibling branches that are blocked alike become one.

    Siblings are frequent segments and a few wildcards.  In order of their
    blocked share each joins the group before it, if it is like all of that.
    """
    groups = "array<struct<names: array<string>, known: bigint, blocked: bigint>>"

    def join(merged: Column, branch: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        both = F.struct(F.concat(last.names, branch.names).alias("names"), (last.known + branch.known).alias("known"),
                        (last.blocked + branch.blocked).alias("blocked"))
        return F.when((F.size(merged) > 0) & _alike(last, branch), F.concat(
            F.slice(merged, F.lit(1), F.size(merged) - 1), F.array(both))).otherwise(F.concat(merged, F.array(branch)))

    own = F.struct((F.col("blocked") / F.col("known")).alias("share"), F.array("name").alias("names"),
                   F.col("known").cast("bigint").alias("known"), F.col("blocked").cast("bigint").alias("blocked"))
    siblings = (branches.where("known > 0").groupBy("host", "template").agg(F.sort_array(F.collect_list(own)).alias("all"))
                .withColumn("all", F.transform("all", lambda b: F.struct(b.names.alias("names"), b.known.alias("known"),
                                                                         b.blocked.alias("blocked")))))
    merged = siblings.select("host", "template", F.explode(
        F.aggregate("all", F.array().cast(groups), join)).alias("group"))
    named = (merged.where(F.size("group.names") > 1)
             .select("host", "template", F.explode("group.names").alias("name"),
                     F.concat(F.lit("?="), F.array_min("group.names")).alias("merged")))
    return (branches.join(named, ["host", "template", "name"], "left")
            .select("host", "template", "name", F.coalesce("merged", "name").alias("branch")))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides.  Where none fits, the page's template is
    blocked if the smoothed share of blocked pages in it reaches
    ``REJECT_FROM``; without evidence it is allowed.  A NULL URL has an empty
    host and path.  Repeated rows stay and count as pages of their own.
    """
    ruled = save_table(apply_rules(pages.select(key, url), rules, url).drop(url))
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    known = F.count("verdict").alias("known")
    templates = path_templates(ruled.groupBy("host", "path").agg(F.count("*").alias("pages"), known, blocked))

    def purity(prior: Column, *by: str) -> DataFrame:
        share = (F.sum("blocked") + PRIOR_PAGES * prior) / (F.sum("known") + PRIOR_PAGES)
        return templates.groupBy(*by).agg(share.alias("blocked_share"))

    elsewhere = purity(F.lit(0.0), "common").withColumnRenamed("blocked_share", "elsewhere")
    templates = templates.join(elsewhere, "common")
    rejected = (purity(F.avg("elsewhere"), "host", "template").where(F.col("blocked_share") >= REJECT_FROM)
                .select("host", "template", F.lit("block").alias("learned")))
    learned = templates.join(rejected, ["host", "template"]).select("host", "path", "learned")
    return (ruled.join(learned, ["host", "path"], "left")
            .select(key, "host", "path", "rule", F.coalesce("verdict", "learned", F.lit("allow")).alias("verdict")))
